"""Test repetition metrics against a brute-force reference implementation."""

import re
from collections import Counter
from random import Random

from beatbook.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows, rows


def reference_quality_metrics(text, rules=QualityRules()):
    words = words_of(text)
    lines = (text or "").split("\n")
    num_chars = sum(map(len, words))

    def get_ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def compute_duplicate_ngram_fraction(n):
        first_seen = {
            ngram: start for start, ngram in reversed(list(enumerate(get_ngrams(n))))
        }
        positions = {
            start + offset
            for start, ngram in enumerate(get_ngrams(n))
            if first_seen[ngram] < start
            for offset in range(n)
        }
        return sum(len(words[position]) for position in positions) / max(num_chars, 1)

    ngram_counts = Counter(get_ngrams(8))
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(get_ngrams(8))
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    duplicate_lines = [
        line
        for line, count in Counter(lines).items()
        if words_of(line)
        for _ in range(count - 1)
    ]
    fractions = [
        sum(len(word) for line in duplicate_lines for word in words_of(line))
        / max(num_chars, 1)
    ]
    fractions += [
        compute_duplicate_ngram_fraction(n) for n, _ in rules.max_ngram_shares
    ]
    thresholds = [
        rules.max_line_share,
        *(threshold for _, threshold in rules.max_ngram_shares),
    ]
    fails_basic_rules = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    passes_all_rules = not fails_basic_rules and all(
        fraction <= threshold for fraction, threshold in zip(fractions, thresholds)
    )
    return (
        len(words),
        num_chars,
        len(re.findall("[#*$%&|<>]", text or "")),
        len(duplicate_lines),
        num_repeated_words,
        fails_basic_rules,
        passes_all_rules,
        *fractions,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(2)
    lines = [
        " ".join(generate_words(seed, rng.randint(1, 12), vocabulary=30))
        for seed in range(40)
    ]
    lines += ["", " ", "é😀 <b>#1</b> & 5% | $*", lines[0] + " ", lines[0] + "\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 20))) for _ in range(200)]
    texts += [
        " ".join(generate_words(seed, 300, vocabulary=seed)) for seed in range(1, 12)
    ]
    texts += [" ".join(generate_words(1, 200_000, vocabulary=60)), *EDGE_CASE_TEXTS]
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(rows(assess_quality(make_documents_df(spark, texts))), expected)
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_filter_accepts_values_at_threshold_and_preserves_columns(spark):
    def make_text_with_repeat(num_filler_words):
        return " ".join(
            [*"abcdefghi", *generate_words(2, num_filler_words), *"abcdefghi"]
        )

    min_length_text = " ".join(generate_words(3, 20))
    records = [
        (1, min_length_text),
        (1, min_length_text),
        (None, min_length_text),
        (2, " ".join(generate_words(3, 19))),
        (5, None),
    ]
    docs = make_documents_df(
        spark,
        [*records, (3, make_text_with_repeat(42)), (4, make_text_with_repeat(41))],
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {1: 2, None: 1, 3: 1}


def test_empty_input_returns_no_rows(spark):
    assert rows(assess_quality(make_documents_df(spark, []))) == []
