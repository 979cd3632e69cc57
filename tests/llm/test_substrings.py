"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from beatbook.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import rows


def reference_substring_removals(texts, window_size):
    seen_windows, removed_positions = set(), []
    for words in map(words_of, texts):
        removed_positions.append(set())
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen_windows:
                removed_positions[-1].update(range(start, start + window_size))
            seen_windows.add(window)
    return removed_positions


def make_overlapping_texts():
    """Build texts from overlapping slices of a few sources, so the first candidate is rarely the true source."""
    rng = Random(1)
    sources = [generate_words(seed, 90) for seed in range(3)]
    texts = []
    for seed in range(150):
        texts.append(generate_words(1000 + seed, rng.randrange(4)))
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(80)
            texts[-1] += rng.choice([*sources, *texts[-9:]])[
                start : start + rng.randint(8, 34)
            ]
    long_doc = generate_words(9, 200_000)
    texts += [replace_random_words(sources[0], seed, 2) for seed in range(10)] + [
        long_doc,
        replace_random_words(long_doc, 1, 500),
    ]
    texts += [
        ["la"] * 19,
        ["la"] * 45,
        ["tick", "tock"] * 30,
        generate_words(5, 3000, vocabulary=2),
        generate_words(6, 25) * 3,
    ]
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (6, 1), (3, 8)])
def test_removed_words_match_brute_force(scattered, min_words, anchor_words):
    texts = make_overlapping_texts()
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(scattered, texts), min_words, anchor_words
        )
    )
    assert len(actual) == len(texts)
    for doc_id, removed_positions in enumerate(
        reference_substring_removals(texts, min_words)
    ):
        row, words = actual[doc_id], words_of(texts[doc_id])
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            position for start, end in row.repeats for position in range(start, end)
        ] == sorted(removed_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def test_handles_whitespace_nulls_and_duplicate_rows(spark):
    passage = "one two three"
    records = [
        (-4, passage),
        (-4, passage),
        (2, f"Top\n\n{passage}\nend\t."),
        (3, "One two three"),
        (5, None),
    ]
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents_df(
                spark, [*records, (None, passage), (6, "one\ntwo  three ")]
            ),
            min_words=3,
        )
    )
    expected = {
        -4: passage,
        2: "Top\n\nend\t.",
        3: "One two three",
        5: None,
        None: passage,
        6: "",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(make_documents_df(spark, []))) == []
