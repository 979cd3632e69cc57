"""Test license scanning against a brute-force search and on synthetically reworded notices."""

import re
from random import Random

import pytest

from beatbook.llm.license_templates import (
    LICENSE_NAMES,
    NOTICES,
    SHORT_MARKERS,
    Template,
)
from beatbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import rows


def split_into_words(text):
    return [
        word.lower() for word in re.findall("[A-Za-z0-9\x80-\U0010ffff]+", text or "")
    ]


def reference_license_matches(text, templates):
    words, matches = split_into_words(text), []
    for template in templates:
        phrase = split_into_words(template.text)
        starts = (
            start
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        )
        matches += [
            (start, start + len(phrase), template.name, template.label, 1.0)
            for start in starts
        ]
    return len(words), sorted(matches)


def test_phrase_search_matches_brute_force(spark):
    rng = Random(4)
    vocabulary = "MIT mit License LICENSE license Apache general General Public public lesser CC BY NC é mité x".split()
    separators = [" ", " ", "\n", "-", "_", "`", "{", ". ", "", " "]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice(separators) for _ in range(60))
        for _ in range(200)
    ]
    texts += [
        "MIT License",
        "mit license mit license",
        "la la la la la",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join(generate_words(1, 100_000)) + " GNU Lesser General Public License"
    ]
    templates = [
        *LICENSE_NAMES,
        *SHORT_MARKERS,
        Template("song", "song", "la la la la"),
        Template("one", "one", "One"),
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts), templates))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].n_words,
            list(map(tuple, actual[doc_id].matches)),
        ) == reference_license_matches(text, templates)


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = split_into_words(notice.text)
    num_words = len(words)
    filler = generate_words(1, 10)
    texts = [
        filler + words + filler + words,
        words[:6] + ["entirely", "and"] + words[6:15] + words[16:],
        words[: num_words // 2],
        [
            word
            for start in range(0, num_words, 6)
            for word in words[start + 3 : start + 6] + words[start : start + 3]
        ],
        words[:15] + generate_words(2, 40) + words[15:],
    ]
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(spark, [" ".join(text) for text in texts]),
            [notice],
            drift=6,
        )
    )
    assert [
        [(match.start, match.end, match.score) for match in actual[doc_id].matches]
        for doc_id in range(5)
    ] == [
        [(10, 10 + num_words, 1.0), (20 + num_words, 20 + 2 * num_words, 1.0)],
        [(0, num_words + 1, (num_words - 1) / num_words)],
        [],
        [],
        [],
    ]


def test_deduplicates_rows_and_uses_no_python_udfs(spark, capsys):
    result = scan_licenses(
        make_documents_df(
            spark, [(1, "MIT License")] * 3 + [(None, "Apache License"), (None, "none")]
        )
    )
    labels = [
        (row.doc_id, [match.label for match in row.matches]) for row in result.collect()
    ]
    assert sorted(labels, key=str) == [(1, ["mit"]), (None, ["apache"]), (None, [])]
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert rows(scan_licenses(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, []), [Template("dots", "dots", "...")])
