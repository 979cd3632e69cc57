"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from beatbook.llm.mixing import mix_sources, plan_mix
from beatbook.operators import skew
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words_of
from tests.support import rows


def make_sized_records(sizes_by_source):
    """Build (id, text, source) records with the given word counts for each source."""
    pairs = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # The weights are B 1, a 2, é 3 and null 1. Source é exceeds its cap immediately; a only after redistribution.
    plan = plan_mix(
        make_documents_df(
            spark, make_sized_records({"a": [80], None: [310], "B": [300], "é": [10]})
        ),
        (1, 2, 3),
    )
    actual = {row.source: (row.source_size, row.target) for row in plan.collect()}
    assert actual == {"B": (300, 215), "a": (80, 240), "é": (10, 30), None: (310, 215)}


def test_sampled_sources_are_within_one_document_of_target(scattered, monkeypatch):
    rng = Random(5)
    doc_counts = {"hot": 1500, "b": 300, "c": 20, "d": 400, "": 100, None: 200}
    records = make_sized_records(
        {
            source: [int(rng.lognormvariate(3, 1)) for _ in range(n)]
            for source, n in doc_counts.items()
        }
    )
    records += [
        (-1 - index, text, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(-99, None, "silent")]
    plan = collect_by_id(plan_mix(make_documents_df(scattered, records), (1, 2, 3)))
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in records
    }

    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in rows_by_source) == pytest.approx(
        sum(row.size for row in plan.values())
    )
    for (_, source_size, target), source_rows in rows_by_source.items():
        rate, nonempty_rows = target / max(source_size, 1), [
            row for row in source_rows if row.size
        ]
        assert rate <= 3 and all(
            math.floor(rate) <= row.copies <= math.ceil(rate) for row in nonempty_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(nonempty_rows)) < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert (
        collect_by_id(
            plan_mix(
                make_documents_df(scattered, records[::-1], partitions=7), (1, 2, 3)
            )
        )
        == plan
    )
    assert (
        collect_by_id(
            plan_mix(make_documents_df(scattered, records), (1, 2, 3), seed=1)
        )
        != plan
    )


def test_mix_resamples_rows_without_modifying_them(spark):
    records = make_sized_records({"books": [5, 5], "web": [5] * 8, "spam": [5] * 2}) + [
        (None, "w " * 5, None)
    ]
    docs = make_documents_df(spark, records + records[:1])
    mixed = mix_sources(docs, {"books": 4, "web": 4, None: 3}, budget=55 / 65)
    assert mixed.columns == docs.columns
    sampled_rows = mixed.collect()
    assert Counter(row.source for row in sampled_rows) == {
        "books": 4,
        "web": 4,
        None: 3,
    }
    assert set(sampled_rows) <= set(docs.collect())


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert rows(mix_sources(make_documents_df(spark, []), (1, 2, 3))) == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents_df(spark, []), {"web": -1})
