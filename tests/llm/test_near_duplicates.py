"""Test near-duplicate groups against brute-force pairwise Jaccard similarity."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from beatbook.llm import near_duplicates
from beatbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from beatbook.llm.sketches import Similarity
from beatbook.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    make_documents_df,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows, rows


def reference_near_duplicates(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_near_duplicate_corpus():
    """Build a corpus with a cluster straddling the threshold, a transitive chain, boilerplate and edge cases."""
    base_words = generate_words(1, 150)
    long_doc_words = generate_words(2, 30_000)
    boilerplate = generate_words(3, 60)
    chain_words = generate_words(4, 400)
    texts = [replace_random_words(base_words, seed, seed % 5) for seed in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        boilerplate + generate_words(100 + seed, 1 + seed % 14) for seed in range(60)
    ]
    texts += [
        long_doc_words,
        replace_random_words(long_doc_words, 5, 300),
        replace_random_words(long_doc_words, 6, 900),
    ]
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 17 of 21 falls below it.
    texts += [
        generate_words(7, 21),
        generate_words(7, 24),
        generate_words(8, 21),
        generate_words(8, 25),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    texts += ["ONE", "é 😀 İK", "a b c", "a\tB\n c", "a b c d"]
    Random(0).shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert_same_rows(
        rows(near_duplicate_groups(make_documents_df(spark, texts))),
        reference_near_duplicates(texts, 80),
    )


def test_groups_match_with_small_blocks_and_tiles_and_no_broadcast(
    scattered, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 16)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    texts = make_near_duplicate_corpus()
    groups = near_duplicate_groups(
        make_documents_df(scattered, texts), Similarity(threshold=0.85)
    )
    assert_same_rows(rows(groups), reference_near_duplicates(texts, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 50))
    other_text = " ".join(generate_words(2, 50))
    docs = make_documents_df(
        spark,
        [
            (5, text),
            (-3, text),
            (-3, text),
            (None, text),
            (7, None),
            (7, other_text),
            (8, ""),
            (9, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated).items()
    } == {-3: text, None: text, 7: other_text, 8: "", 9: ""}


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(make_documents_df(spark, []))) == []


def test_estimate_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(0)
    similarity = Similarity(threshold=0.85)

    def is_estimated_similar(num_shared, num_exclusive):
        hashes = rng.integers(-(2**63), 2**63 - 1, num_shared + 2 * num_exclusive)
        return similarity.estimated_alike(
            [np.sort(hashes[num_exclusive:])], [np.sort(hashes[:-num_exclusive])]
        )[0, 0]

    assert all(
        is_estimated_similar(17 * scale, scale * 3 // 2)
        for scale in (2, 4, 6, 100)
        for _ in range(300)
    )
    assert not any(is_estimated_similar(300, 350) for _ in range(300))


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
