"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm.embeddings import embedding_duplicate_groups
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows, rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", "1 as point", "2 as content", "3 as block")
    )


@pytest.mark.parametrize(("dimensions", "block_rows"), [(40, 25), (3, 10), (40, 1024)])
def test_groups_match_brute_force(scattered, dimensions, block_rows):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions)) * np.geomspace(3, 0.3, dimensions)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(size=(700, dimensions)) * 0.16 / math.sqrt(dimensions)
    vectors = (centroids[rng.integers(0, 60, 700)] + noise) * rng.uniform(
        0.1, 9, (700, 1)
    )
    vectors = np.concatenate(
        [vectors, vectors[:40], np.repeat(vectors[:1], 300, axis=0)]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    embeddings = make_embeddings_df(
        scattered, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert_same_rows(
        rows(embedding_duplicate_groups(embeddings, block_rows=block_rows)), expected
    )


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        (100 + 10 * copy + index, vector, 1)
        for copy in (0, 1)
        for index, vector in enumerate(invalid_vectors)
    ]
    records += [
        (120, [1.0, 0.0], None),
        (121, [1.0, 0.0], None),
        (122, [1.0, 0.0], 2),
        (123, [1.0, 0.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [4.0, 3.0], 1),
        (3, [1e300, -1e290], 1),
    ]
    records += [
        (None, [1.0, 0.0], 1),
        (4, [0.0, 1.0, 5.0], 1),
        (5, [0.0, 1e-300, 6e-300], 1),
    ]
    expected += [
        (1, 2, 1, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
        (None, 0, None, True),
    ]
    expected += [(4, 1, 4, True), (5, 1, 4, False)]
    assert_same_rows(
        rows(
            embedding_duplicate_groups(
                make_embeddings_df(spark, records), threshold=0.8
            )
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(embedding_duplicate_groups(make_embeddings_df(spark, []))) == []
