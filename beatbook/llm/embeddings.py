"""Find near-duplicate embeddings with an exact, tiled cosine similarity join in principal-component order.

Vectors are rotated with PCA so that the leading dimensions carry most of the variance. Each label's vectors
are sorted by the first component and split into blocks; two blocks form a tile only if they are close enough
on that axis to contain a match. A tile accumulates dot products over the leading dimensions first. The remaining
dimensions add at most the product of the two suffix norms (Cauchy-Schwarz), so a vector is pruned once none of its
pairs can reach the threshold. Remaining candidates are verified by the cosine similarity of the original vectors.

There are no false negatives. Identical vectors are compared once, a task holds at most two blocks, and it emits
a link count and one spanning edge per vector rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from beatbook.llm.linking import merge_roots
from beatbook.llm.runtime import (
    make_arrow_udf,
    map_batches,
    map_groups,
    deduplicate_by_id,
    stepwise,
)
from beatbook.operators.graph import connected_components, with_component
from beatbook.operators.skew import join_on, with_row_number
from beatbook.sources.storage import materialize

# Bounds are relaxed by this much, so that rounding error in the rotation can't prune a true match.
_TOLERANCE = 1e-9
_LEADING_DIMENSIONS = 8
_STRIP_ROWS = 256
_GROUP_KEYS = ["label", "dimensions"]


def embedding_duplicate_groups(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = 1024
) -> DataFrame:
    """Link vectors with the same `label` whose double-precision cosine similarity is at least `threshold`.

    `vectors` has `vec_id`, `embedding` and `label`. The result has `vec_id`, `n_links` (number of directly linked
    vectors), `component_id` (the smallest id in the connected component) and `kept` (true for that smallest id).

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null label.
    Vectors of different lengths are never linked to each other. Rows are deduplicated by id, keeping the greatest.
    A row with a null id is never linked and is kept, with a null `component_id`. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and block_rows > 0):
        raise ValueError(
            "the threshold must lie above 0 and at most at 1, and a block needs a row"
        )
    content = struct(
        col("embedding").cast("array<double>").alias("embedding"), "label"
    ).alias("content")
    deduped = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), content), "vec_id", "content"
    )
    deduped = deduped.select("vec_id", "content.*")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = coalesce(
        has_id_and_label & is_finite & exists("embedding", lambda value: value != 0),
        lit(False),
    )

    with stepwise(vectors.sparkSession) as stage:
        by_embedding = deduped.filter(is_valid).groupBy("label", "embedding")
        points = by_embedding.agg(
            F.min("vec_id").alias("point"), count("*").alias("copies")
        )
        points = stage(points.withColumn("dimensions", size("embedding")))
        axes = _fit_principal_axes(points)
        projection = make_arrow_udf(
            vectors.sparkSession, partial(_project_onto_first_axis, axes), "double"
        )("embedding")
        ranked = with_row_number(
            stage(points.withColumn("position", projection)),
            _GROUP_KEYS,
            ["position", "point"],
            "rank",
        )
        blocked = stage(
            ranked.withColumn("block", floor((col("rank") - 1) / block_rows))
        )

        compare_tile = partial(_compare_tile, axes, threshold)
        schema = "point bigint, links bigint, root bigint"
        matches = stage(
            map_groups(
                _replicate_to_tiles(blocked, threshold),
                [*_GROUP_KEYS, "left", "right"],
                compare_tile,
                schema,
            )
        )
        components = connected_components(
            matches.select(col("point").alias("a"), col("root").alias("b"))
        )
        link_counts = points.join(
            matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
        )
        clustered = with_component(link_counts, "point", components, "component_id")

        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        valid_rows = join_on(
            deduped.filter(is_valid), clustered, ["label", "embedding"]
        )
        invalid_rows = deduped.filter(~is_valid).select("vec_id", lit(0), "vec_id")
        result = valid_rows.select("vec_id", n_links, "component_id").union(
            invalid_rows
        )
        return materialize(
            result.withColumn("kept", equal_null("vec_id", "component_id"))
        )


def _fit_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors' within-label scatter, as columns in descending order of variance.

    They are fitted on all vectors of the most common length. Cosine similarity is rotation-invariant, so vectors
    of other lengths are left unrotated.
    """
    most_common = (
        points.groupBy("dimensions")
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    if most_common is None:
        return np.eye(0)
    training_points = points.filter(col("dimensions") == most_common["dimensions"])
    partial_sums = map_batches(
        training_points.select(xxhash64("label").alias("label"), "embedding"),
        _scatter_matrix_batch,
        "cell bigint, value double",
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    scatter = cells["value"].to_numpy().reshape(most_common["dimensions"], -1)
    return np.ascontiguousarray(np.linalg.eigh(scatter).eigenvectors[:, ::-1])


def _replicate_to_tiles(blocked: DataFrame, threshold: float) -> DataFrame:
    """Replicate each vector once for every block within the search radius of its own block."""
    # Linked unit vectors are at most this far apart, and so are their first coordinates.
    radius = (2 - 2 * threshold + _TOLERANCE) ** 0.5
    bounds = blocked.groupBy(*_GROUP_KEYS, "block").agg(
        F.min("position").alias("low"), F.max("position").alias("high")
    )
    # Find overlapping blocks with a sweep line: each interval runs from the minimum position to the maximum plus the radius.
    events = bounds.select(
        *_GROUP_KEYS,
        "block",
        posexplode(array("low", col("high") + radius)).alias("closes", "at")
    )
    sweep_window = Window.partitionBy(*_GROUP_KEYS).orderBy("at", "closes", "block")
    event_counts = events.withColumns(
        {
            "closed": F.sum("closes").over(sweep_window),
            "opened": F.sum(1 - col("closes")).over(sweep_window),
        }
    )
    overlaps = event_counts.groupBy(*_GROUP_KEYS, "block").agg(
        F.min("closed").alias("first"), (F.max("opened") - 1).alias("last")
    )
    return (
        join_on(blocked, overlaps, [*_GROUP_KEYS, "block"])
        .withColumn("other", explode(sequence("first", "last")))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .select(
            *_GROUP_KEYS,
            "left",
            "right",
            "block",
            "rank",
            "point",
            "copies",
            "embedding"
        )
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two so that squaring can't overflow."""
    matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _scatter_matrix_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
    _, label_idx, counts = np.unique(
        batch["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    sums = np.zeros((len(counts), unit_vectors.shape[1]))
    np.add.at(sums, label_idx, unit_vectors)
    centred = unit_vectors - (sums / counts[:, None])[label_idx]
    scatter = (centred.T @ centred).ravel()
    yield pa.record_batch({"cell": np.arange(len(scatter)), "value": scatter})


def _project_onto_first_axis(axes: np.ndarray, embeddings: pa.Array) -> pa.Array:
    lengths = embeddings.value_lengths().to_numpy()
    projections = np.zeros(len(embeddings))
    for length in np.unique(lengths):
        projections[lengths == length] = _normalize_and_rotate(
            _to_scaled_matrix(embeddings.filter(lengths == length)), axes[:, :1]
        )[:, 0]
    return pa.array(projections)


def _compare_tile(axes: np.ndarray, threshold: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("rank")
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    rotated = _normalize_and_rotate(matrix, axes)
    norms = np.linalg.norm(matrix, axis=1)
    suffix_norms = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1))[:, ::-1]

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(left), _STRIP_ROWS):
        a, b = _prune_candidates(
            rotated,
            suffix_norms,
            left[start : start + _STRIP_ROWS],
            right[right > left[start]],
            threshold,
        )
        is_linked = (
            matrix[a] @ matrix[b].T / np.outer(norms[a], norms[b]) >= threshold
        ) & (a[:, None] < b)
        link_counts[a] += is_linked @ copies[b]
        link_counts[b] += copies[a] @ is_linked
        a_idx, b_idx = np.nonzero(is_linked)
        roots = merge_roots(roots, a[a_idx], b[b_idx])
    return pa.table({"point": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _prune_candidates(
    rotated: np.ndarray,
    suffix_norms: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in `a` and `b` that may still match, tightening the bound over progressively more dimensions."""
    partial_dots = np.zeros((len(a), len(b)))
    is_candidate = a[:, None] < b
    start, end = 0, _LEADING_DIMENSIONS
    while end < rotated.shape[1] and is_candidate.size:
        partial_dots += rotated[a, start:end] @ rotated[b, start:end].T
        is_candidate &= (
            partial_dots + np.outer(suffix_norms[a, end], suffix_norms[b, end])
            >= threshold - _TOLERANCE
        )
        a_mask = is_candidate.any(axis=1)
        b_mask = is_candidate.any(axis=0)
        a = a[a_mask]
        b = b[b_mask]
        partial_dots = partial_dots[a_mask][:, b_mask]
        is_candidate = is_candidate[a_mask][:, b_mask]
        start, end = end, 2 * end
    return a, b
