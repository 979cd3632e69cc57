"""Near-duplicate document detection with bottom-k MinHash.

1. Hash each document's shingles with a single hash function and keep the k smallest values as its sketch.
   Documents with identical shingle sets are collapsed into one representative.
2. Build an inverted index on the sketch values to find overlapping sketches. Near-duplicates share most
   of their sketches, so only each document's rarest values are indexed (prefix filtering). This keeps it out
   of the posting lists for boilerplate, and most documents are not indexed at all.
3. Block the indexed documents by the most typical document in their posting lists. Within a block, estimate
   each pair's similarity from its union sketch, and verify the candidate pairs on their full shingle sets.
4. Split posting lists that still contain unconnected documents from different blocks into tiles, and estimate
   similarity per tile. Candidates are verified in a cell (a comparison group) for their pair of blocks.

Posting lists are never truncated, no task holds more than two blocks, and tasks emit spanning edges rather
than all pairs. Step 3 connects a large group of near-duplicates at a cost linear in its size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.llm.linking import merge_roots
from beatbook.llm.runtime import (
    map_batches,
    map_groups,
    deduplicate_by_id,
    small_batches,
    stepwise,
)
from beatbook.llm.sketches import Similarity
from beatbook.llm.words import iter_chunks, lengths_to_offsets
from beatbook.operators.graph import connected_components, with_component
from beatbook.operators.skew import broadcast_if_small, join_on
from beatbook.sources.storage import Stage, materialize, staged

# Target block size. A block gets fewer documents if their combined shingles would exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 18
# Approximate number of sketches on each side of a tile.
TILE_SKETCHES = 1024

_SEATING = ("doc_id", "block", "hosted_parts")


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's near-duplicate group as `doc_id`, `n_shingles`, `component_id` and `kept`.

    A group is a connected component of verified matches. Its id is its smallest `doc_id`, and that document
    is the one kept. ASCII letters are lowercased, and a text shorter than a shingle counts as one shingle.
    The similarity threshold is inclusive.

    A text that is null or has no words matches nothing. Rows that share an id are deduplicated, keeping the
    one with the greatest text. A row with a null id matches nothing and is kept, with a null `component_id`.
    Texts are not truncated, and other columns are ignored.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the document that `near_duplicate_groups` keeps from each group, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = (
        _find_duplicate_groups(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _find_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    with small_batches(docs.sparkSession), stepwise(docs.sparkSession) as stage:
        schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"
        is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        with staged(
            map_batches(texts, partial(_sketch_batch, similarity), schema)
        ) as sketches:
            by_digest = sketches.filter(is_matchable).groupBy(
                "digest", "n_shingles", "sketch"
            )
            unique_docs = stage(by_digest.agg(F.min("doc_id").alias("doc_id")))
            digests = stage(sketches.drop("sketch"))

        candidates = stage(
            _blocks(
                stage(
                    _assign_representatives(
                        stage(_build_inverted_index(unique_docs, similarity))
                    )
                )
            )
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select(*_SEATING)), "doc_id"
        )
        schema = ", ".join(
            [*(f"{name} bigint" for name in _SEATING), "shingles binary"]
        )
        shingle_sets = stage(
            map_batches(candidate_texts, partial(_shingle_batch, similarity), schema)
        )
        block_edges = stage(_verify_links(_build_block_cells(shingle_sets), similarity))
        cross_edges = _verify_links(
            _build_cross_block_cells(
                candidates, block_edges, shingle_sets, similarity, stage
            ),
            similarity,
        )
        components = connected_components(block_edges.union(cross_edges).toDF("a", "b"))

        members = join_on(
            digests.filter(is_matchable),
            unique_docs.selectExpr("digest", "doc_id as leader"),
            ["digest"],
        )
        grouped = with_component(members, "leader", components, "component_id")
        unmatchable = digests.filter(~is_matchable).withColumn(
            "component_id", col("doc_id")
        )
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            equal_null("doc_id", "component_id").alias("kept"),
        ]
        return materialize(grouped.select(*columns).union(unmatchable.select(*columns)))


def _build_inverted_index(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index, with one row per sketch `value` and document in its posting list.

    If two sketches share m values, the rarest of those is not among the m - 1 most frequent of either sketch,
    so these are not indexed. `remaining` counts the document's values from the current one onward. The more
    frequent a document's values are, the lower its `oddness`.
    """
    sketch_values = sketches.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    shared_values = (
        sketch_values.groupBy("value")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    documents = (
        join_on(sketch_values, shared_values, ["value"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "value")))["value"].alias(
                "rarest_first"
            ),
            (-F.sum(ceil(log2("holders")))).alias("oddness"),
        )
    )
    min_overlaps = np.minimum(
        similarity.least_overlap[: similarity.k + 1],
        similarity.least_overlap[similarity.k],
    )
    required_overlap = get(
        lit(min_overlaps.tolist()), least("n_shingles", lit(similarity.k)).cast("int")
    )
    prefix = F.slice(
        "rarest_first", 1, greatest(size("rarest_first") - required_overlap + 1, lit(0))
    )
    entries = documents.select("*", posexplode(prefix).alias("place", "value"))
    remaining = (size("rarest_first") - col("place")).alias("remaining")
    return entries.select("doc_id", "n_shingles", "oddness", "value", remaining)


def _assign_representatives(entries: DataFrame) -> DataFrame:
    """For each document that shares a posting list, return those `lists` and their most typical document (`home`)."""
    representative = F.min(struct("oddness", "doc_id")).alias("leader")
    representatives = entries.groupBy("value").agg(
        representative, count("*").alias("n")
    )
    by_doc = join_on(entries, representatives.filter(col("n") > 1), ["value"]).groupBy(
        "doc_id", "n_shingles"
    )
    posting_lists = collect_list(struct("value", "remaining")).alias("lists")
    return by_doc.agg(F.min("leader")["doc_id"].alias("home"), posting_lists)


def _blocks(assignments: DataFrame) -> DataFrame:
    """Hash-partition each representative's documents into blocks, and record the block count on its own row."""
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    block_counts = assignments.groupBy("home").agg(
        ceil(F.sum(weight) / BLOCK_SHINGLES).alias("parts")
    )
    block = xxhash64("home", _hash_bucket(col("parts"))).alias("block")
    doc_blocks = join_on(assignments, block_counts, ["home"]).select(
        "doc_id", block, "lists"
    )
    return doc_blocks.join(
        block_counts.toDF("doc_id", "hosted_parts"), "doc_id", "left"
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_buckets)


def _build_block_cells(shingle_sets: DataFrame) -> DataFrame:
    """Build one cell per block, replicating each representative (`is_host`) to all its blocks to connect them."""
    buckets = sequence(lit(0), col("hosted_parts") - 1)
    with_blocks = shingle_sets.withColumn(
        "hosted", coalesce(transform(buckets, lambda n: xxhash64("doc_id", n)), array())
    )
    members = with_blocks.select(
        "*", posexplode(array_union("hosted", array("block"))).alias("place", "cell")
    )
    return members.withColumn("is_host", col("place") < zero_if_null("hosted_parts"))


def _build_cross_block_cells(
    candidates: DataFrame,
    links: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    stage: Stage,
) -> DataFrame:
    """Build one cell per block pair from the cross-block candidates not already connected by `links`."""
    with_roots = candidates.join(links, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    entries = with_roots.select("doc_id", "block", "root", inline("lists"))
    component_stats = entries.groupBy("value", "root").agg(
        count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high")
    )
    list_stats = component_stats.groupBy("value").agg(
        F.max(struct("n", "root"))["root"].alias("main_root"),
        ceil(F.max("n") / TILE_SKETCHES).alias("main_parts"),
        ceil((F.sum("n") - F.max("n")) / TILE_SKETCHES).alias("other_parts"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    unresolved = stage(
        join_on(
            entries,
            list_stats.filter(col("spans_blocks") & (col("other_parts") > 0)),
            ["value"],
        )
    )

    # The buckets of a posting list's largest component are numbered last and are not compared with each other.
    is_main = col("root") == col("main_root")
    n_other = col("other_parts")
    bucket = when(is_main, n_other + _hash_bucket(col("main_parts"))).otherwise(
        _hash_bucket(n_other)
    )
    paired_buckets = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + col("main_parts")) - 1
    )
    sketches = shingle_sets.select(
        "doc_id", substring("shingles", 1, 8 * similarity.k).alias("shingles")
    )
    tiles = (
        join_on(unresolved, sketches, ["doc_id"])
        .select("*", bucket.alias("part"), explode(paired_buckets).alias("other"))
        .withColumns(
            {"left": least("part", "other"), "right": greatest("part", "other")}
        )
    )
    find_candidates = partial(_find_tile_candidates, similarity)
    members = stage(
        map_groups(
            tiles,
            ["value", "left", "right"],
            find_candidates,
            "cell bigint, doc_id bigint",
        ).distinct()
    )
    return join_on(shingle_sets, broadcast_if_small(members), ["doc_id"]).withColumn(
        "is_host", lit(False)
    )


def _verify_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Link each document to its verified component's `root` in each cell: the representative, else the smallest id."""
    cells = members.select("cell", "doc_id", "is_host", "shingles")
    return map_groups(
        cells, ["cell"], partial(_verify_cell, similarity), "doc_id bigint, root bigint"
    )


def _sketch_batch(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"]):
        shingle_sets = list(similarity.shingle_sets(chunk))
        sizes = np.array([len(values) for values in shingle_sets])
        sketch_values = np.concatenate(
            [values[: similarity.k] for values in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][chunk.rows],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(values) for values in shingle_sets],
                "sketch": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.minimum(sizes, similarity.k)), sketch_values
                ),
            }
        )


def _shingle_batch(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batch["text"]):
        shingles = [values.tobytes() for values in similarity.shingle_sets(chunk)]
        yield batch.select(_SEATING)[chunk.rows].append_column(
            "shingles", pa.array(shingles)
        )


def _decode_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(values, np.int64) for values in rows["shingles"].to_pylist()]


def _find_tile_candidates(similarity: Similarity, tile: pa.Table) -> pa.Table:
    ids, blocks, roots, buckets = (
        tile[name].to_numpy() for name in ("doc_id", "block", "root", "part")
    )
    left, right = (
        np.flatnonzero(buckets == tile[side][0].as_py()) for side in ("left", "right")
    )
    unique_blocks, block_idx = np.unique(blocks, return_inverse=True)
    has_candidate = np.zeros((len(ids), len(unique_blocks)), bool)
    if len(left) and len(right):
        sketches = _decode_shingle_sets(tile)
        remaining = tile["remaining"].to_numpy()
        # A pair whose overlap exceeds the values remaining from here on is covered by a rarer value's posting list.
        max_overlap = np.minimum.outer(remaining[left], remaining[right])
        is_similar = similarity.estimated_alike(
            [sketches[i] for i in left], [sketches[i] for i in right], max_overlap
        )
        a, b = np.nonzero(
            is_similar
            & (roots[left, None] != roots[right])
            & (blocks[left, None] != blocks[right])
        )
        has_candidate[left[a], block_idx[right[b]]] = has_candidate[
            right[b], block_idx[left[a]]
        ] = True
    doc_idx, other_block_idx = np.nonzero(has_candidate)
    # Block ids are hashes, so their XOR is an order-independent key for the pair.
    return pa.table(
        {
            "cell": blocks[doc_idx] ^ unique_blocks[other_block_idx],
            "doc_id": ids[doc_idx],
        }
    )


def _verify_cell(similarity: Similarity, cell: pa.Table) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    shingle_sets = _decode_shingle_sets(cell)
    order = np.lexsort((ids, ~cell["is_host"].to_numpy()))
    candidates = similarity.estimated_alike(shingle_sets, shingle_sets)
    np.fill_diagonal(candidates, False)
    order = order[candidates.any(axis=1)[order]]
    ids, roots = ids[order], np.arange(len(order))
    if len(order):
        verified = candidates[np.ix_(order, order)] & similarity.truly_alike(
            [shingle_sets[i] for i in order]
        )
        roots = merge_roots(roots, *np.nonzero(np.triu(verified)))
    is_non_root = ids != ids[roots]
    return pa.table({"doc_id": ids[is_non_root], "root": ids[roots[is_non_root]]})
