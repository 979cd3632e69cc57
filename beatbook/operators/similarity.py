"""Find customers with similar SKU sets using prefix filtering and MinHash LSH, followed by exact verification."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from beatbook.functions.amounts import safe_divide
from beatbook.operators.baskets import encode_skus
from beatbook.operators.entries import filter_not_null, filter_sales
from beatbook.operators.skew import (
    broadcast_if_small,
    join_on,
    tiled_join,
    top_per_group,
)
from beatbook.sources.storage import Stage, materialize, workspace

# A block with more customers than this is treated as hot. This affects cost, not recall.
CROWD = 32

# Use MinHash when both sets have more SKUs than this, because fingerprints become less selective as sets grow.
WIDE = 96
# Accepted false negative probability for a pair of large SKU sets exactly at the similarity threshold.
MISS = 0.01

MIN_BAND_WIDTH, MAX_BAND_WIDTH = 3, 6
MINIMA_PER_ROW = 32
BUCKETS_PER_TASK = 5_000_000
BLOCK_MEMBERS = 256
# Most blocks are far from full and most block pairs are pruned entirely, so join tiles can be larger than usual.
TILE_SCALE = 4
_FINGERPRINTS = ("bits_0", "bits_1", "bits_2", "bits_3")
_PLACE = ("bucket", "size", "rarer")


def similar_customers(
    entries: DataFrame,
    n: int = 5,
    threshold: float = 0.5,
    min_skus: int = 5,
    miss: float = MISS,
    crowd: int = CROWD,
) -> DataFrame:
    """Return up to n nearest neighbours per customer, with a SKU set Jaccard similarity of at least `threshold`.

    Returned similarities are exact. A neighbour is missed only if both sets have more than WIDE SKUs and share no
    MinHash bucket. The probability is `miss` for a pair exactly at the threshold and far lower for more similar pairs.

    The first pass compares customers in hot blocks with the block's first `crowd` members, which is enough when
    the members are similar. The second pass compares customers that still have fewer than n neighbours with every
    eligible candidate in their buckets.

    Comparisons run block by block within tasks. Only pairs that pass the fingerprint filter are shuffled.
    """
    with workspace(entries.sparkSession) as stage:
        sku_sets = stage(_build_sku_sets(entries, threshold, min_skus))
        buckets = stage(
            _build_prefix_buckets(sku_sets, threshold).unionByName(
                _build_minhash_buckets(sku_sets, threshold, miss)
            )
        )

        def select_top_neighbours(pairs: DataFrame) -> DataFrame:
            return top_per_group(
                pairs, ["customer_id"], [desc("similarity"), "neighbour_id"], n
            )

        hot_candidates = _candidates_within_hot_blocks(
            _blocks(buckets, _PLACE, stage), threshold, crowd
        )
        first_pass = stage(
            select_top_neighbours(
                _verify_candidates(hot_candidates, sku_sets, threshold)
            )
        )
        resolved = first_pass.filter(col("rank") == n).select("customer_id")

        roles = broadcast_if_small(stage(_find_restricted_roles(sku_sets, resolved, n)))
        eligible = (
            buckets.join(roles, "customer_id", "left")
            .fillna(True, ["seeks", "offers"])
            .filter("seeks or offers")
        )
        blocks = stage(_blocks(eligible, [*_PLACE, "seeks", "offers"], stage))
        matches = _symmetrize_pairs(
            _verify_candidates(
                _candidates_across_blocks(blocks, threshold), sku_sets, threshold
            )
        )
        second_pass = select_top_neighbours(
            matches.join(resolved, "customer_id", "left_anti")
        )
        return materialize(
            first_pass.join(resolved, "customer_id", "left_semi")
            .unionByName(second_pass)
            .drop("rank")
        )


def choose_lsh_bands(
    customers: int, threshold: float, miss: float = MISS
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of MinHash values per band.

    Band width grows with the customer count to limit false positives. This affects only cost: there are
    always enough bands to keep the false negative probability at the threshold within `miss`.
    """
    # Each extra value per band makes false positives about five times rarer and doubles the number of bands.
    # The offset was measured to balance the two costs.
    band_width = min(
        max(round(math.log(customers + 1, 5) - 3.7), MIN_BAND_WIDTH), MAX_BAND_WIDTH
    )
    collision_prob = threshold**band_width
    return (
        math.ceil(math.log(miss) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    ), band_width


def _build_sku_sets(entries: DataFrame, threshold: float, min_skus: int) -> DataFrame:
    """Build each customer's SKU set: its `size`, plus SKU codes and hashes ordered from most to least frequent.

    A SKU that was sold only once can't be shared, so it counts towards `size` but is omitted from the arrays.
    """
    purchases = (
        filter_sales(filter_not_null(entries, "customer_id"))
        .select("customer_id", "sku_name")
        .distinct()
    )
    encoded = purchases.join(encode_skus(entries, 2), "sku_name", "left")
    # Codes depend on partitioning; hashing the names keeps buckets deterministic across runs.
    sku_struct = when(
        col("sku").isNotNull(), struct("sku", xxhash64("sku_name").alias("hash"))
    )
    return (
        encoded.groupBy("customer_id")
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(sku_struct)).alias("listed"),
        )
        .select(
            "customer_id",
            "size",
            col("listed.sku").alias("skus"),
            col("listed.hash").alias("hashes"),
        )
        .filter((col("size") >= min_skus) & (size("skus") / col("size") >= threshold))
    )


def _fingerprint_aggregates() -> dict[str, Column]:
    """Return aggregates that build a 256-bit fingerprint by setting one bit per `hash`."""
    bit = expr("shiftleft(1L, cast(hash & 63 as int))")
    word_index = shiftrightunsigned("hash", 62)
    return {
        name: bit_or(when(word_index == i, bit).otherwise(0))
        for i, name in enumerate(_FINGERPRINTS)
    }


def _build_prefix_buckets(sku_sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket each customer by every SKU that could be the rarest it shares with a neighbour (prefix filtering).

    Neighbours share at least `threshold * size` SKUs of either set, so their rarest shared SKU is preceded by at
    least `threshold * size - 1` more frequent SKUs in each. The `rarer` SKUs after it can't be shared, so they
    are excluded from the fingerprint.
    """
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("ahead")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sku_sets.filter(col("size") * threshold <= WIDE + 1e-9)
        .select(
            "customer_id", "size", "hashes", posexplode("skus").alias("ahead", "bucket")
        )
        .select(
            "customer_id",
            "size",
            "ahead",
            "bucket",
            get("hashes", "ahead").alias("hash"),
        )
        .withColumns(
            {
                name: bits.over(running_window)
                for name, bits in _fingerprint_aggregates().items()
            }
        )
        .filter(col("ahead") + 1 >= col("size") * threshold - 1e-9)
        .withColumn("rarer", col("size") - col("ahead") - 1)
        .select(*_PLACE, "customer_id", *_FINGERPRINTS)
    )


def _build_minhash_buckets(
    sku_sets: DataFrame, threshold: float, miss: float
) -> DataFrame:
    """Return one row per large SKU set and LSH band, keyed by a hash of the band's MinHash values.

    Bucket keys are negative, which distinguishes them from SKU codes.

    MinHash values are computed as aggregates, several bands per row, because aggregates support codegen and
    higher-order array functions do not. Repartitioning by customer first avoids shuffling those values.
    """
    large_sets = sku_sets.filter(col("size") > WIDE)
    num_customers = large_sets.count()
    num_bands, band_width = choose_lsh_bands(num_customers, threshold, miss)
    num_partitions = max(
        sku_sets.sparkSession.sparkContext.defaultParallelism,
        num_customers * num_bands // BUCKETS_PER_TASK,
    )
    bands_per_row = MINIMA_PER_ROW // band_width
    bucket_exprs = (
        f"xxhash64({', '.join(f'min(xxhash64(draw, {band * band_width + i}))' for i in range(band_width))}) | shiftleft(1L, 63)"
        for band in range(bands_per_row)
    )
    fingerprints = (
        bits.alias(name) for name, bits in _fingerprint_aggregates().items()
    )
    return (
        large_sets.repartition(num_partitions, "customer_id")
        .withColumn(
            "turn", explode(sequence(lit(1), lit(math.ceil(num_bands / bands_per_row))))
        )
        .withColumn("hash", explode("hashes"))
        .withColumn("draw", xxhash64("hash", "turn"))
        .groupBy("customer_id", "size", "turn")
        .agg(array(*map(expr, bucket_exprs)).alias("buckets"), *fingerprints)
        .withColumns({"bucket": explode("buckets"), "rarer": lit(0)})
        .select(*_PLACE, "customer_id", *_FINGERPRINTS)
    )


def _find_restricted_roles(
    sku_sets: DataFrame, resolved: DataFrame, n: int
) -> DataFrame:
    """Return customers that need no more neighbours (`seeks` is false) or are redundant as one (`offers` is false)."""
    # Customers with identical SKU sets are interchangeable as neighbours, so n + 1 representatives are enough.
    representatives = top_per_group(
        sku_sets.drop("hashes"), ["size", "skus"], ["customer_id"], n + 1
    )
    return (
        sku_sets.select("customer_id")
        .join(resolved.withColumn("seeks", lit(False)), "customer_id", "left")
        .join(
            representatives.select("customer_id", lit(True).alias("offers")),
            "customer_id",
            "left",
        )
        .fillna({"seeks": True, "offers": False})
        .filter("not (seeks and offers)")
    )


def _blocks(buckets: DataFrame, by: Sequence[str], stage: Stage) -> DataFrame:
    """Group customers on `by` into `members` arrays, salting large groups to about BLOCK_MEMBERS per block at most."""
    block_counts = buckets.groupBy(*by).agg(
        ceil(count("*") / BLOCK_MEMBERS).alias("parts")
    )
    large_groups = broadcast_if_small(stage(block_counts.filter(col("parts") > 1)))
    return (
        join_on(buckets, large_groups, by, "left")
        .groupBy(*by, pmod(xxhash64("customer_id"), coalesce("parts", lit(1))))
        .agg(
            sort_array(collect_list(struct("customer_id", *_FINGERPRINTS))).alias(
                "members"
            )
        )
        .select(*by, "members")
    )


def _candidates_within_hot_blocks(
    blocks: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Generate candidate pairs by comparing each member of a hot block with the block's first `crowd` members."""
    sample_columns = {
        "mate_size": col("size"),
        "mate_rarer": col("rarer"),
        "mate_members": F.slice("members", 1, crowd),
    }
    hot_blocks = blocks.filter(size("members") > crowd).withColumns(sample_columns)
    return _generate_candidate_pairs(
        _with_compressed_fingerprints(hot_blocks), threshold
    ).distinct()


def _candidates_across_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return distinct candidate pairs, lower id first, with `seeks` set on one side and `offers` on the other."""
    left = blocks.withColumn("block", col("members")[0]["customer_id"])
    right = left.withColumnsRenamed(
        {name: f"mate_{name}" for name in left.columns if name != "bucket"}
    )
    block_pairs = tiled_join(
        left,
        _with_compressed_fingerprints(right),
        "bucket",
        "block",
        "mate_block",
        TILE_SCALE,
    ).filter(
        expr("block <= mate_block and (seeks and mate_offers or offers and mate_seeks)")
        & ((col("bucket") < 0) | (least("size", "mate_size") <= WIDE))
        & (
            expr("abs((size - rarer) - (mate_size - mate_rarer))")
            <= _max_sku_difference(threshold)
        )
    )
    ids = ("customer_id", "neighbour_id")
    return (
        _generate_candidate_pairs(block_pairs, threshold)
        .select(least(*ids), greatest(*ids))
        .toDF(*ids)
        .distinct()
    )


def _max_sku_difference(threshold: float) -> Column:
    """Return the maximum symmetric difference size of two neighbours' SKU sets, excluding the `rarer` SKUs."""
    max_difference = floor(
        (col("size") + col("mate_size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    )
    return max_difference - col("rarer") - col("mate_rarer")


def _compress_fingerprint(member: Column) -> Column:
    """XOR-fold a fingerprint into one 64-bit word. This never increases the Hamming distance between fingerprints."""
    return reduce(
        lambda acc, word: acc.bitwiseXOR(word), (member[name] for name in _FINGERPRINTS)
    )


def _with_compressed_fingerprints(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn(
        "mate_folds", transform("mate_members", _compress_fingerprint)
    )


def _generate_candidate_pairs(block_pairs: DataFrame, threshold: float) -> DataFrame:
    """Expand block pairs into customer pairs, pruning those whose fingerprints are too far apart to be neighbours."""
    member = col("member")
    candidate = get("mate_members", "position")
    max_distance = col("leeway")
    # The Hamming distance is a lower bound on the number of SKUs that only one of the two customers buys.
    hamming_distance = sum(
        bit_count(member[name].bitwiseXOR(candidate[name])) for name in _FINGERPRINTS
    )
    is_candidate = (hamming_distance <= max_distance) & (
        member["customer_id"] != candidate["customer_id"]
    )
    return (
        block_pairs.withColumn("leeway", _max_sku_difference(threshold))
        .withColumn("member", explode("members"))
        .withColumn("fold", _compress_fingerprint(member))
        .select("*", posexplode("mate_folds").alias("position", "mate_fold"))
        .filter(
            when(
                bit_count(col("fold").bitwiseXOR(col("mate_fold"))) <= max_distance,
                is_candidate,
            )
        )
        .select(
            member["customer_id"].alias("customer_id"),
            candidate["customer_id"].alias("neighbour_id"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, sku_sets: DataFrame, threshold: float
) -> DataFrame:
    customer_skus = sku_sets.select("customer_id", "size", "skus")
    overlap = col("shared_skus")
    return (
        candidates.join(customer_skus, "customer_id")
        .join(
            customer_skus.toDF("neighbour_id", "mate_size", "mate_skus"), "neighbour_id"
        )
        .withColumn("shared_skus", size(array_intersect("skus", "mate_skus")))
        .withColumn(
            "similarity", safe_divide(overlap, col("size") + col("mate_size") - overlap)
        )
        .filter(col("similarity") >= threshold)
        .select("customer_id", "neighbour_id", overlap, "similarity")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(
        col("neighbour_id").alias("customer_id"),
        col("customer_id").alias("neighbour_id"),
    )
    return pairs.select(
        inline(array(struct("customer_id", "neighbour_id"), swapped)),
        "shared_skus",
        "similarity",
    )
