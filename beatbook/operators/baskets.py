"""Market basket analysis. A basket is the set of SKUs sold in one visit."""

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from beatbook.functions.amounts import safe_divide
from beatbook.operators.entries import is_sold, filter_sales
from beatbook.operators.skew import join_on, repartition_if_few_files
from beatbook.schema import VISIT_KEY
from beatbook.sources.storage import materialize, workspace


def encode_skus(entries: DataFrame, min_sales: int) -> DataFrame:
    """Return each SKU name sold at least `min_sales` times, with its `sales` count and a numeric code, `sku`.

    Codes are much cheaper to shuffle than names. They increase from the best seller to the worst.
    """
    counts = (
        entries.filter(is_sold()).groupBy("sku_name").agg(F.count("*").alias("sales"))
    )
    ordered = counts.filter(col("sales") >= min_sales).orderBy(
        desc("sales"), "sku_name"
    )
    return materialize(ordered.withColumn("sku", monotonically_increasing_id()))


def _build_baskets(entries: DataFrame, sku_codes: DataFrame) -> DataFrame:
    """Build a sorted array of SKU codes per basket. SKUs without a code are too rare for any result and are dropped."""
    return materialize(
        filter_sales(entries)
        .join(sku_codes, "sku_name", "left")
        .groupBy(*VISIT_KEY)
        .agg(sort_array(collect_set("sku")).alias("skus"))
        .select(monotonically_increasing_id().alias("basket"), "skus")
    )


def _slice_after(position_col: str, array_col: str) -> Column:
    return F.slice(array_col, col(position_col) + 2, size(array_col))


def sku_basket_pairs(entries: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_baskets` baskets, with confidence in both directions and lift.

    Every such pair occurs outside the `min_baskets - 1` largest baskets. Those baskets, which a stuck device can
    fill with the entire catalog, are never exploded into pairs: they only add to the counts of pairs found elsewhere.
    """
    sku_codes = encode_skus(entries, min_baskets)
    baskets = _build_baskets(entries, sku_codes)
    basket_size = size("skus")
    largest = (
        baskets.orderBy(basket_size.desc(), "basket")
        .limit(min(min_baskets - 1, 63))
        .select("basket")
        .collect()
    )
    # Assign one bit to each of the largest baskets, so a SKU's bitmask records which of them contain it.
    basket_bit = coalesce(
        *(when(col("basket") == row.basket, 1 << i) for i, row in enumerate(largest)),
        lit(0)
    )

    sku_stats = (
        baskets.select(explode("skus").alias("sku"), basket_bit.alias("wide"))
        .groupBy("sku")
        .agg(F.count("*").alias("baskets"), bit_or("wide").alias("wide"))
        .join(sku_codes, "sku")
        .select("sku", struct("sku_name", "baskets", "wide"))
    )
    pairs = (
        repartition_if_few_files(
            baskets.filter((basket_bit == 0) & (basket_size > 1)), "basket"
        )
        .select("skus", posexplode("skus").alias("position", "first"))
        .select("first", explode(_slice_after("position", "skus")).alias("second"))
        .groupBy("first", "second")
        .count()
        .join(sku_stats.toDF("first", "one"), "first")
        .join(sku_stats.toDF("second", "other"), "second")
        .withColumn(
            "baskets",
            col("count") + bit_count(col("one.wide").bitwiseAND(col("other.wide"))),
        )
    )
    a = least("one", "other")
    b = greatest("one", "other")
    pair_count = col("baskets")
    total_baskets = baskets.agg(F.count("*")).scalar()
    return pairs.filter(pair_count >= min_baskets).select(
        a["sku_name"].alias("sku_a"),
        b["sku_name"].alias("sku_b"),
        pair_count,
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        safe_divide(pair_count, a["baskets"]).alias("confidence_a_to_b"),
        safe_divide(pair_count, b["baskets"]).alias("confidence_b_to_a"),
        safe_divide(
            pair_count.cast("double") * total_baskets,
            a["baskets"].cast("double") * b["baskets"],
        ).alias("lift"),
    )


def frequent_sku_sets(
    entries: DataFrame, min_baskets: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Return itemsets of two or more SKUs that meet both the `min_baskets` count and the `min_support` fraction.

    Each pass extends only the frequent itemsets by one SKU, so a basket's subsets are never fully enumerated.
    """
    sku_codes = encode_skus(entries, min_baskets)
    baskets = _build_baskets(entries, sku_codes)
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    # A SKU with fewer than `min_count` sales cannot be frequent. Pruning those keeps even the largest basket small.
    max_code = sku_codes.filter(col("sales") >= min_count).agg(F.max("sku")).first()[0]
    pruned = repartition_if_few_files(baskets, "basket").select(
        F.filter("skus", lambda sku: sku <= max_code).alias("skus")
    )

    # Each row holds a candidate itemset, the suffix of SKUs that follow it, and the number of matching baskets.
    suffix = _slice_after("position", "skus").alias("skus")
    prefixes = pruned.select(
        "skus", posexplode("skus").alias("position", "sku")
    ).select(array("sku").alias("chosen"), suffix, lit(1).alias("baskets"))
    levels = []
    with workspace(entries.sparkSession) as stage:
        for itemset_size in count(2):
            candidates = prefixes.select(
                "*", posexplode("skus").alias("position", "sku")
            )
            candidates = candidates.withColumn("chosen", concat("chosen", array("sku")))
            support_counts = candidates.groupBy("chosen").agg(
                F.sum("baskets").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(col("baskets") >= min_count))
            )
            # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
            if levels[-1].count() <= itemset_size:
                break
            extensible = candidates.filter(col("position") + 1 < size("skus"))
            frequent = join_on(extensible, levels[-1], ["chosen"], "left_semi")
            prefixes = stage(
                frequent.groupBy("chosen", suffix).agg(
                    F.sum("baskets").alias("baskets")
                )
            )

    itemsets = (
        reduce(lambda acc, df: acc.union(df), levels)
        .withColumn("sku", explode("chosen"))
        .join(sku_codes, "sku")
        .groupBy("chosen", "baskets")
        .agg(sort_array(collect_list("sku_name")).alias("skus"))
    )
    support = safe_divide(col("baskets"), lit(total_baskets))
    return itemsets.select(
        "skus", size("skus").alias("set_size"), "baskets", support.alias("support")
    )
