"""Dataset-wide aggregates, computed exactly or estimated from mergeable sketches."""

import math
from collections.abc import Sequence
from functools import cache, reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    stack,
    when,
    xxhash64,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.functions.times import trunc_to_month, trunc_to_week
from beatbook.operators import skew
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_by_reps,
    filter_with_both_times,
    filter_with_value,
    with_timestamps,
)
from beatbook.operators.visits import aggregate_visits
from beatbook.sources.storage import materialize

_CUBE_DIMENSIONS = ("month", "sales_rep_id", "sku_name")
_CUBE_KEY = ("by_month", "by_rep", "by_sku", *_CUBE_DIMENSIONS)
_CUBE_MEASURES = ("entries", "quantity", "value")
_CUBE_GROUPING_SETS = [
    subset
    for size in range(len(_CUBE_DIMENSIONS) + 1)
    for subset in combinations(_CUBE_DIMENSIONS, size)
]
# Every grouping set is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("month", "sales_rep_id"),
    ("sales_rep_id", "sku_name"),
    ("sku_name", "month", "sales_rep_id"),
)
# A customer above this fraction of a task's row budget is a hot key and is never shuffled to a single task.
HOT_CUSTOMER_SHARE = 0.1

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
SKETCH_COLUMNS = {
    "sales_reps": "sales_rep_id",
    "customers": "customer_id",
    "skus": "sku_name",
}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def dataset_overview(entries: DataFrame) -> DataFrame:
    """Return one row counting the entries with a non-null value and their distinct reps and customers."""
    return filter_with_value(entries).agg(
        count("*").alias("total_records"),
        count_distinct("sales_rep_id").alias("unique_sales_reps"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def sales_cube(entries: DataFrame) -> DataFrame:
    """Compute totals and exact distinct customer counts for every grouping set of month, rep and SKU.

    The `by_*` flags distinguish a rolled-up dimension from a null value. Regular customers are partitioned
    by id, so one task counts a customer for all grouping sets at once. Hot keys, such as a walk-in customer,
    are detected first and scanned separately so that their rows stay distributed across tasks.
    """
    regular_facts, hot_facts = _split_by_customer_skew(entries)
    partial_totals = reduce(
        lambda acc, df: acc.union(df),
        [
            _aggregate_regular_customers(regular_facts),
            *_aggregate_hot_customers(hot_facts),
        ],
    )
    return partial_totals.groupBy(*_CUBE_KEY).agg(
        *_sum_columns(*_CUBE_MEASURES, "customers")
    )


def _split_by_customer_skew(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return facts for regular customers, in bounded partitions keyed by id, and facts for hot or null ids."""
    # A task holds one copy of its rows per sort, plus one for the aggregation.
    rows_per_task = skew.ROWS_PER_TASK // (len(_CUBE_SORT_ORDERS) + 1)
    row_counts = materialize(entries.groupBy("customer_id").count())
    total_rows = row_counts.agg(zero_if_null(F.sum("count"))).first()[0]
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / rows_per_task),
    )
    hot_keys = row_counts.filter(
        col("count") > HOT_CUSTOMER_SHARE * rows_per_task
    ).select("customer_id", lit(True).alias("_busy"))

    measures = dict(
        zip(_CUBE_MEASURES, (lit(1), col("unit_sold"), col("total_value_sold")))
    )
    flagged = skew.sparse_join(entries, hot_keys, ["customer_id"], "left")
    facts = with_timestamps(flagged).withColumns(
        measures | {"month": trunc_to_month("date")}
    )
    is_regular = col("_busy").isNull() & col("customer_id").isNotNull()
    return facts.filter(is_regular).repartition(
        num_partitions, "customer_id"
    ), facts.filter(~is_regular)


def _aggregate_regular_customers(facts: DataFrame) -> DataFrame:
    """Aggregate at the finest grain and emit each total once per grouping set.

    Customer counts are additive because only a customer's first entry in each group is counted.
    """
    for sort_order in _CUBE_SORT_ORDERS:
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_order)
        is_first = row_number().over(customer_window) == 1
        flags = {_first_entry_flag_name([]): is_first}
        for prefix_length, name in enumerate(sort_order, 1):
            is_first |= ~lag(name).over(customer_window).eqNullSafe(col(name))
            flags[_first_entry_flag_name(sort_order[:prefix_length])] = is_first
        facts = facts.withColumns(flags)
    customer_counts = (
        count_if(flag).alias(flag)
        for flag in map(_first_entry_flag_name, _CUBE_GROUPING_SETS)
    )
    base_totals = facts.groupBy(*_CUBE_DIMENSIONS).agg(
        *_sum_columns(*_CUBE_MEASURES), *customer_counts
    )
    stack_rows = (
        [*_cube_key_columns(subset), col(_first_entry_flag_name(subset))]
        for subset in _CUBE_GROUPING_SETS
    )
    stacked = stack(lit(len(_CUBE_GROUPING_SETS)), *chain(*stack_rows))
    return base_totals.select(stacked.alias(*_CUBE_KEY, "customers"), *_CUBE_MEASURES)


def _aggregate_hot_customers(facts: DataFrame) -> list[DataFrame]:
    """Compute per-customer totals for each grouping set by rolling up a set with one more dimension."""

    @cache
    def aggregate_by_customer(subset: frozenset[str]) -> DataFrame:
        missing_dimensions = [
            name for name in ("sales_rep_id", "month", "sku_name") if name not in subset
        ]
        finer_totals = (
            aggregate_by_customer(subset | {missing_dimensions[0]})
            if missing_dimensions
            else facts
        )
        return finer_totals.groupBy(*sorted(subset), "customer_id").agg(
            *_sum_columns(*_CUBE_MEASURES)
        )

    customer_count = col("customer_id").isNotNull().cast("bigint")
    return [
        aggregate_by_customer(frozenset(subset)).select(
            *_cube_key_columns(subset), customer_count, *_CUBE_MEASURES
        )
        for subset in _CUBE_GROUPING_SETS
    ]


def _cube_key_columns(subset: Sequence[str]) -> list[Column]:
    """Build the cube key columns for the grouping set `subset`."""
    flags = [lit(name in subset) for name in _CUBE_DIMENSIONS]
    return flags + [
        col(name) if name in subset else lit(None) for name in _CUBE_DIMENSIONS
    ]


def _first_entry_flag_name(subset: Sequence[str]) -> str:
    return "_".join(["_first", *sorted(subset)])


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def daily_sketches(entries: DataFrame) -> DataFrame:
    """Count entries with a value per check-in date and build HyperLogLog sketches of their reps, customers and SKUs."""
    # Hash values first because a sketch ignores the empty string, which is a valid SKU name.
    sketches = (
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    return (
        filter_with_checkin(filter_with_value(entries))
        .groupBy("date")
        .agg(count("*").alias("total_records"), *sketches)
    )


def overview_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the output of `daily_sketches` into daily, weekly, monthly and all-time overviews."""
    period_starts = {
        "day": col("date"),
        "week": trunc_to_week("date"),
        "month": trunc_to_month("date"),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCH_COLUMNS
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(F.sum("total_records").alias("total_records"), *estimates)
    )


def visit_quantiles(entries: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of visit minutes per rep. The null-id row covers all reps."""
    valid_entries = filter_with_both_times(filter_by_reps(entries)).filter(
        col("checkout_time") >= col("checkin_time")
    )
    quantiles = percentile_approx(
        "minutes", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        aggregate_visits(valid_entries)
        .rollup("sales_rep_id")
        .agg(
            count("*").alias("visits"),
            *(quantiles[i].alias(f"p{p}_minutes") for i, p in enumerate(PERCENTILES)),
            F.max("minutes").alias("max_minutes"),
        )
        .filter(col("visits") > 0)
    )
