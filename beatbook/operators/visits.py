"""Visit-level operators. A visit groups the entries with the same rep, customer, check-in and check-out."""

from collections.abc import Sequence
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    least,
    lit,
    struct,
    weekday,
    when,
    xxhash64,
)

from beatbook.functions.amounts import zero_if_null, safe_divide
from beatbook.functions.times import minutes_between, trunc_to_month, visit_minutes
from beatbook.operators.entries import (
    filter_with_checkin,
    has_positive_value,
    filter_by_reps,
    filter_with_both_times,
    with_timestamps,
)
from beatbook.operators.skew import with_running_aggregates, top_per_group
from beatbook.schema import REP_DAY_KEY, VISIT_KEY
from beatbook.sources.storage import materialize


class Grain(StrEnum):
    """The row granularity at which visit counts and durations are aggregated."""

    ENTRY = "entry"
    VISIT = "visit"


def to_grain(entries: DataFrame, grain: str) -> DataFrame:
    """Return one row per entry or per visit, depending on `grain`. A visit uses its first entry's rep name."""
    if Grain(grain) is Grain.ENTRY:
        return with_timestamps(entries)
    first_rep_name = F.min(struct("entry_id", "sales_rep"))["sales_rep"]
    return with_timestamps(
        with_timestamps(entries)
        .groupBy(*VISIT_KEY)
        .agg(first_rep_name.alias("sales_rep"))
    )


def aggregate_visits(entries: DataFrame) -> DataFrame:
    """Aggregate entries into visits with duration, basket totals and outcome. `visit_id` is the minimum entry id."""
    totals = (
        with_timestamps(entries)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("entry_id").alias("visit_id"),
            count("*").alias("entries"),
            count_distinct("sku_name").alias("skus"),
            F.sum("unit_sold").alias("quantity"),
            F.sum("total_value_sold").alias("value"),
            bool_or(has_positive_value()).alias("productive"),
        )
    )
    minutes = visit_minutes().alias("minutes")
    return with_timestamps(
        totals.select(
            "visit_id",
            *VISIT_KEY,
            minutes,
            "entries",
            "skus",
            "quantity",
            "value",
            "productive",
        )
    )


def overlapping_visits(entries: DataFrame) -> DataFrame:
    """Find visits that start before an earlier visit by the same rep ends, with the overlap in minutes."""
    checkin = col("checkin_time")
    checkout = col("checkout_time")
    max_prior_checkout = col("checkout_before")
    ordered_visits = with_running_aggregates(
        aggregate_visits(
            filter_with_both_times(filter_by_reps(entries)).filter(checkout > checkin)
        ).select("visit_id", *VISIT_KEY),
        by=["sales_rep_id"],
        order=[checkin, checkout, "visit_id"],
        maxima={"checkout": checkout},
    )
    return ordered_visits.filter(checkin < max_prior_checkout).select(
        "visit_id",
        *VISIT_KEY,
        max_prior_checkout.alias("busy_until"),
        minutes_between(checkin, least(checkout, max_prior_checkout)).alias(
            "overlap_minutes"
        ),
    )


def chain_intervals(
    intervals: DataFrame, by: Sequence[str], max_gap: timedelta = timedelta(0)
) -> DataFrame:
    """Sessionize `start`-`end` intervals into chains that overlap or are at most `max_gap` apart.

    Adds a `chain` number, and `gap_minutes` on the first interval of every chain except a group's first.
    Pre-aggregate the intervals by start minute so that the time range bounds the size of each window partition.
    """
    window = Window.partitionBy(*by).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = when(
        col("start") > max_prior_end + lit(max_gap),
        minutes_between(max_prior_end, col("start")),
    )
    return intervals.withColumn("gap_minutes", gap).withColumn(
        "chain", count("gap_minutes").over(window)
    )


def rep_field_time(entries: DataFrame) -> DataFrame:
    """Split each rep's day into on-site and between-visit minutes, without double-counting overlaps."""
    intervals = (
        filter_with_both_times(filter_by_reps(entries))
        .filter(col("checkout_time") >= col("checkin_time"))
        .groupBy(*REP_DAY_KEY, col("checkin_time").alias("start"))
        .agg(F.max("checkout_time").alias("end"))
    )
    total_gap_minutes = zero_if_null(F.sum("gap_minutes"))
    return (
        chain_intervals(intervals, REP_DAY_KEY)
        .groupBy(*REP_DAY_KEY)
        .agg(
            (count("gap_minutes") + 1).alias("stretches"),
            F.min("start").alias("first_checkin"),
            F.max("end").alias("last_checkout"),
            (minutes_between(F.min("start"), F.max("end")) - total_gap_minutes).alias(
                "on_site_minutes"
            ),
            total_gap_minutes.alias("between_minutes"),
            zero_if_null(F.max("gap_minutes")).alias("longest_gap_minutes"),
        )
    )


def conversion_by_weekday_hour(entries: DataFrame) -> DataFrame:
    """Compute the visit-to-sale conversion rate by check-in weekday (1 is Monday) and hour."""
    return (
        aggregate_visits(filter_with_checkin(entries))
        .groupBy(
            (weekday("date") + 1).alias("weekday"), hour("checkin_time").alias("hour")
        )
        .agg(
            count("*").alias("visits"),
            count_if("productive").alias("productive_visits"),
            safe_divide(count_if("productive"), count("*")).alias("strike_rate"),
            zero_if_null(F.sum("value")).alias("value"),
            avg(when(col("minutes") >= 0, col("minutes"))).alias("avg_minutes"),
        )
    )


def visit_audit_sample(
    entries: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample visits uniformly within each rep and month, weighting each by the number of visits it represents.

    Sampling orders by a hash of the visit id, so it is deterministic across reruns and task retries.
    """
    group_keys = ["sales_rep_id", "month"]
    visits = aggregate_visits(filter_with_checkin(filter_by_reps(entries))).withColumn(
        "month", trunc_to_month("date")
    )
    visits = materialize(visits.select("visit_id", *group_keys, "customer_id"))
    sampled = top_per_group(
        visits, group_keys, [xxhash64("visit_id", lit(seed)), "visit_id"], sample_size
    )
    group_sizes = visits.groupBy(*group_keys).agg(count("*").alias("group_visits"))
    weight = col("group_visits") / least("group_visits", lit(sample_size))
    return sampled.join(group_sizes, group_keys).select(
        *visits.columns, "group_visits", weight.alias("weight")
    )
