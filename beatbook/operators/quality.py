"""Data quality checks for entry issues that silently distort the reports."""

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, signum, xxhash64

from beatbook.functions.amounts import safe_divide
from beatbook.functions.text import is_not_blank
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_by_reps,
    filter_with_value,
    with_timestamps,
)
from beatbook.operators.skew import join_on, with_row_number, sparse_join
from beatbook.schema import ENTRY, REP_DAY_KEY, TIME_COLUMNS
from beatbook.sources.storage import materialize

CONTENT_COLUMNS = [name for name in ENTRY if name != "entry_id"]


def entry_quality_audit(entries: DataFrame) -> DataFrame:
    """Count the entries that fail each data quality check, per rep.

    Pass the raw time columns so that missing timestamps can be distinguished from unparseable ones.
    """
    is_recorded = {name: col(f"recorded_{name}") for name in TIME_COLUMNS}
    checkin, checkout = map(col, TIME_COLUMNS)
    sale_null_flags = (
        col(name).isNull().cast("int")
        for name in ("sku_name", "unit_sold", "total_value_sold")
    )
    failure_conditions = {
        "unnamed": ~is_not_blank("sales_rep"),
        "no_customer": col("customer_id").isNull(),
        "no_checkin": ~is_recorded["checkin_time"],
        "no_checkout": ~is_recorded["checkout_time"],
        "unreadable_time": reduce(
            or_, (is_recorded[name] & col(name).isNull() for name in TIME_COLUMNS)
        ),
        "negative_duration": checkout < checkin,
        "overnight": checkout.cast("date") > col("date"),
        "partial_sale": reduce(add, sale_null_flags).isin(1, 2),
        "sign_mismatch": signum("unit_sold") != signum("total_value_sold"),
    }
    flagged = entries.withColumns(
        {f"recorded_{name}": col(name).isNotNull() for name in TIME_COLUMNS}
    )
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    return (
        with_timestamps(flagged)
        .groupBy("sales_rep_id")
        .agg(count("*").alias("entries"), *failure_counts)
    )


def resubmitted_entries(entries: DataFrame) -> DataFrame:
    """Return entries that duplicate a lower-id entry in every other column, with `copy_number` starting at 2.

    Duplicates are rare, so entries are prefiltered by content hash before all columns are compared.
    """
    hashed = entries.withColumn("hash", xxhash64(*CONTENT_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = materialize(
        sparse_join(hashed, duplicate_hashes, ["hash"], "left_semi")
    )
    originals = candidates.groupBy(*CONTENT_COLUMNS).agg(
        F.min("entry_id").alias("original_entry_id")
    )
    duplicates = (
        join_on(candidates, originals, CONTENT_COLUMNS)
        .filter(col("entry_id") != col("original_entry_id"))
        .select("entry_id", "original_entry_id", "sales_rep_id", "total_value_sold")
    )
    return with_row_number(
        duplicates, ["original_entry_id"], ["entry_id"], "copy"
    ).select(
        "entry_id",
        "original_entry_id",
        (col("copy") + 1).alias("copy_number"),
        "sales_rep_id",
        "total_value_sold",
    )


def unusual_rep_days(
    entries: DataFrame, threshold: int = 5, min_days: int = 10
) -> DataFrame:
    """Return outlier days whose value is more than `threshold` median absolute deviations from the rep's median."""
    # Work in cents: integers, and the halves and quarters that medians produce, are exact as doubles.
    cents = (F.sum("total_value_sold") * 100).cast("double")
    daily = (
        filter_with_checkin(filter_with_value(filter_by_reps(entries)))
        .groupBy(*REP_DAY_KEY)
        .agg(cents.alias("daily_value"))
    )
    # Window partitions are bounded: each rep has at most one row per calendar day.
    by_rep = Window.partitionBy("sales_rep_id")
    deviation = col("daily_value") - col("median_value")
    mad = col("median_deviation")
    amounts = (
        (col(name) / 100).alias(name)
        for name in ("daily_value", "median_value", "median_deviation")
    )
    return (
        daily.withColumns(
            {
                "days": count("*").over(by_rep),
                "median_value": median("daily_value").over(by_rep),
            }
        )
        .withColumn("median_deviation", median(F.abs(deviation)).over(by_rep))
        .filter(
            (col("days") >= min_days) & (mad > 0) & (F.abs(deviation) > mad * threshold)
        )
        .select(*REP_DAY_KEY, *amounts, safe_divide(deviation, mad).alias("score"))
    )
