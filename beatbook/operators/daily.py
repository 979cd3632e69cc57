"""Daily sales ledger and summary for each rep, and the reconciliation between them.

The `reps` argument is a DataFrame with a `sales_rep_id` column, or None to include all reps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from beatbook.functions.amounts import zero_if_null, rounded_quotient
from beatbook.functions.times import minutes_between, visit_minutes
from beatbook.operators.entries import (
    filter_with_checkin,
    has_positive_value,
    is_sold,
    filter_by_reps,
    filter_sales,
    filter_with_value,
)
from beatbook.operators.skew import aggregate_in_bounded_partitions, with_row_number
from beatbook.operators.visits import Grain
from beatbook.schema import REP_DAY_KEY, TIME_COLUMNS

LEDGER = {
    "sales_rep_id": "bigint",
    "date": "date",
    "sku_index": "bigint",
    "sku_sold": "string",
    "price_per_sku": "decimal(22,2)",
    "quantity_sold": "decimal(18,3)",
    "value_sold": "decimal(18,2)",
}

SUMMARY = {
    "sales_rep_id": "bigint",
    "date": "date",
    "total_quantity_sold": "decimal(38,3)",
    "total_value_sold": "decimal(38,2)",
    "number_of_unique_skus_sold": "bigint",
    "count_of_unique_customers_served": "bigint",
    "number_of_visits_made": "bigint",
    "conversion_percentage": "decimal(5,2)",
    "total_time_spent_minutes": "decimal(21,2)",
}

DAY_FACTS = {
    "sales_rep_id": "bigint",
    "date": "date",
    "sku_name": "string",
    "customer_id": "bigint",
    "quantity": "decimal(38,3)",
    "value": "decimal(38,2)",
    "paid": "bigint",
    "visits": "bigint",
    "minutes": "bigint",
}
_FACT_SUM_COLUMNS = ("quantity", "value", "paid", "visits", "minutes")


def rep_daily_ledger(entries: DataFrame, reps: DataFrame | None = None) -> DataFrame:
    """Return each sale with its unit price, numbered within each rep and date by check-in time, then entry id.

    The output partitions are ordered by rep, date and index.
    """
    # Loaded exports may have duplicate or missing ids, so the amounts act as deterministic tie-breakers.
    sort_columns = [
        "checkin_time",
        "entry_id",
        "sku_name",
        "unit_sold",
        "total_value_sold",
    ]
    sales = filter_sales(filter_by_reps(entries, reps)).select(
        *REP_DAY_KEY, *sort_columns
    )
    return with_row_number(
        sales, REP_DAY_KEY, [asc_nulls_last(name) for name in sort_columns], "sku_index"
    ).select(
        *REP_DAY_KEY,
        "sku_index",
        col("sku_name").alias("sku_sold"),
        F.round(col("total_value_sold") / col("unit_sold"), 2).alias("price_per_sku"),
        col("unit_sold").alias("quantity_sold"),
        col("total_value_sold").alias("value_sold"),
    )


def rep_daily_summary(
    entries: DataFrame, reps: DataFrame | None = None, grain: str = Grain.ENTRY
) -> DataFrame:
    """Summarize quantity, value, SKUs, customers, visits, conversion and minutes by rep and check-in date.

    Returns and visits without a sale are included. Conversion is the percentage of the day's customers
    with a positive-value entry. By default every entry counts as a visit and contributes its minutes;
    with `grain="visit"` each visit is counted once.
    """
    return aggregate_in_bounded_partitions(
        filter_with_checkin(filter_by_reps(entries, reps)),
        REP_DAY_KEY,
        lambda df: summarize_facts(day_facts(df, grain)),
    )


def day_facts(dated_entries: DataFrame, grain: str = Grain.ENTRY) -> DataFrame:
    """Build facts for each rep and date: one row per SKU and one per customer, with measures on the customer rows.

    Counting these rows gives exact distinct counts, and the finer keys spread a skewed day across tasks.
    At visit grain there is also one row per visit, which holds the visit count and duration in minutes.
    """
    measures = {
        "quantity": col("unit_sold"),
        "value": col("total_value_sold"),
        "paid": has_positive_value().cast("int"),
    }
    dimensions = {"sku_name": col("sku_name"), "customer_id": col("customer_id")}
    if Grain(grain) is Grain.ENTRY:
        return _aggregate_facts_by_dimension(
            dated_entries,
            dimensions,
            measures | {"visits": lit(1), "minutes": visit_minutes()},
        )

    facts = _aggregate_facts_by_dimension(
        dated_entries,
        dimensions | {"visit": struct("customer_id", *TIME_COLUMNS)},
        measures,
    )
    visit = col("visit")
    minutes = minutes_between(visit["checkin_time"], visit["checkout_time"])
    return facts.withColumns(
        {"visits": visit.isNotNull().cast("bigint"), "minutes": minutes}
    ).drop("visit")


def _aggregate_facts_by_dimension(
    entries: DataFrame, dimensions: dict[str, Column], measures: dict[str, Column]
) -> DataFrame:
    """Group by rep, date and one dimension at a time, leaving the others null. Sum measures on customer rows only."""
    active_dimension = col("turn")
    return (
        entries.withColumns(measures)
        .withColumn("turn", explode(lit(list(dimensions))))
        .groupBy(
            *REP_DAY_KEY,
            *(
                when(active_dimension == name, column).alias(name)
                for name, column in dimensions.items()
            ),
        )
        .agg(
            *(
                F.sum(when(active_dimension == "customer_id", col(name))).alias(name)
                for name in measures
            )
        )
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Merge entry-grain facts from multiple batches by summing the measures for each key."""
    grouped = facts.groupBy(*REP_DAY_KEY, "sku_name", "customer_id")
    return grouped.agg(*(F.sum(name).alias(name) for name in _FACT_SUM_COLUMNS))


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Aggregate merged day facts into the daily summary."""
    customer_count = count("customer_id")
    buyer_count = count(when(col("paid") > 0, col("customer_id")))
    metrics = {
        "total_quantity_sold": F.sum("quantity"),
        "total_value_sold": F.sum("value"),
        "number_of_unique_skus_sold": count("sku_name"),
        "count_of_unique_customers_served": customer_count,
        "number_of_visits_made": F.sum("visits"),
        "conversion_percentage": zero_if_null(
            rounded_quotient(buyer_count * 100, customer_count)
        ),
        "total_time_spent_minutes": zero_if_null(F.sum("minutes")),
    }
    agg_exprs = (
        metric.cast(SUMMARY[name]).alias(name) for name, metric in metrics.items()
    )
    return facts.groupBy(*REP_DAY_KEY).agg(*agg_exprs)


def ledger_summary_reconciliation(entries: DataFrame) -> DataFrame:
    """Split each daily summary value into ledger value, negative values and positive values not in the ledger."""
    value = col("total_value_sold")
    in_ledger = coalesce(is_sold(), lit(False))
    return (
        filter_with_checkin(filter_with_value(filter_by_reps(entries)))
        .groupBy(*REP_DAY_KEY)
        .agg(
            F.sum(value).alias("summary_value"),
            zero_if_null(F.sum(when(in_ledger, value))).alias("ledger_value"),
            zero_if_null(F.sum(when(value < 0, value))).alias("negative_value"),
            zero_if_null(F.sum(when(~in_ledger & (value > 0), value))).alias(
                "unlisted_value"
            ),
            count_if(~in_ledger).alias("excluded_entries"),
        )
    )
