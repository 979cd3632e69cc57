"""Customer analytics: ABC classification, RFM scoring, cohort retention and churn risk.

Entries are pre-aggregated by day or month before any per-customer processing, so the work per customer
is bounded by the number of periods rather than the number of entries.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    lit,
    months_between,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from beatbook.functions.amounts import array_median, safe_divide
from beatbook.functions.times import day_gaps, trunc_to_month
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_not_null,
    has_positive_value,
    filter_purchases,
)
from beatbook.operators.skew import with_running_aggregates
from beatbook.sources.storage import materialize

SCORE_LEVELS = 5


def customer_abc_classes(
    entries: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with a positive total and assign ABC classes by the value share of higher-ranked customers."""
    total = col("total_value")
    value_before = col("value_before")
    value_overall = col("value_overall")
    totals = (
        filter_not_null(entries, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("total_value_sold").alias("total_value"))
        .filter(total > 0)
    )
    ranked = with_running_aggregates(
        totals,
        [],
        [total.desc(), "customer_id"],
        sums={"places": lit(1), "value": total},
    )
    abc_class = when(value_before * 100 < value_overall * a_percent, "A").when(
        value_before * 100 < value_overall * b_percent, "B"
    )
    return ranked.select(
        *totals.columns,
        (col("places_before") + 1).alias("rank"),
        safe_divide(value_before + total, value_overall).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def customer_rfm_scores(entries: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using purchases before `as_of`.

    Each score is 1 + floor(5 * the fraction of buyers that rank strictly lower on that metric).
    """
    buyers = materialize(
        filter_purchases(entries)
        .filter(col("date") < as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("date")).alias("recency_days"),
            count_distinct("date").alias("purchase_days"),
            F.sum("total_value_sold").alias("purchase_value"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "value_score": col("purchase_value"),
    }
    metric_values = buyers.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    buyer_counts = metric_values.groupBy("measure", "merit").agg(
        count("*").alias("buyers")
    )
    ranked = with_running_aggregates(
        buyer_counts, ["measure"], ["merit"], sums={"buyers": col("buyers")}
    )
    # Scores are monotonic in each metric, so only the lower bound of each score is collected (at most 15 rows).
    score = expr(f"1 + buyers_before * {SCORE_LEVELS} div buyers_overall").alias(
        "score"
    )
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("merit").alias("merit")).collect()
    )

    scores = {}
    for metric_index, (name, metric) in enumerate(metrics.items()):
        candidate_scores = (
            when(metric >= row.merit, row.score)
            for row in thresholds
            if row.measure == metric_index
        )
        scores[name] = array_max(array(lit(1), *candidate_scores))
    return buyers.withColumns(scores)


def customer_cohort_retention(entries: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and purchase value for each first-purchase-month cohort."""
    customer_months = (
        filter_purchases(entries)
        .groupBy("customer_id", trunc_to_month("date").alias("month"))
        .agg(F.sum("total_value_sold").alias("value"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", months_between("month", "cohort_month").cast("bigint")
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        customer_months.groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), F.sum("value").alias("value"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide(col("active_customers"), cohort_size).alias("retention"),
            "value",
        )
    )


def overdue_customers(
    entries: DataFrame, as_of: date, factor: int = 2, min_days: int = 4
) -> DataFrame:
    """Return regular buyers whose time since the last purchase exceeds `factor` times their median purchase gap."""
    purchase = when(
        has_positive_value(), struct("checkin_time", "entry_id", "sales_rep_id")
    )
    customers = (
        filter_with_checkin(filter_not_null(entries, "customer_id"))
        .filter(col("date") < as_of)
        .groupBy("customer_id", "date")
        .agg(F.max(purchase).alias("purchase"))
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(col("purchase.checkin_time").cast("date"))).alias(
                "bought"
            ),
            collect_list("date").alias("visited"),
            F.max("purchase").alias("last"),
        )
    )
    purchase_days = size("bought")
    last_purchase_date = col("last.checkin_time").cast("date")
    return (
        customers.filter(purchase_days >= min_days)
        .select(
            "customer_id",
            purchase_days.alias("purchase_days"),
            array_median(day_gaps("bought")).alias("median_gap_days"),
            last_purchase_date.alias("last_purchase_date"),
            datediff(lit(as_of), last_purchase_date).alias("days_since"),
            col("last.sales_rep_id").alias("last_rep_id"),
            size(F.filter("visited", lambda day: day > last_purchase_date)).alias(
                "days_visited_since"
            ),
        )
        .filter(col("days_since") > col("median_gap_days") * factor)
    )
