"""Coverage and visit cadence for each rep's beat (the customers they visit)."""

from datetime import MAXYEAR

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    count_if,
    date_add,
    size,
    sort_array,
    when,
    year,
)

from beatbook.functions.amounts import array_median, zero_if_null, safe_divide
from beatbook.functions.times import day_gaps, trunc_to_month
from beatbook.operators.entries import filter_with_checkin, filter_not_null

REP_CUSTOMER_KEY = ("sales_rep_id", "customer_id")


def rep_monthly_coverage(entries: DataFrame) -> DataFrame:
    """Return the share of existing customers revisited and the number of new customers, per rep and active month."""
    is_new = col("month") == F.min("month").over(Window.partitionBy(*REP_CUSTOMER_KEY))
    prior_months = (
        Window.partitionBy("sales_rep_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_customers = zero_if_null(F.sum("new_customers").over(prior_months)).alias(
        "known_customers"
    )
    return (
        filter_with_checkin(filter_not_null(entries, *REP_CUSTOMER_KEY))
        .select(*REP_CUSTOMER_KEY, trunc_to_month("date").alias("month"))
        .distinct()
        .withColumn("is_new", is_new)
        .groupBy("sales_rep_id", "month")
        .agg(
            count_if(~col("is_new")).alias("revisited_customers"),
            count_if("is_new").alias("new_customers"),
        )
        .select(
            "sales_rep_id",
            "month",
            known_customers,
            "revisited_customers",
            "new_customers",
        )
        .withColumn(
            "coverage", safe_divide(col("revisited_customers"), col("known_customers"))
        )
    )


def rep_beat_plan(entries: DataFrame, min_days: int = 3) -> DataFrame:
    """Return the most frequent weekday, median visit gap and next due date for each rep and customer.

    Only pairs with at least `min_days` visit days are included. Weekday 1 is Monday, and ties resolve to the
    earlier weekday. A due date beyond the year 9999 is null.
    """
    weekday = F.weekday("date")
    weekday_counts = array(*(count_if(weekday == day) for day in range(7)))
    max_count = array_max("by_weekday")
    due_date = date_add("last_visit_date", ceil("median_gap_days").cast("int"))
    return (
        filter_with_checkin(filter_not_null(entries, *REP_CUSTOMER_KEY))
        # Deduplicate dates so the collected list is bounded by calendar days, not by the number of entries.
        .select(*REP_CUSTOMER_KEY, "date")
        .distinct()
        .groupBy(*REP_CUSTOMER_KEY)
        .agg(
            sort_array(collect_list("date")).alias("days"),
            weekday_counts.alias("by_weekday"),
        )
        .filter(size("days") >= min_days)
        .select(
            *REP_CUSTOMER_KEY,
            size("days").alias("visit_days"),
            array_position("by_weekday", max_count).alias("usual_weekday"),
            safe_divide(max_count, size("days")).alias("weekday_share"),
            array_median(day_gaps("days")).alias("median_gap_days"),
            array_max("days").alias("last_visit_date"),
        )
        .withColumn("next_due_date", when(year(due_date) <= MAXYEAR, due_date))
    )
