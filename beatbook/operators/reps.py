"""Sales rep performance metrics over time and by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    unix_date,
    when,
)

from beatbook.functions.amounts import zero_if_null, safe_divide
from beatbook.functions.times import trunc_to_month, previous_month_value
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_not_null,
    has_positive_value,
    filter_by_reps,
    filter_with_value,
)
from beatbook.operators.skew import with_running_aggregates, top_per_group
from beatbook.operators.visits import aggregate_visits
from beatbook.schema import REP_DAY_KEY


def monthly_rep_leaderboard(entries: DataFrame) -> DataFrame:
    """Rank all reps by monthly sales value, with their share of the total and month-over-month rank change."""
    monthly = (
        filter_with_checkin(filter_with_value(filter_by_reps(entries)))
        .groupBy(trunc_to_month("date").alias("month"), "sales_rep_id")
        .agg(F.sum("total_value_sold").alias("value"))
    )
    ranked = with_running_aggregates(
        monthly,
        ["month"],
        [desc("value"), "sales_rep_id"],
        sums={"reps": lit(1), "value": col("value")},
    )
    return (
        ranked.select(
            *monthly.columns,
            (col("reps_before") + 1).alias("rank"),
            safe_divide(col("value"), col("value_overall")).alias("value_share"),
        )
        .withColumn("previous_rank", previous_month_value("rank", "sales_rep_id"))
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def top_skus_per_rep(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return each rep's top n SKUs by sales value, with buyer count and share of the rep's total."""
    valid_entries = filter_not_null(
        entries, "sales_rep_id", "sku_name", "total_value_sold"
    )
    sku_totals = valid_entries.groupBy("sales_rep_id", "sku_name").agg(
        F.sum("total_value_sold").alias("value"),
        F.sum("unit_sold").alias("quantity"),
        count_distinct(when(has_positive_value(), col("customer_id"))).alias("buyers"),
    )
    rep_totals = valid_entries.groupBy("sales_rep_id").agg(
        F.sum("total_value_sold").alias("rep_value")
    )
    share = safe_divide(col("value"), col("rep_value")).alias("value_share")
    return (
        top_per_group(sku_totals, ["sales_rep_id"], [desc("value"), "sku_name"], n)
        .join(rep_totals, "sales_rep_id")
        .select(
            "sales_rep_id", "rank", "sku_name", "value", "quantity", "buyers", share
        )
    )


def rep_rolling_value(entries: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-calendar-day and month-to-date sales value per rep and working day."""
    daily = (
        filter_with_checkin(filter_by_reps(entries))
        .groupBy(*REP_DAY_KEY)
        .agg(zero_if_null(F.sum("total_value_sold")).alias("daily_value"))
    )
    rep_window = Window.partitionBy("sales_rep_id").orderBy(unix_date("date"))
    window_7d = rep_window.rangeBetween(-6, 0)
    window_28d = rep_window.rangeBetween(-27, 0)
    window_mtd = Window.partitionBy("sales_rep_id", trunc_to_month("date")).orderBy(
        "date"
    )
    value = F.sum("daily_value")
    days_worked = count("*")
    return daily.withColumns(
        {
            "value_7d": value.over(window_7d),
            "value_28d": value.over(window_28d),
            "days_worked_28d": days_worked.over(window_28d),
            "avg_daily_value_28d": safe_divide(
                value.over(window_28d), days_worked.over(window_28d)
            ),
            "month_to_date_value": value.over(window_mtd),
        }
    )


def rep_monthly_scorecard(entries: DataFrame) -> DataFrame:
    """Compute monthly KPIs per rep: visits, strike rate, order size and sales value per visit hour."""
    productive_visits = count_if("productive")
    value = zero_if_null(F.sum("value"))
    minutes = F.sum(greatest("minutes", lit(0)))
    # Count days with a day-of-month bitmask to avoid a second distinct aggregate.
    day_bitmask = bit_or(expr("shiftleft(1L, day(date))"))
    return (
        aggregate_visits(filter_with_checkin(filter_by_reps(entries)))
        .groupBy("sales_rep_id", trunc_to_month("date").alias("month"))
        .agg(
            bit_count(day_bitmask).alias("days_worked"),
            count("*").alias("visits"),
            count_distinct("customer_id").alias("customers"),
            productive_visits.alias("productive_visits"),
            safe_divide(productive_visits, count("*")).alias("strike_rate"),
            value.alias("value"),
            minutes.alias("minutes"),
            safe_divide(value, productive_visits).alias("value_per_productive_visit"),
            safe_divide(value * 60, minutes).alias("value_per_hour"),
        )
    )
