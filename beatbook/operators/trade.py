"""Estimates of sales lost to stockouts and uplift from promotional offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    row_number,
    split,
    trim,
    when,
)

from beatbook.functions.amounts import zero_if_null, safe_divide
from beatbook.functions.text import fold
from beatbook.functions.times import trunc_to_week
from beatbook.operators.entries import filter_sales
from beatbook.sources.storage import materialize

DEAL_PATTERN = r"\(deal [0-9]+\)"


def sku_stockout_runs(
    entries: DataFrame, min_days: int = 4, lead_in: int = 20, min_days_sold: int = 15
) -> DataFrame:
    """Find likely stockouts: runs of at least `min_days` trading days with no sales of a regularly selling SKU.

    A trading day is a date with any sale, so Sundays and holidays neither count towards a run nor end it. A SKU
    qualifies if it sold on at least `min_days_sold` of the `lead_in` trading days before the run, and the data
    covers that whole lookback window. `lost_value` extrapolates the window's mean daily value over the run.
    `back_on` is the next date with a sale, or null if the run lasts to the end of the data.
    """
    daily_sales = materialize(
        filter_sales(entries)
        .groupBy("sku_name", "date")
        .agg(F.sum("total_value_sold").alias("value"))
    )
    # The calendar and each SKU's window partition below stay small: at most one row per date.
    date_window = Window.orderBy("date")
    calendar = (
        daily_sales.select("date")
        .distinct()
        .withColumn("day", row_number().over(date_window))
    )
    calendar = broadcast(
        materialize(
            calendar.withColumn("last_day", F.max("day").over(Window.partitionBy()))
        )
    )

    sku_window = Window.partitionBy("sku_name").orderBy("day")
    lookback_window = sku_window.rangeBetween(1 - lead_in, 0)
    day = col("day")
    run_length = col("trading_days")
    runs = daily_sales.join(calendar, "date").select(
        "sku_name",
        day,
        (coalesce(lead("day").over(sku_window) - 1, "last_day") - day).alias(
            "trading_days"
        ),
        count("*").over(lookback_window).alias("lead_in_days_sold"),
        lead("date").over(sku_window).alias("back_on"),
        F.sum("value").over(lookback_window).alias("lead_in_value"),
    )
    return (
        runs.filter(
            (day >= lead_in)
            & (run_length >= max(min_days, 1))
            & (col("lead_in_days_sold") >= min_days_sold)
        )
        .join(
            calendar.selectExpr("day as first", "date as start_date"),
            col("first") == day + 1,
        )
        .join(
            calendar.selectExpr("day as last", "date as end_date"),
            col("last") == day + run_length,
        )
        .withColumn(
            "lost_value", safe_divide(col("lead_in_value") * run_length, lit(lead_in))
        )
        .select(
            "sku_name",
            "start_date",
            "end_date",
            "trading_days",
            "lead_in_days_sold",
            "back_on",
            "lost_value",
        )
    )


def offer_uplift(entries: DataFrame) -> DataFrame:
    """Compute net weekly uplift for each product with offers: offer sales minus cannibalized regular sales.

    An offer is a SKU with `(deal n)` in its name, and the product is the normalized name before that marker or
    the pack size. Values are weekly means: `base_value` over baseline weeks (regular sales only), the others
    over weeks with an offer sale. Loss and uplift are null if there is no baseline week.
    """
    name, value = col("name"), col("value")
    weekly_sales = (
        filter_sales(entries)
        # Text normalization is expensive, so aggregate first to run it once per raw SKU name and week.
        .groupBy("sku_name", trunc_to_week("date").alias("week"))
        .agg(F.sum("total_value_sold").alias("value"))
        .withColumn("name", fold("sku_name"))
        .groupBy(
            trim(split(name, f"{DEAL_PATTERN}| [0-9]", 2)[0]).alias("product"), "week"
        )
        .agg(
            F.sum(when(name.rlike(DEAL_PATTERN), value)).alias("offer"),
            zero_if_null(F.sum(when(~name.rlike(DEAL_PATTERN), value))).alias("plain"),
        )
    )
    on_offer = col("offer").isNotNull()
    return (
        weekly_sales.groupBy("product")
        .agg(
            count_if(on_offer).alias("offer_weeks"),
            count_if(~on_offer).alias("base_weeks"),
            safe_divide(
                F.sum(when(~on_offer, col("plain"))), count_if(~on_offer)
            ).alias("base_value"),
            safe_divide(F.sum("offer"), count_if(on_offer)).alias("offer_value"),
            safe_divide(F.sum(when(on_offer, col("plain"))), count_if(on_offer)).alias(
                "plain_value"
            ),
        )
        .filter((col("offer_weeks") > 0) & (col("product") != ""))
        .withColumn("plain_loss", col("base_value") - col("plain_value"))
        .withColumn("net_uplift", col("offer_value") - col("plain_loss"))
    )
