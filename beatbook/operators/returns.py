"""Product returns, which are recorded as negative quantities with no reference to the original sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, last, struct

from beatbook.functions.amounts import zero_if_null, safe_divide, unit_price
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_not_null,
    is_sold,
    filter_sales,
    with_timestamps,
)
from beatbook.operators.skew import join_on
from beatbook.sources.storage import materialize

CUSTOMER_SKU_KEY = ["customer_id", "sku_name"]


def returns_matched_to_sales(entries: DataFrame) -> DataFrame:
    """Match each return to the latest strictly earlier sale for its customer and SKU, with nulls if unmatched."""
    return _asof_join_returns(entries).select(
        "entry_id",
        (-col("unit_sold")).alias("returned_quantity"),
        col("sale.entry_id").alias("sale_entry_id"),
        col("sale.sales_rep_id").alias("sale_rep_id"),
        col("sale.unit_price").alias("sale_unit_price"),
        datediff("date", "sale.date").alias("days_since_sale"),
    )


def rep_return_chargebacks(entries: DataFrame) -> DataFrame:
    """Compute each rep's sales net of returns, attributing each return to the rep who made the original sale.

    The rankings attribute a return to the rep who recorded it, but for commission it belongs to the seller.
    Unmatched returns, and returns matched to a sale without a rep, are grouped under a null rep id.

    Returns are charged at their absolute value, regardless of the sign entered. An entry with a negative value
    but no negative quantity returns no goods, so it is neither a sale nor a return here; `entry_quality_audit`
    counts such entries for manual correction.
    """
    sales = filter_sales(entries).select(
        "sales_rep_id", col("total_value_sold").alias("sold")
    )
    returns = _asof_join_returns(entries).select(
        col("sale.sales_rep_id").alias("sales_rep_id"),
        zero_if_null(F.abs("total_value_sold")).alias("returned"),
        (col("sale.sales_rep_id") != col("sales_rep_id")).alias("by_other"),
    )
    sales_value = zero_if_null(F.sum("sold"))
    returned_value = zero_if_null(F.sum("returned"))
    return (
        sales.unionByName(returns, allowMissingColumns=True)
        .groupBy("sales_rep_id")
        .agg(
            sales_value.alias("sales_value"),
            count("returned").alias("returns"),
            count_if("by_other").alias("taken_back_by_others"),
            returned_value.alias("returned_value"),
            (sales_value - returned_value).alias("net_value"),
            safe_divide(returned_value, sales_value).alias("return_rate"),
        )
    )


def _asof_join_returns(entries: DataFrame) -> DataFrame:
    """Attach the matching `sale` struct to each return using an as-of join.

    Sales and returns are unioned into one time series per customer and SKU with at most one row per minute, so
    a return never matches more than one sale and each window partition is bounded by the date range.
    """
    event_key = [*CUSTOMER_SKU_KEY, "checkin_time"]
    return_columns = [
        "entry_id",
        "sales_rep_id",
        *event_key,
        "date",
        "unit_sold",
        "total_value_sold",
    ]
    returns = materialize(
        with_timestamps(entries.filter(col("unit_sold") < 0)).select(*return_columns)
    )
    return_keys = filter_not_null(returns, *event_key).select(*event_key)
    sales = filter_with_checkin(
        join_on(
            entries.filter(is_sold()),
            return_keys.select(*CUSTOMER_SKU_KEY).distinct(),
            CUSTOMER_SKU_KEY,
            "left_semi",
        )
    )
    sale = struct("entry_id", "sales_rep_id", unit_price().alias("unit_price"), "date")

    preceding_window = (
        Window.partitionBy(*CUSTOMER_SKU_KEY)
        .orderBy("checkin_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = (
        sales.select(*event_key, sale.alias("sale"))
        .unionByName(return_keys, allowMissingColumns=True)
        .groupBy(*event_key)
        .agg(
            F.max("sale").alias("sale"), bool_or(col("sale").isNull()).alias("returned")
        )
        .withColumn("sale", last("sale", ignorenulls=True).over(preceding_window))
        .filter("returned")
    )
    return join_on(returns, matches.drop("returned"), event_key, "left")
