"""Price outliers and discounts, measured against each SKU's exact monthly median unit price."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftright,
    struct,
    try_add,
    try_multiply,
    when,
)

from beatbook.functions.amounts import safe_divide, unit_price
from beatbook.functions.times import trunc_to_month
from beatbook.operators.entries import filter_by_reps, filter_sales
from beatbook.operators.skew import with_running_aggregates
from beatbook.sources.storage import materialize

SKU_MONTH_KEY = ["sku_name", "month"]


def sku_price_outliers(
    entries: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Return sales priced over `factor` times above or below the median, for SKU-months with at least `min_sales` sales."""
    price = col("unit_price")
    median = col("median_price")
    outliers = _with_median_price(entries).filter(_is_outlier(factor, min_sales))
    return outliers.select("entry_id", "sales_rep_id", *SKU_MONTH_KEY, price, median)


def rep_discount_depth(
    entries: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Compute each rep's monthly sales value at median prices and the discount relative to that value.

    Sales flagged by `sku_price_outliers` are excluded as data entry errors. All other sales are included,
    regardless of the SKU's monthly sale count. Each sale's value at the median price is rounded to the
    cent. A negative discount is a premium.
    """
    actual_total = F.sum("total_value_sold")
    baseline_total = F.sum("usual_value")
    # Cast to nine decimal places to remove floating-point error, so that an exact half cent rounds up.
    baseline_value = F.round(
        (col("unit_sold") * col("median_price")).cast("decimal(28,9)"), 2
    )
    return (
        filter_by_reps(_with_median_price(entries))
        .filter(~_is_outlier(factor, min_sales))
        .withColumn("usual_value", baseline_value)
        .groupBy("sales_rep_id", "month")
        .agg(
            count("*").alias("sale_count"),
            count_if(col("total_value_sold") < col("usual_value")).alias(
                "discounted_sales"
            ),
            actual_total.alias("value"),
            baseline_total.alias("value_at_usual_price"),
            (baseline_total - actual_total).alias("discount_value"),
            safe_divide(baseline_total - actual_total, baseline_total).alias(
                "discount_rate"
            ),
        )
    )


def _with_median_price(entries: DataFrame) -> DataFrame:
    sales = filter_sales(entries).withColumns(
        {"month": trunc_to_month("date"), "unit_price": unit_price()}
    )
    return sales.join(materialize(_compute_median_prices(sales)), SKU_MONTH_KEY)


def _is_outlier(factor: int, min_sales: int) -> Column:
    price = col("unit_price")
    median = col("median_price")
    price_ratio = greatest(price / median, median / price)
    # Doubles are accurate enough except near the threshold, where prices are compared as exact fractions.
    exceeds_threshold = coalesce(
        when(F.abs(price_ratio - factor) < 1e-9, _is_outlier_exact(factor)),
        price_ratio > factor,
    )
    return (col("month_sales") >= min_sales) & exceeds_threshold


def _compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute the median price per SKU and month, keeping the amounts of the `low` and `high` middle sales."""
    amount_columns = ["total_value_sold", "unit_sold"]
    sale_counts = sales.groupBy(*SKU_MONTH_KEY, *amount_columns).agg(
        count("*").alias("sales")
    )
    sale_counts = sale_counts.withColumn("unit_price", unit_price())
    ranked = with_running_aggregates(
        sale_counts,
        SKU_MONTH_KEY,
        ["unit_price", *amount_columns],
        sums={"sales": col("sales")},
    )

    sales_before = col("sales_before")
    sales_overall = col("sales_overall")
    is_low_median, is_high_median = (
        shiftright(doubled_index, 1).between(
            sales_before, sales_before + col("sales") - 1
        )
        for doubled_index in (sales_overall - 1, sales_overall)
    )
    sale = struct("unit_price", *amount_columns)
    return (
        ranked.filter(is_low_median | is_high_median)
        .groupBy(*SKU_MONTH_KEY, sales_overall.alias("month_sales"))
        .agg(
            F.max(when(is_low_median, sale)).alias("low"),
            F.max(when(is_high_median, sale)).alias("high"),
        )
        .withColumn(
            "median_price", (col("low.unit_price") + col("high.unit_price")) / 2
        )
    )


def _is_outlier_exact(factor: int) -> Column:
    """Test for an outlier using exact integer cross-multiplication; null if the products overflow 38 digits."""

    def try_product(*terms: Column) -> Column:
        return reduce(try_multiply, terms)

    (value, units), (low_value, low_units), (high_value, high_units) = (
        [
            (col(prefix + name) * 1000).cast("decimal(38,0)")
            for name in ("total_value_sold", "unit_sold")
        ]
        for prefix in ("", "low.", "high.")
    )
    scaled_price = try_product(lit(2), value, low_units, high_units)
    scaled_median = try_product(
        units,
        try_add(try_product(low_value, high_units), try_product(high_value, low_units)),
    )
    return (scaled_price > try_product(scaled_median, lit(factor))) | (
        scaled_median > try_product(scaled_price, lit(factor))
    )
