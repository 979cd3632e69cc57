"""ML model queries. Predictive models train on data before a cutoff date and are evaluated on the data after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.models import conversion, demand, lapse, recommendations, segments
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.tables import read_entries

# The last month of the reporting period is held out; weekly forecasts start on its first Monday.
CUTOFF = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buying customers into five segments by purchase frequency, spend and product variety."""
    return normalize_numeric_types(
        segments.customer_segments(read_entries(spark, data_dir))
    )


def visit_conversion_model(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a visit ends in a sale, using features available at check-in."""
    return conversion.visit_conversion_model(read_entries(spark, data_dir), as_of)


def customer_lapse_model(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF
) -> DataFrame:
    """Predict each past buyer's risk of making no purchase in the next month."""
    return normalize_numeric_types(
        lapse.customer_lapse_model(read_entries(spark, data_dir), as_of)
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF
) -> DataFrame:
    """Recommend five SKUs that each customer has not bought yet, using collaborative filtering."""
    return normalize_numeric_types(
        recommendations.sku_recommendations(read_entries(spark, data_dir), as_of)
    )


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_START
) -> DataFrame:
    """Forecast weekly quantity four weeks ahead for each regularly sold SKU, alongside the actuals."""
    return demand.sku_demand_forecast(read_entries(spark, data_dir), as_of)


def sku_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price elasticity from the quantity and unit price of its sales."""
    return demand.sku_price_elasticity(read_entries(spark, data_dir))


SKU_PRICE_ELASTICITY_SQL = with_entry_ctes(
    """
    SELECT sku_name, count(*) AS sale_count,
        if(min(q) = max(q), 0, regr_slope(ln(unit_sold), ln(v / q))) AS elasticity,
        regr_intercept(ln(unit_sold), ln(v / q)) AS intercept
    FROM (
        SELECT *, (total_value_sold::DECIMAL(30, 2) * 1000)::HUGEINT AS v,
            (unit_sold::DECIMAL(30, 3) * 1000)::HUGEINT AS q
        FROM sales)
    GROUP BY 1
    HAVING count(*) >= 30
        AND 10 * arg_max(v, v / q) * arg_min(q, v / q) > 101 * arg_min(v // 10, v / q) * arg_max(q, v / q)"""
)
