"""Demand forecasting and price elasticity per SKU."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    log,
    map_filter,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    sequence,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from beatbook.functions.amounts import array_median, zero_if_null, unit_price
from beatbook.functions.times import trunc_to_week
from beatbook.operators.entries import filter_sales
from beatbook.sources.storage import materialize

BASELINE_WEEKS = 8
NUM_BACKTESTS = 2


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _quantity_for_week(week: Column) -> Column:
    return zero_if_null(col("weeks")[week])


def _trailing_quantities(origin: int, num_weeks: int) -> Column:
    """Return the quantities for up to `num_weeks` weeks before `origin`, no earlier than the SKU's first week."""
    return transform(
        sequence(lit(origin - 1), greatest("first", lit(origin - num_weeks))),
        _quantity_for_week,
    )


def _recent_mean(origin: int) -> Column:
    return _array_sum(_trailing_quantities(origin, BASELINE_WEEKS)) / BASELINE_WEEKS


def _exponential_smoothing(decay: float) -> Callable[[int], Column]:
    def forecast(origin: int) -> Column:
        # Weeks without sales contribute zero, so sum only the weeks with sales, over the full history.
        history = map_filter("weeks", lambda week, _: week < origin)
        weighted = transform_values(
            history, lambda week, quantity: quantity * F.pow(decay, origin - 1 - week)
        )
        return (
            _array_sum(map_values(weighted))
            * (1 - decay)
            / (1 - F.pow(decay, origin - col("first")))
        )

    return forecast


# Each method forecasts weekly demand from a SKU's `weeks` before an origin, given as a week offset from the start.
FORECAST_METHODS = (
    _recent_mean,
    _exponential_smoothing(0.95),
    _exponential_smoothing(0.85),
    _exponential_smoothing(0.7),
    lambda origin: array_median(_trailing_quantities(origin, 13)),
)


def sku_demand_forecast(
    entries: DataFrame, start: date, horizon: int = 4, min_weeks: int = 8
) -> DataFrame:
    """Forecast weekly demand for regularly sold SKUs from Monday `start`, with actuals and an 8-week mean baseline.

    Uses the method in `FORECAST_METHODS` with the lowest absolute error in backtests on the weeks before `start`.
    One method is selected for all SKUs, since selecting on a single SKU's short history would overfit.
    """
    if start.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {start} is not one")
    offset = col("offset")
    skus = materialize(
        filter_sales(entries)
        .groupBy(
            "sku_name",
            (datediff(trunc_to_week("date"), lit(start)) / 7)
            .cast("int")
            .alias("offset"),
        )
        .agg(F.sum("unit_sold").cast("double").alias("quantity"))
        # A SKU has at most one row per calendar week here.
        .groupBy("sku_name")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct(offset, "quantity")))
            ).alias("weeks"),
            count_if(offset < 0).alias("weeks_sold"),
            F.min(offset).alias("first"),
        )
        .filter(col("weeks_sold") >= max(min_weeks, 1))
    )
    errors = skus.agg(
        *(
            zero_if_null(F.sum(_backtest_error(method, horizon)))
            for method in FORECAST_METHODS
        )
    ).first()
    best_method = FORECAST_METHODS[errors.index(min(errors))]
    return skus.withColumn(
        "offset", explode(sequence(lit(0), lit(horizon - 1)))
    ).select(
        "sku_name",
        date_add(lit(start), offset * 7).alias("week"),
        _quantity_for_week(offset).alias("actual_quantity"),
        _recent_mean(0).alias("baseline_quantity"),
        best_method(0).alias("forecast_quantity"),
    )


def _backtest_error(method: Callable[[int], Column], horizon: int) -> Column:
    """Return a SKU's total absolute error over rolling-origin backtests spaced one horizon apart."""

    def compute_error(origin: int) -> Column:
        abs_errors = transform(
            _trailing_quantities(origin + horizon, horizon),
            lambda actual: F.abs(actual - method(origin)),
        )
        return when(col("first") < origin, _array_sum(abs_errors)).otherwise(0.0)

    # Summing decimals keeps the choice of method independent of partition order.
    return sum(
        compute_error(-fold * horizon) for fold in range(1, NUM_BACKTESTS + 1)
    ).cast("decimal(28,3)")


def sku_price_elasticity(
    entries: DataFrame, min_sales: int = 30, min_spread_percent: int = 1
) -> DataFrame:
    """Regress log quantity on log unit price by least squares, for each SKU with enough price variation."""
    log_quantity = log("unit_sold")
    log_price = log("price")
    price_extremes = {
        f"{prefix}_{suffix}": agg_fn(column, "price")
        for prefix, agg_fn in (("dearest", max_by), ("cheapest", min_by))
        for suffix, column in (("value", "total_value_sold"), ("units", "unit_sold"))
    }
    # Cross-multiply to compare the maximum and minimum prices as exact fractions.
    scaled_max = col("dearest_value") * col("cheapest_units")
    scaled_min = col("cheapest_value") * col("dearest_units")
    is_constant_quantity = F.min("unit_sold") == F.max("unit_sold")
    return (
        filter_sales(entries)
        .withColumn("price", unit_price())
        .groupBy("sku_name")
        .agg(
            count("*").alias("sale_count"),
            when(is_constant_quantity, 0.0)
            .otherwise(regr_slope(log_quantity, log_price))
            .alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            *(expr.alias(name) for name, expr in price_extremes.items()),
        )
        .filter(
            (col("sale_count") >= min_sales)
            & (scaled_max * 100 > scaled_min * (100 + min_spread_percent))
        )
        .drop(*price_extremes)
    )
