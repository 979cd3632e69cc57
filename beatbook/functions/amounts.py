"""Numeric helpers. Sums and rounding use exact decimals, so results don't depend on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    rint,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def rounded_quotient(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to two decimal places (half away from zero), or null if `count` is 0.

    The casts give the quotient a scale of 12, enough to distinguish an exact half cent from nearby values.
    """
    return F.round(
        try_divide(total.cast("decimal(28,2)"), count.cast("decimal(12,0)")), 2
    )


def unit_price() -> Column:
    """Return value / quantity as a double. Both are scaled to integers so equal prices yield identical doubles."""
    scaled_value = rint(col("total_value_sold").cast("double") * 1000)
    scaled_units = rint(col("unit_sold").cast("double") * 1000)
    return try_divide(scaled_value, scaled_units)


def array_median(values: Column) -> Column:
    """Return the exact median of an array, or null if it is empty. Even lengths average the two middle values."""
    sorted_values = sort_array(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2


def normalize_numeric_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and int columns to bigint for final output."""
    type_map = {DecimalType: "double", IntegerType: "bigint"}
    casts = {
        f.name: col(f.name).cast(dtype)
        for f in df.schema
        if (dtype := type_map.get(type(f.dataType)))
    }
    return df.withColumns(casts) if casts else df
