"""Entry filters and timestamp conversions shared by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from beatbook.functions.times import format_time, parse_time
from beatbook.operators.skew import join_on
from beatbook.schema import TIME_COLUMNS


def with_timestamps(entries: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Parse the check-in and check-out times as timestamps and add the check-in date as `date`.

    Unparseable times become null. Entries with a null in any `required` column are dropped.
    """
    string_columns = [
        name
        for name, dtype in entries.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]
    for name in string_columns:
        entries = entries.withColumn(name, parse_time(col(name)))
        if name in required:
            # Predicate pushdown copies the projected expression into the filter, which would parse each value
            # twice. Exploding a one-element array blocks pushdown for this column only.
            entries = entries.withColumn(name, explode(array(name)))
    if required:
        entries = filter_not_null(entries, *required)
    return entries.withColumn("date", col("checkin_time").cast("date"))


def with_raw_timestamps(entries: DataFrame) -> DataFrame:
    """Format the check-in and check-out times as strings in the devices' minute-precision format."""
    timestamp_columns = (
        name
        for name, dtype in entries.dtypes
        if name in TIME_COLUMNS and dtype != "string"
    )
    return entries.withColumns(
        {name: format_time(col(name)) for name in timestamp_columns}
    )


def filter_with_checkin(entries: DataFrame) -> DataFrame:
    """Return entries with a valid check-in time."""
    return with_timestamps(entries, required=("checkin_time",))


def filter_with_both_times(entries: DataFrame) -> DataFrame:
    """Return entries with valid check-in and check-out times."""
    return with_timestamps(entries, required=TIME_COLUMNS)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a predicate that can be pushed down to the scan."""
    return df.filter(" and ".join(f"{name} is not null" for name in columns))


def filter_with_value(entries: DataFrame) -> DataFrame:
    """Return entries with a non-null value, including zero and negative values."""
    return filter_not_null(entries, "total_value_sold")


def is_sold() -> Column:
    """True for a non-null SKU with positive quantity and value; false or null otherwise."""
    return (
        col("sku_name").isNotNull()
        & (col("unit_sold") > 0)
        & (col("total_value_sold") > 0)
    )


def has_positive_value() -> Column:
    """True for an entry with a positive value, regardless of SKU and quantity; never null."""
    return col("total_value_sold").isNotNull() & (col("total_value_sold") > 0)


def filter_sales(entries: DataFrame) -> DataFrame:
    """Return entries with a check-in time, a non-null SKU, and positive quantity and value."""
    return filter_with_checkin(entries.filter(is_sold()))


def filter_purchases(entries: DataFrame) -> DataFrame:
    """Return entries with a check-in time, a non-null customer id and a positive value."""
    return filter_with_checkin(
        filter_not_null(entries, "customer_id").filter(has_positive_value())
    )


def filter_by_reps(entries: DataFrame, reps: DataFrame | None = None) -> DataFrame:
    """Return entries with a non-null `sales_rep_id`, semi-joined to `reps` on that column if `reps` is given."""
    rep_entries = filter_not_null(entries, "sales_rep_id")
    return (
        rep_entries
        if reps is None
        else join_on(
            rep_entries, reps.select("sales_rep_id"), ["sales_rep_id"], "left_semi"
        )
    )
