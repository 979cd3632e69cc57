"""Helpers for dates and timezone-naive timestamps, all independent of the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    datediff,
    day,
    format_string,
    get,
    hour,
    lag,
    lit,
    minute,
    month,
    replace,
    size,
    substr,
    substring,
    substring_index,
    transform,
    trunc,
    when,
)

MINUTES_PER_DAY = 1440

MONTH_FIRST, DAY_FIRST, ISO = TIME_FORMATS = ("month_first", "day_first", "iso")

# Slash-separated dates take a 24-hour hour:minute time, with optional zero padding. ISO must be fully padded.
_SLASH_TIME_PATTERN = r"\A\d\d?+/\d\d?+/(?!0000)\d{4} \d\d?+:\d\d?+\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def validate_time_format(time_format: str) -> str:
    """Return `time_format` unchanged, or raise ValueError if it is not in TIME_FORMATS."""
    if time_format not in TIME_FORMATS:
        raise ValueError(
            f"the time format is one of {', '.join(TIME_FORMATS)}, not {time_format!r}"
        )
    return time_format


def parse_time(text: Column, time_format: str = MONTH_FIRST) -> Column:
    """Parse a string as `timestamp_ntz`, returning null for a format mismatch or an invalid date.

    March 4 is `3/4/2024 9:05` in month-first format (used by the devices), `4/3/2024 9:05` in day-first
    format, and `2024-03-04T09:05:00` in ISO format. The format is never inferred.

    The string is reordered to year-month-day and cast, because Spark's only pattern parser that tolerates
    invalid input uses the session time zone and shifts timestamps that fall in a DST gap.
    """
    if validate_time_format(time_format) == ISO:
        return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    date_prefix = substring_index(text, "/", 2)
    year_and_time = substring_index(text, "/", -1)
    if time_format == MONTH_FIRST:
        month_and_day = replace(date_prefix, lit("/"), lit("-"))
    else:
        month_and_day = concat_ws(
            "-", substring_index(date_prefix, "/", -1), substring_index(text, "/", 1)
        )
    year = substring(year_and_time, 1, 4)
    time_of_day = substr(year_and_time, lit(5))
    reordered = concat(year, lit("-"), month_and_day, time_of_day)
    return when(text.rlike(_SLASH_TIME_PATTERN), reordered.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a month-first string, the default format of `parse_time`."""
    date = timestamp.cast("date")
    parts = month(date), day(date), F.year(date), hour(timestamp), minute(timestamp)
    return when(timestamp.isNotNull(), format_string("%d/%d/%04d %d:%02d", *parts))


def minutes_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock minutes from `start` to `end`. Unlike `timestamp_diff`, subtraction ignores DST."""
    return (end - start).cast("interval minute").cast("bigint")


def visit_minutes() -> Column:
    """Return minutes from check-in to check-out: null if either is missing, negative if they are reversed."""
    return minutes_between(col("checkin_time"), col("checkout_time"))


def trunc_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def trunc_to_week(date: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date, "week")


def day_gaps(dates_col: str) -> Column:
    """Return the number of days between consecutive dates in a sorted array."""
    next_dates = F.slice(dates_col, 2, size(dates_col))
    return transform(
        next_dates, lambda date, index: datediff(date, get(dates_col, index))
    )


def previous_month_value(column: str, *partition_cols: str) -> Column:
    """Return the column's value for the previous calendar month, or null if that month has no row.

    Rows must be unique by `partition_cols` and `month`.
    """
    window = Window.partitionBy(*partition_cols).orderBy("month")
    return when(
        lag("month").over(window) == add_months("month", -1), lag(column).over(window)
    )
