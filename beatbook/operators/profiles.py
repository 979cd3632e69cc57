"""Average, minimum and maximum daily sales value and visit time for the top reps.

The top reps are the (id, name) pairs with the highest sales value. Every entry with one of their ids is
counted once and reported under the name on that entry. Days without entries are excluded.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff

from beatbook.functions.amounts import rounded_quotient
from beatbook.functions.times import MINUTES_PER_DAY, visit_minutes
from beatbook.operators.entries import (
    filter_not_null,
    filter_by_reps,
    filter_with_value,
    with_timestamps,
)
from beatbook.operators.rankings import REP_KEY, ranking_order, top_reps_by_value
from beatbook.operators.visits import Grain, to_grain


class Duration(StrEnum):
    """How visit duration is measured."""

    CALENDAR_DAYS = "calendar_days"
    ELAPSED = "elapsed"

    def minutes(self) -> Column:
        """Return elapsed minutes for `ELAPSED`, or 1440 minutes per date boundary crossed for `CALENDAR_DAYS`."""
        if self is Duration.ELAPSED:
            return visit_minutes()
        calendar_days = datediff(
            col("checkout_time").cast("date"), col("checkin_time").cast("date")
        )
        return calendar_days.cast("bigint") * MINUTES_PER_DAY


def filter_by_top_reps(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return entries for the ids in the top `n` (id, name) pairs. A null id counts towards `n` but matches no entries."""
    return filter_by_reps(entries, broadcast(top_reps_by_value(entries, n)))


def rep_daily_value_profile(entries: DataFrame, n: int = 10) -> DataFrame:
    """Compute the average, minimum and maximum daily sales value for the top `n` reps.

    Entries with a null date form one extra day, which affects these statistics but not `total_days_worked`.
    """
    return compute_value_profile(
        with_timestamps(filter_with_value(filter_by_top_reps(entries, n)))
    )


def rep_daily_time_profile(
    entries: DataFrame,
    n: int = 10,
    duration: str = Duration.CALENDAR_DAYS,
    grain: str = Grain.ENTRY,
) -> DataFrame:
    """Compute the average, minimum and maximum daily visit time for the top `n` reps.

    The default matches the existing report and counts whole calendar days, so a same-day visit has a
    duration of 0. For actual elapsed time, pass `duration="elapsed"` and `grain="visit"`.
    """
    return compute_time_profile(
        to_grain(filter_by_top_reps(entries, n), grain), Duration(duration).minutes()
    )


def compute_value_profile(df: DataFrame) -> DataFrame:
    """Compute each rep's daily value profile. `df` must have `date` and `total_value_sold` columns."""
    profile = _group_daily_totals_by_rep(df, col("total_value_sold")).agg(
        rounded_quotient(F.sum("daily"), count("*")).alias("avg_daily_value_sold"),
        count("date").alias("total_days_worked"),
        F.min("daily").alias("min_daily_value"),
        F.max("daily").alias("max_daily_value"),
    )
    return profile.orderBy(*ranking_order("avg_daily_value_sold", REP_KEY))


def compute_time_profile(df: DataFrame, minutes: Column) -> DataFrame:
    """Compute each rep's daily time profile, ignoring null minutes. `df` must have a `date` column."""
    profile = _group_daily_totals_by_rep(df, minutes).agg(
        rounded_quotient(F.sum("daily"), count("*")).alias("avg_daily_minutes"),
        rounded_quotient(F.sum("daily"), count("*") * 60).alias("avg_daily_hours"),
        count("date").alias("total_days_worked"),
        F.min("daily").cast("decimal(19,0)").alias("min_daily_minutes"),
        F.max("daily").cast("decimal(19,0)").alias("max_daily_minutes"),
    )
    return profile.orderBy(*ranking_order("avg_daily_minutes", REP_KEY))


def _group_daily_totals_by_rep(df: DataFrame, measure: Column):
    daily_totals = df.groupBy(*REP_KEY, "date").agg(F.sum(measure).alias("daily"))
    return filter_not_null(daily_totals, "daily").groupBy(*REP_KEY)
