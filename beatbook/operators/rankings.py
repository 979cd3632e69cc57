"""Top-N and bottom-N rankings of SKUs, customers and reps.

Null keys form their own group, null totals sort last, and ties are broken by ascending key. Every total
is a sum, so these functions also accept entries pre-aggregated at a finer grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, row_number

from beatbook.functions.text import is_not_blank
from beatbook.functions.times import visit_minutes
from beatbook.operators.entries import filter_by_reps, filter_with_value
from beatbook.operators.visits import Grain, to_grain

REP_KEY = ("sales_rep_id", "sales_rep")

# A top-N result ends up in a single task and may be broadcast, so its size is capped.
MAX_TOP_N = 10_000


def ranking_order(
    metric: str, keys: Sequence[str], ascending: bool = False
) -> list[Column]:
    """Return sort expressions that order by the metric, then by the keys, with nulls last."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return [direction(metric), *map(asc_nulls_last, keys)]


def leaderboard(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    ascending: bool = False,
    **metrics: Column,
) -> DataFrame:
    """Return the first n groups ordered by the first aggregate in `metrics`, without a full sort."""
    if not 1 <= n <= MAX_TOP_N:
        raise ValueError(f"a list has 1 to {MAX_TOP_N} places, not {n}")
    aggregated = df.groupBy(*keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return aggregated.orderBy(
        *ranking_order(next(iter(metrics)), keys, ascending)
    ).limit(n)


def sku_top_by_quantity(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n SKUs by units sold."""
    return leaderboard(entries, ["sku_name"], n, total_unit_sold=F.sum("unit_sold"))


def sku_top_by_value(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n SKUs by sales value."""
    return leaderboard(
        entries, ["sku_name"], n, total_value_sold=F.sum("total_value_sold")
    )


def sku_bottom_by_quantity(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the bottom n SKUs by units sold."""
    return leaderboard(
        entries, ["sku_name"], n, ascending=True, total_unit_sold=F.sum("unit_sold")
    )


def sku_bottom_by_value(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the bottom n SKUs by sales value."""
    return leaderboard(
        entries,
        ["sku_name"],
        n,
        ascending=True,
        total_value_sold=F.sum("total_value_sold"),
    )


def customer_top_by_value(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n customers by purchase value."""
    return leaderboard(
        entries, ["customer_id"], n, total_value_purchased=F.sum("total_value_sold")
    )


def rep_top_by_value(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n rep ids by sales value, regardless of rep name."""
    return leaderboard(
        entries, ["sales_rep_id"], n, total_value_sold=F.sum("total_value_sold")
    )


def rep_top_by_time(
    entries: DataFrame, n: int = 10, grain: str = Grain.ENTRY
) -> DataFrame:
    """Return the top n reps by total visit duration in seconds.

    By default every entry adds its visit's duration, so a visit with five entries counts five times.
    With `grain="visit"` it counts once.
    """
    return rep_top_by_minutes(
        to_grain(filter_by_reps(entries), grain), visit_minutes(), n
    )


def rep_top_by_minutes(df: DataFrame, minutes: Column, n: int = 10) -> DataFrame:
    """Compute `rep_top_by_time` from precomputed durations in minutes."""
    return leaderboard(
        filter_by_reps(df), ["sales_rep_id"], n, total_time_spent=F.sum(minutes) * 60
    )


def top_reps_by_value(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the top n rep (id, name) pairs by sales value, including blank and null ones."""
    return leaderboard(
        filter_with_value(entries), REP_KEY, n, total_sales=F.sum("total_value_sold")
    )


def rep_ranking(entries: DataFrame, n: int = 3) -> DataFrame:
    """Return the top n rep (id, name) pairs by sales value, with transaction count and rank.

    Entries without a value or with a blank rep name are excluded.
    """
    named = filter_with_value(entries).filter(is_not_blank("sales_rep"))
    top = leaderboard(
        named,
        REP_KEY,
        n,
        total_sales=F.sum("total_value_sold"),
        total_transactions=count("*"),
    )
    return top.withColumn(
        "rank",
        row_number().over(Window.orderBy(*ranking_order("total_sales", REP_KEY))),
    )
