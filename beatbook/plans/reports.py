"""Standard reports: top-N rankings, and the top reps' daily profiles, ledger and summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.operators import daily, overview, profiles, rankings
from beatbook.plans.sql import with_entry_ctes, rounded_ratio_sql
from beatbook.sources.tables import read_entries


def sku_top_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by units sold."""
    return normalize_numeric_types(
        rankings.sku_top_by_quantity(read_entries(spark, data_dir))
    )


def sku_top_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by sales value."""
    return normalize_numeric_types(
        rankings.sku_top_by_value(read_entries(spark, data_dir))
    )


def sku_bottom_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten SKUs by units sold."""
    return normalize_numeric_types(
        rankings.sku_bottom_by_quantity(read_entries(spark, data_dir))
    )


def sku_bottom_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten SKUs by sales value."""
    return normalize_numeric_types(
        rankings.sku_bottom_by_value(read_entries(spark, data_dir))
    )


def customer_top_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by purchase value."""
    return normalize_numeric_types(
        rankings.customer_top_by_value(read_entries(spark, data_dir))
    )


def rep_top_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reps by sales value."""
    return normalize_numeric_types(
        rankings.rep_top_by_value(read_entries(spark, data_dir))
    )


def rep_top_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reps by total visit duration in seconds, summed per entry."""
    return rankings.rep_top_by_time(read_entries(spark, data_dir))


def rep_top_by_time_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reps by total visit duration in seconds, counting each visit once."""
    return rankings.rep_top_by_time(read_entries(spark, data_dir), grain="visit")


def rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reps with a non-blank name by sales value, with rank and transaction count."""
    return normalize_numeric_types(rankings.rep_ranking(read_entries(spark, data_dir)))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries with a non-null sales value, and their distinct reps and customers."""
    return overview.dataset_overview(read_entries(spark, data_dir))


def rep_daily_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max daily value and days worked for the top ten reps by value."""
    return normalize_numeric_types(
        profiles.rep_daily_value_profile(read_entries(spark, data_dir))
    )


def rep_daily_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily visit time for the top ten reps by value, measuring durations in whole calendar days."""
    return normalize_numeric_types(
        profiles.rep_daily_time_profile(read_entries(spark, data_dir))
    )


def rep_daily_time_profile_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily visit time for the top ten reps by value, measuring durations in elapsed minutes."""
    entries = read_entries(spark, data_dir)
    return normalize_numeric_types(
        profiles.rep_daily_time_profile(entries, duration="elapsed")
    )


def rep_daily_time_profile_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily visit time for the top ten reps by value, in elapsed minutes, counting each visit once."""
    entries = read_entries(spark, data_dir)
    return normalize_numeric_types(
        profiles.rep_daily_time_profile(entries, duration="elapsed", grain="visit")
    )


def rep_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sale by the top three reps, with its unit price and sequence number within the day."""
    entries = read_entries(spark, data_dir)
    return normalize_numeric_types(
        daily.rep_daily_ledger(entries, broadcast(rankings.rep_ranking(entries, 3)))
    )


def rep_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity, value, SKUs, customers, visits, conversion and minutes per day for the top three reps."""
    entries = read_entries(spark, data_dir)
    return normalize_numeric_types(
        daily.rep_daily_summary(entries, broadcast(rankings.rep_ranking(entries, 3)))
    )


def rep_daily_summary_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary for every rep, with visits and minutes counted once per visit."""
    return normalize_numeric_types(
        daily.rep_daily_summary(read_entries(spark, data_dir), grain="visit")
    )


def _top_ten_sql(key: str, column: str, name: str, direction: str = "DESC") -> str:
    return f"""
    SELECT {key}, sum({column})::DOUBLE AS {name} FROM entries GROUP BY {key}
    ORDER BY sum(entries.{column}) {direction} NULLS LAST, {key} NULLS LAST LIMIT 10"""


def _top_ten_by_time_sql(rows: str) -> str:
    return f"""
    SELECT sales_rep_id, (60 * sum(minutes))::BIGINT AS total_time_spent FROM {rows}
    WHERE sales_rep_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"""


def _ranked_reps_sql(condition: str, places: int) -> str:
    return f"""
    SELECT sales_rep_id, sales_rep, sum(total_value_sold)::DOUBLE AS total_sales, count(*) AS total_transactions,
        row_number() OVER (
            ORDER BY sum(total_value_sold) DESC, sales_rep_id NULLS LAST, sales_rep NULLS LAST) AS rank
    FROM entries WHERE total_value_sold IS NOT NULL AND {condition} GROUP BY 1, 2 QUALIFY rank <= {places}"""


def _top_rep_daily_totals_sql(measure: str, rows: str = "entries") -> str:
    return f"""
    SELECT sales_rep_id, sales_rep, date, sum({measure}) AS daily
    FROM {rows} SEMI JOIN ({_ranked_reps_sql("true", 10)}) USING (sales_rep_id)
    WHERE {measure} IS NOT NULL GROUP BY ALL"""


def _time_profile_sql(minutes: str, rows: str = "entries") -> str:
    return f"""
    SELECT sales_rep_id, sales_rep, {rounded_ratio_sql("sum(daily)", "count(*)")} AS avg_daily_minutes,
        {rounded_ratio_sql("sum(daily)", "60 * count(*)")} AS avg_daily_hours, count(*) AS total_days_worked,
        min(daily)::DOUBLE AS min_daily_minutes, max(daily)::DOUBLE AS max_daily_minutes
    FROM ({_top_rep_daily_totals_sql(minutes, rows)}) GROUP BY 1, 2"""


TOP_TEN_LISTS = {
    "sku_top_by_quantity": _top_ten_sql("sku_name", "unit_sold", "total_unit_sold"),
    "sku_top_by_value": _top_ten_sql(
        "sku_name", "total_value_sold", "total_value_sold"
    ),
    "sku_bottom_by_quantity": _top_ten_sql(
        "sku_name", "unit_sold", "total_unit_sold", "ASC"
    ),
    "sku_bottom_by_value": _top_ten_sql(
        "sku_name", "total_value_sold", "total_value_sold", "ASC"
    ),
    "customer_top_by_value": _top_ten_sql(
        "customer_id", "total_value_sold", "total_value_purchased"
    ),
    "rep_top_by_value": _top_ten_sql(
        "sales_rep_id", "total_value_sold", "total_value_sold"
    ),
    "rep_top_by_time": _top_ten_by_time_sql("entries"),
    "rep_daily_value_profile": f"""
        SELECT sales_rep_id, sales_rep, {rounded_ratio_sql("sum(daily)", "count(*)")} AS avg_daily_value_sold,
            count(date) AS total_days_worked, min(daily)::DOUBLE AS min_daily_value,
            max(daily)::DOUBLE AS max_daily_value
        FROM ({_top_rep_daily_totals_sql("total_value_sold")}) GROUP BY 1, 2""",
    "rep_daily_time_profile": _time_profile_sql("1440 * (checkout_time::DATE - date)"),
}

TOP_REPS = _ranked_reps_sql("trim(sales_rep, ' ') <> ''", 3)

ALL_LEDGERS = f"""
    SELECT sales_rep_id, date,
        row_number() OVER (PARTITION BY sales_rep_id, date ORDER BY checkin_time, entry_id) AS sku_index,
        sku_name AS sku_sold, {rounded_ratio_sql("total_value_sold", "unit_sold")} AS price_per_sku,
        unit_sold::DOUBLE AS quantity_sold, total_value_sold::DOUBLE AS value_sold
    FROM sales WHERE sales_rep_id IS NOT NULL"""

ALL_SUMMARIES = f"""
    SELECT sales_rep_id, date, quantity::DOUBLE AS total_quantity_sold, value::DOUBLE AS total_value_sold,
        skus AS number_of_unique_skus_sold, served AS count_of_unique_customers_served,
        lines AS number_of_visits_made, {rounded_ratio_sql("100 * buyers", "greatest(served, 1)")} AS conversion_percentage,
        coalesce(minutes, 0)::DOUBLE AS total_time_spent_minutes
    FROM (
        SELECT sales_rep_id, date, count(*) AS lines, sum(minutes) AS minutes, sum(unit_sold) AS quantity,
            sum(total_value_sold) AS value, count(DISTINCT sku_name) AS skus, count(DISTINCT customer_id) AS served,
            count(DISTINCT customer_id) FILTER (total_value_sold > 0) AS buyers
        FROM entries WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)"""

SKU_TOP_BY_QUANTITY_SQL = with_entry_ctes(TOP_TEN_LISTS["sku_top_by_quantity"])
SKU_TOP_BY_VALUE_SQL = with_entry_ctes(TOP_TEN_LISTS["sku_top_by_value"])
SKU_BOTTOM_BY_QUANTITY_SQL = with_entry_ctes(TOP_TEN_LISTS["sku_bottom_by_quantity"])
SKU_BOTTOM_BY_VALUE_SQL = with_entry_ctes(TOP_TEN_LISTS["sku_bottom_by_value"])
CUSTOMER_TOP_BY_VALUE_SQL = with_entry_ctes(TOP_TEN_LISTS["customer_top_by_value"])
REP_TOP_BY_VALUE_SQL = with_entry_ctes(TOP_TEN_LISTS["rep_top_by_value"])
REP_TOP_BY_TIME_SQL = with_entry_ctes(TOP_TEN_LISTS["rep_top_by_time"])
REP_TOP_BY_TIME_PER_VISIT_SQL = with_entry_ctes(_top_ten_by_time_sql("visits"))
REP_RANKING_SQL = with_entry_ctes(TOP_REPS)
REP_DAILY_VALUE_PROFILE_SQL = with_entry_ctes(TOP_TEN_LISTS["rep_daily_value_profile"])
REP_DAILY_TIME_PROFILE_SQL = with_entry_ctes(TOP_TEN_LISTS["rep_daily_time_profile"])
REP_DAILY_TIME_PROFILE_ELAPSED_SQL = with_entry_ctes(_time_profile_sql("minutes"))
REP_DAILY_TIME_PROFILE_PER_VISIT_SQL = with_entry_ctes(
    _time_profile_sql(
        "minutes", "(FROM entries SEMI JOIN visits ON visit_id = entry_id)"
    )
)
REP_DAILY_LEDGER_SQL = with_entry_ctes(
    f"FROM ({ALL_LEDGERS}) SEMI JOIN ({TOP_REPS}) USING (sales_rep_id)"
)
REP_DAILY_SUMMARY_SQL = with_entry_ctes(
    f"FROM ({ALL_SUMMARIES}) SEMI JOIN ({TOP_REPS}) USING (sales_rep_id)"
)

DATASET_OVERVIEW_SQL = """
    SELECT count(total_value_sold) AS total_records,
        count(DISTINCT sales_rep_id) FILTER (total_value_sold IS NOT NULL) AS unique_sales_reps,
        count(DISTINCT customer_id) FILTER (total_value_sold IS NOT NULL) AS unique_customers
    FROM visit_entries"""

REP_DAILY_SUMMARY_PER_VISIT_SQL = with_entry_ctes(f"""
    SELECT s.* REPLACE (v.visits AS number_of_visits_made, v.minutes AS total_time_spent_minutes)
    FROM ({ALL_SUMMARIES}) s JOIN (
        SELECT sales_rep_id, date, count(*) AS visits, coalesce(sum(minutes), 0)::DOUBLE AS minutes
        FROM visits GROUP BY 1, 2) v USING (sales_rep_id, date)""")
