"""Sales rep and visit queries: performance, time utilization and territories."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.jobs import derived_tables
from beatbook.operators import beats, overview, reps, territories, visits
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries


def build_visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits (duration, basket totals and outcome) partitioned by check-in date, and read the table back."""
    table = derived_tables.build_visit_table(
        read_entries(spark, data_dir), scratch_path(spark, "tables")
    )
    return normalize_numeric_types(table.drop("date"))


BUILD_VISIT_TABLE_SQL = with_entry_ctes(
    """
    SELECT * EXCLUDE (date, month) REPLACE (quantity::DOUBLE AS quantity, value::DOUBLE AS value) FROM visits"""
)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales totals for every combination of month, rep and SKU, with all subtotals."""
    return normalize_numeric_types(overview.sales_cube(read_entries(spark, data_dir)))


SALES_CUBE_SQL = with_entry_ctes("""
    SELECT grouping(month) = 0 AS by_month, grouping(sales_rep_id) = 0 AS by_rep, grouping(sku_name) = 0 AS by_sku,
        month, sales_rep_id, sku_name, count(*) AS entries, sum(unit_sold)::DOUBLE AS quantity,
        sum(total_value_sold)::DOUBLE AS value, count(DISTINCT customer_id) AS customers
    FROM entries GROUP BY CUBE (month, sales_rep_id, sku_name) HAVING count(*) > 0""")


def approx_overview_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, and use them to estimate overview metrics by day, week and month."""
    sketches = derived_tables.build_daily_sketches(
        read_entries(spark, data_dir), scratch_path(spark, "tables")
    )
    return overview.overview_by_period(sketches)


def monthly_rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps by monthly sales value, with the rank change from the previous month."""
    return normalize_numeric_types(
        reps.monthly_rep_leaderboard(read_entries(spark, data_dir))
    )


MONTHLY_REP_LEADERBOARD_SQL = with_entry_ctes(
    """
    WITH ranked AS (
        SELECT month, sales_rep_id, sum(total_value_sold) AS value,
            row_number() OVER (PARTITION BY month ORDER BY value DESC, sales_rep_id) AS rank,
            sum(value) OVER (PARTITION BY month) AS whole
        FROM entries WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL AND total_value_sold IS NOT NULL
        GROUP BY 1, 2)
    SELECT r.month, r.sales_rep_id, r.value::DOUBLE AS value, r.rank,
        if(r.whole > 0, r.value / r.whole, NULL) AS value_share,
        p.rank AS previous_rank, p.rank - r.rank AS places_gained
    FROM ranked r LEFT JOIN ranked p ON p.sales_rep_id = r.sales_rep_id AND p.month = r.month - INTERVAL 1 MONTH"""
)


def top_skus_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's top ten SKUs by sales value, with their share of the rep's total."""
    return normalize_numeric_types(reps.top_skus_per_rep(read_entries(spark, data_dir)))


TOP_SKUS_PER_REP_SQL = """
    SELECT sales_rep_id, row_number() OVER (PARTITION BY sales_rep_id ORDER BY worth DESC, sku_name) AS rank,
        sku_name, worth::DOUBLE AS value, quantity, buyers, if(whole > 0, worth / whole, NULL) AS value_share
    FROM (
        SELECT sales_rep_id, sku_name, sum(total_value_sold) AS worth, sum(unit_sold)::DOUBLE AS quantity,
            count(DISTINCT customer_id) FILTER (total_value_sold > 0) AS buyers,
            sum(worth) OVER (PARTITION BY sales_rep_id) AS whole
        FROM visit_entries WHERE sales_rep_id IS NOT NULL AND sku_name IS NOT NULL AND total_value_sold IS NOT NULL
        GROUP BY 1, 2)
    QUALIFY rank <= 10"""


def rep_field_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rep's day into on-site and between-visit minutes, without double-counting overlaps."""
    return visits.rep_field_time(read_entries(spark, data_dir))


REP_FIELD_TIME_SQL = with_entry_ctes("""
    WITH steps AS (
        SELECT sales_rep_id, date, unnest([checkin_time, checkout_time]) AS moment, unnest([1, -1]) AS step
        FROM entries WHERE sales_rep_id IS NOT NULL AND minutes >= 0),
    spells AS (
        SELECT sales_rep_id, date, moment, sum(sum(step)) OVER in_order > 0 AS on_site,
            coalesce(date_diff('minute', moment, lead(moment) OVER in_order), 0) AS minutes
        FROM steps GROUP BY 1, 2, 3 WINDOW in_order AS (PARTITION BY sales_rep_id, date ORDER BY moment))
    SELECT sales_rep_id, date, count(*) FILTER (NOT on_site) AS stretches,
        min(moment) AS first_checkin, max(moment) AS last_checkout,
        sum(if(on_site, minutes, 0))::BIGINT AS on_site_minutes,
        sum(if(on_site, 0, minutes))::BIGINT AS between_minutes, max(if(on_site, 0, minutes)) AS longest_gap_minutes
    FROM spells GROUP BY 1, 2""")


def rep_rolling_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and month-to-date sales value for each rep and working day."""
    return normalize_numeric_types(
        reps.rep_rolling_value(read_entries(spark, data_dir))
    )


REP_ROLLING_VALUE_SQL = with_entry_ctes(
    """
    WITH days AS (
        SELECT sales_rep_id, date, month, coalesce(sum(total_value_sold), 0) AS value FROM entries
        WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
    SELECT sales_rep_id, d.date, d.value::DOUBLE AS daily_value,
        (sum(e.value) FILTER (d.date - e.date < 7))::DOUBLE AS value_7d,
        (sum(e.value) FILTER (d.date - e.date < 28))::DOUBLE AS value_28d,
        count(*) FILTER (d.date - e.date < 28) AS days_worked_28d, value_28d / days_worked_28d AS avg_daily_value_28d,
        (sum(e.value) FILTER (e.month = d.month))::DOUBLE AS month_to_date_value
    FROM days d JOIN days e USING (sales_rep_id) WHERE e.date <= d.date GROUP BY 1, 2, 3"""
)


def rep_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly productivity metrics per rep: visits, strike rate, order size and value per hour."""
    return normalize_numeric_types(
        reps.rep_monthly_scorecard(read_entries(spark, data_dir))
    )


REP_MONTHLY_SCORECARD_SQL = with_entry_ctes(
    """
    SELECT *, value / nullif(productive_visits, 0) AS value_per_productive_visit,
        60 * value / nullif(minutes, 0) AS value_per_hour
    FROM (
        SELECT sales_rep_id, month, count(DISTINCT date) AS days_worked, count(*) AS visits,
            count(DISTINCT customer_id) AS customers, count(*) FILTER (productive) AS productive_visits,
            productive_visits / count(*) AS strike_rate, coalesce(sum(value), 0)::DOUBLE AS value,
            sum(if(minutes > 0, minutes, 0))::BIGINT AS minutes
        FROM visits WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)"""
)


def conversion_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit-to-sale conversion rate by check-in weekday and hour."""
    return normalize_numeric_types(
        visits.conversion_by_weekday_hour(read_entries(spark, data_dir))
    )


CONVERSION_BY_WEEKDAY_HOUR_SQL = with_entry_ctes("""
    SELECT isodow(date) AS weekday, hour(checkin_time) AS hour, count(*) AS visits,
        count(*) FILTER (productive) AS productive_visits, productive_visits / count(*) AS strike_rate,
        coalesce(sum(value), 0)::DOUBLE AS value, avg(minutes) FILTER (minutes >= 0) AS avg_minutes
    FROM visits WHERE date IS NOT NULL GROUP BY 1, 2""")


def approx_visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate visit duration quantiles per rep and overall."""
    return overview.visit_quantiles(read_entries(spark, data_dir))


def visit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five random visits per rep and month for supervisors to audit."""
    return visits.visit_audit_sample(read_entries(spark, data_dir))


def rep_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each rep's previously visited customers who were revisited in each month."""
    return beats.rep_monthly_coverage(read_entries(spark, data_dir))


REP_MONTHLY_COVERAGE_SQL = with_entry_ctes("""
    WITH calls AS (
        SELECT DISTINCT sales_rep_id, customer_id, month FROM entries
        WHERE sales_rep_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL),
    standing AS (
        SELECT sales_rep_id, m.month, bool_or(c.month = m.month) AS now, bool_or(c.month < m.month) AS earlier
        FROM (SELECT DISTINCT sales_rep_id, month FROM calls) m JOIN calls c USING (sales_rep_id)
        GROUP BY sales_rep_id, m.month, customer_id)
    SELECT sales_rep_id, month, count(*) FILTER (earlier) AS known_customers,
        count(*) FILTER (earlier AND now) AS revisited_customers,
        count(*) FILTER (now AND NOT earlier) AS new_customers,
        revisited_customers / nullif(known_customers, 0) AS coverage
    FROM standing GROUP BY 1, 2""")


def rep_beat_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each rep's route from visit history: every regular customer's usual weekday, interval and due date."""
    return normalize_numeric_types(beats.rep_beat_plan(read_entries(spark, data_dir)))


REP_BEAT_PLAN_SQL = with_entry_ctes("""
    WITH days AS (
        SELECT sales_rep_id, customer_id, date, isodow(date) AS weekday,
            date - lag(date) OVER (PARTITION BY sales_rep_id, customer_id ORDER BY date) AS gap,
            count(*) OVER (PARTITION BY sales_rep_id, customer_id, isodow(date)) AS alike
        FROM (SELECT DISTINCT sales_rep_id, customer_id, date FROM entries)
        WHERE sales_rep_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL)
    SELECT sales_rep_id, customer_id, count(*) AS visit_days,
        first(weekday ORDER BY alike DESC, weekday) AS usual_weekday, max(alike) / count(*) AS weekday_share,
        median(gap) AS median_gap_days, max(date) AS last_visit_date,
        if(median(gap) > DATE '9999-12-31' - max(date), NULL, max(date) + ceil(median(gap))::INT) AS next_due_date
    FROM days GROUP BY 1, 2 HAVING count(*) >= 3""")


def rep_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reps into territories based on shared customers."""
    return territories.rep_territories(read_entries(spark, data_dir))


REP_TERRITORIES_SQL = """
    WITH RECURSIVE served AS (
        SELECT DISTINCT sales_rep_id, customer_id FROM visit_entries WHERE sales_rep_id IS NOT NULL),
    links AS (
        SELECT x.sales_rep_id AS a, y.sales_rep_id AS b FROM served x JOIN served y USING (customer_id)
        WHERE a <> b GROUP BY 1, 2 HAVING count(*) >= 3),
    reached(sales_rep_id, other) AS (
        SELECT sales_rep_id, sales_rep_id FROM served
        UNION SELECT sales_rep_id, b FROM reached JOIN links ON a = other),
    members AS (SELECT sales_rep_id, min(other) AS territory_id, count(*) AS territory_reps FROM reached GROUP BY 1)
    SELECT members.*, (SELECT count(*) FROM links WHERE a = sales_rep_id) AS linked_reps, territory_customers
    FROM members JOIN (
        SELECT territory_id, count(DISTINCT customer_id) AS territory_customers
        FROM served JOIN members USING (sales_rep_id) GROUP BY 1) USING (territory_id)"""
