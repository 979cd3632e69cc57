"""Customer value, retention and similarity queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.operators import customers, similarity
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.tables import read_entries

# The day after the reporting period.
AS_OF = date(2024, 4, 1)


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales value and classify them as A, B or C by cumulative share."""
    return normalize_numeric_types(
        customers.customer_abc_classes(read_entries(spark, data_dir))
    )


CUSTOMER_ABC_CLASSES_SQL = """
    SELECT customer_id, worth::DOUBLE AS total_value, rank, so_far / whole AS cumulative_share,
        CASE WHEN so_far - worth < 0.80 * whole THEN 'A' WHEN so_far - worth < 0.95 * whole THEN 'B' ELSE 'C' END
            AS abc_class
    FROM (
        SELECT customer_id, sum(total_value_sold) AS worth, row_number() OVER best_first AS rank,
            sum(worth) OVER best_first AS so_far, sum(worth) OVER () AS whole
        FROM visit_entries WHERE customer_id IS NOT NULL GROUP BY 1 HAVING worth > 0
        WINDOW best_first AS (ORDER BY worth DESC, customer_id))"""


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return normalize_numeric_types(
        customers.customer_rfm_scores(read_entries(spark, data_dir), as_of)
    )


CUSTOMER_RFM_SCORES_SQL = with_entry_ctes(f"""
    SELECT customer_id, DATE '{AS_OF}' - max(date) AS recency_days, count(DISTINCT date) AS purchase_days,
        sum(total_value_sold)::DOUBLE AS purchase_value,
        1 + 5 * (rank() OVER (ORDER BY max(date)) - 1) // count(*) OVER () AS recency_score,
        1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER () AS frequency_score,
        1 + 5 * (rank() OVER (ORDER BY sum(total_value_sold)) - 1) // count(*) OVER () AS value_score
    FROM purchases WHERE date < DATE '{AS_OF}' GROUP BY 1""")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return normalize_numeric_types(
        customers.customer_cohort_retention(read_entries(spark, data_dir))
    )


CUSTOMER_COHORT_RETENTION_SQL = with_entry_ctes("""
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
        sum(total_value_sold)::DOUBLE AS value
    FROM purchases JOIN (
        SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
        FROM purchases GROUP BY 1) USING (customer_id)
    GROUP BY 1, 2, 3""")


def overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find regular customers who are well past their usual purchase interval, with the last rep to sell to them."""
    return normalize_numeric_types(
        customers.overdue_customers(read_entries(spark, data_dir), as_of)
    )


OVERDUE_CUSTOMERS_SQL = with_entry_ctes(f"""
    WITH days AS (
        SELECT customer_id, date, last(sales_rep_id ORDER BY checkin_time, entry_id) AS rep,
            date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
        FROM purchases WHERE date < DATE '{AS_OF}' GROUP BY 1, 2),
    buyers AS (
        SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap_days,
            max(date) AS last_purchase_date, DATE '{AS_OF}' - max(date) AS days_since,
            last(rep ORDER BY date) AS last_rep_id
        FROM days GROUP BY 1)
    SELECT *, (
        SELECT count(DISTINCT date) FROM entries
        WHERE customer_id = buyers.customer_id AND date > last_purchase_date AND date < DATE '{AS_OF}'
    ) AS days_visited_since
    FROM buyers WHERE purchase_days >= 4 AND days_since > 2 * median_gap_days""")


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar customers for each customer, based on the set of SKUs purchased."""
    return normalize_numeric_types(
        similarity.similar_customers(read_entries(spark, data_dir))
    )
