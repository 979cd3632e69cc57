"""Product queries: sales trends, customer reach, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.operators import baskets, returns, skus, trade
from beatbook.plans.sql import normalize_text_sql, with_entry_ctes, typed_entries_sql
from beatbook.sources.tables import read_entries


def sku_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly quantity and value per SKU, with week-over-week change and a moving average."""
    return normalize_numeric_types(skus.sku_weekly_trend(read_entries(spark, data_dir)))


SKU_WEEKLY_TREND_SQL = with_entry_ctes(
    """
    WITH calendar AS (
        SELECT sku_name, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
        FROM entries WHERE sku_name IS NOT NULL AND date IS NOT NULL GROUP BY 1),
    series AS (
        SELECT sku_name, week, coalesce(sum(unit_sold), 0)::DOUBLE AS quantity,
            coalesce(sum(total_value_sold), 0) AS worth
        FROM calendar LEFT JOIN entries USING (sku_name, week) GROUP BY 1, 2)
    SELECT sku_name, week, quantity, worth::DOUBLE AS value,
        if(lag(worth) OVER recent > 0, worth / lag(worth) OVER recent, NULL) AS value_ratio,
        avg(worth) OVER recent AS avg_value_4w
    FROM series WINDOW recent AS (PARTITION BY sku_name ORDER BY week ROWS 3 PRECEDING)"""
)


def sku_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of visited customers who bought each SKU, with new and retained buyer counts."""
    return skus.sku_monthly_reach(read_entries(spark, data_dir))


SKU_MONTHLY_REACH_SQL = with_entry_ctes("""
    WITH habits AS (
        SELECT sku_name, list(DISTINCT month) AS months FROM sales
        WHERE customer_id IS NOT NULL GROUP BY sku_name, customer_id)
    SELECT sku_name, month, count(*) AS buyers, count(*) FILTER (month = list_min(months)) AS new_buyers,
        count(*) FILTER (list_contains(months, (month - INTERVAL 1 MONTH)::DATE)) AS kept_buyers,
        customers_visited, count(*) / customers_visited AS reach
    FROM (SELECT *, unnest(months) AS month FROM habits)
    JOIN (SELECT month, count(DISTINCT customer_id) AS customers_visited FROM entries GROUP BY 1) USING (month)
    GROUP BY sku_name, month, customers_visited""")


def sku_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SKU's month-over-month change in value into price and volume effects."""
    return normalize_numeric_types(
        skus.sku_price_volume_bridge(read_entries(spark, data_dir))
    )


SKU_PRICE_VOLUME_BRIDGE_SQL = with_entry_ctes(
    """
    WITH months AS (
        SELECT sku_name, month, sum(unit_sold)::DOUBLE AS quantity, sum(total_value_sold)::DOUBLE AS value,
            value / quantity AS avg_price
        FROM sales GROUP BY 1, 2)
    SELECT m.*, m.avg_price / p.avg_price AS price_index, m.quantity / p.quantity AS volume_index,
        m.quantity * p.avg_price AS value_at_previous_price
    FROM months m LEFT JOIN months p ON p.sku_name = m.sku_name AND p.month = m.month - INTERVAL 1 MONTH"""
)


def sku_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text SKU names into brands and products across pack sizes and offers, ranked by value."""
    return normalize_numeric_types(
        skus.sku_product_families(read_entries(spark, data_dir))
    )


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each SKU name into brand, product, unit size and offer flag, and include its totals."""
    return normalize_numeric_types(skus.sku_catalog(read_entries(spark, data_dir)))


def sku_stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely depot stockouts: consecutive trading days with no regional sales of a normally steady SKU."""
    return normalize_numeric_types(
        trade.sku_stockout_runs(read_entries(spark, data_dir, "region_entries"))
    )


SKU_STOCKOUT_RUNS_SQL = with_entry_ctes(
    """
    WITH days AS (SELECT sku_name, date, sum(total_value_sold) AS worth FROM sales GROUP BY 1, 2),
    grid AS (
        SELECT *, count(worth) OVER by_date AS run, lead(date) OVER by_date AS next_date,
            count(*) OVER lead_in AS known, count(worth) OVER lead_in AS sold, sum(worth) OVER lead_in AS usual
        FROM (SELECT DISTINCT sku_name FROM days) CROSS JOIN (SELECT DISTINCT date FROM days)
        LEFT JOIN days USING (sku_name, date)
        WINDOW by_date AS (PARTITION BY sku_name ORDER BY date),
            lead_in AS (PARTITION BY sku_name ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
    SELECT sku_name, min(date) AS start_date, max(date) AS end_date, count(*) AS trading_days,
        first(sold ORDER BY date) AS lead_in_days_sold, last(next_date ORDER BY date) AS back_on,
        first(usual ORDER BY date) * count(*) / 20 AS lost_value
    FROM grid WHERE worth IS NULL GROUP BY sku_name, run
    HAVING trading_days >= 4 AND lead_in_days_sold >= 15 AND min(known) = 20""",
    typed_entries_sql("region_entries"),
)


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's regional sales uplift in offer weeks, net of cannibalization of its regular packs."""
    return trade.offer_uplift(read_entries(spark, data_dir, "region_entries"))


OFFER_UPLIFT_SQL = with_entry_ctes(
    f"""
    WITH named AS (
        SELECT *, regexp_matches(name, '{trade.DEAL_PATTERN}') AS is_deal,
            trim(regexp_replace(name, '(?s)({trade.DEAL_PATTERN}| [0-9]).*', ''), ' ') AS product
        FROM (SELECT week, total_value_sold AS worth, {normalize_text_sql("sku_name")} AS name FROM sales))
    SELECT product, count(DISTINCT week) FILTER (running) AS offer_weeks,
        count(DISTINCT week) FILTER (NOT running) AS base_weeks,
        sum(worth) FILTER (NOT running) / base_weeks AS base_value,
        sum(worth) FILTER (is_deal) / offer_weeks AS offer_value,
        sum(if(running AND NOT is_deal, worth, 0)) / offer_weeks AS plain_value,
        base_value - plain_value AS plain_loss, offer_value - plain_loss AS net_uplift
    FROM (SELECT *, bool_or(is_deal) OVER (PARTITION BY product, week) AS running FROM named)
    WHERE product <> '' GROUP BY 1 HAVING offer_weeks > 0""",
    typed_entries_sql("region_entries"),
)


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest prior sale of that SKU to the customer, and to the rep who made it."""
    return normalize_numeric_types(
        returns.returns_matched_to_sales(read_entries(spark, data_dir))
    )


RETURNS_MATCHED_TO_SALES_SQL = with_entry_ctes(
    """
    SELECT r.entry_id, -r.unit_sold::DOUBLE AS returned_quantity, s.entry_id AS sale_entry_id,
        s.sales_rep_id AS sale_rep_id, s.total_value_sold / s.unit_sold AS sale_unit_price,
        r.date - s.date AS days_since_sale
    FROM entries r LEFT JOIN sales s
        ON s.customer_id = r.customer_id AND s.sku_name = r.sku_name AND s.checkin_time < r.checkin_time
    WHERE r.unit_sold < 0
    QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY s.checkin_time DESC, s.entry_id DESC) = 1"""
)


def rep_return_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's sales net of the returns attributed to them, as a basis for commission."""
    return normalize_numeric_types(
        returns.rep_return_chargebacks(read_entries(spark, data_dir))
    )


REP_RETURN_CHARGEBACKS_SQL = with_entry_ctes(f"""
    SELECT rep AS sales_rep_id, sum(sold)::DOUBLE AS sales_value, count(entry_id) AS returns,
        count(*) FILTER (taker <> rep) AS taken_back_by_others, sum(back)::DOUBLE AS returned_value,
        (sum(sold) - sum(back))::DOUBLE AS net_value, sum(back) / nullif(sum(sold), 0) AS return_rate
    FROM (
        SELECT sale_rep_id AS rep, 0 AS sold, coalesce(abs(total_value_sold), 0) AS back, entry_id,
            sales_rep_id AS taker
        FROM ({RETURNS_MATCHED_TO_SALES_SQL}) JOIN entries USING (entry_id)
        UNION ALL SELECT sales_rep_id, total_value_sold, 0, NULL, NULL FROM sales)
    GROUP BY 1""")

_BASKET_ITEMS = """
    items AS (
        SELECT DISTINCT sku_name,
            min(entry_id) OVER (PARTITION BY sales_rep_id, customer_id, checkin_time, checkout_time) AS basket
        FROM sales)"""


def sku_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of SKUs bought in the same visit, with confidence and lift."""
    return baskets.sku_basket_pairs(read_entries(spark, data_dir))


SKU_BASKET_PAIRS_SQL = with_entry_ctes(f"""
    WITH {_BASKET_ITEMS}, counted AS (SELECT *, count(*) OVER (PARTITION BY sku_name) AS holding FROM items)
    SELECT a.sku_name AS sku_a, b.sku_name AS sku_b, count(*) AS baskets,
        a.holding AS baskets_a, b.holding AS baskets_b,
        count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
        count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.holding * b.holding) AS lift
    FROM counted a JOIN counted b USING (basket) WHERE a.sku_name < b.sku_name
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5""")


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, of any size, among SKUs bought in the same visit, as bundle candidates."""
    return normalize_numeric_types(
        baskets.frequent_sku_sets(read_entries(spark, data_dir))
    )


FREQUENT_SKU_SETS_SQL = with_entry_ctes(f"""
    WITH RECURSIVE {_BASKET_ITEMS}, whole AS (SELECT count(DISTINCT basket) AS n FROM items),
    held(skus, basket) AS (
        SELECT [sku_name], basket FROM items
        UNION ALL
        SELECT list_append(skus, sku_name), basket FROM held JOIN items USING (basket) WHERE sku_name > skus[-1]
        QUALIFY count(*) OVER (PARTITION BY skus, sku_name) >= (SELECT greatest(10, 0.002 * n) FROM whole))
    SELECT skus, len(skus) AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM whole) AS support
    FROM held WHERE len(skus) > 1 GROUP BY 1""")
