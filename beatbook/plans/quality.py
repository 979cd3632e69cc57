"""Data quality audits of the entries, and the master data derived from them."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.jobs import cleaning, derived_tables
from beatbook.operators import daily, directories, identity, pricing, quality, visits
from beatbook.plans.sql import (
    ENTRY_COLUMNS,
    UPDATED_ENTRIES_SQL,
    normalize_text_sql,
    with_entry_ctes,
    typed_entries_sql,
)
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries, read_table


def entry_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that silently affect the reports, by rep and issue type."""
    return quality.entry_quality_audit(read_entries(spark, data_dir))


ENTRY_QUALITY_AUDIT_SQL = with_entry_ctes("""
    SELECT sales_rep_id, count(*) AS entries,
        count(*) FILTER (coalesce(trim(sales_rep, ' '), '') = '') AS unnamed,
        count(*) - count(customer_id) AS no_customer,
        count(*) - count(text_in) AS no_checkin,
        count(*) - count(text_out) AS no_checkout,
        count(*) FILTER (text_in IS NOT NULL AND checkin_time IS NULL
            OR text_out IS NOT NULL AND checkout_time IS NULL) AS unreadable_time,
        count(*) FILTER (minutes < 0) AS negative_duration,
        count(*) FILTER (checkout_time::DATE > date) AS overnight,
        count(*) FILTER ((sku_name IS NULL) <> (unit_sold IS NULL)
            OR (sku_name IS NULL) <> (total_value_sold IS NULL)) AS partial_sale,
        count(*) FILTER (sign(unit_sold) <> sign(total_value_sold)) AS sign_mismatch
    FROM entries JOIN (
        SELECT entry_id, checkin_time AS text_in, checkout_time AS text_out FROM visit_entries) USING (entry_id)
    GROUP BY 1""")


def resubmitted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries resubmitted under a new id, write the result, and return the dropped duplicates."""
    return derived_tables.remove_resubmissions(
        read_entries(spark, data_dir), scratch_path(spark, "tables")
    )


RESUBMITTED_ENTRIES_SQL = f"""
    SELECT entry_id, first(entry_id) OVER copies AS original_entry_id, row_number() OVER copies AS copy_number,
        sales_rep_id, total_value_sold
    FROM visit_entries WINDOW copies AS (PARTITION BY {", ".join(quality.CONTENT_COLUMNS)} ORDER BY entry_id)
    QUALIFY copy_number > 1"""


def ledger_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger value with the summary value for each rep and day."""
    return normalize_numeric_types(
        daily.ledger_summary_reconciliation(read_entries(spark, data_dir))
    )


LEDGER_SUMMARY_RECONCILIATION_SQL = with_entry_ctes(
    """
    SELECT sales_rep_id, date, sum(value)::DOUBLE AS summary_value,
        sum(if(listed, value, 0))::DOUBLE AS ledger_value, sum(least(value, 0))::DOUBLE AS negative_value,
        sum(if(listed, 0, greatest(value, 0)))::DOUBLE AS unlisted_value,
        count(*) FILTER (NOT listed) AS excluded_entries
    FROM (SELECT *, total_value_sold AS value, entry_id IN (SELECT entry_id FROM sales) AS listed FROM entries)
    WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2"""
)


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that began while the same rep was still checked in elsewhere."""
    return visits.overlapping_visits(read_entries(spark, data_dir))


OVERLAPPING_VISITS_SQL = with_entry_ctes(
    """
    SELECT visit_id, sales_rep_id, customer_id, checkin_time, checkout_time,
        max(checkout_time) OVER (PARTITION BY sales_rep_id ORDER BY checkin_time, checkout_time, visit_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
        date_diff('minute', checkin_time, least(checkout_time, busy_until)) AS overlap_minutes
    FROM visits WHERE sales_rep_id IS NOT NULL AND minutes > 0 QUALIFY checkin_time < busy_until"""
)


def unusual_rep_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each rep's daily sales value. A single outlier day can decide a ranking."""
    return normalize_numeric_types(
        quality.unusual_rep_days(read_entries(spark, data_dir))
    )


UNUSUAL_REP_DAYS_SQL = with_entry_ctes(
    """
    WITH days AS (
        SELECT sales_rep_id, date, (100 * sum(total_value_sold))::DOUBLE AS cents FROM entries
        WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL AND total_value_sold IS NOT NULL GROUP BY 1, 2),
    centred AS (SELECT *, median(cents) OVER (PARTITION BY sales_rep_id) AS usual FROM days),
    scaled AS (
        SELECT *, median(abs(cents - usual)) OVER rep AS spread, count(*) OVER rep AS worked
        FROM centred WINDOW rep AS (PARTITION BY sales_rep_id))
    SELECT sales_rep_id, date, cents / 100 AS daily_value, usual / 100 AS median_value,
        spread / 100 AS median_deviation, (cents - usual) / spread AS score
    FROM scaled WHERE worked >= 10 AND spread > 0 AND abs(cents - usual) > 5 * spread"""
)


def sku_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from their SKU's monthly median, which suggests a data entry error."""
    return pricing.sku_price_outliers(read_entries(spark, data_dir))


_PRICED_SALES = """
    WITH priced AS (
        SELECT *, (total_value_sold::DECIMAL(30, 2) * 1000)::HUGEINT AS v,
            (unit_sold::DECIMAL(30, 3) * 1000)::HUGEINT AS q,
            row_number() OVER (PARTITION BY sku_name, month ORDER BY v / q) AS place,
            count(*) OVER (PARTITION BY sku_name, month) AS n
        FROM sales)
    SELECT s.*, a.v * b.q + b.v * a.q AS top, 2 * a.q * b.q AS bottom,
        s.n >= 5 AND (s.v * bottom > 3 * s.q * top OR 3 * s.v * bottom < s.q * top) AS is_outlier
    FROM priced s
    JOIN (FROM priced WHERE place = (n + 1) // 2) a USING (sku_name, month)
    JOIN (FROM priced WHERE place = n // 2 + 1) b USING (sku_name, month)"""

SKU_PRICE_OUTLIERS_SQL = with_entry_ctes(f"""
    SELECT entry_id, sales_rep_id, sku_name, month, v / q AS unit_price, top / bottom AS median_price
    FROM ({_PRICED_SALES}) WHERE is_outlier""")


def rep_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's monthly discount rate and discount value relative to median SKU prices."""
    return normalize_numeric_types(
        pricing.rep_discount_depth(read_entries(spark, data_dir))
    )


REP_DISCOUNT_DEPTH_SQL = with_entry_ctes(f"""
    SELECT sales_rep_id, month, count(*) AS sale_count, count(*) FILTER (cents < usual) AS discounted_sales,
        sum(cents) / 100 AS value, sum(usual) / 100 AS value_at_usual_price,
        sum(usual - cents) / 100 AS discount_value, sum(usual - cents) / nullif(sum(usual), 0) AS discount_rate
    FROM (SELECT *, v // 10 AS cents, (q * top + 5 * bottom) // (10 * bottom) AS usual FROM ({_PRICED_SALES}))
    WHERE sales_rep_id IS NOT NULL AND NOT is_outlier GROUP BY 1, 2""")


def rep_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every name recorded for each rep id, since multiple names split a rep in the rankings."""
    return directories.rep_directory(read_entries(spark, data_dir))


REP_DIRECTORY_SQL = with_entry_ctes(
    """
    SELECT sales_rep_id, sales_rep, count(*) AS entries,
        min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin,
        count(*) OVER (PARTITION BY sales_rep_id) AS names_for_id,
        count(*) OVER (PARTITION BY sales_rep) AS ids_for_name,
        1 = row_number() OVER (
            PARTITION BY sales_rep_id ORDER BY max(checkin_time) DESC NULLS LAST, count(*) DESC, sales_rep
        ) AS is_current
    FROM entries WHERE sales_rep_id IS NOT NULL AND trim(sales_rep, ' ') <> '' GROUP BY 1, 2"""
)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current record per customer, with its main rep and lifetime totals, and read it back."""
    entries = read_entries(spark, data_dir)
    output_dir = scratch_path(spark, "tables")
    return normalize_numeric_types(
        derived_tables.build_customer_directory(entries, output_dir)
    )


CUSTOMER_DIRECTORY_SQL = with_entry_ctes("""
    SELECT customer_id,
        first(customer_code ORDER BY checkin_time DESC NULLS LAST, entry_id DESC)
            FILTER (trim(customer_code, ' ') <> '') AS customer_code,
        first(customer_name ORDER BY checkin_time DESC NULLS LAST, entry_id DESC)
            FILTER (trim(customer_name, ' ') <> '') AS customer_name,
        count(DISTINCT (sales_rep_id, checkin_time, checkout_time)) AS visits, any_value(main) AS main_rep_id,
        min(date) AS first_visit_date, max(date) AS last_visit_date, sum(total_value_sold)::DOUBLE AS total_value
    FROM entries LEFT JOIN (
        SELECT customer_id, sales_rep_id AS main FROM visits WHERE sales_rep_id IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, main) = 1) USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY 1""")


def sku_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map SKU names that differ only in case or whitespace to a canonical spelling."""
    return normalize_numeric_types(
        directories.sku_spelling_groups(read_entries(spark, data_dir))
    )


SKU_SPELLING_GROUPS_SQL = f"""
    SELECT sku_name, folded_name,
        first(sku_name) OVER (PARTITION BY folded_name ORDER BY count(*) DESC, sku_name) AS preferred_name,
        count(*) AS entries, count(*) OVER (PARTITION BY folded_name) AS spellings,
        (sum(sum(total_value_sold)) OVER (PARTITION BY folded_name))::DOUBLE AS group_value
    FROM (SELECT *, {normalize_text_sql("sku_name")} AS folded_name FROM visit_entries) WHERE folded_name <> '' GROUP BY 1, 2"""


def near_duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names with an edit distance of one, which may be shops registered twice."""
    return identity.near_duplicate_customer_names(read_entries(spark, data_dir))


NEAR_DUPLICATE_CUSTOMER_NAMES_SQL = f"""
    WITH names AS (
        SELECT {normalize_text_sql("customer_name")} AS name, min(customer_id) AS id FROM visit_entries
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING name <> ''),
    cuts AS (
        SELECT name, left(name, i) AS head, substr(name, i + 2) AS tail
        FROM (SELECT name, unnest(range(length(name))) AS i FROM names)),
    pairs AS (
        SELECT x.name AS name_a, y.name AS name_b FROM cuts x JOIN cuts y USING (head, tail) WHERE x.name < y.name
        UNION SELECT least(x.name, y.name), greatest(x.name, y.name)
        FROM cuts x JOIN names y ON y.name = head || tail)
    SELECT name_a, name_b, a.id AS customer_id_a, b.id AS customer_id_b
    FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids linked transitively by shared codes or names to one shop, with its total value."""
    return normalize_numeric_types(
        identity.customer_identity_groups(read_entries(spark, data_dir))
    )


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE known AS (FROM visit_entries WHERE customer_id IS NOT NULL),
    labels AS (
        SELECT customer_id, 'code' AS kind, {normalize_text_sql("customer_code")} AS label FROM known
        UNION SELECT customer_id, 'name', {normalize_text_sql("customer_name")} FROM known),
    links AS (
        SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
        FROM labels x JOIN labels y USING (kind, label) WHERE label <> ''),
    reached(customer_id, other) AS (
        SELECT customer_id, customer_id FROM known UNION SELECT customer_id, b FROM reached JOIN links ON a = other)
    SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
        (sum(sum(total_value_sold)) OVER (PARTITION BY group_id))::DOUBLE AS group_value
    FROM known JOIN (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY 1) USING (customer_id)
    GROUP BY 1, 2"""


def build_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write updated entries with canonical names and ids, quarantine duplicates and price outliers; return both."""
    output_dir = scratch_path(spark, "tables")
    cleaning.build_clean_entries(
        read_entries(spark, data_dir),
        read_table(spark, data_dir, "entry_updates"),
        output_dir,
    )
    return cleaning.read_entries_with_status(spark, output_dir)


def _substitute_source_table(table: str, query: str) -> str:
    return f"({query.replace('visit_entries', table)})"


_VERDICTS = f"""(
    SELECT entry_id, 'copy' AS status, * EXCLUDE (entry_id) FROM merged ANTI JOIN originals USING (entry_id)
    UNION ALL
    SELECT entry_id,
        if(entry_id IN (SELECT entry_id FROM {_substitute_source_table("unified", SKU_PRICE_OUTLIERS_SQL)}), 'price_outlier', 'clean'),
        * EXCLUDE (entry_id)
    FROM unified)"""

BUILD_CLEAN_ENTRIES_SQL = f"""
    WITH merged AS (SELECT {ENTRY_COLUMNS} FROM ({UPDATED_ENTRIES_SQL})),
    originals AS (FROM merged ANTI JOIN {_substitute_source_table("merged", RESUBMITTED_ENTRIES_SQL)} USING (entry_id)),
    unified AS (
        SELECT e.* REPLACE (coalesce(preferred_name, e.sku_name) AS sku_name,
            coalesce(r.sales_rep, e.sales_rep) AS sales_rep, group_id AS customer_id)
        FROM originals e
        LEFT JOIN {_substitute_source_table("originals", SKU_SPELLING_GROUPS_SQL)} s ON s.sku_name = e.sku_name
        LEFT JOIN {_substitute_source_table("originals", REP_DIRECTORY_SQL)} r ON r.sales_rep_id = e.sales_rep_id AND is_current
        LEFT JOIN {_substitute_source_table("originals", CUSTOMER_IDENTITY_GROUPS_SQL)} c ON c.customer_id = e.customer_id)
    {typed_entries_sql(_VERDICTS)}"""
