"""Shared DuckDB SQL fragments, including the entries, sales, purchases and visits CTEs."""

from beatbook.schema import ENTRY

ENTRY_COLUMNS = ", ".join(ENTRY)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a timestamp, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} [0-9][0-9]?:[0-9][0-9]?')
        AND {expr} NOT LIKE '%/0000 %' THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""


def typed_entries_sql(raw_relation: str) -> str:
    """Build SQL that selects raw entries with their check-in and check-out strings parsed as timestamps."""
    return f"""SELECT * REPLACE ({parse_timestamp_sql("checkin_time")} AS checkin_time,
        {parse_timestamp_sql("checkout_time")} AS checkout_time) FROM {raw_relation}"""


def normalize_text_sql(expr: str) -> str:
    """Build SQL that lowercases a string expression, then collapses and trims its whitespace."""
    return rf"trim(regexp_replace(lower({expr}), '[ \t\r\n]+', ' ', 'g'), ' ')"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two decimal places, half away from zero, using integer arithmetic."""
    num_int, denom_int = (
        f"(({expr})::DECIMAL(34, 3) * 1000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    return f"(sign({num_int}) * ((200 * abs({num_int}) + {denom_int}) // (2 * {denom_int})) / 100)::DOUBLE"


def with_entry_ctes(
    query: str, source: str = typed_entries_sql("visit_entries")
) -> str:
    """Wrap a query with the `entries`, `sales`, `purchases` and `visits` CTEs, built from typed source entries."""
    return f"""
    WITH entries AS (
        SELECT *, checkin_time::DATE AS date, date_trunc('week', checkin_time)::DATE AS week,
            date_trunc('month', checkin_time)::DATE AS month,
            date_diff('minute', checkin_time, checkout_time) AS minutes
        FROM ({source})),
    sales AS (
        FROM entries WHERE sku_name IS NOT NULL AND date IS NOT NULL AND unit_sold > 0 AND total_value_sold > 0),
    purchases AS (FROM entries WHERE customer_id IS NOT NULL AND date IS NOT NULL AND total_value_sold > 0),
    visits AS (
        SELECT min(entry_id) AS visit_id, sales_rep_id, customer_id, checkin_time, checkout_time, date, month,
            minutes, count(*) AS entries, count(DISTINCT sku_name) AS skus, sum(unit_sold) AS quantity,
            sum(total_value_sold) AS value, coalesce(max(total_value_sold) > 0, false) AS productive
        FROM entries GROUP BY ALL)
    SELECT * FROM ({query})"""


LATEST_UPDATES_SQL = """
    FROM entry_updates
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, update_id DESC) = 1"""

UPDATED_ENTRIES_SQL = f"""
    SELECT {ENTRY_COLUMNS}, NULL::BIGINT AS update_id FROM visit_entries ANTI JOIN entry_updates USING (entry_id)
    UNION ALL SELECT {ENTRY_COLUMNS}, update_id FROM ({LATEST_UPDATES_SQL}) WHERE NOT is_void"""
