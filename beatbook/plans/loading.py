"""Ingestion queries: load archived CSV exports and apply entry updates from devices."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.jobs import sync
from beatbook.jobs.ingest import ingest
from beatbook.operators import csv_records, updates
from beatbook.plans.reports import ALL_SUMMARIES
from beatbook.plans.sql import (
    ENTRY_COLUMNS,
    UPDATED_ENTRIES_SQL,
    with_entry_ctes,
    parse_timestamp_sql,
    typed_entries_sql,
)
from beatbook.schema import ENTRY, TIME_COLUMNS
from beatbook.sources.csv_exports import restore_exports, restored_file_id
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries, read_table


def restore_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports in `data_dir` as CSV files in a scratch directory, and return its path."""
    exports_dir = scratch_path(spark, "exports")
    restore_exports(read_table(spark, data_dir, "entry_csv_lines"), exports_dir)
    return exports_dir


def ingest_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into a typed table, quarantine invalid records, and read the entries back."""
    entries = ingest(
        spark,
        restore_exports_to_scratch(spark, data_dir),
        scratch_path(spark, "ingest"),
    )
    return entries.select(restored_file_id().alias("file_id"), *ENTRY)


def validate_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived export passes strict validation, with error counts by type."""
    return csv_records.validate_entry_files(
        read_table(spark, data_dir, "entry_csv_lines")
    )


def merge_entry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entry store, apply inserts, updates and deletes, and read the table back."""
    store = sync.EntryStore(spark, scratch_path(spark, "store"))
    store.load(read_entries(spark, data_dir))
    store.apply(read_table(spark, data_dir, "entry_updates"), "updates")
    return store.read()


def refresh_rep_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rep daily summary, incrementally refresh the days affected by updates, and read it back."""
    store_dir = scratch_path(spark, "store")
    sync.initialize(read_entries(spark, data_dir), store_dir)
    sync.sync(read_table(spark, data_dir, "entry_updates"), store_dir, "updates")
    return normalize_numeric_types(sync.summary_table(spark, store_dir).read())


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previously reported monthly rep totals that change once the updates are applied."""
    entries = read_entries(spark, data_dir)
    entry_updates = read_table(spark, data_dir, "entry_updates")
    return normalize_numeric_types(
        updates.restated_monthly_totals(entries, entry_updates)
    )


def _parse_field_sql(name: str, kind: str) -> str:
    raw_expr = f"fields[list_position(names, '{name}')]"
    if kind == "string":
        return raw_expr
    if name in TIME_COLUMNS:
        return parse_timestamp_sql(raw_expr)
    fraction_pattern, number_expr = (
        ("0", f"split_part({raw_expr}, '.', 1)")
        if kind == "bigint"
        else ("[0-9]", raw_expr)
    )
    return f"CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+([.]{fraction_pattern}+)?') THEN try_cast({number_expr} AS {kind}) END"


def _any_unparseable_sql(column_names) -> str:
    return " OR ".join(
        f"{name} IS NULL AND {_parse_field_sql(name, 'string')} IS NOT NULL"
        for name in column_names
    )


CHECKED_RECORDS = f"""
    WITH pieces AS (
        SELECT file_id, line_no, is_header,
            if(is_header AND starts_with(raw, chr(65279)), raw[2:], raw) AS line_text,
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
        FROM (
            SELECT file_id, line_no, line_text AS raw, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
            FROM entry_csv_lines)),
    lines AS (
        SELECT *, CASE WHEN array_to_string(quoted, ',') = line_text THEN
            [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN quoted] END AS fields
        FROM pieces),
    files AS (
        SELECT file_id, coalesce([lower(f) FOR f IN fields], []) AS names,
            coalesce(array_to_string([c FOR c IN {sorted(ENTRY)} IF NOT list_contains(names, c)], ','), '')
                AS missing_columns
        FROM lines WHERE is_header),
    records AS (
        SELECT *, CASE WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_shape'
            WHEN {_any_unparseable_sql(csv_records.NUMBER_COLUMNS)} THEN 'bad_number'
            WHEN {_any_unparseable_sql(TIME_COLUMNS)} THEN 'bad_time' END AS reason
        FROM (
            SELECT *, {", ".join(f"{_parse_field_sql(name, kind)} AS {name}" for name, kind in ENTRY.items())}
            FROM lines JOIN files USING (file_id) WHERE NOT is_header AND line_text <> ''))"""

REJECTED_RECORDS = f"{CHECKED_RECORDS} SELECT file_id, line_text, reason FROM records WHERE reason IS NOT NULL"

INGEST_ENTRY_FILES_SQL = f"{CHECKED_RECORDS} SELECT file_id, {ENTRY_COLUMNS} FROM records WHERE reason IS NULL"

VALIDATE_ENTRY_FILES_SQL = f"""{CHECKED_RECORDS}
    SELECT file_id, f.missing_columns, count(line_no) AS records,
        if(f.missing_columns = '', count(*) FILTER (reason = 'bad_shape'), NULL) AS bad_shape,
        if(f.missing_columns = '', count(*) FILTER (reason = 'bad_number'), NULL) AS bad_number,
        if(f.missing_columns = '', count(*) FILTER (reason = 'bad_time'), NULL) AS bad_time,
        f.missing_columns = '' AND count(reason) = 0 AS passes
    FROM files f LEFT JOIN records USING (file_id) GROUP BY 1, 2"""

MERGE_ENTRY_UPDATES_SQL = UPDATED_ENTRIES_SQL

REFRESH_REP_DAILY_SUMMARY_SQL = with_entry_ctes(
    ALL_SUMMARIES, typed_entries_sql(f"({UPDATED_ENTRIES_SQL})")
)

RESTATED_MONTHLY_TOTALS_SQL = with_entry_ctes(
    """
    SELECT sales_rep_id, month, entries_before, entries_after, was::DOUBLE AS value_before,
        now::DOUBLE AS value_after, (now - was)::DOUBLE AS value_change
    FROM (
        SELECT sales_rep_id, month,
            count(*) FILTER (NOT restated) AS entries_before, count(*) FILTER (restated) AS entries_after,
            coalesce(sum(total_value_sold) FILTER (NOT restated), 0) AS was,
            coalesce(sum(total_value_sold) FILTER (restated), 0) AS now
        FROM entries GROUP BY 1, 2)
    WHERE entries_before <> entries_after OR was <> now""",
    typed_entries_sql(f"""(SELECT {ENTRY_COLUMNS}, false AS restated FROM visit_entries
        UNION ALL SELECT {ENTRY_COLUMNS}, true FROM ({UPDATED_ENTRIES_SQL}))"""),
)
