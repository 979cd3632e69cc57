"""Queries that run an export job into a scratch directory and read its output back."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.jobs import rep_reports, report_pack, run_all
from beatbook.plans.loading import (
    INGEST_ENTRY_FILES_SQL,
    REJECTED_RECORDS,
    restore_exports_to_scratch,
)
from beatbook.plans.reports import ALL_LEDGERS, ALL_SUMMARIES, TOP_REPS, TOP_TEN_LISTS
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries, read_table


def export_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine top-ten CSV reports, and return their rows with their positions in the files."""
    output_dir = scratch_path(spark, "reports")
    report_pack.export_report_pack(read_entries(spark, data_dir), output_dir)
    return normalize_numeric_types(report_pack.read_report_pack(spark, output_dir))


def export_rep_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger and a daily summary for each of the top three reps, and return one row per report and day."""
    output_dir = scratch_path(spark, "reports")
    rep_reports.export_rep_reports(read_entries(spark, data_dir), output_dir)
    return normalize_numeric_types(rep_reports.read_rep_reports(spark, output_dir))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top three reps' reports, and return each sheet's row count, file count and size in bytes."""
    output_dir = scratch_path(spark, "reports")
    rep_reports.export_rep_reports(read_entries(spark, data_dir), output_dir)
    return rep_reports.build_export_manifest(spark, output_dir)


def export_requested_rep_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger and a daily summary for every rep in `report_requests`, and return the summaries."""
    output_dir = scratch_path(spark, "reports")
    requests = read_table(spark, data_dir, "report_requests")
    rep_reports.export_requested_rep_reports(
        read_entries(spark, data_dir), requests, output_dir
    )
    return normalize_numeric_types(
        rep_reports.read_requested_sheet(spark, output_dir, rep_reports.SUMMARY_SHEET)
    )


def export_full_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rep's ledger as sorted CSV files, and return its rows."""
    output_dir = scratch_path(spark, "reports")
    rep_reports.export_full_ledger(read_entries(spark, data_dir), output_dir)
    return normalize_numeric_types(rep_reports.read_full_ledger(spark, output_dir))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all reports from the archived CSV exports, and return each output's row count and control total."""
    output_dir = scratch_path(spark, "reports")
    run_all.run_all_reports(
        spark, restore_exports_to_scratch(spark, data_dir), output_dir
    )
    return normalize_numeric_types(run_all.compute_control_totals(spark, output_dir))


def _exported_report_sql(name: str) -> str:
    columns = report_pack.REPORTS[name].header.lower().split(",")
    dimensions = [column for column in columns if column in report_pack.SUBJECT_COLUMNS]
    measure = columns[len(dimensions)]
    direction = "ASC" if "bottom" in name else "DESC"
    select_exprs = (
        f"nullif({column if column in dimensions else 'NULL'}::VARCHAR, '')::{data_type} AS {column}"
        for column, data_type in report_pack.SUBJECT_COLUMNS.items()
    )
    return f"""
    SELECT '{name}' AS report,
        row_number() OVER (ORDER BY {measure} {direction}, {", ".join(f"list.{dim}" for dim in dimensions)}) AS position,
        {", ".join(select_exprs)}, {measure}::DOUBLE AS measure
    FROM ({TOP_TEN_LISTS[name]}) list"""


_PACK = " UNION ALL ".join(map(_exported_report_sql, report_pack.REPORTS))

_REPORT_DAYS = f"""
    SELECT 'SalesRep_' || rank || '_' || translate(sales_rep, ' /', '__') || '_Report' AS report,
        days.* EXCLUDE (sales_rep_id), coalesce(listed, 0) AS ledger_rows, coalesce(worth, 0)::DOUBLE AS ledger_value
    FROM ({TOP_REPS}) JOIN ({ALL_SUMMARIES}) days USING (sales_rep_id) LEFT JOIN (
        SELECT sales_rep_id, date, count(*) AS listed, sum(total_value_sold) AS worth FROM sales GROUP BY 1, 2
    ) USING (sales_rep_id, date)"""

EXPORT_REPORT_PACK_SQL = with_entry_ctes(_PACK)

EXPORT_REP_REPORTS_SQL = with_entry_ctes(_REPORT_DAYS)

EXPORT_REQUESTED_REP_REPORTS_SQL = with_entry_ctes(
    f"FROM ({ALL_SUMMARIES}) SEMI JOIN report_requests USING (sales_rep_id)"
)

EXPORT_FULL_LEDGER_SQL = with_entry_ctes(
    f"SELECT * REPLACE (nullif(sku_sold, '') AS sku_sold) FROM ({ALL_LEDGERS})"
)

RUN_ALL_REPORTS_SQL = with_entry_ctes(
    f"""
    WITH days AS ({_REPORT_DAYS})
    SELECT 'entries' AS output, count(*) AS row_count, sum(total_value_sold)::DOUBLE AS total FROM entries
    UNION ALL SELECT 'quarantine', count(*), NULL FROM ({REJECTED_RECORDS})
    UNION ALL SELECT report, count(position), sum(measure::DECIMAL(30, 3))
        FROM (SELECT unnest({list(report_pack.REPORTS)}) AS report) LEFT JOIN ({_PACK}) USING (report) GROUP BY 1
    UNION ALL SELECT 'Summary_Report/' || report, count(*), sum(total_value_sold::DECIMAL(30, 2))
        FROM days GROUP BY 1
    UNION ALL SELECT 'Day_wise_Transactions/' || report, sum(ledger_rows)::BIGINT, sum(ledger_value::DECIMAL(30, 2))
        FROM days WHERE ledger_rows > 0 GROUP BY 1""",
    INGEST_ENTRY_FILES_SQL,
)
