"""Streaming queries. Each runs its job in a scratch directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.plans.loading import INGEST_ENTRY_FILES_SQL, restore_exports_to_scratch
from beatbook.plans.reports import ALL_SUMMARIES
from beatbook.plans.sql import (
    ENTRY_COLUMNS,
    LATEST_UPDATES_SQL,
    UPDATED_ENTRIES_SQL,
    with_entry_ctes,
)
from beatbook.sources.csv_exports import stream_export_lines
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries, stream_table
from beatbook.streaming.daily_summary import DailySummaryJob
from beatbook.streaming.entries import ExportLoader, UpdateApplier
from beatbook.streaming.leaderboards import LeaderboardJob
from beatbook.streaming.upload_lag import UploadLagJob
from beatbook.streaming.work_sessions import WorkSessionJob


def stream_load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive, deduplicating entries across overlapping files; return daily totals."""
    job = ExportLoader(spark, scratch_path(spark, "stream"))
    job.catch_up(
        stream_export_lines(spark, restore_exports_to_scratch(spark, data_dir))
    )
    return normalize_numeric_types(job.daily_totals())


STREAM_LOAD_ENTRIES_SQL = with_entry_ctes(
    """
    SELECT date, count(*) AS entries, count(DISTINCT sales_rep_id) AS reps,
        sum(unit_sold)::DOUBLE AS quantity, sum(total_value_sold)::DOUBLE AS value
    FROM entries GROUP BY 1""",
    f"SELECT DISTINCT {ENTRY_COLUMNS} FROM ({INGEST_ENTRY_FILES_SQL})",
)


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of upserts and deletes to the stored entries; return the outcome for each referenced entry."""
    job = UpdateApplier(spark, scratch_path(spark, "stream"))
    entries = read_entries(spark, data_dir)
    job.store.load(entries)
    return job.catch_up(stream_table(spark, data_dir, "entry_updates")).outcomes(
        entries
    )


STREAM_APPLY_UPDATES_SQL = f"""
    SELECT entry_id, latest.update_id, versions,
        if(entry_id IN (SELECT entry_id FROM visit_entries),
            if(is_void, 'deleted', 'updated'), if(is_void, 'never_stored', 'inserted')) AS outcome,
        e.sales_rep_id, e.sku_name, e.unit_sold, e.total_value_sold, e.checkin_time
    FROM ({LATEST_UPDATES_SQL}) latest
    JOIN (SELECT entry_id, count(DISTINCT update_id) AS versions FROM entry_updates GROUP BY 1) USING (entry_id)
    LEFT JOIN ({UPDATED_ENTRIES_SQL}) e USING (entry_id)"""


def stream_rep_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update every rep's daily summary from a stream of entries."""
    job = DailySummaryJob(spark, scratch_path(spark, "stream"))
    return normalize_numeric_types(
        job.catch_up(stream_table(spark, data_dir, "visit_entries")).read()
    )


STREAM_REP_DAILY_SUMMARY_SQL = with_entry_ctes(ALL_SUMMARIES)


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten SKUs, customers and reps by value, retracting superseded and voided entries."""
    job = LeaderboardJob(spark, scratch_path(spark, "stream"))
    return normalize_numeric_types(
        job.catch_up(stream_table(spark, data_dir, "entry_updates")).read()
    )


STREAM_LEADERBOARDS_SQL = f"""
    SELECT board,
        row_number() OVER (PARTITION BY board ORDER BY sum(worth) DESC, sku_name, member_id) AS rank,
        sku_name, member_id, sum(worth)::DOUBLE AS value, count(*) AS entries
    FROM (
        SELECT unnest(['sku', 'customer', 'rep']) AS board, unnest([sku_name, NULL, NULL]) AS sku_name,
            unnest([NULL, customer_id, sales_rep_id]) AS member_id, total_value_sold AS worth
        FROM ({LATEST_UPDATES_SQL}) WHERE NOT is_void AND total_value_sold IS NOT NULL)
    GROUP BY board, sku_name, member_id QUALIFY rank <= 10"""


def stream_rep_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rep's check-in stream into work sessions separated by inactivity gaps."""
    job = WorkSessionJob(spark, scratch_path(spark, "stream"))
    return normalize_numeric_types(
        job.catch_up(stream_table(spark, data_dir, "visit_entries")).read()
    )


STREAM_REP_WORK_SESSIONS_SQL = with_entry_ctes("""
    WITH paused AS (
        SELECT *, checkin_time - lag(checkin_time) OVER (PARTITION BY sales_rep_id ORDER BY checkin_time) AS pause
        FROM entries WHERE sales_rep_id IS NOT NULL AND date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
            OVER (PARTITION BY sales_rep_id ORDER BY checkin_time) AS session
        FROM paused)
    SELECT sales_rep_id, min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin, count(*) AS entries,
        count(DISTINCT customer_id) AS customers, coalesce(sum(total_value_sold), 0)::DOUBLE AS value
    FROM numbered GROUP BY sales_rep_id, session""")


def stream_upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each rep's upload lag over sliding windows, since late updates leave the reports stale."""
    job = UploadLagJob(spark, scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "entry_updates")).read()


STREAM_UPLOAD_LAG_SQL = """
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(back) AS window_start, sales_rep_id,
        count(*) AS updates, count(*) FILTER (received_at > edited_at + INTERVAL 24 HOUR) AS late_updates,
        max(epoch_us(received_at) - epoch_us(edited_at)) / 3.6e9 AS max_lag_hours
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM (SELECT DISTINCT * FROM entry_updates)) GROUP BY 1, 2"""
