"""Tests for incremental jobs with out-of-order batches and simulated crashes during writes."""

from contextlib import suppress
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.functions.times import format_time
from beatbook.jobs import sync
from beatbook.operators.visits import chain_intervals
from beatbook.plans import loading, streams
from beatbook.schema import RAW_ENTRY_SCHEMA, TABLE_SCHEMAS, UPDATE_SCHEMA
from beatbook.sources import stored_table
from beatbook.sources.csv_exports import stream_export_lines
from beatbook.sources.storage import create_file
from beatbook.sources.tables import read_entries, stream_parquet
from beatbook.streaming.daily_summary import DailySummaryJob
from beatbook.streaming.entries import ExportLoader, UpdateApplier
from beatbook.streaming.leaderboards import LeaderboardJob
from beatbook.streaming.upload_lag import UploadLagJob
from beatbook.streaming.work_sessions import WorkSessionJob
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    format_entry_time,
    make_entries_df,
    make_entry,
    make_df,
    assign_entry_ids,
    rows,
    run_sql,
    write_lines,
)

EDGE_CASE_TABLES = generate_edge_case_tables()


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def power_cuts(monkeypatch):
    """Fail each table's first attempt at the second batch, after the write but before the commit."""
    crashed_tables = set()

    def flaky_create_file(spark, path):
        if path.endswith("batch_1") and Path(path).parent not in crashed_tables:
            crashed_tables.add(Path(path).parent)
            raise SimulatedCrash
        create_file(spark, path)

    monkeypatch.setattr(stored_table, "create_file", flaky_create_file)
    yield
    assert crashed_tables


def retry_until_success(action):
    for _ in range(3):
        with suppress(SimulatedCrash, StreamingQueryException):
            return action()
    return action()


def shuffled_batches(table):
    records = Random(8).sample(EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table]))
    return [records[start::3] for start in range(3)]


def feed_batches(job, input_dir, table, batches):
    """Write the batches to the input directory one at a time, restarting the job for each."""
    input_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(batch, TABLE_SCHEMAS[table]),
            input_dir / f"{batch_id}.parquet",
        )
        retry_until_success(
            lambda: job.catch_up(
                stream_parquet(job.spark, str(input_dir), TABLE_SCHEMAS[table])
            )
        )
    return job


@pytest.mark.parametrize(
    ("job_class", "table", "statement"),
    [
        pytest.param(
            DailySummaryJob,
            "visit_entries",
            streams.STREAM_REP_DAILY_SUMMARY_SQL,
            id="summary",
        ),
        pytest.param(
            WorkSessionJob,
            "visit_entries",
            streams.STREAM_REP_WORK_SESSIONS_SQL,
            id="sessions",
        ),
        pytest.param(
            LeaderboardJob,
            "entry_updates",
            streams.STREAM_LEADERBOARDS_SQL,
            id="leaderboards",
        ),
        pytest.param(
            UploadLagJob, "entry_updates", streams.STREAM_UPLOAD_LAG_SQL, id="lag"
        ),
    ],
)
def test_results_are_unaffected_by_batching_and_crashes(
    spark, awkward_dir, tmp_path, power_cuts, job_class, table, statement
):
    job = feed_batches(
        job_class(spark, str(tmp_path / "job")),
        tmp_path / "in",
        table,
        shuffled_batches(table),
    )
    assert_same_rows(
        rows(normalize_numeric_types(job.read())), run_sql(awkward_dir, statement)[1]
    )


def test_update_applier_handles_out_of_order_updates(
    spark, awkward_dir, tmp_path, power_cuts
):
    job = UpdateApplier(spark, str(tmp_path / "job"))
    entries = read_entries(spark, awkward_dir)
    job.store.load(entries)
    feed_batches(
        job, tmp_path / "in", "entry_updates", shuffled_batches("entry_updates")
    )
    assert_same_rows(
        rows(job.read()), run_sql(awkward_dir, loading.MERGE_ENTRY_UPDATES_SQL)[1]
    )
    assert_same_rows(
        rows(job.outcomes(entries)),
        run_sql(awkward_dir, streams.STREAM_APPLY_UPDATES_SQL)[1],
    )


def test_overlapping_exports_are_deduplicated(spark, awkward_dir, tmp_path, power_cuts):
    for file_id, lines in groupby(
        EDGE_CASE_TABLES["entry_csv_lines"], lambda line: line["file_id"]
    ):
        write_lines(
            tmp_path / f"in/{file_id}.csv",
            *(line["line_text"] for line in lines),
            end="\r\n",
        )
    job = ExportLoader(spark, str(tmp_path / "job"))
    retry_until_success(
        lambda: job.catch_up(
            stream_export_lines(spark, str(tmp_path / "in"), batch_bytes=24_000)
        )
    )
    totals = normalize_numeric_types(job.daily_totals())
    assert_same_rows(
        rows(totals), run_sql(awkward_dir, streams.STREAM_LOAD_ENTRIES_SQL)[1]
    )
    rejected = [
        record[1:] for record in run_sql(awkward_dir, loading.REJECTED_RECORDS)[1]
    ]
    assert_same_rows(
        rows(job.quarantine.read().select("line_text", "reason")), rejected
    )


def test_late_checkin_merges_two_sessions(spark, tmp_path):
    first_batch = assign_entry_ids(
        [
            make_entry(checkin="3/4/2024 23:00"),
            make_entry(checkin="3/5/2024 1:00"),
            make_entry(checkin="3/5/2024 2:01"),
        ]
    )
    late_batch = [make_entry(checkin="3/5/2024 0:00", customer=11, entry_id=9)]
    job = feed_batches(
        WorkSessionJob(spark, str(tmp_path / "job")),
        tmp_path / "in",
        "visit_entries",
        [first_batch, late_batch],
    )
    assert [row[3:] for row in sorted(rows(job.read()))] == [(3, 2, 15), (1, 1, 5)]
    assert job.sessions.written("batch_1").count() == 1


def test_incremental_sync_matches_full_refresh(
    spark, awkward_dir, tmp_path, power_cuts
):
    store_dir = str(tmp_path)
    entries = read_entries(spark, awkward_dir)
    first_batch, second_batch, third_batch = (
        make_df(spark, batch, UPDATE_SCHEMA)
        for batch in shuffled_batches("entry_updates")
    )
    sync.initialize(entries, store_dir)
    sync.sync(first_batch, store_dir, "batch_0")
    for _ in ("entries", "summary"):
        with pytest.raises(SimulatedCrash):
            sync.sync(second_batch, store_dir, "batch_1")
    sync.initialize(entries, store_dir)
    sync.sync(third_batch, store_dir, "batch_2")
    sync.sync(first_batch, store_dir, "redelivered")

    store = sync.EntryStore(spark, store_dir)
    summary = sync.summary_table(spark, store_dir)
    assert store.table.written("redelivered").isEmpty()
    assert_same_rows(
        rows(store.read()), run_sql(awkward_dir, loading.MERGE_ENTRY_UPDATES_SQL)[1]
    )
    expected_summary = run_sql(awkward_dir, loading.REFRESH_REP_DAILY_SUMMARY_SQL)[1]
    assert_same_rows(rows(normalize_numeric_types(summary.read())), expected_summary)


def test_refresh_writes_only_changed_days(spark, tmp_path):
    entries = [make_entry(checkin=f"3/{day}/2024 9:00") for day in (1, 2, 3)]
    sync.initialize(make_entries_df(spark, entries), str(tmp_path))
    summary = sync.summary_table(spark, str(tmp_path))
    update_metadata = {
        name: EDGE_CASE_TABLES["entry_updates"][0][name]
        for name in ("edited_at", "received_at")
    } | {"is_void": False}
    date_update = update_metadata | make_entry(
        checkin="3/9/2024 9:00", entry_id=1, update_id=1
    )
    name_update = (
        update_metadata
        | entries[1]
        | {"entry_id": 2, "update_id": 2, "sales_rep": "Other"}
    )
    sync.sync(
        make_df(spark, [date_update, name_update], UPDATE_SCHEMA),
        str(tmp_path),
        "fixes",
    )
    assert sorted(row.date.day for row in summary.read().collect()) == [2, 3, 9]
    assert [row.date.day for row in summary.written("fixes").collect()] == [9]


def test_sync_requires_initialized_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="not been initialized"):
        sync.sync(make_df(spark, [], UPDATE_SCHEMA), str(tmp_path), "first")


def test_stream_fails_to_start_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = UploadLagJob(spark, str(tmp_path / "job"))
    job.process(
        make_df(spark, EDGE_CASE_TABLES["entry_updates"], UPDATE_SCHEMA), "batch_0"
    )
    with pytest.raises(ValueError, match="checkpoint is gone"):
        job.start(stream_parquet(spark, str(tmp_path / "*.parquet"), UPDATE_SCHEMA))


def test_long_running_stream_is_correct_across_compactions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER_CHANGES", 1)
    job = UploadLagJob(spark, str(tmp_path / "job"))
    query = job.start(
        stream_parquet(spark, str(tmp_path / "*.parquet"), UPDATE_SCHEMA),
        every="200 milliseconds",
    )
    try:
        for batch_id, batch in enumerate(shuffled_batches("entry_updates")):
            pq.write_table(
                make_arrow_table(batch, UPDATE_SCHEMA), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(tmp_path / f"{batch_id}.parquet")
            while not job.windows.has(f"batch_{batch_id}"):
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert any("compacted" in file for file in job.read().inputFiles())
    assert_same_rows(
        rows(job.read()), run_sql(awkward_dir, streams.STREAM_UPLOAD_LAG_SQL)[1]
    )


def count_scanned_rows(spark, action):
    """Run the action and return the total number of input records read by its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_single_row_batch_scans_small_fraction_of_stored_rows(spark, tmp_path):
    row_count = 120_000
    checkin_time = expr(
        "timestamp_ntz '2020-01-01 09:00' + make_dt_interval(int(id div 100))"
    )
    generated_columns = {
        "entry_id": col("id"),
        "customer_id": col("id"),
        "checkin_time": format_time(checkin_time),
    }
    default_columns = {
        name: lit(make_entry().get(name)).cast(data_type)
        for name, data_type in RAW_ENTRY_SCHEMA.items()
    }
    sync.initialize(
        spark.range(row_count)
        .withColumns(default_columns | generated_columns)
        .drop("id"),
        str(tmp_path),
    )
    update_metadata = {
        name: EDGE_CASE_TABLES["entry_updates"][0][name]
        for name in ("edited_at", "received_at")
    } | {"is_void": False}
    first_batch, second_batch = (
        make_df(
            spark,
            [update_metadata | make_entry(entry_id=n, update_id=n)],
            UPDATE_SCHEMA,
        )
        for n in (7, 60_000)
    )
    sync.sync(first_batch, str(tmp_path), "first")

    assert (
        0
        < count_scanned_rows(
            spark, lambda: sync.sync(second_batch, str(tmp_path), "second")
        )
        < row_count / 4
    )
    visits = (
        sync.summary_table(spark, str(tmp_path))
        .read()
        .groupBy("number_of_visits_made")
        .count()
    )
    assert dict(rows(visits)) == {100: 1198, 99: 2, 2: 1}


def test_checkin_extends_multi_day_session(spark, tmp_path):
    checkin_times = [
        format_entry_time(datetime(2024, 3, 1) + timedelta(hours=hour))
        for hour in range(81)
    ]
    *first_batch, last_entry = assign_entry_ids(
        [make_entry(checkin=time) for time in checkin_times]
    )
    job = feed_batches(
        WorkSessionJob(spark, str(tmp_path / "job")),
        tmp_path / "in",
        "visit_entries",
        [first_batch, [last_entry]],
    )
    assert [row.entries for row in job.read().collect()] == [81]


def test_hot_key_is_sessionized_per_day_before_merging_days(
    spark, tmp_path, monkeypatch
):
    max_group_sizes = []

    def spy_chain_intervals(intervals, by, slack):
        max_group_sizes.append(
            max(count for *_, count in rows(intervals.groupBy(*by).count()))
        )
        return chain_intervals(intervals, by, slack)

    monkeypatch.setattr(
        "beatbook.streaming.work_sessions.chain_intervals", spy_chain_intervals
    )
    checkin_times = [
        format_entry_time(datetime(2024, 3, 1) + timedelta(minutes=30 * step))
        for step in range(5 * 48)
    ]
    batch = assign_entry_ids([make_entry(checkin=time) for time in checkin_times])
    job = feed_batches(
        WorkSessionJob(spark, str(tmp_path / "job")),
        tmp_path / "in",
        "visit_entries",
        [batch],
    )
    assert [row.entries for row in job.read().collect()] == [240]
    assert max(max_group_sizes) == 48
