"""Incrementally sync the stored entries and their daily summary with device updates.

Each batch of updates is identified by a label. Rerunning a batch, after a failure or a success, is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from beatbook.functions.times import parse_time
from beatbook.operators.daily import SUMMARY, rep_daily_summary
from beatbook.operators.entries import (
    with_raw_timestamps,
    filter_with_checkin,
    filter_not_null,
    filter_by_reps,
)
from beatbook.operators.skew import join_on
from beatbook.operators.updates import (
    VERSION_COLUMNS,
    apply_updates,
    get_latest_updates,
    get_upserted_entries,
)
from beatbook.schema import ENTRY, RAW_ENTRY_SCHEMA, REP_DAY_KEY, UPDATE_SCHEMA
from beatbook.sources.storage import workspace
from beatbook.sources.stored_table import StoredTable


class EntryStore:
    """The entries table, partitioned by check-in date and sorted by id.

    A batch of updates reads only the pages around its ids, and its write cost scales with the batch rather than
    the table. Each row stores the version of its last update. A voided entry leaves a tombstone with that version,
    so that an older, late-arriving update can't restore it.
    """

    COLUMNS = (
        RAW_ENTRY_SCHEMA
        | {name: UPDATE_SCHEMA[name] for name in (*VERSION_COLUMNS, "is_void")}
        | {"date": "date"}
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, f"{folder}/entries", self.COLUMNS, ["entry_id"], "date", "entry_id"
        )

    def load(self, entries: DataFrame) -> None:
        """Run the initial load of entries, unless the table already exists."""
        default_columns = dict.fromkeys(VERSION_COLUMNS, lit(None)) | {
            "is_void": lit(False)
        }
        self.table.create(
            _with_date(with_raw_timestamps(entries).withColumns(default_columns))
        )

    def read(
        self,
        before: str | None = None,
        on_dates_of: DataFrame | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return the non-voided entries, each with its latest `update_id`, if any. See `StoredTable.read`."""
        rows = self.table.read(before, on_dates_of, keys_of)
        return rows.filter(~col("is_void")).select(*RAW_ENTRY_SCHEMA, "update_id")

    def apply(self, updates: DataFrame, label: str) -> DataFrame:
        """Upsert and soft-delete entries; return the updates that were newer than the stored version."""
        # Initially loaded entries have no version, so only rows from earlier batches can supersede an update.
        existing = filter_not_null(
            self.table.read(before=label, keys_of=updates, skip_created=True),
            "update_id",
        )
        stored_versions = existing.select(
            "entry_id", struct(*VERSION_COLUMNS).alias("stored")
        )
        joined = get_latest_updates(updates).join(stored_versions, "entry_id", "left")
        newer_updates = joined.filter(
            col("stored").isNull() | (struct(*VERSION_COLUMNS) > col("stored"))
        )
        self.table.upsert(_with_date(newer_updates), label)
        return self.table.written(label)


def _with_date(raw_entries: DataFrame) -> DataFrame:
    return raw_entries.withColumn("date", parse_time(col("checkin_time")).cast("date"))


def summary_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of per-rep daily summaries."""
    return StoredTable(
        spark, f"{folder}/daily_summary", SUMMARY, key=REP_DAY_KEY, date_column="date"
    )


def refresh_daily_summary(summary: StoredTable, store: EntryStore, label: str) -> None:
    """Incrementally refresh the summary table from the batch written to the store under `label`.

    Only the old and new rep-days of updated entries are read and recomputed. Of those, the ones whose
    metrics changed are upserted and the ones left without entries are deleted.
    """
    if summary.has(label):
        return
    updates = store.table.written(label)
    affected_entries = (
        store.read(before=label, keys_of=updates)
        .select(*ENTRY)
        .union(get_upserted_entries(updates))
    )
    with workspace(updates.sparkSession) as stage:
        rep_days = stage(
            filter_with_checkin(filter_by_reps(affected_entries))
            .select(*REP_DAY_KEY)
            .distinct()
        )
        existing = join_on(
            filter_with_checkin(store.read(before=label, on_dates_of=rep_days)),
            rep_days,
            REP_DAY_KEY,
            "left_semi",
        )
        recomputed = stage(rep_daily_summary(apply_updates(existing, updates)))
        changed = join_on(
            recomputed, summary.read(keys_of=recomputed), list(SUMMARY), "left_anti"
        )
        summary.upsert(
            changed,
            label,
            delete=rep_days.join(recomputed, list(REP_DAY_KEY), "left_anti"),
        )


def initialize(entries: DataFrame, folder: str) -> None:
    """Create the entries and daily summary tables in `folder`, for `sync` to keep up to date."""
    store = EntryStore(entries.sparkSession, folder)
    store.load(entries)
    summary_table(entries.sparkSession, folder).create(rep_daily_summary(store.read()))


def sync(updates: DataFrame, folder: str, label: str) -> None:
    """Apply one batch of updates to the folder's entries, then to its daily summary.

    If an earlier run was interrupted between the two steps, its batch is applied to the summary first.
    """
    store = EntryStore(updates.sparkSession, folder)
    summary = summary_table(updates.sparkSession, folder)
    if not summary.exists():
        raise ValueError(f"{folder} has not been initialized")
    store.apply(updates, label)
    summarized_labels = set(summary.change_labels())
    for batch_label in store.table.change_labels():
        if batch_label not in summarized_labels:
            refresh_daily_summary(summary, store, batch_label)
    store.table.compact()
    summary.compact()
