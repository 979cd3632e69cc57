"""Streaming jobs that ingest entries and apply entry updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from beatbook.jobs.sync import EntryStore
from beatbook.operators.entries import filter_not_null, with_timestamps
from beatbook.schema import ENTRY
from beatbook.session import run_concurrently
from beatbook.sources.csv_exports import QUARANTINE_SCHEMA, checked_records
from beatbook.sources.stored_table import StoredTable
from beatbook.streaming.base import StreamJob


class ExportLoader(StreamJob):
    """Ingests `stream_export_lines` output. Exports overlap, so records are deduplicated on all eleven columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = StoredTable(
            spark, f"{folder}/entries", ENTRY, date_column="checkin_time"
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        super().__init__(spark, folder, self.entries, self.quarantine)

    def process(self, batch_df: DataFrame, label: str) -> None:
        with checked_records(batch_df) as records:
            run_concurrently(
                self.spark,
                lambda: self.entries.append_unseen(records.accepted, label),
                lambda: self.quarantine.append(records.rejected, label),
            )

    def read(self) -> DataFrame:
        return self.entries.read()

    def daily_totals(self) -> DataFrame:
        """Aggregate the loaded entries by check-in date. Undated entries are grouped under a null date."""
        return (
            with_timestamps(self.read())
            .groupBy("date")
            .agg(
                count("*").alias("entries"),
                count_distinct("sales_rep_id").alias("reps"),
                F.sum("unit_sold").alias("quantity"),
                F.sum("total_value_sold").alias("value"),
            )
        )


class UpdateApplier(StreamJob):
    """Applies a stream of entry updates to `store` and records the received updates in a journal."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = EntryStore(spark, folder)
        self.journal = StoredTable(
            spark, f"{folder}/journal", {"entry_id": "bigint", "update_id": "bigint"}
        )
        super().__init__(spark, folder, self.store.table, self.journal)

    def process(self, batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.apply(batch_df, label),
            lambda: self.journal.append(
                batch_df.select(*self.journal.columns).distinct(), label
            ),
        )

    def read(self) -> DataFrame:
        return self.store.read()

    def outcomes(self, initial_df: DataFrame) -> DataFrame:
        """Classify each entry in the stream as inserted, updated, deleted or never stored, relative to `initial_df`."""
        latest_df = filter_not_null(self.store.table.read(), "update_id")
        version_counts_df = (
            self.journal.read()
            .groupBy("entry_id")
            .agg(count_distinct("update_id").alias("versions"))
        )
        existing_ids_df = (
            initial_df.select("entry_id")
            .join(latest_df, "entry_id", "left_semi")
            .withColumn("known", lit(True))
        )
        is_active = ~col("is_void")
        outcome = when(
            col("known"), when(is_active, "updated").otherwise("deleted")
        ).otherwise(when(is_active, "inserted").otherwise("never_stored"))
        detail_columns = (
            "sales_rep_id",
            "sku_name",
            "unit_sold",
            "total_value_sold",
            "checkin_time",
        )
        return (
            latest_df.join(version_counts_df, "entry_id")
            .join(existing_ids_df, "entry_id", "left")
            .select(
                "entry_id",
                "update_id",
                "versions",
                outcome.alias("outcome"),
                *(when(is_active, col(name)).alias(name) for name in detail_columns),
            )
        )
