"""Track how long reps' updates take to reach the server. Late updates leave the reports stale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from beatbook.schema import UPDATE_SCHEMA
from beatbook.sources.stored_table import StoredTable
from beatbook.streaming.base import StreamJob

WINDOW, SLIDE = "24 hours", "6 hours"
LATE_THRESHOLD_HOURS = 24

DELIVERY_SCHEMA = {
    name: UPDATE_SCHEMA[name]
    for name in ("update_id", "sales_rep_id", "edited_at", "received_at")
}
WINDOW_KEY = ["window_start", "sales_rep_id"]
WINDOW_SCHEMA = {
    "window_start": "timestamp_ntz",
    "sales_rep_id": "bigint",
    "updates": "bigint",
    "late_updates": "bigint",
    "max_lag_hours": "double",
}


class UploadLagJob(StreamJob):
    """Counts total and late entry updates per rep over sliding windows of arrival time.

    A redelivered update keeps its original `received_at`, so deduplication only scans that day's updates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = StoredTable(
            spark, f"{folder}/seen", DELIVERY_SCHEMA, date_column="received_at"
        )
        self.windows = StoredTable(
            spark,
            f"{folder}/windows",
            WINDOW_SCHEMA,
            key=WINDOW_KEY,
            date_column="window_start",
        )
        super().__init__(spark, folder, self.seen, self.windows)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.seen.append_unseen(batch_df, label)
        lag_seconds = (col("received_at") - col("edited_at")).cast("decimal(19,6)")
        batch_totals_df = _merge_window_totals(
            self.seen.written(label).select(
                window("received_at", WINDOW, SLIDE)["start"].alias("window_start"),
                "sales_rep_id",
                lit(1).alias("updates"),
                (lag_seconds > LATE_THRESHOLD_HOURS * 3600)
                .cast("int")
                .alias("late_updates"),
                (lag_seconds.cast("double") / 3600).alias("max_lag_hours"),
            )
        )
        self.windows.upsert(
            _merge_window_totals(
                self.windows.read(before=label, keys_of=batch_totals_df).union(
                    batch_totals_df
                )
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.windows.read()


def _merge_window_totals(windows_df: DataFrame) -> DataFrame:
    return windows_df.groupBy(*WINDOW_KEY).agg(
        F.sum("updates").alias("updates"),
        F.sum("late_updates").alias("late_updates"),
        F.max("max_lag_hours").alias("max_lag_hours"),
    )
