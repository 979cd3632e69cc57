"""Sessionize each sales rep's check-ins by inactivity gap."""

from datetime import MAXYEAR, MINYEAR, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
    year,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.operators.entries import filter_with_checkin, filter_by_reps
from beatbook.operators.skew import join_on
from beatbook.operators.visits import chain_intervals
from beatbook.schema import REP_DAY_KEY
from beatbook.sources.storage import staged
from beatbook.sources.stored_table import StoredTable
from beatbook.streaming.base import StreamJob

CHECKIN_SCHEMA = {
    "sales_rep_id": "bigint",
    "date": "date",
    "checkin_time": "timestamp_ntz",
    "customer_id": "bigint",
    "entries": "bigint",
    "value": "decimal(28,2)",
}
SESSION_KEY = ("sales_rep_id", "first_checkin")
SESSION_SCHEMA = {
    "sales_rep_id": "bigint",
    "first_checkin": "timestamp_ntz",
    "last_checkin": "timestamp_ntz",
    "entries": "bigint",
    "customers": "bigint",
    "value": "decimal(38,2)",
}


class WorkSessionJob(StreamJob):
    """Maintain work sessions from a stream of entries. A session ends when check-ins are more than `gap` apart.

    A late-arriving check-in can extend a stored session or merge two. Only sessions within `gap` of a batch's
    check-ins are recomputed, and superseded sessions are deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=60)
    ):
        self.gap = gap
        self.checkins = StoredTable(
            spark, f"{folder}/checkins", CHECKIN_SCHEMA, date_column="date"
        )
        self.sessions = StoredTable(
            spark,
            f"{folder}/sessions",
            SESSION_SCHEMA,
            SESSION_KEY,
            date_column="first_checkin",
        )
        self.longest = StoredTable(spark, f"{folder}/longest", {"midnights": "bigint"})
        super().__init__(spark, folder, self.checkins, self.sessions, self.longest)

    def process(self, batch: DataFrame, label: str) -> None:
        grouped_checkins = filter_with_checkin(filter_by_reps(batch)).groupBy(
            *REP_DAY_KEY, "checkin_time", "customer_id"
        )
        self.checkins.append(
            grouped_checkins.agg(
                count("*").alias("entries"), F.sum("total_value_sold").alias("value")
            ),
            label,
        )
        new_checkins = self.checkins.written(label)
        # No stored session crosses more date boundaries than this, which bounds the start dates of affected sessions.
        lookback_days = (
            self.longest.read(before=label)
            .agg(zero_if_null(F.max("midnights")))
            .first()[0]
        )
        min_date, max_date = (
            (col("checkin_time") + lit(offset)).cast("date")
            for offset in (-self.gap, self.gap)
        )
        dates = sequence(date_sub(min_date, lookback_days), max_date).alias("dates")
        start_dates = (
            new_checkins.select(dates)
            .distinct()
            .select(explode("dates").alias("first_checkin"))
        )
        start_dates = start_dates.filter(
            year("first_checkin").between(MINYEAR, MAXYEAR)
        )
        with staged(
            self._spans(
                new_checkins, self.sessions.read(before=label, on_dates_of=start_dates)
            )
        ) as spans:
            superseded_starts = explode(
                array_remove("stored", col("first_checkin"))
            ).alias("first_checkin")
            self.sessions.upsert(
                self._counted(spans),
                label,
                delete=spans.select("sales_rep_id", superseded_starts),
            )
            max_span_days = F.max(
                datediff(
                    col("last_checkin").cast("date"), col("first_checkin").cast("date")
                )
            )
            self.longest.replace(
                spans.agg(
                    greatest(max_span_days, lit(lookback_days)).alias("midnights")
                ),
                label,
            )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _spans(self, new_checkins: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return the bounds of each session with a new check-in, and the start times of stored sessions it covers."""
        checkin_time = col("checkin_time")
        gap = lit(self.gap)
        rep_bounds = new_checkins.groupBy("sales_rep_id").agg(
            (F.min(checkin_time) - gap).alias("from"),
            (F.max(checkin_time) + gap).alias("to"),
        )
        candidate_sessions = stored_sessions.join(rep_bounds, "sales_rep_id").filter(
            (col("last_checkin") >= col("from")) & (col("first_checkin") <= col("to"))
        )
        # Merge check-ins within each day first, so the per-rep task only handles a few intervals per day.
        checkin_intervals = new_checkins.select(
            *REP_DAY_KEY, checkin_time.alias("start"), checkin_time.alias("end")
        ).distinct()
        intervals = (
            chain_intervals(checkin_intervals, REP_DAY_KEY, self.gap)
            .groupBy(*REP_DAY_KEY, "chain")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("sales_rep_id", "start", "end", lit(True).alias("is_new"))
            .union(
                candidate_sessions.select(
                    "sales_rep_id", "first_checkin", "last_checkin", lit(False)
                )
            )
        )
        return (
            chain_intervals(intervals, ["sales_rep_id"], self.gap)
            .groupBy("sales_rep_id", "chain")
            .agg(
                F.min("start").alias("first_checkin"),
                F.max("end").alias("last_checkin"),
                collect_list(when(~col("is_new"), col("start"))).alias("stored"),
                bool_or("is_new").alias("changed"),
            )
            .filter("changed")
        )

    def _counted(self, spans: DataFrame) -> DataFrame:
        """Aggregate metrics per session. Joining on date compares each check-in with only that day's few sessions."""
        first_checkin = col("first_checkin")
        last_checkin = col("last_checkin")
        session_days = spans.select(
            "sales_rep_id",
            first_checkin,
            last_checkin,
            explode(
                sequence(first_checkin.cast("date"), last_checkin.cast("date"))
            ).alias("date"),
        )
        return (
            join_on(
                self.checkins.read(on_dates_of=session_days), session_days, REP_DAY_KEY
            )
            .filter(col("checkin_time").between(first_checkin, last_checkin))
            .groupBy("sales_rep_id", first_checkin, last_checkin)
            .agg(
                F.sum("entries").alias("entries"),
                count_distinct("customer_id").alias("customers"),
                zero_if_null(F.sum("value")).alias("value"),
            )
        )
