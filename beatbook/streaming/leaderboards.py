"""Streaming top-N leaderboards of SKUs, customers and reps by sales value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, lit, when

from beatbook.jobs.sync import EntryStore
from beatbook.operators.entries import filter_with_value
from beatbook.operators.skew import join_on, top_per_group
from beatbook.operators.updates import get_upserted_entries
from beatbook.sources.storage import staged
from beatbook.sources.stored_table import StoredTable
from beatbook.streaming.base import StreamJob

MEMBER_SCHEMA = {"board": "string", "sku_name": "string", "member_id": "bigint"}
TOTALS_SCHEMA = MEMBER_SCHEMA | {"value": "decimal(38,2)", "entries": "bigint"}
LEADERBOARD_SCHEMA = {"board": "string", "rank": "bigint"} | TOTALS_SCHEMA


class LeaderboardJob(StreamJob):
    """Maintains three leaderboards from a stream of entry updates and publishes them after each batch.

    A correction retracts the entry's previous contribution and adds the new one. Totals are stored for all members,
    because a retraction can move any of them into the top `n`. A job must always be resumed with the same `n`.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = 10):
        self.n = n
        self.store = EntryStore(spark, folder)
        self.totals = StoredTable(
            spark,
            f"{folder}/totals",
            TOTALS_SCHEMA,
            key=list(MEMBER_SCHEMA),
            range_column="member_id",
        )
        self.boards = StoredTable(spark, f"{folder}/boards", LEADERBOARD_SCHEMA)
        super().__init__(spark, folder, self.store.table, self.totals, self.boards)

    def process(self, batch_df: DataFrame, label: str) -> None:
        applied_df = self.store.apply(batch_df, label)
        retractions_df = _compute_deltas(
            self.store.read(before=label, keys_of=applied_df), sign=-1
        )
        with staged(
            _sum_by_member(
                _compute_deltas(get_upserted_entries(applied_df), sign=1).union(
                    retractions_df
                )
            )
        ) as deltas_df:
            self.totals.upsert(
                _sum_by_member(
                    self.totals.read(before=label, keys_of=deltas_df).union(deltas_df)
                ),
                label,
            )
        candidates_df = self._contenders(label).filter(col("entries") > 0)
        sort_order = [
            desc("value"),
            asc_nulls_last("sku_name"),
            asc_nulls_last("member_id"),
        ]
        self.boards.replace(
            top_per_group(candidates_df, ["board"], sort_order, self.n), label
        )

    def _contenders(self, label: str) -> DataFrame:
        """Return totals for ranked and changed members, or for all if a ranked member lost value or has no entries."""
        ranked_df = self.boards.read(before=label).select(*TOTALS_SCHEMA)
        changed_df = self.totals.written(label)
        comparison_df = join_on(
            changed_df,
            ranked_df.select(*MEMBER_SCHEMA, col("value").alias("was")),
            list(MEMBER_SCHEMA),
        )
        if comparison_df.filter(
            (col("value") < col("was")) | (col("entries") == 0)
        ).isEmpty():
            return join_on(
                ranked_df, changed_df, list(MEMBER_SCHEMA), "left_anti"
            ).union(changed_df)
        return self.totals.read()

    def read(self) -> DataFrame:
        return self.boards.read()


def _compute_deltas(entries_df: DataFrame, sign: int) -> DataFrame:
    """Return one delta row per leaderboard for each entry with a value. A negative `sign` produces retractions."""
    board = col("board")
    return (
        filter_with_value(entries_df)
        .withColumn("board", explode(lit(["sku", "customer", "rep"])))
        .select(
            board,
            when(board == "sku", col("sku_name")),
            when(board == "customer", col("customer_id")).when(
                board == "rep", col("sales_rep_id")
            ),
            col("total_value_sold") * sign,
            lit(sign),
        )
        .toDF(*TOTALS_SCHEMA)
    )


def _sum_by_member(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*MEMBER_SCHEMA).agg(
        F.sum("value").alias("value"), F.sum("entries").alias("entries")
    )
