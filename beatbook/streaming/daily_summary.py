"""Incrementally maintain each rep's daily summary from a stream of entries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.sync import summary_table
from beatbook.operators.daily import DAY_FACTS, day_facts, merge_facts, summarize_facts
from beatbook.operators.entries import filter_with_checkin, filter_by_reps
from beatbook.operators.skew import aggregate_in_bounded_partitions, join_on
from beatbook.schema import REP_DAY_KEY
from beatbook.sources.stored_table import StoredTable
from beatbook.streaming.base import StreamJob


class DailySummaryJob(StreamJob):
    """Aggregates a stream of entries by rep and day.

    Distinct counts are not additive, so each batch stores its SKUs and customers per rep-day. Summaries for
    the affected rep-days are then recomputed from all of their stored facts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = StoredTable(
            spark, f"{folder}/day_facts", DAY_FACTS, date_column="date"
        )
        self.summary = summary_table(spark, folder)
        super().__init__(spark, folder, self.facts, self.summary)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.facts.append(
            aggregate_in_bounded_partitions(
                filter_with_checkin(filter_by_reps(batch_df)), REP_DAY_KEY, day_facts
            ),
            label,
        )
        new_facts_df = self.facts.written(label)
        affected_keys_df = new_facts_df.select(*REP_DAY_KEY).distinct()
        existing_facts_df = join_on(
            self.facts.read(before=label, on_dates_of=new_facts_df),
            affected_keys_df,
            REP_DAY_KEY,
            "left_semi",
        )
        self.summary.upsert(
            summarize_facts(merge_facts(existing_facts_df.union(new_facts_df))), label
        )

    def read(self) -> DataFrame:
        return self.summary.read()
