"""Base class for the streaming jobs.

Entries and updates can arrive weeks late and must not be dropped, so watermarks cannot be used to evict
streaming aggregation state. Each job keeps its state in stored tables instead, and a micro-batch reads only
the state it affects.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatbook.sources.storage import list_names
from beatbook.sources.stored_table import StoredTable


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share one directory and must be kept together.

    Spark replays a micro-batch with the same batch ID and rows. Every write is labelled with that ID, so
    recovery is idempotent: after a restart, committed writes are skipped and the remaining ones are applied.
    """

    def __init__(self, spark: SparkSession, folder: str, *tables: StoredTable):
        self.spark = spark
        self.folder = folder
        self.tables = tables

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. `every` is a trigger interval such as "5 minutes"; if unset, use `availableNow`."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if not list_names(self.spark, checkpoint_dir) and any(
            table.has("batch_0") for table in self.tables
        ):
            raise ValueError(
                f"{checkpoint_dir} is gone, so new batches would be mistaken for ones already stored"
            )
        writer = stream_df.writeStream.foreachBatch(self._step)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, blocking until complete."""
        self.start(stream_df).awaitTermination()
        return self

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, f"batch_{batch_id}")
        for table in self.tables:
            table.compact()
