"""Base classes for streaming jobs. Each job stores its checkpoint and tables under one folder."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetweave.streaming.tables import UpsertTable, keep_latest_per_key


class StreamJob(ABC):
    """Base class for jobs that process a stream of ``socket_lines`` rows.

    A job restarted with the same ``path`` and source resumes without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @abstractmethod
    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job runs."""

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``5 minutes``); if unset, run until caught up."""
        writer = self.writer(lines).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        if interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=interval).start()

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(lines).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into a table by ``key``."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = UpsertTable(
            spark, f"{self.path}/table", self.schema, keep_latest_per_key(self.key)
        )

    @abstractmethod
    def updates(self, lines: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows that one micro-batch changed."""
        self.table.upsert(updates, batch_id)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return (
            self.updates(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )

    def result(self) -> DataFrame:
        return self.table.read()
