"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from costlake.sources.folders import scratch_scope
from costlake.sources.tables import list_superseded_folders


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one location and resumes from there on restart."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def superseded(self) -> list[str]:
        """List the folders that are no longer referenced by any of this job's tables."""
        return list_superseded_folders(self)


class TableJob(StreamJob):
    """A job that merges each micro-batch into tables. Spark may replay a batch, so ``merge`` must be idempotent."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``merge``."""

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge_cached)
        )

    def _merge_cached(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope():
                self.merge(batch_df)
        finally:
            batch_df.unpersist()
