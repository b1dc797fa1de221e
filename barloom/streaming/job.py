"""Base class for streaming jobs: checkpointing, idempotent batch writes and access to the result."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.session import override_settings

# Use RocksDB to keep state on disk rather than on the heap, and checkpoint only the changelog for each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``root``.

    Providers can correct bars months later, so late data is never dropped. Spark may replay the last batch after a
    restart, so every :meth:`store` implementation must be idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to :meth:`store`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` or, if unset, until available input is consumed."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with override_settings(self.spark, _STATE_SETTINGS):
            return (
                self.prepare(stream)
                .writeStream.outputMode("update")
                .foreachBatch(lambda batch, _: self.store(batch))
                .option("checkpointLocation", f"{self.root}/progress")
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
