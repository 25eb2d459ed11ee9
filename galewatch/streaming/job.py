"""Base class for streaming jobs, covering query names, triggers, checkpoints and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from galewatch.session import preferred_settings, local_mode_settings

DEFAULT_TRIGGER_INTERVAL = "5 seconds"

# For jobs whose state grows with message volume: store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_query_id(spark: SparkSession) -> str | None:
    """Return the query id when called inside a micro-batch. It is stable for the lifetime of the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class StreamJob(ABC):
    """A named streaming query that resumes from ``<folder>/_checkpoint``.

    Spark may replay a batch after a failure, so every `write` must be idempotent. The folder must be
    accessible from all executors and must not be shared with another job.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, folder: str):
        self.folder = folder

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``source``."""
        return source

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `transform`."""

    def start(
        self,
        source: DataFrame,
        interval: str = DEFAULT_TRIGGER_INTERVAL,
        name: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger that fires every ``interval`` until stopped."""
        return self._start(source, name or self.name, {"processingTime": interval})

    def catch_up(self, source: DataFrame, name: str | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(
            source, name or f"{self.name} in {self.folder}", {"availableNow": True}
        ).awaitTermination()

    @contextmanager
    def running(self, source: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the query with no trigger delay for the duration of a ``with`` block.

        Yields a function that blocks until all available data has been processed.
        """
        query = self.start(source, "0 seconds", f"{self.name} in {self.folder}")

        def wait_until_processed() -> None:
            # The first call can return early if a poll of the source started before the new data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield wait_until_processed
        finally:
            query.stop()

    def _start(
        self, source: DataFrame, name: str, trigger: Mapping[str, object]
    ) -> StreamingQuery:
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .queryName(name)
        )
        spark = source.sparkSession
        with preferred_settings(spark, {**local_mode_settings(spark), **self.settings}):
            return writer.start()
