"""An outbox that logs published messages, for batch jobs that may be rerun or interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galewatch.sources.files import ensure_folder, path_exists
from galewatch.sources.log import BatchLog
from galewatch.sources.topics import Topic


class Outbox(BatchLog):
    """Publishes at most one message per ``source_id`` across all runs.

    Messages and their keys are written to the outbox before they are published. If a run fails in between,
    the next run retries under the same delivery name, which is idempotent for a folder topic. Kafka may
    receive a message twice, but with the same key, so `DedupStream` removes the duplicate.
    """

    def __init__(self, folder: str, name: str, topic: Topic):
        super().__init__(folder, name, "key binary, value binary, source_id bigint")
        self.topic = topic

    def publish_new(self, messages_df: DataFrame) -> None:
        """Publish the messages whose ``source_id`` is not yet in the outbox."""
        spark = messages_df.sparkSession
        self._deliver(spark)
        new_df = messages_df.join(
            self.read(spark).select("source_id"), "source_id", "left_anti"
        )
        if not new_df.isEmpty():
            self.write_batch(
                new_df.dropDuplicates(["source_id"]), self.last_batch(spark) + 1
            )
            self._deliver(spark)

    def _deliver(self, spark: SparkSession) -> None:
        """Publish the latest batch if it is still pending.

        Only the latest batch can be pending, and a batch is never compacted before it is delivered.
        """
        for latest in self._segments(spark)[-1:]:
            marker_path = f"{self.path}/_delivered/{latest.name}"
            if latest.span == 1 and not path_exists(spark, marker_path):
                self.topic.publish(
                    self._rows(spark, [latest]), f"{self.name}-{latest.name}"
                )
                ensure_folder(spark, marker_path)
