"""Streaming jobs that persist topic messages, either archived by day or deduplicated."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch import schemas
from galewatch.functions.times import utc_day
from galewatch.operators.joins import lookup_join
from galewatch.operators.messages import parse_messages, with_observed_at
from galewatch.session import cached
from galewatch.sources.archive import Damage, DayArchive
from galewatch.sources.log import BATCH_ID, BatchLog
from galewatch.sources.store import repartition_side_output
from galewatch.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

# One hour at a five-second trigger interval.
MAINTENANCE_INTERVAL_BATCHES = 720


def get_message_archive(folder: str) -> DayArchive:
    """Return the archive that `TopicArchiveStream` writes to in ``folder``."""
    fields = f"message_id bigint, {schemas.observation_schema()}, observed_at timestamp, arrived_at timestamp"
    return DayArchive(
        folder, "archive", f"{fields}, day date", order=["location", "observed_at"]
    )


class TopicArchiveStream(StreamJob):
    """Archives messages partitioned by observation date and quarantines invalid ones.

    If ``keep_days`` is set, the job also runs archive maintenance every ``maintain_every`` batches. Files
    replaced during maintenance are deleted several batches later so that in-flight reads can finish.
    """

    name = "topic_archive"

    def __init__(
        self,
        folder: str,
        keep_days: int | None = None,
        maintain_every: int = MAINTENANCE_INTERVAL_BATCHES,
    ):
        super().__init__(folder)
        self.keep_days = keep_days
        self.maintain_every = maintain_every
        self.archive = get_message_archive(folder)
        self.quarantine = BatchLog(
            folder, "quarantine", f"{schemas.MESSAGE_SCHEMA}, reason string"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        reason = (
            F.when(~F.col("readable"), "unreadable")
            .when(F.col("location").isNull(), "no_location")
            .when(F.col("observed_at").isNull(), "bad_time")
        )
        raw_columns = {
            name: F.when(reason.isNotNull(), F.col(name)) for name in ("key", "value")
        }
        parsed_df = with_observed_at(parse_messages(source))
        return parsed_df.withColumns(
            {"reason": reason, "day": utc_day("observed_at"), **raw_columns}
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.archive.write_batch(batch.filter(F.col("reason").isNull()), batch_id)
            self.quarantine.write_batch(
                repartition_side_output(batch.filter(F.col("reason").isNotNull())),
                batch_id,
            )
        if self.keep_days is not None and (batch_id + 1) % self.maintain_every == 0:
            self.archive.sweep(batch.sparkSession)
            self.archive.compact(
                batch.sparkSession,
                datetime.now(timezone.utc).date() - timedelta(self.keep_days),
            )

    def restore(
        self, messages: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> list[Damage]:
        """Rebuild damaged files from the ``messages`` still retained in the topic. See `DayArchive.restore`."""
        return self.archive.restore(
            self.transform(messages).filter(F.col("reason").isNull()),
            first_day,
            last_day,
        )


class DedupStream(StreamJob):
    """Deduplicates messages by key, keeping the earliest regardless of the delay between retries.

    The state stores only the earliest arrival and the delivery count per key. Each batch contains its
    messages along with the updated state for their keys, and a message is appended only if it is the
    earliest for its key. If a retry was already written, the message is flagged as superseding it.
    """

    name = "message_dedup"
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, folder: str):
        super().__init__(folder)
        self.table = BatchLog(
            folder, "messages", f"{schemas.MESSAGE_SCHEMA}, supersedes boolean"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        arrival = F.struct("arrived_at", "message_id")
        key_state_df = (
            source.filter(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.min(arrival).alias("earliest"), F.count("*").alias("deliveries"))
        )
        messages_df = source.select(
            "key", F.struct(arrival.alias("arrival"), "value").alias("message")
        )
        return messages_df.unionByName(key_state_df, allowMissingColumns=True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        fallback_key = F.when(F.col("key").isNull(), F.col("message.arrival")).alias(
            "keyless"
        )
        earliest_in_batch = F.col("message.arrival")
        deduplicated_df = (
            batch.groupBy("key", fallback_key)
            .agg(
                F.min("message").alias("message"),
                F.min("earliest").alias("earliest"),
                F.coalesce(
                    F.max("deliveries") > F.count("message"), F.lit(False)
                ).alias("supersedes"),
            )
            .filter(earliest_in_batch == F.coalesce("earliest", earliest_in_batch))
            .select("key", "message.arrival.*", "message.value", "supersedes")
        )
        self.table.write_batch(deduplicated_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated messages. If the topic is in arrival order, these are all rows of the table."""
        df = self.table.read(spark)
        latest_df = (
            df.filter("supersedes").groupBy("key").agg(F.max(BATCH_ID).alias("current"))
        )
        current_df = lookup_join(df, latest_df, "key", "left").filter(
            F.col(BATCH_ID) == F.coalesce("current", BATCH_ID)
        )
        return current_df.select("message_id", "key", "value", "arrived_at")
