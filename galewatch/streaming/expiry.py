"""A risk summary that evicts idle locations from its state so that it can run indefinitely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch import schemas
from galewatch.functions.times import HOUR, period_index, seconds_between
from galewatch.operators import series
from galewatch.operators.labels import (
    max_rank_aggregates,
    rank_columns,
    ranks_to_labels,
    with_ranks,
)
from galewatch.operators.messages import parse_messages, with_observed_at
from galewatch.session import cached, materialize
from galewatch.sources.log import BATCH_ID, BatchLog
from galewatch.sources.store import (
    MicroBatchState,
    SnapshotTable,
    repartition_side_output,
)
from galewatch.streaming.job import StreamJob

_SESSION_SCHEMA = ", ".join(
    [
        "location string, first_arrival timestamp, last_arrival timestamp, timestamp string, messages bigint",
        *(f"{name} int" for name in rank_columns()),
    ]
)


def _session_aggregates(message_count: Column) -> list[Column]:
    return [
        F.max("timestamp").alias("timestamp"),
        message_count.alias("messages"),
        *max_rank_aggregates(),
    ]


class ExpiringRiskStream(StreamJob):
    """Tracks the most severe levels per location and activity session.

    A location that is idle for more than ``max_idle`` seconds is moved from the state to the
    ``expired`` table, and its next message starts a new session. A message that arrives more than
    ``max_delay`` seconds after its observation is routed to the ``late`` table instead of the summary;
    a watermark would drop it silently. Both limits use broker time, which producers cannot affect,
    so if the topic is in arrival order, the output is independent of batch boundaries.
    """

    name = "expiring_risk"

    def __init__(
        self, folder: str, max_idle: int = 12 * HOUR, max_delay: int = 6 * HOUR
    ):
        super().__init__(folder)
        self.max_idle = max_idle
        self.max_delay = max_delay
        self.state = MicroBatchState(folder, "state", _SESSION_SCHEMA)
        self.live = SnapshotTable(folder, "live", _SESSION_SCHEMA)
        self.expired = BatchLog(folder, "expired", _SESSION_SCHEMA)
        self.late = BatchLog(
            folder, "late", f"{schemas.MESSAGE_SCHEMA}, delay_seconds bigint"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        delay = seconds_between("observed_at", "arrived_at")
        is_late = F.coalesce(delay > self.max_delay, F.lit(False))
        return with_ranks(
            with_observed_at(parse_messages(source, schemas.RISK_FIELDS))
        ).select(
            "message_id",
            "arrived_at",
            *(F.when(is_late, F.col(name)).alias(name) for name in ("key", "value")),
            delay.alias("delay_seconds"),
            is_late.alias("late"),
            "location",
            "timestamp",
            *rank_columns(),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.late.write_batch(
                repartition_side_output(batch.filter("late")), batch_id
            )
            sessions_df = materialize(
                self._spells(
                    batch.filter("not late"),
                    self.state.before(batch.sparkSession, batch_id),
                )
            )
        max_arrival_micros = sessions_df.agg(
            F.unix_micros(F.max("last_arrival"))
        ).first()[0]
        is_idle = (
            F.lit(max_arrival_micros).cast("bigint") - F.unix_micros("last_arrival")
            > self.max_idle * 1_000_000
        )
        self.expired.write_batch(sessions_df.filter(is_idle), batch_id)
        self.state.save(sessions_df.filter(~is_idle), batch_id)
        self.live.replace(sessions_df.filter(~is_idle))

    def _spells(self, messages: DataFrame, active_sessions: DataFrame) -> DataFrame:
        """Sessionize ``messages`` and merge them with ``active_sessions``.

        A session cannot time out within a bucket of ``max_idle`` seconds, so each bucket is pre-aggregated.
        """
        buckets_df = messages.groupBy(
            "location", period_index("arrived_at", self.max_idle).alias("block")
        ).agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            *_session_aggregates(F.count("*")),
        )
        spans_df = active_sessions.unionByName(buckets_df.drop("block"))
        aggs = _session_aggregates(F.sum("messages"))
        return series.merge_intervals(
            spans_df, "location", "first_arrival", "last_arrival", self.max_idle, *aggs
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all sessions with their labels and a ``live`` flag for those still active."""
        live_df = self.live.read(spark).withColumn("live", F.lit(True))
        expired_df = (
            self.expired.read(spark).drop(BATCH_ID).withColumn("live", F.lit(False))
        )
        return ranks_to_labels(live_df.unionByName(expired_df))
