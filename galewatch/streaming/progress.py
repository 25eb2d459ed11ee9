"""Progress monitoring for the risk job, whose batch latency determines alert freshness."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.operators.messages import parse_messages
from galewatch.operators.summary import SummaryRules, summarize
from galewatch.schemas import RISK_FIELDS
from galewatch.session import cached
from galewatch.sources.log import BATCH_ID, BatchLog
from galewatch.streaming.job import DEFAULT_TRIGGER_INTERVAL
from galewatch.streaming.risk import BatchHandler, RiskSummaryStream

PROGRESS_SCHEMA = (
    "batch bigint, messages bigint, read_until timestamp, backlog bigint, locations bigint,"
    " total_read bigint, started_at timestamp, seconds double, overran boolean"
)


class MonitoredRiskStream(RiskSummaryStream):
    """Maintains the running summary and appends a metrics row to ``progress`` for every non-empty batch.

    Each row records the batch size, the latest arrival time, the number of ``locations`` in the state, and the
    ``backlog``: ``topic_size`` minus the messages read so far, or null if that function is not provided.
    ``seconds`` is the time from when Spark planned the batch until the summary was delivered, including any
    downtime in between. ``overran`` is true if that exceeds ``interval``.

    Metrics are written as part of the batch. A query listener would be notified only after the commit, so a
    crash at that point would leave a gap. The state has an extra column, so the job needs its own checkpoint.
    """

    name = "monitored_risk"

    def __init__(
        self,
        folder: str,
        rules: SummaryRules = SummaryRules(),
        handler: BatchHandler | None = None,
        topic_size: Callable[[SparkSession], int] | None = None,
        interval: str = DEFAULT_TRIGGER_INTERVAL,
    ):
        super().__init__(folder, rules, handler)
        self.topic_size = topic_size
        self.interval = interval
        self.progress = BatchLog(folder, "progress", PROGRESS_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        parsed_df = parse_messages(source, RISK_FIELDS).withColumn(
            "started_at", F.current_timestamp()
        )
        latest_timestamps = F.max(
            F.struct("started_at", F.col("arrived_at").alias("read_until"))
        ).alias("newest")
        return summarize(
            parsed_df, self.rules, F.count("*").alias("messages"), latest_timestamps
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            super().write(batch.drop("newest"), batch_id)
            self.progress.write_batch(
                self._measured(batch, batch_id, time.time()), batch_id
            )

    def _measured(
        self, summary: DataFrame, batch_id: int, delivery_time: float
    ) -> DataFrame:
        spark = summary.sparkSession
        delivered_at = F.timestamp_micros(F.lit(round(delivery_time * 1e6)))
        history_df = self.progress.read(spark, before=batch_id).orderBy(
            F.desc(BATCH_ID)
        )
        batch_count, previous_total = history_df.select(
            "batch", "total_read"
        ).first() or (0, 0)
        topic_size = F.lit(self.topic_size(spark) if self.topic_size else None).cast(
            "bigint"
        )
        totals_df = summary.agg(
            F.sum("messages").alias("total_read"),
            F.count("*").alias("locations"),
            F.max("newest").alias("newest"),
        )
        metrics = {
            "batch": F.lit(batch_count + 1).cast("bigint"),
            "messages": F.col("total_read") - previous_total,
            "backlog": topic_size - F.col("total_read"),
            "seconds": (F.unix_micros(delivered_at) - F.unix_micros("started_at"))
            / 1e6,
            "overran": delivered_at
            > F.col("started_at") + F.lit(self.interval).cast("interval"),
        }
        return (
            totals_df.select("*", "newest.*")
            .withColumns(metrics)
            .filter("messages > 0")
        )
