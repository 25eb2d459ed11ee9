"""Streaming jobs that track the current status of each location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.times import HOUR, seconds_between
from galewatch.operators.dedup import get_latest_rows
from galewatch.operators.labels import classify
from galewatch.operators.messages import parse_timed_observations
from galewatch.schemas import observation_schema
from galewatch.session import cached
from galewatch.sources.log import BatchLog
from galewatch.sources.store import SnapshotTable
from galewatch.streaming.job import StreamJob


class LatestConditionsStream(StreamJob):
    """Tracks each location's latest observation and its levels. Appends one row per location in each batch."""

    name = "latest_conditions"
    newest = ("observed_at", "arrived_at", "message_id")
    measures = ("temperature", "vent", "humidite", "description")

    def __init__(self, folder: str):
        super().__init__(folder)
        metadata_fields = "location string, message_id bigint, observed_at timestamp, arrived_at timestamp"
        schema = f"{metadata_fields}, {observation_schema(self.measures)}"
        self.table = BatchLog(folder, "conditions", schema, self._latest, classify)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, ["location"], self.newest)

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_timed_observations(source, self.measures).select(
            "location", *self.newest, *self.measures
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(self._latest(batch), batch_id)


class SilentLocationStream(StreamJob):
    """Reports locations whose last observation lags the latest overall by more than ``timeout`` seconds.

    Observations timestamped after their arrival are ignored, so that one producer's clock skew cannot
    make every other location appear inactive.
    """

    name = "silent_locations"
    output_mode = "complete"

    def __init__(self, folder: str, timeout: int = 12 * HOUR):
        super().__init__(folder)
        self.patience = timeout
        self.table = SnapshotTable(
            folder,
            "silent",
            "location string, last_seen timestamp, silent_seconds bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        valid_df = parse_timed_observations(source).filter(
            F.col("observed_at") <= F.col("arrived_at")
        )
        return valid_df.groupBy("location").agg(F.max("observed_at").alias("last_seen"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            max_ts = batch.agg(F.unix_seconds(F.max("last_seen"))).first()[0]
            lag_df = batch.withColumn(
                "silent_seconds",
                seconds_between("last_seen", F.timestamp_seconds(F.lit(max_ts))),
            )
            self.table.replace(lag_df.filter(F.col("silent_seconds") > self.patience))
