"""Streaming ice warnings, raised when frost follows rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import RAIN
from galewatch.functions.measures import FREEZING_RANGE
from galewatch.functions.times import DAY, HOUR, add_seconds, utc_day
from galewatch.operators import series
from galewatch.operators.joins import lookup_join
from galewatch.operators.labels import with_ranks
from galewatch.operators.messages import parse_timed_observations
from galewatch.session import cached, materialize
from galewatch.sources.log import BATCH_ID, BatchLog
from galewatch.sources.store import shard
from galewatch.streaming.job import StreamJob


class FrostAfterRainStream(StreamJob):
    """Detects frost observed at most ``within`` seconds after rain at the same location.

    The two messages may arrive in either order and with any delay. A stream-stream join could support that
    only by keeping both sides in memory and pairing all messages of a high-volume location. Instead, frost
    and rain messages are persisted, partitioned by day and location shard. The number of ``shards`` must not
    change for an existing folder. Each batch reads only the affected partitions and writes only the warnings
    that involve one of its own messages.
    """

    name = "frost_after_rain"

    def __init__(self, folder: str, within: int = 6 * HOUR, shards: int = 8):
        super().__init__(folder)
        if within > DAY:
            raise ValueError("rain can be matched for at most a day")
        self.within, self.shards = within, shards
        fields = "message_id bigint, location string, observed_at timestamp, temperature float"
        evidence_schema = f"{fields}, wet boolean, frosty boolean, day date, shard int"
        self.evidence = BatchLog(
            folder, "evidence", evidence_schema, partition_by=["day", "shard"]
        )
        self.table = BatchLog(
            folder, "warnings", f"{fields}, wet_at timestamp", self._latest_rain
        )

    @staticmethod
    def _latest_rain(warnings: DataFrame) -> DataFrame:
        frost_columns = ("message_id", "location", "observed_at", "temperature")
        return warnings.groupBy(*frost_columns).agg(F.max("wet_at").alias("wet_at"))

    def transform(self, source: DataFrame) -> DataFrame:
        observations_df = parse_timed_observations(
            source, ["temperature", "humidite", "description", "pluie_1h"]
        )
        return (
            with_ranks(observations_df, [RAIN])
            .select(
                "message_id",
                "location",
                "observed_at",
                "temperature",
                ((F.col("pluie_1h") > 0) | (F.col(RAIN.rank_column) > 0)).alias("wet"),
                FREEZING_RANGE.holds("temperature").alias("frosty"),
                utc_day("observed_at").alias("day"),
                shard("location", self.shards).alias("shard"),
            )
            .filter("wet or frosty")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.evidence.write_batch(batch, batch_id)
        day_exprs = (
            utc_day(add_seconds("observed_at", offset))
            for offset in (-self.within, 0, self.within)
        )
        new_df = self.evidence.read_batch(batch.sparkSession, batch_id)
        keys_df = materialize(
            new_df.select(
                "location", "shard", F.explode(F.array(*day_exprs)).alias("day")
            ).distinct()
        )
        dates, shards = keys_df.agg(
            F.collect_set(F.col("day").cast("string")), F.collect_set("shard")
        ).first()
        evidence_df = self.evidence.read_partitions(batch.sparkSession, dates).filter(
            F.col("shard").isin(shards)
        )
        evidence_df = evidence_df.withColumn("new", F.col(BATCH_ID) == batch_id)
        candidates_df = lookup_join(
            evidence_df, keys_df, ["location", "day"], "left_semi"
        )
        rain_df = (
            candidates_df.filter("wet")
            .groupBy("location", "observed_at")
            .agg(F.max("new").alias("new"))
        )
        joined_df = series.as_of_join(
            candidates_df.filter("frosty"),
            rain_df,
            "location",
            "observed_at",
            self.within,
        )
        changed_df = joined_df.filter(
            F.col("event").isNotNull() & (F.col("new") | F.col("event.new"))
        )
        self.table.write_batch(
            changed_df.withColumn("wet_at", F.col("event.observed_at")), batch_id
        )
