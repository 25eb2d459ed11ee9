"""Streams that aggregate each location's messages over event-time windows.

They are stateless and need no watermark. Each micro-batch appends its partial aggregates to a
`BatchLog`, which merges them on read, so no message is dropped because of its event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.functions.hazards import FROST, GUST
from galewatch.functions.measures import FREEZING_RANGE, WIND_RANGE
from galewatch.functions.times import HOUR, period_index, seconds_between
from galewatch.operators.labels import (
    max_rank_aggregates,
    rank_columns,
    ranks_to_labels,
    with_ranks,
)
from galewatch.operators.messages import parse_timed_observations
from galewatch.schemas import RISK_FIELDS
from galewatch.sources.log import BatchLog, Transform
from galewatch.streaming.job import StreamJob


class _WindowedStream(StreamJob):
    """Base class for streams with one row per location and window. `transform` must add ``window_start``."""

    def __init__(self, folder: str, values: str, output_transform: Transform):
        super().__init__(folder)
        schema = f"location string, window_start timestamp, messages bigint, {values}"
        self.table = BatchLog(
            folder, "windows", schema, self._combined, output_transform
        )

    def aggregates(self) -> list[Column]:
        return max_rank_aggregates()

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy("location", "window_start").agg(
            F.sum("messages").alias("messages"), *self.aggregates()
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(
            self._combined(batch.withColumn("messages", F.lit(1))), batch_id
        )


class HourlyRiskStream(_WindowedStream):
    """Tracks each location's most severe levels in hourly tumbling windows, so old hazards do not carry over."""

    name = "hourly_risk"

    def __init__(self, folder: str):
        super().__init__(
            folder, ", ".join(f"{name} int" for name in rank_columns()), ranks_to_labels
        )

    def transform(self, source: DataFrame) -> DataFrame:
        ranked = with_ranks(parse_timed_observations(source, RISK_FIELDS))
        return ranked.select(
            "location",
            F.window("observed_at", "1 hour").start.alias("window_start"),
            *rank_columns(),
        )


class SlidingGustStream(_WindowedStream):
    """Reports the three-hour windows, sliding by one hour, in which the wind reached an alert level."""

    name = "sliding_gusts"

    def __init__(self, folder: str):
        super().__init__(folder, "vent_high float", self._alerting)

    def aggregates(self) -> list[Column]:
        return [F.max("vent_high").alias("vent_high")]

    @staticmethod
    def _alerting(windows: DataFrame) -> DataFrame:
        return windows.withColumn(
            "level", GUST.level_of(vent=F.col("vent_high"))
        ).filter(F.col("level") != GUST.benign)

    def transform(self, source: DataFrame) -> DataFrame:
        wind_observations = parse_timed_observations(source, ["vent"]).filter(
            WIND_RANGE.holds("vent")
        )
        window_start = F.window("observed_at", "3 hours", "1 hour").start
        return wind_observations.select(
            "location",
            window_start.alias("window_start"),
            F.col("vent").alias("vent_high"),
        )


class FrostSessionStream(StreamJob):
    """Sessionizes frost observations with gaps of at most ``max_pause`` seconds. Late data may merge two sessions."""

    name = "frost_sessions"

    def __init__(self, folder: str, max_pause: int = 4 * HOUR):
        super().__init__(folder)
        self.max_pause = max_pause
        schema = "location string, started_at timestamp, ended_at timestamp, messages bigint, lowest float"
        self.table = BatchLog(
            folder, "sessions", schema, self._joined, self._with_level
        )

    @staticmethod
    def _united(sessions: DataFrame, session_key: Column) -> DataFrame:
        merged = sessions.groupBy("location", session_key.alias("spell")).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.min("lowest").alias("lowest"),
        )
        return merged.drop("spell")

    def _joined(self, sessions: DataFrame) -> DataFrame:
        location_window = Window.partitionBy("location").orderBy(
            "started_at", "ended_at"
        )
        max_previous_end = F.max("ended_at").over(
            location_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.coalesce(
            seconds_between(max_previous_end, "started_at") > self.max_pause,
            F.lit(True),
        )
        numbered = sessions.withColumn("opens", is_new_session).withColumn(
            "number", F.count_if("opens").over(location_window)
        )
        return self._united(numbered, F.col("number"))

    @staticmethod
    def _with_level(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn("level", FROST.level_of(temperature=F.col("lowest")))

    def transform(self, source: DataFrame) -> DataFrame:
        frost_observations = parse_timed_observations(source, ["temperature"]).filter(
            FREEZING_RANGE.holds("temperature")
        )
        session_bounds = (
            F.col("observed_at").alias(name) for name in ("started_at", "ended_at")
        )
        return frost_observations.select(
            "location",
            *session_bounds,
            F.lit(1).alias("messages"),
            F.col("temperature").alias("lowest"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Messages in the same ``max_pause`` bucket share a session, so even a hot location pre-aggregates to a few rows.
        self.table.write_batch(
            self._united(batch, period_index("started_at", self.max_pause)), batch_id
        )
