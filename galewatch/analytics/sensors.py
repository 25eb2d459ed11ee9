"""Sensor fault detection based on each station's own readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from galewatch.functions.times import HOUR, on_the_hour, seconds_between
from galewatch.operators import series
from galewatch.operators.dedup import get_latest_readings
from galewatch.operators.stations import fill_missing_rain

SPIKE_DEGREES, SPIKE_WITHIN = 10, 3 * HOUR
STUCK_READINGS, STUCK_FOR = 4, 12 * HOUR


def latest_raw_temperatures(readings: DataFrame) -> DataFrame:
    """Return the latest temperature per station and time, keeping out-of-range values for fault detection."""
    latest = get_latest_readings(readings, "temperature")
    return latest.filter(F.col("temperature").isNotNull()).select(
        "station_id", "observed_at", "temperature"
    )


def temperature_spikes(
    readings: DataFrame, min_delta: float = SPIKE_DEGREES, max_gap: int = SPIKE_WITHIN
) -> DataFrame:
    """Find readings at least ``min_delta`` degrees above, or below, both the previous and the next reading."""
    return detect_spikes(latest_raw_temperatures(readings), min_delta, max_gap)


def detect_spikes(
    temperatures: DataFrame,
    min_delta: float = SPIKE_DEGREES,
    max_gap: int = SPIKE_WITHIN,
) -> DataFrame:
    """Like `temperature_spikes`, but takes the output of `latest_raw_temperatures`."""

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        gap_before = seconds_between(F.lag("observed_at").over(window), "observed_at")
        gap_after = seconds_between("observed_at", F.lead("observed_at").over(window))
        return {
            "previous_temperature": F.lag("temperature").over(window),
            "next_temperature": F.lead("temperature").over(window),
            "enclosed": (gap_before <= max_gap) & (gap_after <= max_gap),
        }

    delta_prev, delta_next = (
        F.round(F.col("temperature") - F.col(f"{side}_temperature"), 3)
        for side in ("previous", "next")
    )
    is_spike = ((delta_prev >= min_delta) & (delta_next >= min_delta)) | (
        (delta_prev <= -min_delta) & (delta_next <= -min_delta)
    )
    with_neighbours = series.with_bounded_window_columns(
        temperatures, ["station_id"], neighbour_columns, max_gap, max_gap
    )
    return with_neighbours.filter(F.col("enclosed") & is_spike).drop("enclosed")


def detect_stuck_sensors(
    readings: DataFrame,
    min_readings: int = STUCK_READINGS,
    min_duration: int = STUCK_FOR,
) -> DataFrame:
    """Find long runs of consecutive readings in which a station reports an identical temperature."""
    return detect_stuck_runs(
        latest_raw_temperatures(readings), min_readings, min_duration
    )


def detect_stuck_runs(
    temperatures: DataFrame,
    min_readings: int = STUCK_READINGS,
    min_duration: int = STUCK_FOR,
) -> DataFrame:
    """Like `detect_stuck_sensors`, but takes the output of `latest_raw_temperatures`."""
    is_stuck = (F.col("length") >= min_readings) & (
        seconds_between("started_at", "ended_at") >= min_duration
    )
    runs = series.find_runs(temperatures, "station_id", ["temperature"], keep=is_stuck)
    return runs.select(
        "station_id",
        "started_at",
        "ended_at",
        F.col("length").alias("readings"),
        F.col("highest").alias("temperature"),
    )


def rainfall_fill_impact(readings: DataFrame) -> DataFrame:
    """Compare each station's total hourly rainfall under the feed's coupled null fill and a per-column fill."""
    rain_columns = ("pluie_3h", "pluie_1h")
    hourly = get_latest_readings(readings, *rain_columns).filter(
        on_the_hour("observed_at")
    )
    clamped = hourly.withColumns(
        {
            name: F.when(F.col(name) < 0, 0.0).otherwise(F.col(name))
            for name in rain_columns
        }
    )
    exactly_one_null = F.col("pluie_3h").isNull() != F.col("pluie_1h").isNull()
    return clamped.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.count_if(exactly_one_null & (F.coalesce(*rain_columns) > 0)).alias("zeroed"),
        F.sum(fill_missing_rain(coupled=True)["pluie_1h"]).alias("rain_coupled"),
        F.sum(fill_missing_rain(coupled=False)["pluie_1h"]).alias("rain_separate"),
    )
