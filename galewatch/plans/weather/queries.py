"""Queries on weather measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galewatch.analytics import weather
from galewatch.operators.dedup import station_temperatures
from galewatch.session import get_run_folder
from galewatch.sources.inputs import read_table
from galewatch.sources.store import write_table


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each location's daily extremes and means, partitioned by day."""
    summary = weather.daily_summary(read_table(spark, data_dir, "observations"))
    return write_table(
        summary, get_run_folder(spark, "daily_weather"), "daily_weather", "day"
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperatures that are anomalous for their location and time of day."""
    return weather.temperature_anomalies(read_table(spark, data_dir, "observations"))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations' temperatures to a common hourly grid, filling short gaps."""
    return weather.hourly_temperatures(read_table(spark, data_dir, "station_readings"))


def rolling_rain_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum measured rainfall over a rolling 24-hour window."""
    return weather.rolling_rain(read_table(spark, data_dir, "station_readings"))


def pressure_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid three-hour pressure drops, an early indicator of wind."""
    return weather.pressure_falls(read_table(spark, data_dir, "station_readings"))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each station's temperature with a three-hour half-life."""
    return weather.smoothed_temperatures(
        read_table(spark, data_dir, "station_readings")
    )


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sine wave to each station's daily temperature cycle."""
    return weather.fit_daily_cycles(
        station_temperatures(read_table(spark, data_dir, "station_readings"))
    )
