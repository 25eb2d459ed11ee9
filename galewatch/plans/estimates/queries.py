"""Queries that use approximate aggregations or machine learning models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from galewatch.analytics import sketches
from galewatch.models import climates, drift, forecasts
from galewatch.session import materialize, get_run_folder
from galewatch.sources.inputs import read_table
from galewatch.sources.store import write_table

TRAIN_BEFORE = datetime(2024, 3, 4, tzinfo=timezone.utc)


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def _train_and_score(
    model: forecasts.StationModel, readings: DataFrame, split: datetime
) -> DataFrame:
    features = materialize(model.prepare(readings))
    model.train(features, before=split)
    return model.score(features, since=split)


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and wind percentiles per location, for setting local thresholds."""
    return sketches.weather_quantiles(read_table(spark, data_dir, "observations"))


def approx_alerting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct locations affected by each hazard per day and week, from stored daily sketches."""
    daily_sketches = sketches.alerting_location_sketches(
        read_table(spark, data_dir, "observations")
    )
    return sketches.alerting_locations(
        write_table(
            daily_sketches, get_run_folder(spark, "alerting_locations"), "sketches"
        )
    )


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter locations by message count, using fixed memory."""
    return sketches.heavy_hitter_locations(
        read_table(spark, data_dir, "topic_messages")
    )


def rain_model(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of measured rain for each reading after the training period."""
    model = forecasts.RainModel(get_run_folder(spark, "rain_model"))
    return _train_and_score(model, _read_readings(spark, data_dir), split)


def frost_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each station's probability of next-day frost."""
    model = forecasts.FrostForecast(get_run_folder(spark, "frost_forecast"))
    return _train_and_score(model, _read_readings(spark, data_dir), split)


def temperature_forecast(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each station's temperature three hours ahead."""
    directory = read_table(spark, data_dir, "station_directory")
    model = forecasts.TemperatureForecast(
        get_run_folder(spark, "temperature_forecast"), directory
    )
    return _train_and_score(model, _read_readings(spark, data_dir), split)


def humidity_imputation(
    spark: SparkSession, data_dir: str, split: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Impute humidity from other measures, so that missing values need not be classified as high."""
    model = forecasts.HumidityEstimate(get_run_folder(spark, "humidity_estimate"))
    return _train_and_score(model, _read_readings(spark, data_dir), split)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five climate clusters."""
    return climates.cluster_climates(read_table(spark, data_dir, "observations"))


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature trend relative to its neighbours and flag sensor drift."""
    return drift.detect_sensor_drift(
        _read_readings(spark, data_dir),
        read_table(spark, data_dir, "station_directory"),
    )
