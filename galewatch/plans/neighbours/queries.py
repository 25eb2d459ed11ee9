"""Queries that use station coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galewatch.analytics import storms
from galewatch.sources.inputs import read_table


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")
