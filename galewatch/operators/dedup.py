"""Deduplicate retried and corrected deliveries to one row per location or station and timestamp.

Timestamps have one-second resolution, so each location or station has at most 86,400 rows per day
after deduplication. The time-series operators rely on that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.functions.measures import TEMPERATURE_RANGE, parse_plain_decimal
from galewatch.functions.times import parse_timestamp
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.messages import filter_valid_location_and_time


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a skewed key
    shuffles only a few rows. Sorting by the key's hash first avoids most comparisons of
    long strings.
    """
    window = Window.partitionBy("key_hash", *keys).orderBy(*order_by)
    ranked_df = df.withColumn("key_hash", F.xxhash64(*keys)).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("rank") <= n).drop("key_hash")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order_by`` columns in descending order."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by]).drop("rank")


def deduplicate_deliveries(observations: DataFrame, *columns: str) -> DataFrame:
    """Return ``obs_id`` and the given columns once per delivery. Retried writes are exact duplicates."""
    return observations.select("obs_id", *columns).distinct()


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest delivery for each location and valid timestamp, with ``observed_at`` added."""
    return get_latest_rows(
        filter_valid_location_and_time(observations),
        ["location", "observed_at"],
        ["arrived_at", "obs_id"],
    )


def get_latest_observations_with_counts(
    observations: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return `get_latest_observations` for the given fields, plus the count of distinct ``deliveries``."""
    deliveries = filter_valid_location_and_time(
        observations.select("obs_id", "location", "timestamp", "arrived_at", *fields)
    )
    # Duplicates of a delivery share a rank, so the last row's dense rank is the distinct delivery count.
    arrival_window = Window.partitionBy("location", "observed_at").orderBy(
        "arrived_at", "obs_id"
    )
    delivery_count = F.dense_rank().over(arrival_window).cast("bigint")
    has_next = F.lead(F.lit(True)).over(arrival_window)
    latest_df = deliveries.withColumns(
        {"deliveries": delivery_count, "followed": has_next}
    ).filter(F.col("followed").isNull())
    return latest_df.select("location", "observed_at", "obs_id", *fields, "deliveries")


def cast_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse ``observed_at``, cast the measures to numbers, and drop readings with an invalid timestamp."""
    numeric_columns = {name: parse_plain_decimal(name) for name in measures}
    typed_df = with_columns_no_pushdown(
        readings, observed_at=parse_timestamp("dh_utc"), **numeric_columns
    )
    return typed_df.filter(F.col("observed_at").isNotNull())


def get_latest_readings(readings: DataFrame, *measures: str) -> DataFrame:
    """Return the most recently loaded reading per station and valid timestamp, with the measures cast to numbers."""
    typed_df = cast_readings(readings, measures)
    typed_df = typed_df.select(
        "station_id", "observed_at", "reading_id", *measures, "loaded_at"
    )
    return get_latest_rows(
        typed_df, ["station_id", "observed_at"], ["loaded_at", "reading_id"]
    )


def station_temperatures(readings: DataFrame, *other_measures: str) -> DataFrame:
    """Return the latest readings whose temperature is within the valid range."""
    latest_df = get_latest_readings(readings, "temperature", *other_measures)
    return latest_df.filter(TEMPERATURE_RANGE.holds("temperature")).drop(
        "reading_id", "loaded_at"
    )
