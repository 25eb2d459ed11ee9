"""Detect temperature sensors that gradually drift relative to neighbouring stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.analytics.neighbours import nearest_neighbours
from galewatch.functions.times import HOUR
from galewatch.operators import series
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.dedup import station_temperatures
from galewatch.operators.joins import lookup_join, shuffled
from galewatch.operators.spatial import Places, placed_stations
from galewatch.operators.stations import filter_by_stations
from galewatch.session import stage_as_table

MIN_SHARED_HOURS = 3
MIN_REFERENCE_STATIONS = 2
MAX_GAP_SECONDS = 6 * HOUR
# An offset is significant only if it is at least this multiple of the median day-to-day change.
MIN_OFFSET_NOISE_RATIO = 6


def _median_of_sorted(sorted_array: Column) -> Column:
    """Return the median of a sorted array column."""
    lower, upper = (
        F.get(sorted_array, F.shiftright(F.size(sorted_array) - offset, 1))
        for offset in (1, 0)
    )
    return (lower + upper) / 2


def compute_daily_residuals(
    readings: DataFrame, directory: DataFrame, n_neighbours: int, baseline_days: int
) -> DataFrame:
    """Compute each station's daily temperature residual: how much warmer it reads than its neighbours predict.

    The baseline difference to each of the nearest reporting stations is estimated from the pair's first
    ``baseline_days`` days and accounts for elevation and siting. Readings are resampled to an hourly grid.
    The daily median suppresses spikes, and the median across neighbours suppresses faulty neighbours.
    With only two neighbours, the residual closer to zero is used, or zero if their signs differ.
    Neighbours are joined on daily arrays rather than hourly rows.
    """
    daily_df = stage_as_table(
        series.resample_hourly_by_day(
            station_temperatures(readings), "station_id", "temperature", MAX_GAP_SECONDS
        )
    )
    hour_counts = daily_df.groupBy("station_id").agg(
        F.sum(F.size(F.array_compact("temperature"))).alias("count")
    )
    reporting_stations = hour_counts.filter(
        F.col("count") >= MIN_SHARED_HOURS * baseline_days
    )
    pairs = nearest_neighbours(
        Places.of_stations(filter_by_stations(directory, reporting_stations)),
        n_neighbours,
    )
    neighbour_days = daily_df.withColumnsRenamed(
        {"station_id": "neighbour_id", "temperature": "theirs"}
    )
    pair_days = lookup_join(
        shuffled(daily_df), pairs.select("station_id", "neighbour_id"), "station_id"
    )
    hourly_diffs = F.sort_array(
        F.array_compact(
            F.zip_with(
                "temperature",
                "theirs",
                lambda station_temp, neighbour_temp: station_temp - neighbour_temp,
            )
        )
    )
    daily_diffs = (
        with_columns_no_pushdown(
            lookup_join(pair_days, shuffled(neighbour_days), ["neighbour_id", "day"]),
            gaps=hourly_diffs,
        )
        .filter(F.size("gaps") >= MIN_SHARED_HOURS)
        .select(
            "station_id",
            "neighbour_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            _median_of_sorted(F.col("gaps")).alias("difference"),
        )
    )
    pair_window = Window.partitionBy("station_id", "neighbour_id")
    is_baseline_day = F.row_number().over(pair_window.orderBy("day")) <= baseline_days
    residuals = daily_diffs.withColumn(
        "learnt_from", F.when(is_baseline_day, F.col("difference"))
    ).withColumn(
        "departure", F.col("difference") - F.median("learnt_from").over(pair_window)
    )
    conservative_residual = F.greatest(
        F.min("departure"), F.least(F.max("departure"), F.lit(0.0))
    )
    return (
        residuals.groupBy("station_id", "day")
        .agg(
            F.when(F.count("*") > MIN_REFERENCE_STATIONS, F.median("departure"))
            .otherwise(conservative_residual)
            .alias("departure"),
            F.count("*").alias("neighbours"),
        )
        .filter(F.col("neighbours") >= MIN_REFERENCE_STATIONS)
    )


def detect_sensor_drift(
    readings: DataFrame,
    directory: DataFrame,
    n_neighbours: int = 6,
    baseline_days: int = 7,
    min_drift: float = 1.5,
    min_steadiness: float = 0.75,
) -> DataFrame:
    """Return a ``drifting`` flag and ``reason`` for each station with coordinates, based on its full history.

    ``drift_per_day`` is the slope between the medians of the first and second halves of the history,
    and ``steadiness`` is the rank correlation of the residual with time. ``current_offset`` is the median
    residual of the last three days. The reason is ``trend`` if the station has steadily drifted by at
    least ``min_drift`` degrees, or ``offset`` if it is now that far from its baseline and well above its
    day-to-day noise. Stuck or mislocated sensors trigger neither. The other reasons are ``sound``,
    ``too_few_days`` and ``not_comparable`` (no readings or too few reporting neighbours).
    """
    station_window = Window.partitionBy("station_id")
    newest_first = station_window.orderBy(F.desc("day"))
    history = (
        compute_daily_residuals(readings, directory, n_neighbours, baseline_days)
        .withColumn("age", F.row_number().over(newest_first))
        .withColumns(
            {
                "change": F.abs(
                    F.col("departure") - F.lag("departure").over(newest_first)
                ),
                "warmth": F.rank().over(station_window.orderBy("departure")),
                "later": F.col("age") * 2 <= F.count("*").over(station_window),
            }
        )
    )

    def compute_median_shift(value: Column) -> Column:
        return F.median(F.when(F.col("later"), value)) - F.median(
            F.when(~F.col("later"), value)
        )

    rank_correlation = F.try_divide(
        F.covar_pop(-F.col("age"), "warmth"),
        F.stddev_pop("age") * F.stddev_pop("warmth"),
    )
    trends = history.groupBy("station_id").agg(
        F.max("neighbours").cast("int").alias("neighbours"),
        F.count("*").cast("int").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.try_divide(
            compute_median_shift(F.col("departure")),
            compute_median_shift(F.unix_date("day")),
        ).alias("drift_per_day"),
        F.median(F.when(F.col("age") <= 3, F.col("departure"))).alias("current_offset"),
        F.coalesce(rank_correlation, F.lit(0.0)).alias("steadiness"),
        F.median("change").alias("noise"),
    )
    total_drift = F.col("drift_per_day") * F.date_diff("last_day", "first_day")
    reason = (
        F.when(F.col("days").isNull(), "not_comparable")
        .when(F.col("days") <= baseline_days, "too_few_days")
        .when(
            (F.abs(total_drift) >= min_drift)
            & (F.signum(total_drift) * F.col("steadiness") >= min_steadiness),
            "trend",
        )
        .when(
            F.abs("current_offset")
            >= F.greatest(F.lit(min_drift), MIN_OFFSET_NOISE_RATIO * F.col("noise")),
            "offset",
        )
        .otherwise("sound")
    )
    station_trends = (
        placed_stations(directory)
        .select("station_id")
        .join(trends, "station_id", "left")
    )
    return station_trends.withColumns(
        {"drifting": reason.isin("trend", "offset"), "reason": reason}
    ).drop("noise")
