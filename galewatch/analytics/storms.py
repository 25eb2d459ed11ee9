"""Hourly tracking of high-wind areas across weather stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.functions.geo import (
    bearing,
    destination,
    distance_km,
    unit_vector,
    vector_position,
)
from galewatch.functions.hazards import GUST
from galewatch.functions.measures import WIND_RANGE
from galewatch.functions.times import HOUR, format_utc_timestamp
from galewatch.operators import series, spatial
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.dedup import get_latest_readings
from galewatch.operators.joins import lookup_join, shuffled
from galewatch.operators.series import HOURS_PER_DAY
from galewatch.operators.spatial import Places
from galewatch.operators.zones import with_tracks
from galewatch.session import materialize, stage_as_table

STRONG_WIND = GUST.threshold("fort")
MOTION_WINDOW_HOURS = 3
FRONT_WINDOW_HOURS = 24
# Above this speed (km/h), a front is indistinguishable from one reaching all stations simultaneously.
MAX_FRONT_SPEED_KMH = 150
# Regularizes the station position variance (km^2), so collinear stations yield no motion perpendicular to their line.
_MIN_SPREAD = 20


def track_storms(
    readings: DataFrame,
    stations: Places,
    wind_threshold: float = STRONG_WIND,
    cell_km: float = 40,
    min_hours: int = 3,
    min_stations: int = 2,
    lead_hours: int = 3,
    max_next_stations: int = 5,
) -> DataFrame:
    """Return one row per storm and hour with its centre, extent, motion and predicted next stations.

    Wind speeds are first resampled hourly, so a station that reports every few hours does not
    drop out of a storm between readings. Stations at or above ``wind_threshold`` belong to the same
    storm if their ``cell_km`` grid cells touch in the same or the next hour. A storm must last
    ``min_hours`` and cover ``min_stations`` at some point, which rules out a single faulty anemometer.

    ``motion`` names the method used to estimate speed and heading. ``centre`` uses the displacement
    of the wind-weighted centroid over the last three hours. When a storm covers most of its stations
    at once, the centroid barely moves, so ``front`` fits time lags to the last 24 hours of wind
    instead. Both use only past data, except that hourly interpolation uses a station's next reading.

    ``next_stations`` lists up to ``max_next_stations`` stations nearest to the position projected
    ``lead_hours`` ahead, excluding those already in a storm at that hour.
    """
    valid_readings = get_latest_readings(readings, "vent_moyen").filter(
        WIND_RANGE.holds("vent_moyen")
    )
    winds_by_day = stage_as_table(
        series.resample_hourly_by_day(
            valid_readings, "station_id", "vent_moyen", 6 * HOUR
        )
    )
    hourly_winds = winds_by_day.select(
        "station_id", "day", F.posexplode("vent_moyen").alias("hour", "vent_moyen")
    )
    step = (F.col("day") * HOURS_PER_DAY + F.col("hour")).alias("step")
    strong_winds = hourly_winds.filter(F.col("vent_moyen") >= wind_threshold).select(
        "station_id", step, "vent_moyen"
    )
    located_winds = lookup_join(
        strong_winds, stations.points.select("station_id", "position"), "station_id"
    )
    members = stage_as_table(with_tracks(located_winds, "step", cell_km))

    path = stage_as_table(_build_hourly_path(members, min_hours, min_stations))
    front_members = lookup_join(
        members, path.filter(_has_front_coverage()), ["track", "step"], "left_semi"
    )
    path = _with_motion(path, _estimate_front_motion(front_members, winds_by_day))
    projected_position = destination(
        "centre", F.col("heading"), F.col("speed_kmh") * lead_hours
    )
    path = stage_as_table(
        path.withColumns(
            {"position": projected_position, "point": F.monotonically_increasing_id()}
        )
    )
    return path.join(
        _predict_next_stations(path, members, stations, 2 * cell_km, max_next_stations),
        "point",
        "left",
    ).select(
        "track_id",
        F.timestamp_seconds(F.col("step") * HOUR).alias("hour"),
        "centre.latitude",
        "centre.longitude",
        "stations",
        "wind_high",
        "motion",
        "speed_kmh",
        "heading",
        F.coalesce("next_stations", F.array().cast("array<string>")).alias(
            "next_stations"
        ),
    )


def _wind_weighted_centroid() -> Column:
    return vector_position(
        *(
            F.sum(component * F.col("vent_moyen"))
            for component in unit_vector("position")
        )
    ).alias("centre")


def _build_hourly_path(
    members: DataFrame, min_hours: int, min_stations: int
) -> DataFrame:
    """Aggregate to one row per storm and hour, with the centroid at the start of the motion window in ``earlier``."""
    joined_at = F.min("step").over(Window.partitionBy("track", "station_id"))
    hourly_stats = (
        members.withColumn("joined_at", joined_at)
        .groupBy("track", "step")
        .agg(
            _wind_weighted_centroid(),
            F.count_if(F.col("joined_at") == F.col("step")).alias("newcomers"),
            F.count("*").alias("stations"),
            F.max("vent_moyen").alias("wind_high"),
            F.min("station_id").alias("first_station"),
        )
    )
    track_window = Window.partitionBy("track").orderBy("step")
    full_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    motion_window = track_window.rowsBetween(-MOTION_WINDOW_HOURS, -1)
    candidate_id = F.concat_ws(
        " ",
        format_utc_timestamp(F.timestamp_seconds(F.col("step") * HOUR)),
        "first_station",
    )
    return hourly_stats.withColumns(
        {
            "track_id": F.first(candidate_id).over(full_window),
            "hours": F.count("*").over(full_window),
            "widest": F.max("stations").over(full_window),
            "crossed": F.sum("newcomers").over(track_window),
            "earlier": F.first("centre").over(motion_window),
            "elapsed": F.col("step") - F.first("step").over(motion_window),
        }
    ).filter((F.col("hours") >= min_hours) & (F.col("widest") >= min_stations))


def _has_front_coverage() -> Column:
    """Check whether a storm can be a front: it covers at least three stations and half of those reached so far."""
    return (F.col("stations") >= 3) & (F.col("stations") * 2 >= F.col("crossed"))


def _with_recent_winds(station_hours: DataFrame, winds_by_day: DataFrame) -> DataFrame:
    """Add ``recent``, an array of the station's hourly winds from `FRONT_WINDOW_HOURS` before ``now`` through ``now``.

    ``winds_by_day`` is the output of `resample_hourly_by_day`.
    """
    days_back = math.ceil(FRONT_WINDOW_HOURS / HOURS_PER_DAY)
    shifted_winds = winds_by_day.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.lit(days_back)))
    )
    shifted_winds = shifted_winds.withColumn("day", F.col("day") + F.col("back"))
    station_hours = station_hours.withColumn(
        "day", F.floor(F.col("now") / HOURS_PER_DAY)
    )
    null_day = F.array_repeat(F.lit(None).cast("double"), HOURS_PER_DAY)
    day_arrays = (
        F.any_value(F.when(F.col("back") == offset, F.col("vent_moyen")), True)
        for offset in range(days_back, -1, -1)
    )
    wind_history = (
        shifted_winds.join(shuffled(station_hours), ["station_id", "day"], "left_semi")
        .groupBy("station_id", "day")
        .agg(
            F.concat(
                *(F.coalesce(day_array, null_day) for day_array in day_arrays)
            ).alias("span")
        )
    )
    start_index = (
        F.col("now") - FRONT_WINDOW_HOURS - (F.col("day") - days_back) * HOURS_PER_DAY
    ).cast("int")
    recent_winds = F.slice("span", start_index + 1, FRONT_WINDOW_HOURS + 1)
    return (
        station_hours.join(shuffled(wind_history), ["station_id", "day"])
        .withColumn("recent", recent_winds)
        .drop("day", "span")
    )


def _estimate_front_motion(members: DataFrame, winds_by_day: DataFrame) -> DataFrame:
    """Estimate the eastward and northward lag of wind changes, in hours per km, for each storm and hour.

    Stations that the front reaches later have lower speeds than the others while the wind rises, and
    higher speeds while it falls. The lag is the least-squares fit of that pattern. Log wind speeds are
    centred on each station's own mean, so an exposed site is not mistaken for one the front reached early.
    """
    centroids = members.groupBy("track", "step").agg(_wind_weighted_centroid())
    distance = distance_km("centre", "position")
    direction = F.radians(bearing("centre", "position"))
    station_hours = lookup_join(
        members.select("track", "step", "station_id", "position"),
        centroids,
        ["track", "step"],
    ).select(
        "track",
        "station_id",
        F.col("step").alias("now"),
        (distance * F.sin(direction)).alias("e"),
        (distance * F.cos(direction)).alias("n"),
    )
    # Repartition by storm and hour before exploding the arrays, so the exploded rows are never shuffled.
    station_hours = (
        _with_recent_winds(station_hours, winds_by_day)
        .drop("station_id")
        .repartition("track", "now")
    )
    non_null_winds = F.array_compact("recent")
    mean_log_wind = F.aggregate(
        non_null_winds, F.lit(0.0), lambda acc, wind: acc + F.log1p(wind)
    ) / F.size(non_null_winds)
    covariance_pairs = ("ee", "en", "nn", "ew", "nw")
    hourly_moments = (
        with_columns_no_pushdown(station_hours, level=mean_log_wind)
        .select(
            "track",
            "now",
            "e",
            "n",
            "level",
            F.posexplode("recent").alias("place", "vent_moyen"),
        )
        .filter(F.col("vent_moyen").isNotNull())
        .withColumns(
            {
                "step": F.col("now") - FRONT_WINDOW_HOURS + F.col("place"),
                "w": F.log1p("vent_moyen") - F.col("level"),
            }
        )
        .groupBy("track", "now", "step")
        .agg(
            F.count("*").alias("count"),
            F.avg("w").alias("w"),
            *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
    )

    history_window = Window.partitionBy("track", "now")
    ordered_window = history_window.orderBy("step")
    wind_before, wind_after = (
        F.max("w").over(ordered_window.rangeBetween(offset, offset))
        for offset in (-MOTION_WINDOW_HOURS, MOTION_WINDOW_HOURS)
    )
    trend, count = F.col("trend"), F.col("count")
    ee, nn = (
        F.sum(count * trend * trend * (F.col(pair) + _MIN_SPREAD))
        for pair in ("ee", "nn")
    )
    en = F.sum(count * trend * trend * F.col("en"))
    rhs_east, rhs_north = (-F.sum(count * trend * F.col(pair)) for pair in ("ew", "nw"))
    determinant = ee * nn - en * en
    return (
        hourly_moments.withColumn(
            "trend", (wind_after - wind_before) / (2 * MOTION_WINDOW_HOURS)
        )
        # Subtract the mean trend, since a constant trend is indistinguishable from per-station offsets.
        .withColumn("trend", trend - F.avg(trend).over(history_window))
        .groupBy("track", F.col("now").alias("step"))
        .agg(
            F.try_divide(rhs_east * nn - rhs_north * en, determinant).alias("lag_east"),
            F.try_divide(rhs_north * ee - rhs_east * en, determinant).alias(
                "lag_north"
            ),
            F.count("trend").alias("timed_hours"),
        )
        .filter(F.col("timed_hours") >= 2 * MOTION_WINDOW_HOURS)
    )


def _with_motion(path: DataFrame, front_lags: DataFrame) -> DataFrame:
    lag = F.hypot("lag_east", "lag_north")
    is_front = lag > 1 / MAX_FRONT_SPEED_KMH
    front_heading = (F.degrees(F.atan2("lag_east", "lag_north")) + 360) % 360
    displacement_km = distance_km("earlier", "centre")
    return path.join(front_lags, ["track", "step"], "left").withColumns(
        {
            "motion": F.when(is_front, "front").when(
                displacement_km.isNotNull(), "centre"
            ),
            "speed_kmh": F.when(is_front, F.try_divide(F.lit(1), lag)).otherwise(
                displacement_km / F.col("elapsed")
            ),
            "heading": F.when(is_front, front_heading).when(
                displacement_km > 0.01, bearing("earlier", "centre")
            ),
        }
    )


def _predict_next_stations(
    path: DataFrame,
    members: DataFrame,
    stations: Places,
    radius_km: float,
    max_next_stations: int,
) -> DataFrame:
    projections = path.filter(F.col("position").isNotNull()).select(
        "point", F.col("step").cast("string"), "position"
    )
    storm_stations = members.select(F.col("step").cast("string"), "station_id")
    candidates = spatial.stations_around(projections, stations, radius_km, "step").join(
        storm_stations, ["step", "station_id"], "left_anti"
    )
    candidates = materialize(
        candidates.withColumn("number", F.monotonically_increasing_id())
    )
    targets = Places.of(projections, "point", "step")
    nearest = spatial.nearest_stations(
        targets, Places.of(candidates, "number", "step"), radius_km, max_next_stations
    )
    nearest_by_point = lookup_join(
        targets.points, nearest.withColumnRenamed("origin", "site"), "site"
    )
    ranked_stations = F.sort_array(F.collect_list(F.struct("rank", "station_id")))
    return nearest_by_point.groupBy("point").agg(
        ranked_stations["station_id"].alias("next_stations")
    )
