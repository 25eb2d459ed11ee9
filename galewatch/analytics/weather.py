"""Summaries and derived series of the weather itself."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.functions import ColumnOrName
from galewatch.functions.measures import (
    HUMIDITY_RANGE,
    PRESSURE_RANGE,
    TEMPERATURE_RANGE,
    WIND_RANGE,
    parse_plain_decimal,
)
from galewatch.functions.times import (
    DAY,
    HOUR,
    on_the_hour,
    period_index,
    second_of_day,
    seconds_between,
    utc_day,
)
from galewatch.operators import series
from galewatch.operators.dedup import (
    get_latest_observations,
    get_latest_readings,
    station_temperatures,
)
from galewatch.operators.joins import lookup_join

# After this many halvings a weight is smaller than the rounding error of a double.
_MAX_HALF_LIVES = 64


def daily_summary(observations: DataFrame) -> DataFrame:
    """Each location's daily extremes and means. An implausible measure spoils only itself."""
    temperature = TEMPERATURE_RANGE.keep("temperature")
    return (
        get_latest_observations(observations)
        .withColumn("humidite", parse_plain_decimal("humidite"))
        .groupBy("location", utc_day("observed_at").alias("day"))
        .agg(
            F.count("*").alias("observations"),
            F.min(temperature).alias("temperature_low"),
            F.max(temperature).alias("temperature_high"),
            F.avg(temperature).alias("temperature_mean"),
            F.max(WIND_RANGE.keep("vent")).alias("vent_high"),
            F.avg(HUMIDITY_RANGE.keep("humidite")).alias("humidite_mean"),
        )
    )


def temperature_anomalies(
    observations: DataFrame, limit: float = 2.5, min_observations: int = 10
) -> DataFrame:
    """Temperatures over ``limit`` standard deviations from their place's mean for the time of day."""
    slots = (
        get_latest_observations(observations)
        .filter(TEMPERATURE_RANGE.holds("temperature"))
        .select("location", "observed_at", "temperature")
        .withColumn("slot", F.floor(second_of_day("observed_at") / (3 * HOUR)))
    )
    varied = (F.count("*") >= min_observations) & (
        F.min("temperature") < F.max("temperature")
    )
    normals = (
        slots.groupBy("location", "slot")
        .agg(
            F.avg("temperature").alias("normal"),
            F.stddev_samp("temperature").alias("spread"),
            varied.alias("varied"),
        )
        .filter("varied")
    )
    z = F.try_divide(F.col("temperature") - F.col("normal"), F.col("spread"))
    scored = lookup_join(slots, normals, ["location", "slot"])
    return scored.select(
        "location", "observed_at", "temperature", "normal", z.alias("z")
    ).filter(F.abs("z") > limit)


def hourly_temperatures(readings: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Each station's temperature on the hour, interpolated across gaps of up to ``max_gap``."""
    return series.resample_hourly(
        station_temperatures(readings), "station_id", "temperature", max_gap
    )


def rolling_rain(readings: DataFrame) -> DataFrame:
    """The rain measured in the 24 hours up to each hourly reading. Missing hours are not estimated."""
    rain = F.col("pluie_1h")

    def totals(window: WindowSpec) -> dict[str, Column]:
        last_day = window.rangeBetween(1 - DAY, 0)
        return {
            "rain_24h": F.sum(rain).over(last_day),
            "hours": F.count("*").over(last_day).cast("int"),
            "wet_hours": F.count_if(rain > 0).over(last_day).cast("int"),
        }

    hourly = get_latest_readings(readings, "pluie_1h").filter(
        on_the_hour("observed_at") & (rain >= 0)
    )
    rolled = series.with_bounded_window_columns(
        hourly, ["station_id"], totals, back=DAY
    )
    return rolled.select("station_id", "observed_at", "rain_24h", "hours", "wet_hours")


def pressure_falls(
    readings: DataFrame, at_least: float = 3, over: int = 3 * HOUR, leeway: int = HOUR
) -> DataFrame:
    """Readings at least ``at_least`` hPa below the latest one that is ``over`` seconds older."""

    def baseline(window: WindowSpec) -> dict[str, Column]:
        old_enough = window.rangeBetween(Window.unboundedPreceding, -over)
        return {
            "baseline_at": F.last("observed_at").over(old_enough),
            "baseline": F.last("pression").over(old_enough),
        }

    pressures = get_latest_readings(readings, "pression").filter(
        PRESSURE_RANGE.holds("pression")
    )
    return (
        series.with_bounded_window_columns(
            pressures, ["station_id"], baseline, back=over + leeway
        )
        .filter(seconds_between("baseline_at", "observed_at") <= over + leeway)
        .withColumn("fall", F.round(F.col("baseline") - F.col("pression"), 3))
        .filter(F.col("fall") >= at_least)
        .select("station_id", "observed_at", "baseline_at", "pression", "fall")
    )


def smoothed_temperatures(readings: DataFrame, half_life: int = 3 * HOUR) -> DataFrame:
    """An exponential moving average over each station's irregular series.

    Unrolled, the recursion is a sum in which every reading's share decays with its age. Valuing
    all shares at the midnight before them turns it into a running sum within each day, plus what
    is left of the earlier days' totals, so no series has to be walked from its start.
    """
    if DAY / half_life > 512:
        raise ValueError("half_life must be at least three minutes")

    def decay(seconds: Column) -> Column:
        return F.pow(0.5, seconds / half_life)

    def share(time: str, temperature: str, previous: Column) -> Column:
        """Null for a reading without a previous one."""
        return (
            (1 - decay(seconds_between(previous, time)))
            * F.col(temperature)
            / decay(second_of_day(time))
        )

    in_day = Window.partitionBy("station_id", "slice").orderBy("observed_at")
    shares = (
        station_temperatures(readings)
        .withColumn("slice", period_index("observed_at", DAY))
        # The join below implies this for one of its sides. Stated for both, they share their shuffles.
        .filter(F.col("station_id").isNotNull() & F.col("slice").isNotNull())
        .withColumn(
            "share",
            share("observed_at", "temperature", F.lag("observed_at").over(in_day)),
        )
    )

    over_days = Window.partitionBy("station_id").orderBy("slice")
    remembered = over_days.rangeBetween(
        -math.ceil(_MAX_HALF_LIVES * half_life / DAY) - 1, -1
    )
    after_earlier_day = share(
        "first_at", "first_temperature", F.lag("last_at").over(over_days)
    )
    very_first = F.col("first_temperature") / decay(second_of_day("first_at"))
    left_over = F.aggregate(
        F.collect_list(F.struct("slice", "total")).over(remembered),
        F.lit(0.0),
        lambda so_far, day: so_far
        + day["total"] * decay((F.col("slice") - day["slice"]) * DAY),
    )
    openings = (
        shares.groupBy("station_id", "slice")
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            F.min_by("temperature", "observed_at").alias("first_temperature"),
            F.coalesce(F.sum("share"), F.lit(0.0)).alias("later_shares"),
        )
        .withColumn("first_share", F.coalesce(after_earlier_day, very_first))
        .withColumn("total", F.col("first_share") + F.col("later_shares"))
        .select(
            "station_id", "slice", (F.col("first_share") + left_over).alias("opening")
        )
    )

    so_far = F.coalesce(
        F.sum("share").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
        F.lit(0.0),
    )
    smoothed = (F.col("opening") + F.col("so_far")) * decay(
        second_of_day("observed_at")
    )
    joined = shares.withColumn("so_far", so_far).join(openings, ["station_id", "slice"])
    return joined.select(
        "station_id", "observed_at", "temperature", smoothed.alias("smoothed")
    )


def time_of_day_angle(time: ColumnOrName) -> Column:
    """The time of day as an angle, from 0 at midnight UTC to 2π."""
    return second_of_day(time) * (2 * math.pi / DAY)


def fit_daily_cycles(
    temperatures: DataFrame, min_readings: int = 24, min_hours: int = 4
) -> DataFrame:
    """Fit ``base + cosine * cos(x) + sine * sin(x)`` per station, where x is the `day_angle`.

    Least squares needs only means and covariances, which are combined before the shuffle.
    """
    second = second_of_day("observed_at")
    angle = time_of_day_angle("observed_at")
    terms = temperatures.select(
        "station_id",
        F.col("temperature").alias("t"),
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.pow(2, F.floor(second / HOUR)).cast("int").alias("hour_bit"),
    )
    products = ("cc", "cs", "ss", "ct", "st", "tt")
    moments = (
        terms.groupBy("station_id")
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(F.bit_or("hour_bit")).alias("hours"),
            *(F.avg(term).alias(f"mean_{term}") for term in "tcs"),
            *(F.covar_pop(*product).alias(product) for product in products),
        )
        .filter((F.col("readings") >= min_readings) & (F.col("hours") >= min_hours))
    )
    cc, cs, ss, ct, st, tt = map(F.col, products)
    determinant = cc * ss - cs * cs
    cosine, sine = F.col("cosine"), F.col("sine")
    return moments.withColumns(
        {
            "cosine": (ct * ss - st * cs) / determinant,
            "sine": (st * cc - ct * cs) / determinant,
        }
    ).select(
        "station_id",
        "readings",
        (F.col("mean_t") - cosine * F.col("mean_c") - sine * F.col("mean_s")).alias(
            "base"
        ),
        "cosine",
        "sine",
        F.hypot(cosine, sine).alias("amplitude"),
        F.sqrt(F.greatest(tt - cosine * ct - sine * st, F.lit(0.0))).alias("rmse"),
    )
