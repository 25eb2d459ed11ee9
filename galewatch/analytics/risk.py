"""Reports on the location, timing and duration of hazards."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.functions.hazards import (
    CORRECTED_HAZARDS,
    FROST,
    GUST,
    HAZARDS,
    HEAT,
    BandedHazard,
    Hazard,
    Order,
)
from galewatch.functions.measures import (
    TEMPERATURE_RANGE,
    WIND_RANGE,
    ValidRange,
    parse_plain_decimal,
)
from galewatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    format_utc_datetime,
    utc_day,
)
from galewatch.operators import series
from galewatch.operators.columns import explode_records
from galewatch.operators.dedup import (
    deduplicate_deliveries,
    top_n_per_key,
    get_latest_observations,
)
from galewatch.operators.labels import (
    max_rank_aggregates,
    level,
    unpivot_hazards,
    rank_columns,
    ranks_to_labels,
    with_ranks,
)
from galewatch.operators.messages import filter_valid_location_and_time
from galewatch.schemas import RISK_FIELDS


class PeakMetric(NamedTuple):
    """A hazard with a measurable peak value. ``sign`` is -1 when lower values are more severe."""

    hazard: BandedHazard
    plausible: ValidRange
    sign: int

    @property
    def value(self) -> Column:
        return self.plausible.keep(self.hazard.measure)


PEAK_METRICS = (
    PeakMetric(HEAT, TEMPERATURE_RANGE, 1),
    PeakMetric(FROST, TEMPERATURE_RANGE, -1),
    PeakMetric(GUST, WIND_RANGE, 1),
)


def severity_rank_history(observations: DataFrame) -> DataFrame:
    """Return the severity ranks of the latest delivery for each location and observation time.

    Ranks are computed before deduplication so that the shuffle carries a few integers instead of descriptions.
    """
    ranked = with_ranks(observations).select(
        "location", "timestamp", "arrived_at", "obs_id", *rank_columns()
    )
    return get_latest_observations(ranked).select(
        "location", "observed_at", *rank_columns()
    )


def daily_risk(observations: DataFrame) -> DataFrame:
    """Return the observation count and most severe hazard levels per location and day."""
    grouped = severity_rank_history(observations).groupBy(
        "location", utc_day("observed_at").alias("day")
    )
    return ranks_to_labels(
        grouped.agg(F.count("*").alias("observations"), *max_rank_aggregates())
    )


def active_alerts(
    observations: DataFrame, as_of: datetime, lifetime: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the highest alert level per location and hazard in the last ``lifetime``, using data received by ``as_of``."""
    event_time = F.col("timestamp")
    recent = observations.filter(
        (F.col("arrived_at") <= timestamp_literal(as_of))
        & (event_time > format_utc_datetime(as_of - lifetime))
        & (event_time <= format_utc_datetime(as_of))
    )
    ranked = with_ranks(
        filter_valid_location_and_time(deduplicate_deliveries(recent, *RISK_FIELDS))
    )
    return (
        unpivot_hazards(ranked, "location", "observed_at")
        .filter("severity > 0")
        .groupBy("location", "hazard")
        .agg(
            F.max(F.struct("severity", "observed_at")).alias("worst"),
            F.count("*").alias("observations"),
        )
        .select("location", "hazard", "worst.*", "observations")
        .select(
            "location",
            "hazard",
            level(),
            F.col("observed_at").alias("last_seen"),
            "observations",
        )
    )


def alert_evidence(observations: DataFrame) -> DataFrame:
    """Return the time range and peak observation of each location's heat, frost and gust alerts."""
    records = (
        {
            "hazard": F.lit(metric.hazard.name),
            "severity": metric.hazard.rank(**{metric.hazard.measure: metric.value}),
            "peak": metric.value,
            "badness": metric.value * metric.sign,
        }
        for metric in PEAK_METRICS
    )
    worst_then_earliest = F.struct("badness", -F.unix_seconds("observed_at"))
    peak_record = F.struct(
        "peak", F.col("observed_at").alias("peak_at"), "obs_id", "severity"
    )
    return (
        get_latest_observations(observations)
        .select("location", "observed_at", "obs_id", explode_records(*records))
        .filter("severity > 0")
        .groupBy("location", "hazard")
        .agg(
            F.count("*").alias("observations"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            F.max_by(peak_record, worst_then_earliest).alias("evidence"),
        )
        .select(
            "location", "hazard", "observations", "first_at", "last_at", "evidence.*"
        )
        .select("*", level())
        .drop("severity")
    )


def audit_summary_rules(observations: DataFrame) -> DataFrame:
    """Find mismatches between the standard summary (lexical order) and the corrected rules (severity order)."""
    with_location = observations.filter(F.col("location").isNotNull()).withColumn(
        "humidite", parse_plain_decimal("humidite")
    )
    rule_pairs = [
        (standard, corrected)
        for standard, corrected in zip(HAZARDS, CORRECTED_HAZARDS)
        if standard != corrected or standard.ordered(Order.LEXICAL) != standard.levels
    ]
    findings = (
        F.struct(
            F.lit(standard.name).alias("hazard"),
            standard.label(F.max(standard.rank(Order.LEXICAL)), Order.LEXICAL).alias(
                "reported"
            ),
            corrected.label(F.max(corrected.rank())).alias("corrected"),
        )
        for standard, corrected in rule_pairs
    )
    return (
        with_location.groupBy("location")
        .agg(F.array(*findings).alias("findings"))
        .select("location", F.inline("findings"))
        .filter(~F.col("reported").eqNullSafe(F.col("corrected")))
    )


def _hazard_runs(observations: DataFrame, **options) -> DataFrame:
    """Find runs in each location's five hazard series, adding the ``hazard`` name and maximum ``severity``."""
    runs = series.find_runs(
        severity_rank_history(observations), "location", rank_columns(), **options
    )
    hazard_names = F.lit([hazard.name for hazard in HAZARDS])
    return runs.withColumns(
        {"hazard": F.get(hazard_names, F.col("series")), "severity": F.col("highest")}
    )


def alert_episodes(observations: DataFrame, max_pause: int = 6 * HOUR) -> DataFrame:
    """Sessionize alerts into episodes that end at a non-alerting observation or a gap over ``max_pause`` seconds."""
    runs = _hazard_runs(
        observations,
        kind=lambda rank: rank > 0,
        max_pause=max_pause,
        keep=F.col("highest") > 0,
    )
    return runs.select(
        "location",
        "hazard",
        "started_at",
        "ended_at",
        F.col("length").alias("observations"),
        level(),
    )


def level_history(observations: DataFrame) -> DataFrame:
    """Return each location's hazard levels as SCD Type 2 intervals. The current level has a null ``valid_to``."""
    return _hazard_runs(observations).select(
        "location",
        "hazard",
        F.col("started_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        level(),
        F.col("length").alias("observations"),
    )


def daily_alert_exposure(
    observations: DataFrame, max_duration: int = 3 * HOUR
) -> DataFrame:
    """Compute the seconds spent at each alert level per location, hazard and day.

    A level lasts until the next observation, capped at ``max_duration`` seconds. Observations shortly
    before midnight are replicated into the next day's slice, and intervals are clipped to day boundaries.
    """
    sliced = series.assign_overlapping_slices(
        severity_rank_history(observations), back=max_duration
    )
    epoch_seconds = F.unix_seconds("observed_at")
    day_start = F.col("slice") * DAY
    interval_end = F.least(
        F.lead(epoch_seconds).over(series.slice_window(["location"])),
        epoch_seconds + max_duration,
        day_start + DAY,
    )
    durations = sliced.withColumn(
        "seconds", interval_end - F.greatest(epoch_seconds, day_start)
    ).filter("seconds > 0")
    return (
        unpivot_hazards(durations, "location", "slice", "seconds")
        .filter("severity > 0")
        .groupBy("location", "slice", "hazard", "severity")
        .agg(F.sum("seconds").alias("seconds"))
        .select(
            "location",
            utc_day(F.timestamp_seconds(day_start)).alias("day"),
            "hazard",
            level(),
            "seconds",
        )
    )


def heat_waves(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days that reach the high heat threshold."""
    temperature = F.col("temperature")
    hot_days = (
        get_latest_observations(observations)
        .filter(
            TEMPERATURE_RANGE.holds(temperature)
            & (temperature >= HEAT.threshold("élevé"))
        )
        .groupBy("location", utc_day("observed_at").alias("day"))
        .agg(F.max(temperature).alias("high"))
    )
    wave_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("location").orderBy("day")
    )
    return (
        hot_days.withColumn("wave", wave_id)
        .groupBy("location", "wave")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("high").alias("peak"),
            F.count_if(F.col("high") >= HEAT.threshold("extrême"))
            .cast("int")
            .alias("extreme_days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("wave")
    )


def top_locations(observations: DataFrame, count: int = 10) -> DataFrame:
    """Rank each day's hottest, coldest and windiest locations among those that reach the lowest alert level."""

    def daily_peak(metric: PeakMetric) -> Column:
        peak_value = (F.max if metric.sign > 0 else F.min)(metric.value)
        threshold = metric.hazard.threshold(metric.hazard.levels[1])
        return F.struct(
            F.lit(metric.hazard.name).alias("hazard"),
            peak_value.alias("peak"),
            (peak_value * metric.sign).alias("badness"),
            (peak_value * metric.sign >= threshold * metric.sign).alias("at_risk"),
        )

    candidates = (
        get_latest_observations(observations)
        .groupBy("location", utc_day("observed_at").alias("day"))
        .agg(F.array(*map(daily_peak, PEAK_METRICS)).alias("peaks"))
        .select("location", "day", F.inline("peaks"))
        .filter("at_risk")
    )
    ranked = top_n_per_key(
        candidates, ["day", "hazard"], [F.desc("badness"), "location"], count
    )
    return ranked.select("day", "hazard", "rank", "location", "peak")


def count_rollup(observations: DataFrame) -> DataFrame:
    """Count observations and distinct locations per hazard, level and day, with subtotals over level and day.

    Each location is pre-aggregated to one row of counts per day, plus one for all days. It then appears
    once per group, which avoids a distinct count that would hold every group's locations in memory.
    """

    def count_columns(hazard: Hazard) -> list[str]:
        return [f"{hazard.rank_column}_{rank}" for rank in range(len(hazard.levels))]

    counts = {
        name: F.count_if(F.col(h.rank_column) == rank)
        for h in HAZARDS
        for rank, name in enumerate(count_columns(h))
    }
    counts["all_levels"] = F.count("*")
    # Repartition first: a day's rows are spread across partitions, at most one per second, so partial aggregation would only waste memory.
    per_location = (
        severity_rank_history(observations)
        .select("location", utc_day("observed_at").alias("day"), *rank_columns())
        .repartition("location", "day")
        .groupBy("location", "day")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupingSets([["location", "day"], ["location"]], "location", "day")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    # The subtotal's index is one past the last rank. That index has no label, so its level is null.
    by_rank = per_location.withColumns(
        {h.rank_column: F.array(*count_columns(h), "all_levels") for h in HAZARDS}
    )
    return (
        unpivot_hazards(by_rank, "day")
        .select("hazard", "day", F.posexplode("severity").alias("severity", "count"))
        .filter("count > 0")
        .groupBy("hazard", "severity", "day")
        .agg(F.sum("count").alias("observations"), F.count("*").alias("locations"))
        .select("hazard", level(), "day", "observations", "locations")
    )


def hazard_cooccurrence(observations: DataFrame) -> DataFrame:
    """Compute the alert co-occurrence count and lift for each pair of hazards."""
    is_alerting = {hazard.name: F.col(hazard.rank_column) > 0 for hazard in HAZARDS}
    pairs = list(combinations(sorted(is_alerting), 2))
    conditions = {
        "all": F.lit(True),
        **is_alerting,
        **{f"{a}_{b}": is_alerting[a] & is_alerting[b] for a, b in pairs},
    }
    per_location = (
        severity_rank_history(observations)
        .groupBy("location")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    def pair_stats(a: str, b: str) -> Column:
        joint_count = total(f"{a}_{b}")
        return F.struct(
            F.lit(a).alias("hazard_a"),
            F.lit(b).alias("hazard_b"),
            joint_count.alias("together"),
            F.count_if(F.col(f"{a}_{b}") > 0).alias("locations"),
            F.try_divide(
                joint_count.cast("double") * total("all"),
                total(a).cast("double") * total(b),
            ).alias("lift"),
        )

    return per_location.agg(
        F.array(*(pair_stats(a, b) for a, b in pairs)).alias("pairs")
    ).select(F.inline("pairs"))
