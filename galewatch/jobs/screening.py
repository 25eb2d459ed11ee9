"""Run quality checks on the provider's export so that faulty temperature sensors do not trigger alerts."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.analytics import neighbours, sensors
from galewatch.analytics.quality import OK
from galewatch.functions.hazards import FROST, HEAT
from galewatch.functions.measures import TEMPERATURE_RANGE
from galewatch.functions.times import utc_day
from galewatch.operators.joins import lookup_join
from galewatch.operators.labels import level, unpivot_hazards, with_ranks
from galewatch.operators.spatial import Neighbourhoods
from galewatch.session import discard, stage_as_table
from galewatch.sources.store import repartition_side_output, write_table

SCREENED_HAZARDS = (HEAT, FROST)

_READING_COLUMNS = ["station_id", "observed_at", "temperature"]


class ScreeningResult(NamedTuple):
    """The output tables: valid readings, rejected readings, the impact on alerts, and the confirmed alerts."""

    accepted: DataFrame
    quarantine: DataFrame
    effects: DataFrame
    alerts: DataFrame


def _filter_readings_in_runs(temperatures: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the readings that fall within a run.

    The day is part of the join key, so each reading is only compared with the runs on its own day. The run
    days are materialised first so that Spark knows their size and shuffles the readings only if there are many.
    """
    readings = temperatures.withColumn("day", utc_day("observed_at"))
    run_days = lookup_join(
        readings.select("station_id", "day").distinct(),
        runs.drop("temperature"),
        "station_id",
    )
    run_days = stage_as_table(
        run_days.filter(
            F.col("day").between(utc_day("started_at"), utc_day("ended_at"))
        )
    )
    in_run = F.col("observed_at").between(F.col("started_at"), F.col("ended_at"))
    return readings.join(run_days, ["station_id", "day"]).filter(in_run)


def find_faulty_readings(
    temperatures: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return the `sensors.latest_raw_temperatures` rows that fail a check, with the first failure as ``verdict``.

    Each check runs independently on the input, so none depends on the results of another.
    """
    in_range = TEMPERATURE_RANGE.holds("temperature")
    checks = {
        "range": temperatures.filter(~in_range),
        "spike": sensors.detect_spikes(temperatures),
        "stuck": _filter_readings_in_runs(
            temperatures, sensors.detect_stuck_runs(temperatures)
        ),
        "neighbour": neighbours.disagreeing_among(
            temperatures.filter(in_range), neighbourhoods
        ),
    }
    failures = (
        df.select(*_READING_COLUMNS, F.lit(index).alias("check"))
        for index, df in enumerate(checks.values())
    )
    verdict = F.get(F.lit(list(checks)), F.min("check")).alias("verdict")
    return reduce(DataFrame.union, failures).groupBy(*_READING_COLUMNS).agg(verdict)


def compute_alert_impact(validated: DataFrame) -> DataFrame:
    """Return the highest level with and without rejected readings, for each station and hazard with an alert.

    ``level`` is benign if no valid reading triggers an alert, and null if the station has no valid readings.
    """
    ranked = unpivot_hazards(
        with_ranks(validated, SCREENED_HAZARDS),
        "station_id",
        "verdict",
        hazards=SCREENED_HAZARDS,
    )
    severity = F.col("severity")
    is_valid = F.col("verdict") == OK
    is_rejected_alert = (severity > 0) & ~is_valid
    totals = ranked.groupBy("station_id", "hazard").agg(
        F.count_if(severity > 0).alias("alerting"),
        F.count_if(is_rejected_alert).alias("rejected"),
        F.array_sort(F.collect_set(F.when(is_rejected_alert, F.col("verdict")))).alias(
            "reasons"
        ),
        F.max(severity).alias("severity"),
        F.max(F.when(is_valid, severity)).alias("screened"),
    )
    raw_alerts = totals.filter("alerting > 0").withColumn(
        "raw_level", level(SCREENED_HAZARDS)
    )
    return raw_alerts.withColumn("severity", F.col("screened")).select(
        "station_id",
        "hazard",
        "alerting",
        "rejected",
        "reasons",
        "raw_level",
        level(SCREENED_HAZARDS),
    )


def screen_temperatures(
    readings: DataFrame, neighbourhoods: Neighbourhoods, folder: str
) -> ScreeningResult:
    """Split the latest temperatures into valid and faulty readings, and write the confirmed heat and frost alerts."""
    temperatures = stage_as_table(sensors.latest_raw_temperatures(readings))
    quarantine = write_table(
        repartition_side_output(find_faulty_readings(temperatures, neighbourhoods)),
        folder,
        "quarantine",
    )
    accepted = write_table(
        temperatures.join(quarantine, _READING_COLUMNS[:2], "left_anti"),
        folder,
        "accepted",
    )
    discard(temperatures)
    validated = accepted.withColumn("verdict", F.lit(OK)).unionByName(quarantine)
    effects = write_table(compute_alert_impact(validated), folder, "effects")
    confirmed_alerts = effects.filter("alerting > rejected").select(
        "station_id", "hazard", "level"
    )
    return ScreeningResult(
        accepted, quarantine, effects, write_table(confirmed_alerts, folder, "alerts")
    )
