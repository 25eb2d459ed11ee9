"""Detect archived values that the provider has since corrected.

The provider corrects readings in later loads. If the feed misses such a load, the timestamp is still in the archive,
so timestamp reconciliation finds nothing, while the stale value keeps masking a hazard or reporting a false one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import FROST, GUST, HEAT
from galewatch.functions.measures import finite_or_null
from galewatch.jobs.reconciliation import TIME_KEYS, audited_stations
from galewatch.operators.dedup import (
    get_latest_observations,
    get_latest_rows,
    cast_readings,
)
from galewatch.operators.joins import lookup_join
from galewatch.session import discard, stage_as_table
from galewatch.sources.store import repartition_side_output, write_table

_LOAD_ORDER = ["loaded_at", "reading_id"]
# Only the city feed populates these fields.
_CITY_FIELDS = ("description", "temperature_min", "temperature_max")


class ValueAuditResult(NamedTuple):
    """The mismatch report, and the raw readings that correct superseded values."""

    mismatches: DataFrame
    corrections: DataFrame


def _measures_struct(wind_column: str) -> Column:
    """Build a struct of temperature and wind at the archive's precision. Struct equality is null-safe per field."""
    columns = {"temperature": "temperature", "vent": wind_column}
    return F.struct(
        *(
            finite_or_null(F.col(source).cast("float")).alias(name)
            for name, source in columns.items()
        )
    )


def _is_more_severe(measures: Column, other: Column) -> Column:
    """Return whether one `_measures_struct` has a more severe heat, frost or gust level than ``other``."""
    rank_pairs = (
        [
            hazard.rank(**{hazard.measure: side[hazard.measure]})
            for side in (measures, other)
        ]
        for hazard in (HEAT, FROST, GUST)
    )
    return F.greatest(*(rank > other_rank for rank, other_rank in rank_pairs))


def exported_versions(readings: DataFrame, station_locations: DataFrame) -> DataFrame:
    """Return the audited stations' ``exported`` measures for each load, location and valid timestamp."""
    typed_readings = cast_readings(
        lookup_join(readings, station_locations, "station_id"),
        ["temperature", "vent_moyen"],
    )
    return typed_readings.select(
        *TIME_KEYS,
        "station_id",
        *_LOAD_ORDER,
        _measures_struct("vent_moyen").alias("exported"),
    )


def archived_values(observations: DataFrame, station_locations: DataFrame) -> DataFrame:
    """Return the latest ``archived`` measures per audited location and valid timestamp.

    City observations are excluded, even if the city has the same name as a station.
    """
    station_observations = observations.filter(
        F.least(*(F.col(name).isNull() for name in _CITY_FIELDS))
    )
    audited_observations = lookup_join(
        station_observations,
        station_locations.select("location").distinct(),
        "location",
        "left_semi",
    )
    return get_latest_observations(audited_observations).select(
        *TIME_KEYS, "obs_id", _measures_struct("vent").alias("archived")
    )


def find_value_mismatches(versions: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Return archived values that match no current reading for their location and timestamp.

    Each is paired with the most recently loaded reading.
    """
    current_versions = get_latest_rows(
        versions, ["station_id", "observed_at"], _LOAD_ORDER
    )
    comparisons = lookup_join(current_versions, archived_df, TIME_KEYS).withColumn(
        "agrees", F.col("exported") == F.col("archived")
    )
    best_matches = get_latest_rows(comparisons, TIME_KEYS, ["agrees", *_LOAD_ORDER])
    return best_matches.filter(~F.col("agrees")).select(
        *TIME_KEYS, "obs_id", "reading_id", "archived", "exported"
    )


def audit_values(
    readings: DataFrame,
    directory: DataFrame,
    requested_stations: DataFrame,
    observations: DataFrame,
    folder: str,
) -> ValueAuditResult:
    """Write the temperature and wind mismatches between the archive and the export for ``requested_stations``.

    An archived value is ``superseded`` if it matches an earlier load. Only those are corrected; any other may be
    newer than the export, so it is only reported. ``hides_hazard`` is set if the exported value has a more severe
    level, and ``overstates_hazard`` if the archived value does. Stations with the same name share a location, so
    matching any one of them is enough. Non-finite values are treated as null. Timestamps present on only one side
    are handled by `reconcile`.
    """
    station_locations = stage_as_table(audited_stations(directory, requested_stations))
    versions = stage_as_table(exported_versions(readings, station_locations))
    mismatched_values = stage_as_table(
        find_value_mismatches(
            versions, archived_values(observations, station_locations)
        )
    )

    archived = F.col("archived")
    exported = F.col("exported")
    value_keys = [*TIME_KEYS, "archived"]
    loaded_values = versions.select(*TIME_KEYS, exported.alias("archived"))
    prior_match_counts = (
        lookup_join(
            loaded_values, mismatched_values.select(value_keys), value_keys, "left_semi"
        )
        .groupBy(TIME_KEYS)
        .count()
    )
    report = mismatched_values.join(prior_match_counts, TIME_KEYS, "left").select(
        *TIME_KEYS,
        "obs_id",
        "reading_id",
        "exported.*",
        archived["temperature"].alias("archived_temperature"),
        archived["vent"].alias("archived_vent"),
        F.col("count").isNotNull().alias("superseded"),
        _is_more_severe(exported, archived).alias("hides_hazard"),
        _is_more_severe(archived, exported).alias("overstates_hazard"),
    )
    mismatches = write_table(report, folder, "mismatches")
    for staged_df in (station_locations, versions, mismatched_values):
        discard(staged_df)
    corrections = repartition_side_output(
        readings.join(mismatches.filter("superseded"), "reading_id", "left_semi")
    )
    return ValueAuditResult(mismatches, write_table(corrections, folder, "corrections"))
