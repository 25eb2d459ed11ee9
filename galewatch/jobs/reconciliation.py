"""Reconcile the archive against the provider's export, since a one-off load can silently miss readings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import FROST, GUST, HEAT
from galewatch.functions.times import utc_day
from galewatch.operators import series, stations
from galewatch.operators.dedup import get_latest_readings
from galewatch.operators.joins import lookup_join
from galewatch.operators.messages import filter_valid_location_and_time, to_messages
from galewatch.session import discard, stage_as_table
from galewatch.sources.outbox import Outbox
from galewatch.sources.store import repartition_side_output, write_table
from galewatch.sources.topics import Topic

TIME_KEYS = ["location", "observed_at"]


class ReconciliationResult(NamedTuple):
    """The reconciliation counts per location and day, and the raw readings to reload."""

    days: DataFrame
    reload: DataFrame


def audited_stations(directory: DataFrame, requested_stations: DataFrame) -> DataFrame:
    """Map each requested station to its current name, its ``location`` in the archive. Drop unnamed stations."""
    latest_entries = stations.get_latest_entries(
        stations.filter_by_stations(directory, requested_stations), "name"
    )
    return latest_entries.select("station_id", F.col("name").alias("location")).filter(
        F.col("location").isNotNull()
    )


def expected_readings(readings: DataFrame, station_locations: DataFrame) -> DataFrame:
    """Return the audited stations' latest readings with their ``location`` and a heat, frost or gust flag."""
    latest_readings = get_latest_readings(readings, "temperature", "vent_moyen")
    max_rank = F.greatest(
        *(hazard.rank(vent=F.col("vent_moyen")) for hazard in (HEAT, FROST, GUST))
    )
    return lookup_join(latest_readings, station_locations, "station_id").select(
        *TIME_KEYS, "station_id", "reading_id", (max_rank > 0).alias("hazardous")
    )


def reconcile_timestamps(
    expected_df: DataFrame, observations: DataFrame, station_locations: DataFrame
) -> DataFrame:
    """Return ``due``, ``archived`` and ``hazardous`` flags per audited location and timestamp in either input.

    Uses a union and aggregation instead of a join. Partial aggregation then collapses duplicates and same-name
    stations before the single shuffle, and grouping by timestamp avoids skew from high-volume locations.
    """
    audited_observations = lookup_join(
        observations,
        station_locations.select("location").distinct(),
        "location",
        "left_semi",
    )
    archived_timestamps = filter_valid_location_and_time(audited_observations).select(
        "location", "observed_at", F.lit(False).alias("hazardous")
    )
    expected_timestamps = expected_df.select(archived_timestamps.columns).withColumn(
        "due", F.lit(True)
    )
    combined_df = expected_timestamps.unionByName(
        archived_timestamps.withColumn("due", F.lit(False))
    )
    return combined_df.groupBy("location", "observed_at").agg(
        F.max("due").alias("due"),
        F.max(~F.col("due")).alias("archived"),
        F.max("hazardous").alias("hazardous"),
    )


def reconcile(
    readings: DataFrame,
    directory: DataFrame,
    requested_stations: DataFrame,
    observations: DataFrame,
    folder: str,
) -> ReconciliationResult:
    """Write daily counts of timestamps missing from the archive for ``requested_stations``, and the readings to reload.

    Per location and day, ``missing`` counts timestamps that are expected but not archived, and ``unexpected`` the
    reverse. ``missed_hazards`` counts missing timestamps at which a reading would have triggered an alert. Stations
    with the same name share a location, as in the archive, so a timestamp delivered by one counts for all of them.
    Measure values are not compared.
    """
    station_locations = stage_as_table(audited_stations(directory, requested_stations))
    expected_df = stage_as_table(expected_readings(readings, station_locations))
    reconciled_df = stage_as_table(
        reconcile_timestamps(expected_df, observations, station_locations)
    )
    is_missing = ~F.col("archived")
    daily_counts = reconciled_df.groupBy(
        "location", utc_day("observed_at").alias("day")
    ).agg(
        F.count_if("due").alias("due"),
        F.count_if("archived").alias("archived"),
        F.count_if(is_missing).alias("missing"),
        F.count_if(~F.col("due")).alias("unexpected"),
        F.count_if(is_missing & F.col("hazardous")).alias("missed_hazards"),
    )
    missing_readings = expected_df.join(
        reconciled_df.filter(is_missing), TIME_KEYS, "left_semi"
    )
    readings_to_reload = repartition_side_output(
        readings.join(missing_readings, "reading_id", "left_semi")
    )
    result = ReconciliationResult(
        write_table(daily_counts, folder, "days"),
        write_table(readings_to_reload, folder, "reload"),
    )
    for staged_df in (station_locations, expected_df, reconciled_df):
        discard(staged_df)
    return result


def find_feed_outages(
    readings: DataFrame,
    directory: DataFrame,
    requested_stations: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Find feed outages: runs of consecutive readings per station that are missing from the archive.

    An outage spans ``first_at`` to ``last_at`` inclusive, which is the period to re-request from the provider. It
    is ``hazardous`` if any of its ``readings`` would have triggered an alert. Only an archived reading ends an
    outage; a gap in the station's own reporting does not. Readings are matched to the archive as in `reconcile`.
    """
    station_locations = stage_as_table(audited_stations(directory, requested_stations))
    expected_df = stage_as_table(expected_readings(readings, station_locations))
    reconciled_df = reconcile_timestamps(
        expected_df, observations, station_locations
    ).select(*TIME_KEYS, "archived")
    loss_severity = (
        F.when(F.col("archived"), 0).when(F.col("hazardous"), 2).otherwise(1)
    )
    flagged_df = lookup_join(expected_df, reconciled_df, TIME_KEYS).select(
        "station_id", "observed_at", loss_severity.alias("loss")
    )
    return series.find_runs(
        flagged_df,
        "station_id",
        ["loss"],
        kind=lambda value: value > 0,
        keep=F.col("highest") > 0,
    ).select(
        "station_id",
        F.col("started_at").alias("first_at"),
        F.col("ended_at").alias("last_at"),
        F.col("length").alias("readings"),
        (F.col("highest") == 2).alias("hazardous"),
    )


def publish_readings(
    readings: DataFrame, directory: DataFrame, topic: Topic, folder: str
) -> None:
    """Add station names to raw readings, then clean and publish them.

    The outbox prevents duplicate publishing, even if the archive lags behind the topic.
    """
    observations = stations.to_station_observations(
        stations.with_station_name(readings, directory)
    )
    Outbox(folder, "reloaded", topic).publish_new(
        to_messages(observations, "reading_id")
    )
