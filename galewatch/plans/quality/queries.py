"""Queries that detect data quality issues in messages, feeds, reference data and sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.analytics import quality, sensors
from galewatch.jobs.backfills import quarantine_table, validate_and_quarantine
from galewatch.jobs.corrections import audit_values
from galewatch.jobs.reconciliation import find_feed_outages, reconcile
from galewatch.jobs.replay import recovered_risks, replay_quarantine
from galewatch.jobs.screening import screen_temperatures
from galewatch.operators.stations import parse_catalogue
from galewatch.session import get_run_folder
from galewatch.sources.inputs import read_table, read_tables
from galewatch.sources.topics import FolderTopic


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages, quarantine invalid ones and return each message's validation result."""
    result = validate_and_quarantine(
        read_table(spark, data_dir, "topic_messages"),
        get_run_folder(spark, "validation"),
    )
    valid = result.accepted.select("message_id", F.lit(quality.OK).alias("verdict"))
    return valid.unionByName(result.set_aside.select("message_id", "verdict"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, flagging those lost under the declared schema."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "topic_messages"))


def city_poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and consecutive weather service poll failures per city."""
    return quality.summarize_poll_failures(
        read_table(spark, data_dir, "city_responses")
    )


def city_watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city appears in the watchlist, the poll responses or both."""
    return quality.watchlist_coverage(
        *read_tables(spark, data_dir, "city_watchlist", "city_responses")
    )


def station_catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalogued stations are in the directory and have readings."""
    tables = read_tables(
        spark, data_dir, "station_catalogue", "station_directory", "station_readings"
    )
    return quality.catalogue_coverage(*tables)


def observation_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field by arrival date to detect broken or changed feeds."""
    return quality.profile_fields(read_table(spark, data_dir, "observations"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order observations per location."""
    return quality.arrival_lateness(read_table(spark, data_dir, "observations"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in each location's observations."""
    return quality.reporting_gaps(read_table(spark, data_dir, "observations"))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which split a location across summary rows, to the canonical name."""
    return quality.find_name_variants(read_table(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated temperature spikes, which would give a station a false hazard label."""
    return sensors.temperature_spikes(read_table(spark, data_dir, "station_readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of identical temperature readings per station."""
    return sensors.detect_stuck_sensors(read_table(spark, data_dir, "station_readings"))


def rainfall_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rainfall lost per station because both rain fields are set to zero when either is missing."""
    return sensors.rainfall_fill_impact(read_table(spark, data_dir, "station_readings"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined raw readings and quoted numbers, then publish the messages that pass validation."""
    folder = get_run_folder(spark, "quarantine_replay")
    validate_and_quarantine(
        read_table(spark, data_dir, "topic_messages"), f"{folder}/validation"
    )
    repairs = replay_quarantine(
        quarantine_table(f"{folder}/validation").read(spark),
        read_table(spark, data_dir, "station_directory"),
        FolderTopic(f"{folder}/topic"),
        f"{folder}/replay",
    )
    fields = (
        "location",
        "timestamp",
        "temperature",
        "vent",
        "humidite",
        "description",
        "pluie_1h",
    )
    return repairs.select("message_id", "rejected_as", "verdict", *fields)


def quarantine_recovered_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic, replay its quarantine and return the daily risk levels raised by repaired messages."""
    folder = get_run_folder(spark, "recovered_risks")
    topic = FolderTopic(f"{folder}/topic")
    directory = read_table(spark, data_dir, "station_directory")
    result = validate_and_quarantine(
        read_table(spark, data_dir, "topic_messages"), f"{folder}/validation"
    )
    repairs = replay_quarantine(result.set_aside, directory, topic, f"{folder}/replay")
    return recovered_risks(
        result.accepted, repairs.filter(F.col("verdict") == quality.OK)
    )


def _read_audit_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    readings, directory, catalogue, observations = read_tables(
        spark,
        data_dir,
        "station_readings",
        "station_directory",
        "station_catalogue",
        "observations",
    )
    return readings, directory, parse_catalogue(catalogue), observations


def station_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogued readings missing from the archive, and their hazards, per location and day."""
    return reconcile(
        *_read_audit_inputs(spark, data_dir), get_run_folder(spark, "reconciliation")
    ).days


def station_missed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's consecutive readings missing from the archive into periods to backfill."""
    return find_feed_outages(*_read_audit_inputs(spark, data_dir))


def station_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature and wind mismatches between archive and export, flagging hidden or overstated hazards."""
    return audit_values(
        *_read_audit_inputs(spark, data_dir), get_run_folder(spark, "value_audit")
    ).mismatches
