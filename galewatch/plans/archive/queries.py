"""Queries that deduplicate the archives, and load and incrementally update stored tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.times import timestamp_literal
from galewatch.jobs import merges
from galewatch.operators.dedup import (
    get_latest_observations_with_counts,
    get_latest_readings,
)
from galewatch.session import get_run_folder
from galewatch.sources.inputs import read_table, stream_files
from galewatch.sources.topics import land_in_steps
from galewatch.streaming.archive import TopicArchiveStream

SECOND_REFRESH_FROM = datetime(2024, 3, 4, tzinfo=timezone.utc)
FIRST_MAINTENANCE_AT = datetime(2024, 3, 12, tzinfo=timezone.utc)
RETAIN_FROM = date(2024, 3, 10)
BATCHES_PER_MAINTENANCE = 3

_MERGE_NAME = "live data"


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by location and time, returning the latest delivery and the delivery count."""
    fields = ("temperature", "pression", "humidite", "vent", "description")
    return get_latest_observations_with_counts(
        read_table(spark, data_dir, "observations"), fields
    )


def station_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and time, returning the typed reading from the latest load."""
    return get_latest_readings(
        read_table(spark, data_dir, "station_readings"), *merges.STORED_MEASURES
    ).drop("loaded_at")


def observation_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated archive and upsert the topic messages, keeping the latest arrival per key."""
    archive = merges.ObservationArchive(get_run_folder(spark, "observation_archive"))
    archive.load(read_table(spark, data_dir, "observations"))
    archive.merge(read_table(spark, data_dir, "topic_messages"), _MERGE_NAME)
    return archive.table.report(spark, _MERGE_NAME, untouched="kept").select(
        "location",
        "observed_at",
        "temperature",
        "vent",
        "humidite",
        "description",
        "arrived_at",
        "action",
    )


def station_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated readings and upsert the responses, keeping the latest fetch per key."""
    archive = merges.ReadingArchive(get_run_folder(spark, "reading_archive"))
    archive.load(read_table(spark, data_dir, "station_readings"))
    archive.merge(read_table(spark, data_dir, "station_responses"), _MERGE_NAME)
    return archive.table.report(spark, _MERGE_NAME, untouched="kept").select(
        "station_id",
        "observed_at",
        "temperature",
        "pression",
        "vent_moyen",
        "pluie_1h",
        "received_at",
        "action",
    )


def risk_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's risk summary and update it incrementally using only the topic messages."""
    summary = merges.StoredSummary(get_run_folder(spark, "stored_summary"))
    summary.load(read_table(spark, data_dir, "observations"))
    summary.merge(read_table(spark, data_dir, "topic_messages"), _MERGE_NAME)
    return summary.table.report(spark, _MERGE_NAME, untouched="unchanged").drop("shard")


def daily_risk_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_REFRESH_FROM
) -> DataFrame:
    """Build the table of daily maximum risk levels with an initial run and an incremental refresh."""
    observations = read_table(spark, data_dir, "observations")
    folder = get_run_folder(spark, "daily_risk")
    merges.refresh_daily_risk(observations, folder, until=cutoff)
    merges.refresh_daily_risk(observations, folder, since=cutoff)
    return merges.daily_risk_table(folder).read(spark)


def archive_compaction(
    spark: SparkSession, data_dir: str, retain_from: date = RETAIN_FROM
) -> DataFrame:
    """Ingest the topic in small batches, run archive maintenance twice, and count retained and removed rows per day."""
    folder = get_run_folder(spark, "compaction")
    messages = read_table(spark, data_dir, "topic_messages")
    job = TopicArchiveStream(f"{folder}/job")
    landing_dir = f"{folder}/topic"
    before_maintenance = F.col("arrived_at") < timestamp_literal(FIRST_MAINTENANCE_AT)
    for predicate in (before_maintenance, ~before_maintenance):
        for _ in land_in_steps(
            messages.filter(predicate),
            landing_dir,
            F.pmod("message_id", F.lit(BATCHES_PER_MAINTENANCE)),
        ):
            job.catch_up(stream_files(spark, landing_dir, messages.schema))
        job.archive.maintain(spark, retain_from)
    return job.archive.report(spark, locations=F.count_distinct("location"))
