"""Queries that run the feeds and return their published output."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.hazards import GUST
from galewatch.jobs import backfills, feeds
from galewatch.jobs.end_to_end import run_alert_pipeline
from galewatch.jobs.response_index import ResponseIndex
from galewatch.operators import stations
from galewatch.operators.messages import union_feeds, parse_messages
from galewatch.operators.stations import Period
from galewatch.schemas import OBSERVATION_FIELDS, READING_FIELDS
from galewatch.session import get_run_folder
from galewatch.sources.inputs import listed, read_table, read_tables, table_path
from galewatch.sources.topics import FolderTopic

LOOKBACK_RUN_TIME = datetime(2024, 3, 5, 14, 20, tzinfo=timezone.utc)
INDEXED_PERIOD = Period(
    datetime(2024, 3, 11, 12, tzinfo=timezone.utc),
    datetime(2024, 3, 12, tzinfo=timezone.utc),
)
KMH_PER_METRE_PER_SECOND = 3.6

_TEMPERATURES = (
    "temperature",
    "temperature_ressentie",
    "temperature_min",
    "temperature_max",
)
_COMMON_FEED_FIELDS = (*_TEMPERATURES, "pression", "humidite", "vent")
_CLEANED_FIELDS = (
    "temperature",
    "temperature_ressentie",
    "pression",
    "humidite",
    "vent",
    "pluie_3h",
    "pluie_1h",
)


def _read_published(
    spark: SparkSession, topic: FolderTopic, *fields: str, numbers: str = "double"
) -> DataFrame:
    return parse_messages(topic.read(spark), fields, numbers).select(*fields)


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.parse_catalogue(read_table(spark, data_dir, "station_catalogue"))


def _read_watched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_watchlist_responses(
        *read_tables(spark, data_dir, "city_responses", "city_watchlist")
    )


def _read_catalogued_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = stations.parse_station_responses(
        read_table(spark, data_dir, "station_responses")
    )
    return stations.filter_by_stations(
        stations.explode_station_lists(parsed), _read_catalogue(spark, data_dir)
    )


def city_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the poll responses of watchlist cities as observation messages."""
    folder = get_run_folder(spark, "city_feed")
    topic = FolderTopic(f"{folder}/topic")
    feeds.publish_cities(
        *read_tables(spark, data_dir, "city_responses", "city_watchlist"), topic, folder
    )
    return _read_published(
        spark, topic, "location", *_COMMON_FEED_FIELDS, "description", "timestamp"
    )


def station_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogued stations' readings, add station names and publish them as observation messages."""
    folder = get_run_folder(spark, "station_feed")
    topic = FolderTopic(f"{folder}/topic")
    responses = read_table(spark, data_dir, "station_responses")
    feeds.publish_stations(responses, _read_catalogue(spark, data_dir), topic, folder)
    return _read_published(
        spark,
        topic,
        "location",
        "timestamp",
        *_COMMON_FEED_FIELDS,
        "pluie_3h",
        "pluie_1h",
    )


def station_feed_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogued readings that are not published because their response has no matching station entry."""
    unmatched = stations.explode_readings(
        _read_catalogued_lists(spark, data_dir).filter(~F.col("known"))
    )
    return stations.with_reading_fields(unmatched).select(
        "response_id", "station_id", "position", *READING_FIELDS
    )


def station_lookback_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LOOKBACK_RUN_TIME,
    period: Period | None = None,
    station_ids: str | Iterable[str] | None = None,
) -> DataFrame:
    """Publish the readings in ``period``, by default from two hours before ``run_time`` to the end of that day."""
    published = feeds.publish_period(
        *read_tables(spark, data_dir, "station_readings", "station_directory"),
        (
            _read_catalogue(spark, data_dir)
            if station_ids is None
            else listed(spark, "station_id", station_ids)
        ),
        period or Period.looking_back(run_time),
        FolderTopic(f"{get_run_folder(spark, 'station_load')}/topic"),
    )
    return published.select(
        "reading_id",
        "station_id",
        "location",
        "timestamp",
        "temperature",
        "vent",
        "temperature_ressentie",
    )


def station_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full flat export as cleaned observations with station names, partitioned by day."""
    result = backfills.backfill_station_history(
        *read_tables(spark, data_dir, "station_readings", "station_directory"),
        get_run_folder(spark, "station_history"),
    )
    return result.accepted.select(
        "reading_id", "day", "location", "timestamp", *_CLEANED_FIELDS
    )


def feeds_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds to one topic and run the alert stream on it."""
    folder = get_run_folder(spark, "feeds_to_alerts")
    return run_alert_pipeline(
        *read_tables(
            spark, data_dir, "city_responses", "city_watchlist", "station_responses"
        ),
        _read_catalogue(spark, data_dir),
        FolderTopic(f"{folder}/topic"),
        folder,
    )


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic message into the thirteen observation fields."""
    return parse_messages(read_table(spark, data_dir, "topic_messages")).select(
        "message_id", *OBSERVATION_FIELDS
    )


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as messages to backfill a new consumer."""
    topic = FolderTopic(f"{get_run_folder(spark, 'republish')}/topic")
    feeds.republish_archive(read_table(spark, data_dir, "observations"), topic)
    return _read_published(spark, topic, *OBSERVATION_FIELDS, numbers="float")


def station_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multi-station responses to one row per reading, with the station name from the same response."""
    readings = stations.flatten_responses(
        read_table(spark, data_dir, "station_responses")
    )
    return readings.select(
        "response_id", "station_id", "position", "known", "name", *READING_FIELDS
    )


def station_reading_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw readings to typed measures, apply the rainfall default and add the feels-like temperature."""
    cleaned = stations.clean_readings(read_table(spark, data_dir, "station_readings"))
    return cleaned.select("reading_id", "timestamp", *_CLEANED_FIELDS)


def station_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings whose station is missing from the directory."""
    unmatched = stations.unmatched_readings(
        *read_tables(spark, data_dir, "station_readings", "station_directory")
    )
    return unmatched.select(
        "reading_id", "station_id", "dh_utc", "temperature", "vent_moyen", "loaded_at"
    )


def station_response_index(
    spark: SparkSession, data_dir: str, period: Period = INDEXED_PERIOD
) -> DataFrame:
    """Index station responses by time range and load ``period`` from the responses that overlap it."""
    folder = get_run_folder(spark, "response_index")
    index = ResponseIndex(folder, table_path(data_dir, "station_responses"))
    topic = FolderTopic(f"{folder}/topic")
    entries = index.load(_read_catalogue(spark, data_dir), topic, period)
    published_counts = (
        topic.read(spark).groupBy(F.col("source_id").alias("response_id")).count()
    )
    return entries.join(published_counts, "response_id", "left").select(
        "response_id",
        "readings",
        "first_at",
        "last_at",
        "selected",
        F.coalesce("count", F.lit(0)).alias("published"),
    )
