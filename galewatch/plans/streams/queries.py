"""Queries that run a streaming job over a table and return its final output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.times import DAY, timestamp_literal, period_index
from galewatch.operators import series
from galewatch.operators.labels import label_columns
from galewatch.operators.messages import parse_messages
from galewatch.operators.stations import clean_readings
from galewatch.session import get_run_folder
from galewatch.sources.files import ensure_folder
from galewatch.sources.inputs import read_table, read_tables, stream_files, stream_table
from galewatch.sources.topics import FolderTopic, land, land_atomically, land_in_steps
from galewatch.streaming.archive import DedupStream, TopicArchiveStream
from galewatch.streaming.changes import CHANGE_TYPES, RiskChangeStream
from galewatch.streaming.conditions import LatestConditionsStream, SilentLocationStream
from galewatch.streaming.expiry import ExpiringRiskStream
from galewatch.streaming.feeds import CityFeedStream, StationFeedStream
from galewatch.streaming.ice import FrostAfterRainStream
from galewatch.streaming.job import StreamJob
from galewatch.streaming.notify import NotifyCallback
from galewatch.streaming.progress import MonitoredRiskStream
from galewatch.streaming.risk import (
    RiskAlertStream,
    RiskSummaryStream,
    create_station_risk_jobs,
)
from galewatch.streaming.throttle import AlertThrottleStream
from galewatch.streaming.windows import (
    FrostSessionStream,
    HourlyRiskStream,
    SlidingGustStream,
)

STOP_AT = datetime(2024, 3, 11, tzinfo=timezone.utc)
DIRECTORY_UPDATE_AT = datetime(2024, 3, 4, tzinfo=timezone.utc)
LOG_NOTIFIER = partial(logging.getLogger("galewatch.alerts").info, "%s, token %s")

Job = TypeVar("Job", bound=StreamJob)


def _run_on_topic(spark: SparkSession, data_dir: str, job_class: type[Job]) -> Job:
    job = job_class(get_run_folder(spark, job_class.name))
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job


def _run_with_restart(
    rows: DataFrame,
    time_col: str,
    stop_at: datetime,
    landing_path: str,
    job_factory: Callable[[], Job],
) -> Job:
    """Run a job on the rows before ``stop_at``, then land the remaining rows and restart it."""
    is_before_stop = F.col(time_col) < timestamp_literal(stop_at)
    for batch_name, condition in (
        ("before_stop", is_before_stop),
        ("after_stop", ~is_before_stop),
    ):
        land(rows.filter(condition), landing_path, batch_name)
        job = job_factory()
        job.catch_up(stream_files(rows.sparkSession, landing_path, rows.schema))
    return job


def risk_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into a running risk summary with one row per location."""
    return (
        _run_on_topic(spark, data_dir, RiskSummaryStream)
        .table.read(spark)
        .drop("messages")
    )


def risk_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end risk job, from raw messages to one alert message per location and hazard."""
    return _run_on_topic(spark, data_dir, RiskAlertStream).table.read(spark)


def risk_summary_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Return the running summary after stopping the job and resuming it from its checkpoint."""
    folder = get_run_folder(spark, "risk_restart")
    messages = read_table(spark, data_dir, "topic_messages")
    job_factory = partial(RiskSummaryStream, f"{folder}/job")
    return _run_with_restart(
        messages, "arrived_at", stop_at, f"{folder}/topic", job_factory
    ).table.read(spark)


def city_feed_stream_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Return the streaming city feed's output across a restart, with each poll published exactly once."""
    folder = get_run_folder(spark, "city_stream")
    watchlist = read_table(spark, data_dir, "city_watchlist")
    topic = FolderTopic(f"{folder}/topic")
    job_factory = partial(CityFeedStream, f"{folder}/job", watchlist, topic)
    _run_with_restart(
        read_table(spark, data_dir, "city_responses"),
        "fetched_at",
        stop_at,
        f"{folder}/landing",
        job_factory,
    )
    fields = ("location", "timestamp", "temperature", "vent", "humidite", "description")
    return parse_messages(topic.read(spark), fields, "double").select(
        F.col("source_id").alias("response_id"), *fields
    )


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic partitioned by day, quarantining messages that cannot be archived."""
    archive = _run_on_topic(spark, data_dir, TopicArchiveStream).archive.read(spark)
    return archive.select(
        "message_id",
        "day",
        "location",
        "observed_at",
        "temperature",
        "vent",
        "humidite",
        "description",
        "arrived_at",
    )


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries, keeping the earliest message per key."""
    fields = ("location", "timestamp", "temperature")
    deduplicated = _run_on_topic(spark, data_dir, DedupStream).read(spark)
    return parse_messages(deduplicated, fields).select(
        "message_id", "arrived_at", *fields
    )


def stream_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's most severe levels per hourly event-time window."""
    hourly_risk = _run_on_topic(spark, data_dir, HourlyRiskStream).table.read(spark)
    return hourly_risk.select("location", "window_start", "messages", *label_columns())


def stream_sliding_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect strong wind over three-hour sliding windows."""
    gust_windows = _run_on_topic(spark, data_dir, SlidingGustStream).table.read(spark)
    return gust_windows.select(
        "location", "window_start", "messages", "vent_high", "level"
    )


def stream_frost_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frost observations into sessions, merging sessions when a late message fills the gap between them."""
    return _run_on_topic(spark, data_dir, FrostSessionStream).table.read(spark)


def stream_frost_after_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ice warnings for frost within six hours after rain, regardless of message arrival order."""
    return _run_on_topic(spark, data_dir, FrostAfterRainStream).table.read(spark)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest weather and risk levels. Late messages never overwrite newer values."""
    job = _run_on_topic(spark, data_dir, LatestConditionsStream)
    return job.table.read(spark).select(
        "location", "message_id", "observed_at", *job.measures, *label_columns()
    )


def stream_silent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect locations that have stopped reporting, so that missing data is not mistaken for no risk."""
    return _run_on_topic(spark, data_dir, SilentLocationStream).table.read(spark)


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications for new or escalated hazards, with repeats throttled to one every six hours."""
    notifications = _run_on_topic(spark, data_dir, AlertThrottleStream).standing(spark)
    return notifications.select(
        "message_id", "hazard", "location", "level", "arrived_at", "reason"
    )


def stream_expiring_risk_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active and expired sessions with bounded state, routing very late messages to a side output."""
    return _run_on_topic(spark, data_dir, ExpiringRiskStream).read(spark)


def stream_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe levels per station in the directory, routing unmatched readings to a side output."""
    directory = read_table(spark, data_dir, "station_directory")
    matched_job, unmatched_job = create_station_risk_jobs(
        get_run_folder(spark, "station_risk"), directory
    )
    for job in (matched_job, unmatched_job):
        job.catch_up(stream_table(spark, data_dir, "station_readings"))
    return matched_job.table.read(spark)


def risk_change_feed(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = STOP_AT,
    notify: NotifyCallback = LOG_NOTIFIER,
) -> DataFrame:
    """Return level changes with old and new values, notifying once per alerting change even across a restart."""
    folder = get_run_folder(spark, "risk_changes")
    messages = read_table(spark, data_dir, "topic_messages")
    job_factory = partial(RiskChangeStream, f"{folder}/job", notify=notify)
    job = _run_with_restart(
        messages, "arrived_at", stop_at, f"{folder}/topic", job_factory
    )
    return job.table.read(spark).select(*CHANGE_TYPES)


def _split_directory(directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the directory by ``entry_id`` into the older half (rounded up) and the remaining entries."""
    entry_ids = series.assign_balanced_slices(
        directory.select("entry_id", F.lit(1).alias("one")), "one", ["entry_id"]
    )
    ranked = series.with_preceding_aggregate(
        entry_ids, "one", ["entry_id"], "older", "one", F.sum
    )
    older_half = ranked.filter(2 * F.coalesce("older", F.lit(0)) < directory.count())
    is_older = F.col("entry_id") <= F.lit(older_half.agg(F.max("entry_id")).first()[0])
    return directory.filter(is_older), directory.filter(~is_older)


def stream_directory_refresh(
    spark: SparkSession, data_dir: str, grows_at: datetime = DIRECTORY_UPDATE_AT
) -> DataFrame:
    """Return the station feed's published, released and held readings when half the directory arrives mid-stream."""
    folder = get_run_folder(spark, "station_stream")
    readings, directory = read_tables(
        spark, data_dir, "station_readings", "station_directory"
    )
    readings_path = f"{folder}/readings"
    directory_path = f"{folder}/directory"
    topic = FolderTopic(f"{folder}/topic")
    for path in (readings_path, directory_path, topic.path):
        ensure_folder(spark, path)

    job = StationFeedStream(
        f"{folder}/job", stream_files(spark, directory_path, directory.schema), topic
    )
    is_before_update = F.col("loaded_at") < timestamp_literal(grows_at)
    with job.running(stream_files(spark, readings_path, readings.schema)) as wait:
        for entries, condition in zip(
            _split_directory(directory), (is_before_update, ~is_before_update)
        ):
            for rows, path in (
                (entries, directory_path),
                (readings.filter(condition), readings_path),
            ):
                land_atomically(rows, path)
                wait()

    fields = ("location", "timestamp", "temperature", "vent")
    published = parse_messages(topic.read(spark), fields, "double").withColumnRenamed(
        "source_id", "reading_id"
    )
    pending = clean_readings(job.held(spark)).withColumns(
        {"status": F.lit("held"), "location": F.lit(None)}
    )
    columns = ("reading_id", "station_id", "status", *fields)
    return (
        published.join(job.published.read(spark), "reading_id")
        .select(*columns)
        .union(pending.select(*columns))
    )


def risk_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input size, backlog and state size per micro-batch as the risk job consumes the topic day by day."""
    folder = get_run_folder(spark, "risk_progress")
    messages = read_table(spark, data_dir, "topic_messages")
    topic = FolderTopic(f"{folder}/topic")
    message_count = messages.count()
    job = MonitoredRiskStream(f"{folder}/job", topic_size=lambda session: message_count)
    with job.running(topic.stream(spark)) as wait:
        for _ in land_in_steps(messages, topic.path, period_index("arrived_at", DAY)):
            wait()
    return job.progress.read(spark).select(
        "batch", "messages", "read_until", "backlog", "locations"
    )
