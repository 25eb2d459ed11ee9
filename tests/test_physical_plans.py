"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from galewatch.analytics import sensors
from galewatch.jobs import screening
from galewatch.jobs.feeds import classify_station_lists
from galewatch.jobs.merges import build_day_filter
from galewatch.models import drift
from galewatch.operators import stations
from galewatch.operators.messages import parse_messages, filter_valid_location_and_time
from galewatch.operators.stations import Period
from galewatch.operators.summary import alerts, summarize
from galewatch.plans import get_named_queries
from galewatch.schemas import RISK_FIELDS
from galewatch.session import stage_as_table
from galewatch.sources.inputs import read_table, table_path
from tests.builders import at, create_dataframe, reading, station

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    session.conf.set("spark.sql.debug.maxToStringFields", 200)
    return session


@pytest.fixture(scope="module")
def unadaptive(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so plans do not change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def max_shuffle_rows(df) -> int:
    """Execute ``df`` and return the row count of its largest shuffle. Requires an `unadaptive` session."""

    def max_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = (
            max_records_written(children.apply(i)) for i in range(children.size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan())


def total_shuffle_rows(df) -> int:
    """Execute ``df`` and return the total rows written by its shuffles. Requires an `unadaptive` session."""

    def sum_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = (
            metric.get().value()
            if metric.isDefined() and node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_pipeline_uses_one_shuffle_and_no_python_udfs(unbroadcast, sample_dir):
    messages = unbroadcast.read.parquet(table_path(sample_dir, "topic_messages"))
    plan = get_physical_plan(alerts(summarize(parse_messages(messages, RISK_FIELDS))))
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Python" not in plan
    )
    assert "ReadSchema: struct<value:binary>" in plan


def test_filters_do_not_repeat_parsing(unbroadcast, sample_dir):
    parsed_df = filter_valid_location_and_time(
        parse_messages(read_table(unbroadcast, sample_dir, "topic_messages"))
    )
    plan = get_physical_plan(parsed_df.filter("temperature > 0 and vent < 5"))
    assert (
        plan.count('{"seal":') == 1
        and plan.count("from_json(StructField(location") == 1
    )
    assert plan.count("RLIKE(timestamp") == 1 and plan.count("RLIKE") == 3


def test_period_filter_is_pushed_down(unbroadcast, sample_dir):
    period = Period.looking_back(datetime(2024, 3, 5, 14, 20))
    plan = get_physical_plan(
        read_table(unbroadcast, sample_dir, "station_readings").filter(
            period.holds("dh_utc")
        )
    )
    assert (
        "GreaterThanOrEqual(dh_utc,2024-03-05 12:00:00), LessThan(dh_utc,2024-03-06 00:00:00)"
        in plan
    )


def test_deduplication_prunes_columns_and_applies_group_limit_before_shuffle(
    unbroadcast, sample_dir
):
    plan = get_physical_plan(QUERIES["heat_waves"](unbroadcast, sample_dir))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan).group(1))
    assert columns == ["obs_id", "location", "temperature", "timestamp", "arrived_at"]
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("hazard_labels", 0),
        ("message_parse", 0),
        ("station_response_flatten", 0),
        ("observation_dedup", 1),
        ("station_reading_dedup", 1),
        ("reporting_gaps", 2),
        ("hazard_exposure", 2),
        ("temperature_spikes", 2),
        ("rolling_rain_24h", 2),
        ("hazard_episodes", 3),
    ],
)
def test_shuffle_count(unbroadcast, sample_dir, name, shuffles):
    assert (
        get_physical_plan(QUERIES[name](unbroadcast, sample_dir)).count("Exchange")
        == shuffles
    )


def test_day_filter_is_pushed_down_as_ranges(unbroadcast, sample_dir):
    days = ["2000-01-01", "2024-03-04", "2024-03-05", "2024-03-06"]
    plan = get_physical_plan(
        read_table(unbroadcast, sample_dir, "observations").filter(
            build_day_filter(F.col("timestamp"), days)
        )
    )
    ranges = re.findall(
        r"GreaterThanOrEqual\(timestamp,(\S+?)\),LessThanOrEqual\(timestamp,(\S+) ",
        plan,
    )
    assert ranges == [("2000-01-01", "2000-01-01"), ("2024-03-04", "2024-03-06")]


def test_station_responses_are_scanned_and_joined_once(unbroadcast, sample_dir):
    requested_stations = stations.parse_catalogue(
        read_table(unbroadcast, sample_dir, "station_catalogue")
    )
    plan = get_physical_plan(
        classify_station_lists(
            read_table(unbroadcast, sample_dir, "station_responses"), requested_stations
        )
    )
    assert plan.count("Join ") == 1 and plan.count("station_responses.parquet") == 1


@pytest.mark.parametrize("name", ["smoothed_temperature", "temperature_anomalies"])
def test_self_join_scans_input_once(unbroadcast, sample_dir, name):
    result_df = QUERIES[name](unbroadcast, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_uses_skew_join_when_directory_is_too_large_to_broadcast(unbroadcast):
    session = unbroadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    row_id = F.col("id")
    row_id_str = F.col("id").cast("string")
    readings = session.range(60_000, numPartitions=8).select(
        F.when(row_id % 3 > 0, "0").otherwise(row_id_str).alias("station_id"),
        F.xxhash64(row_id).alias("noise"),
    )
    directory = session.range(500).select(
        row_id.alias("entry_id"),
        row_id_str.alias("station_id"),
        row_id_str.alias("name"),
    )
    aggregated_df = (
        stations.with_station_name(readings, directory)
        .groupBy("station_id")
        .agg(F.max("name"), F.max("noise"))
    )
    aggregated_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(aggregated_df)


def test_residuals_are_shuffled_at_daily_granularity(unadaptive):
    """Use seven synthetic stations. From day two, the first has a warm bias of (hour of day) / 10."""
    station_ids = [f"S{i}" for i in range(7)]
    num_days = 10
    readings = [
        reading(
            station_id,
            at(hour),
            temperature=10 + i + (hour % 24 / 10 if i == 0 and hour >= 24 else 0),
        )
        for i, station_id in enumerate(station_ids)
        for hour in range(num_days * 24 - 1)
    ]
    directory = create_dataframe(
        unadaptive,
        "station_directory",
        [station(station_id, 0, i / 10) for i, station_id in enumerate(station_ids)],
    )
    residuals = drift.compute_daily_residuals(
        create_dataframe(unadaptive, "station_readings", readings), directory, 6, 1
    )
    assert 0 < max_shuffle_rows(residuals) <= len(station_ids) * 6 * num_days
    biased_residuals = sorted(
        (row.day, row.departure)
        for row in residuals.collect()
        if row.station_id == "S0"
    )
    assert [residual for _, residual in biased_residuals] == pytest.approx(
        [0, *[1.15] * 8, 1.1]
    )


def test_filtering_by_few_stuck_runs_does_not_shuffle_readings(spark):
    """Use two days of synthetic readings in which only the first station reports a constant temperature."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    readings = [
        reading(f"S{i}", at(hour), temperature=i * hour % 53)
        for i in range(50)
        for hour in range(48)
    ]
    temperatures = stage_as_table(
        sensors.latest_raw_temperatures(
            create_dataframe(session, "station_readings", readings)
        ).repartition(8)
    )
    stuck_readings = screening._filter_readings_in_runs(
        temperatures, sensors.detect_stuck_runs(temperatures)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(stuck_readings)
    assert [row.station_id for row in stuck_readings.collect()] == ["S0"] * 48
