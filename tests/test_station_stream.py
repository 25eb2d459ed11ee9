"""Test the station feed stream's per-batch cost and edge-case handling. All rows are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from galewatch.operators import stations
from galewatch.schemas import TABLE_SCHEMAS
from galewatch.sources.files import ensure_folder
from galewatch.sources.inputs import stream_files
from galewatch.sources.topics import FolderTopic, land_atomically
from galewatch.streaming.feeds import StationFeedStream
from tests.builders import at, create_dataframe, reading, station
from tests.compare import to_sorted_tuples


@pytest.fixture
def job(spark, tmp_path) -> StationFeedStream:
    for table in ("station_readings", "station_directory"):
        ensure_folder(spark, f"{tmp_path}/{table}")
    directory_stream = stream_files(
        spark, f"{tmp_path}/station_directory", TABLE_SCHEMAS["station_directory"]
    )
    return StationFeedStream(
        f"{tmp_path}/job", directory_stream, FolderTopic(f"{tmp_path}/topic")
    )


@pytest.fixture
def deliver(spark, tmp_path, job):
    def run_batch(**tables: list[dict]) -> None:
        for table, rows in tables.items():
            land_atomically(create_dataframe(spark, table, rows), f"{tmp_path}/{table}")
        job.catch_up(
            stream_files(
                spark, f"{tmp_path}/station_readings", TABLE_SCHEMAS["station_readings"]
            )
        )

    return run_batch


def test_station_name_lookup_runs_once_on_arrival_and_once_on_release(
    spark, job, deliver, monkeypatch
):
    lookup_count = spark.sparkContext.accumulator(0)
    original_lookup = stations.with_station_name

    def count_reading(reading_id: int | None) -> bool:
        lookup_count.add(int(reading_id is not None))
        return True

    counting_filter = F.udf(count_reading, "boolean").asNondeterministic()("reading_id")
    monkeypatch.setattr(
        stations,
        "with_station_name",
        lambda df, *args: original_lookup(df.filter(counting_filter), *args),
    )
    deliver(station_readings=[reading("A", at(hour)) for hour in range(5)])
    assert lookup_count.value == 5
    deliver(station_directory=[station("A", 0, 0, "Col")])
    assert lookup_count.value == 10 and job.published.read(spark).count() == 5


def test_duplicates_and_rows_with_nulls_are_published_or_held_unchanged(
    spark, job, deliver
):
    def make_reading(reading_id: int, station_id: str | None) -> dict:
        return {"reading_id": reading_id, **reading(station_id, at(0))}

    old_entry = {"entry_id": 1, **station("A", 0, 0, "Old")}
    null_id_entry = {"entry_id": 2, **station(None, 0, 0, "Nowhere")}
    deliver(station_directory=[old_entry, old_entry, null_id_entry])
    deliver(
        station_readings=[
            make_reading(0, "A"),
            make_reading(0, "A"),
            make_reading(1, "B"),
            make_reading(2, None),
            make_reading(3, ""),
        ]
    )
    entries = [
        {"entry_id": 3, **station("A", 0, 0, "New")},
        {"entry_id": 4, **station("B", 0, 0, None)},
    ]
    deliver(
        station_directory=entries,
        station_readings=[
            make_reading(4, "A"),
            make_reading(5, "B"),
            make_reading(6, "C"),
        ],
    )

    messages = to_sorted_tuples(job.topic.read(spark), "source_id", "value")
    published_locations = [
        (source_id, json.loads(value)["location"]) for source_id, value in messages
    ]
    assert published_locations == [
        (0, "Old"),
        (0, "Old"),
        (1, None),
        (4, "New"),
        (5, None),
    ]
    assert to_sorted_tuples(job.published.read(spark), "reading_id", "status") == [
        (0, "direct"),
        (0, "direct"),
        (1, "released"),
        (4, "direct"),
        (5, "direct"),
    ]
    assert to_sorted_tuples(job.held(spark), "reading_id") == [(2,), (3,), (6,)]
