"""Test replay, reconciliation, screening and indexed loads against hand-computed results. All payloads are synthetic."""

from __future__ import annotations

import json
import math
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from galewatch.jobs import backfills, feeds, reconciliation
from galewatch.jobs.corrections import audit_values
from galewatch.jobs.replay import recovered_risks, repair_messages, replay_quarantine
from galewatch.jobs.response_index import ResponseIndex
from galewatch.operators.messages import parse_messages, to_messages
from galewatch.operators.stations import Period
from galewatch.schemas import OBSERVATION_FIELDS, TABLE_SCHEMAS
from galewatch.sources import log
from galewatch.sources.inputs import listed, read_path
from galewatch.sources.outbox import Outbox
from galewatch.sources.topics import FolderTopic
from tests.builders import (
    START,
    build_arrow_table,
    at,
    create_dataframe,
    message,
    reading,
    station,
    text,
)
from tests.compare import records, to_sorted_tuples

NOON = text(at(12))
VALID_MESSAGE = {
    "location": "Town",
    "timestamp": NOON,
    "temperature": 1,
    "vent": 2,
    "humidite": "50",
}
RAW_OBSERVATION = {
    "id_station": "A",
    "dh_utc": NOON,
    "temperature": " -6.5 ",
    "vent_moyen": "55",
    "humidite": "80",
}


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def create_station_directory(spark, *entries: tuple):
    return create_dataframe(
        spark,
        "station_directory",
        [station(station_id, 0, 0, name) for station_id, name in entries],
    )


def quarantine_payloads(spark, output_dir, *payloads: dict):
    backfills.validate_and_quarantine(
        create_dataframe(
            spark, "topic_messages", [message(**payload) for payload in payloads]
        ),
        str(output_dir),
    )
    return backfills.quarantine_table(str(output_dir)).read(spark)


def test_repairs_fields_based_on_json_type(spark):
    cases = [
        (RAW_OBSERVATION, ("ok", "New", NOON, -6.5, 55)),
        (
            {**RAW_OBSERVATION, "id_station": "B", "vent_moyen": 1e1},
            ("ok", "B", NOON, -6.5, 10),
        ),
        ({**RAW_OBSERVATION, "id_station": "a"}, ("ok", "a", NOON, -6.5, 55)),
        ({**RAW_OBSERVATION, "id_station": 7}, ("no_location", None, None, -6.5, None)),
        ({**RAW_OBSERVATION, "id_station": ""}, ("no_location", "", NOON, -6.5, 55)),
        (
            {**RAW_OBSERVATION, "location": "Town"},
            ("bad_time", "Town", None, -6.5, None),
        ),
        (
            {**VALID_MESSAGE, "location": None, "id_station": "A"},
            ("bad_time", "New", None, 1, None),
        ),
        (
            {**VALID_MESSAGE, "temperature": "+41", "vent": "1e1"},
            ("bad_wind", "Town", NOON, 41, None),
        ),
        (
            {**VALID_MESSAGE, "temperature": ["4"], "x": {"vent": "9"}},
            ("bad_temperature", "Town", NOON, None, 2),
        ),
    ]
    rows = [
        *(message(**payload) for payload, _ in cases),
        {"value": b""},
        {"value": json.dumps(RAW_OBSERVATION).encode()[:-1]},
    ]
    directory = create_station_directory(
        spark, ("A", "Old"), ("A", "New"), ("B", None), ("7", "Seven")
    )
    repaired = repair_messages(
        create_dataframe(spark, "topic_messages", rows), directory
    ).orderBy("message_id")
    actual = repaired.select(
        "verdict", "location", "timestamp", "temperature", "vent"
    ).collect()
    expected_unparsed = [
        (status, None, None, None, None) for status in ("empty", "unreadable")
    ]
    assert list(map(tuple, actual)) == [
        *(expected for _, expected in cases),
        *expected_unparsed,
    ]


def test_repeated_replay_publishes_only_new_messages(spark, topic, tmp_path):
    payloads = [
        VALID_MESSAGE,
        RAW_OBSERVATION,
        RAW_OBSERVATION,
        {**VALID_MESSAGE, "vent": 999},
    ]
    directory = create_station_directory(spark, ("A", "Col"))
    quarantine_df = quarantine_payloads(spark, tmp_path / "monday", *payloads)
    replay_dir = str(tmp_path / "replay")
    replay_quarantine(quarantine_df, directory, topic, replay_dir)
    published = to_sorted_tuples(topic.read(spark), "source_id", "key", "value")
    expected_fields = {
        "location": "Col",
        "timestamp": NOON,
        "temperature": -6.5,
        "vent": 55,
        "humidite": "80",
    }
    assert [(source_id, json.loads(value)) for source_id, _, value in published] == [
        (source_id, {**dict.fromkeys(OBSERVATION_FIELDS), **expected_fields})
        for source_id in (1, 2)
    ]
    remaining = backfills.quarantine_table(replay_dir)
    assert records(remaining.read(spark)) == records(
        quarantine_df.filter("message_id = 3")
    )

    replay_quarantine(
        quarantine_df,
        create_station_directory(spark, ("A", "Renamed")),
        topic,
        replay_dir,
    )
    replay_quarantine(remaining.read(spark), directory, topic, replay_dir)
    assert (
        to_sorted_tuples(topic.read(spark), "source_id", "key", "value") == published
        and remaining.read(spark).count() == 1
    )
    replay_quarantine(
        quarantine_payloads(spark, tmp_path / "tuesday", *payloads, RAW_OBSERVATION),
        directory,
        topic,
        replay_dir,
    )
    assert to_sorted_tuples(topic.read(spark), "source_id") == [(1,), (2,), (4,)]


def test_recovered_risks_include_only_increased_daily_levels(spark, topic, tmp_path):
    valid_payload = {**VALID_MESSAGE, "location": "Col", "temperature": -1, "vent": 90}
    next_day = text(at(36))
    low_risk_payload = {
        **RAW_OBSERVATION,
        "temperature": "-1",
        "vent_moyen": "0",
        "humidite": "10",
    }
    payloads = [
        valid_payload,
        RAW_OBSERVATION,
        low_risk_payload,
        {**low_risk_payload, "dh_utc": next_day},
        {**RAW_OBSERVATION, "temperature": "99"},
    ]
    messages = create_dataframe(
        spark, "topic_messages", [message(**payload) for payload in payloads]
    )
    validation = backfills.validate_and_quarantine(messages, str(tmp_path))
    replay_quarantine(
        validation.set_aside,
        create_station_directory(spark, ("A", "Col")),
        topic,
        str(tmp_path / "replay"),
    )
    assert to_sorted_tuples(
        recovered_risks(validation.accepted, parse_messages(topic.read(spark)))
    ) == [
        ("Col", date(2024, 3, 1), "gel", "léger", "sévère", 2),
        ("Col", date(2024, 3, 1), "humidite", "modéré", "élevé", 1),
        ("Col", date(2024, 3, 2), "gel", None, "léger", 1),
    ]


@pytest.mark.parametrize("delivered", [False, True])
def test_replay_delivers_exactly_once_after_publish_failure(
    spark, topic, tmp_path, delivered
):
    class FailingTopic:
        def publish(self, messages, delivery):
            if delivered:
                topic.publish(messages, delivery)
            raise SystemError("died on purpose")

    quarantine_df = quarantine_payloads(spark, tmp_path / "validation", RAW_OBSERVATION)
    replay_dir = str(tmp_path / "replay")
    with pytest.raises(SystemError):
        replay_quarantine(
            quarantine_df, create_station_directory(spark), FailingTopic(), replay_dir
        )
    replay_quarantine(quarantine_df, create_station_directory(spark), topic, replay_dir)
    assert to_sorted_tuples(topic.read(spark), "source_id") == [(0,)]


def test_outbox_crash_after_compaction_does_not_publish_duplicates(
    spark, topic, tmp_path, monkeypatch
):
    outbox = Outbox(str(tmp_path), "sent", topic)
    original_write = Outbox._write
    messages = to_messages(create_dataframe(spark, "observations", [{}] * 3), "obs_id")
    monkeypatch.setattr(log, "SEGMENTS_PER_MERGE", 2)
    for count in (1, 2):
        outbox.publish_new(messages.filter(f"source_id < {count}"))

    def fail_unless_compacting(self, rows, first, last, serial):
        if first == last:
            raise SystemError("died on purpose")
        return original_write(self, rows, first, last, serial)

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Outbox, "_write", fail_unless_compacting)
        outbox.publish_new(messages)
    outbox.publish_new(messages)
    assert to_sorted_tuples(topic.read(spark), "source_id") == [(0,), (1,), (2,)]


def test_reconciliation_detects_missing_readings_and_reload_backfills_them(
    spark, topic, tmp_path
):
    directory = create_station_directory(
        spark,
        ("A", "Old"),
        ("A", "Twin"),
        ("B", "Twin"),
        ("C", None),
        ("D", "Unlisted"),
    )
    rows = [
        reading("A", at(1), temperature=-9),
        reading("B", at(1), temperature=5),
        reading("A", at(2), temperature=5),
        reading("B", at(2), temperature=5, vent_moyen=30),
        reading("A", at(3), temperature=41),
        {**reading("A", at(3), temperature=32.5), "loaded_at": at(9)},
        {**reading("A", at(4), temperature=41), "dh_utc": "2024-03-01 4:00"},
        *(reading(excluded_id, at(5), temperature=41) for excluded_id in "CDE"),
    ]
    archived = [
        ("Twin", 1),
        ("Twin", 1),
        ("Twin", 30),
        ("twin", 2),
        ("Old", 3),
        ("Unlisted", 5),
    ]
    observations = create_dataframe(
        spark,
        "observations",
        [{"location": name, "timestamp": text(at(h))} for name, h in archived],
    )
    inputs = (
        create_dataframe(spark, "station_readings", rows),
        directory,
        listed(spark, "station_id", list("AABCE")),
    )

    audit = reconciliation.reconcile(*inputs, observations, str(tmp_path))
    assert to_sorted_tuples(audit.days) == [
        ("Twin", date(2024, 3, 1), 3, 1, 2, 0, 1),
        ("Twin", date(2024, 3, 2), 0, 1, 0, 1, 0),
    ]
    assert to_sorted_tuples(audit.reload) == to_sorted_tuples(
        inputs[0].filter("reading_id in (2, 3, 5)")
    )

    for _ in range(2):
        reconciliation.publish_readings(audit.reload, directory, topic, str(tmp_path))
    reloaded = parse_messages(topic.read(spark)).select("location", "timestamp")
    assert reloaded.count() == 3
    second_audit = reconciliation.reconcile(
        *inputs, observations.select(reloaded.columns).union(reloaded), str(tmp_path)
    )
    assert (
        to_sorted_tuples(second_audit.days, "missing") == [(0,), (0,)]
        and second_audit.reload.isEmpty()
    )


def test_feed_outages_span_days_and_end_at_an_archived_reading(spark):
    series = {
        "A": {1: 5, 2: 5, 3: -9, 22: 5, 23: -1, 24: 5, 90: 5, 91: 5, 92: None},
        "B": {2: 5, 3: 5, 4: 41},
    }
    rows = [
        reading(station_id, at(hour), temperature=t)
        for station_id, hourly in series.items()
        for hour, t in hourly.items()
    ]
    rows.append({**reading("B", at(4), temperature=5), "loaded_at": at(9)})
    observations = create_dataframe(
        spark,
        "observations",
        [{"location": "Twin", "timestamp": text(at(h))} for h in (3, 50, 91)],
    )
    directory = create_station_directory(spark, ("A", "Twin"), ("B", "Twin"))
    requested_stations = listed(spark, "station_id", ["A", "B"])
    outages = reconciliation.find_feed_outages(
        create_dataframe(spark, "station_readings", rows),
        directory,
        requested_stations,
        observations,
    )
    assert sorted(to_sorted_tuples(outages)) == [
        ("A", at(1), at(2), 2, False),
        ("A", at(22), at(90), 4, True),
        ("A", at(92), at(92), 1, False),
        ("B", at(2), at(2), 1, False),
        ("B", at(4), at(4), 1, False),
    ]


def test_corrects_only_superseded_values_exactly_once(spark, topic, tmp_path):
    source_values = [
        ("A", 1, 5, None),
        ("A", 1, -6, None),
        ("A", 2, 41, 10),
        ("A", 2, 14, 55),
        ("A", 3, 7, 10),
        ("A", 4, 1, 10),
        ("A", 4, 2.1, "n/a"),
        ("A", 5, 8, 10),
        ("B", 5, 9, 10),
        ("A", 6, "-0.0", 10),
    ]
    rows = [
        reading(station_id, at(hour), temperature=t, vent_moyen=wind)
        for station_id, hour, t, wind in source_values
    ]
    archived_values = [
        (1, 5, None),
        (2, 41, 10),
        (3, 8, 10),
        (4, 1, 10),
        (4, 2.1, math.nan),
        (5, 8, 10),
        (6, 0, 10),
        (7, 1, 1),
    ]
    archived = [
        {"timestamp": text(at(hour)), "temperature": t, "vent": wind}
        for hour, t, wind in archived_values
    ]
    archived.append(
        {"timestamp": text(at(6)), "temperature": 30, "description": "clear sky"}
    )
    observations = create_dataframe(
        spark,
        "observations",
        [{"location": "Twin", "arrived_at": START, **row} for row in archived],
    )
    directory = create_station_directory(spark, ("A", "Twin"), ("B", "Twin"))
    inputs = (
        create_dataframe(spark, "station_readings", rows),
        directory,
        listed(spark, "station_id", ["A", "B"]),
    )

    audit = audit_values(*inputs, observations, str(tmp_path))
    assert sorted(to_sorted_tuples(audit.mismatches.drop("location"))) == [
        (at(1), 0, 1, -6, None, 5, None, True, True, False),
        (at(2), 1, 3, 14, 55, 41, 10, True, True, True),
        (at(3), 2, 4, 7, 10, 8, 10, False, False, False),
    ]
    for _ in range(2):
        reconciliation.publish_readings(
            audit.corrections, directory, topic, str(tmp_path)
        )
    assert to_sorted_tuples(topic.read(spark), "source_id") == [(1,), (3,)]

    corrected = parse_messages(topic.read(spark)).withColumnRenamed(
        "message_id", "obs_id"
    )
    second_audit = audit_values(
        *inputs,
        observations.union(corrected.select(observations.columns)),
        str(tmp_path),
    )
    assert (
        to_sorted_tuples(second_audit.mismatches, "reading_id") == [(4,)]
        and second_audit.corrections.isEmpty()
    )


def make_response(response_id: int, *hours: float) -> dict:
    readings = [*({"dh_utc": text(at(hour))} for hour in hours), {"dh_utc": "never"}]
    body = json.dumps(
        {"stations": [{"id": "A", "name": "Col"}], "hourly": {"A": readings}}
    )
    return {"response_id": response_id, "fetched_at": START, "body": body}


def corrupt_file(path) -> None:
    """Overwrite a file with invalid data, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_indexed_load_skips_files_and_matches_full_scan(spark, topic, tmp_path):
    responses_dir = tmp_path / "responses"
    period = Period(at(10), at(20))
    requested_stations = listed(spark, "station_id", "A")
    responses_dir.mkdir()

    def write_responses(**files: list[dict]) -> None:
        for name, rows in files.items():
            pq.write_table(
                build_arrow_table(TABLE_SCHEMAS["station_responses"], rows),
                responses_dir / f"{name}.parquet",
            )

    mixed = [
        make_response(2, 9, 10),
        make_response(3, 20),
        make_response(4, 0, 30),
        {"response_id": 5, "body": "<html>"},
    ]
    index = ResponseIndex(str(tmp_path / "index"), str(responses_dir))
    full_scan_topic = FolderTopic(str(tmp_path / "plain"))
    write_responses(early=[make_response(1, 1, 2)], mixed=mixed)
    index.update(spark)
    write_responses(late=[make_response(6, 19, 19)])
    feeds.publish_stations(
        read_path(spark, str(responses_dir), "station_responses"),
        requested_stations,
        full_scan_topic,
        str(tmp_path),
        period,
    )

    corrupt_file(responses_dir / "early.parquet")
    entries = index.load(requested_stations, topic, period)
    assert to_sorted_tuples(
        topic.read(spark), "source_id", "value"
    ) == to_sorted_tuples(full_scan_topic.read(spark), "source_id", "value")
    expected = [
        (1, 2, False),
        (2, 2, True),
        (3, 1, False),
        (4, 2, True),
        (5, 0, False),
        (6, 2, True),
    ]
    assert to_sorted_tuples(entries, "response_id", "readings", "selected") == expected
    assert to_sorted_tuples(index.covering(spark, period), "response_id") == [
        (2,),
        (4,),
        (6,),
    ]

    write_responses(early=[make_response(1, 15)])
    reindexed = index.update(spark).filter("response_id = 1")
    assert to_sorted_tuples(reindexed, "readings", "first_at", "last_at") == [
        (1, at(15), at(15))
    ]


def test_indexes_json_response_files(spark, tmp_path):
    responses_dir = tmp_path / "saved 100% é"
    responses_dir.mkdir()
    for hour in (1, 15):
        (responses_dir / f"{hour}.json").write_text(make_response(0, hour)["body"])
    index = ResponseIndex(str(tmp_path), str(responses_dir), json_files=True)
    assert index.update(spark).count() == 2
    assert to_sorted_tuples(index.covering(spark, Period(at(10), at(20))), "body") == [
        (make_response(0, 15)["body"],)
    ]
