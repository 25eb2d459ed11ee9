"""Test streaming jobs across micro-batches, restarts and batch replays."""

from __future__ import annotations

import json
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from galewatch import schemas
from galewatch.functions.hazards import Order
from galewatch.operators.summary import SummaryRules
from galewatch.plans.streams import queries
from galewatch.session import get_run_folder
from galewatch.sources.inputs import listed, read_table, stream_files
from galewatch.sources.topics import FolderTopic, land
from galewatch.streaming import throttle
from galewatch.streaming.archive import DedupStream, TopicArchiveStream
from galewatch.streaming.conditions import LatestConditionsStream
from galewatch.streaming.expiry import ExpiringRiskStream
from galewatch.streaming.feeds import CityFeedStream
from galewatch.streaming.ice import FrostAfterRainStream
from galewatch.streaming.risk import (
    RiskAlertStream,
    RiskSummaryStream,
    UnknownStationStream,
    for_each_row,
)
from galewatch.streaming.windows import (
    FrostSessionStream,
    HourlyRiskStream,
    SlidingGustStream,
)
from tests.builders import at, create_dataframe, message, reading, station, text
from tests.compare import assert_matches_reference_sql, records, to_sorted_tuples

ORDER_INDEPENDENT_QUERIES = [
    "risk_summary_stream",
    "risk_alert_stream",
    "topic_archive_stream",
    "stream_message_dedup",
    "stream_hourly_risk",
    "stream_sliding_gusts",
    "stream_frost_sessions",
    "stream_frost_after_rain",
    "stream_latest_conditions",
    "stream_silent_locations",
    "stream_alert_throttle",
]
ORDER_DEPENDENT_QUERIES = ["stream_expiring_risk_state"]


def delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch was written."""
    commits_dir = Path(job.folder, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def deliver(spark, job, rows, table: str = "topic_messages") -> None:
    """Write rows to the landing folder and run the job on all available input."""
    landing_dir = f"{job.folder}-landing"
    land(create_dataframe(spark, table, rows), landing_dir, str(time.time_ns()))
    job.catch_up(stream_files(spark, landing_dir, schemas.TABLE_SCHEMAS[table]))


def run_with_crashes(spark, data_dir: str, job_class):
    """Process the topic in three chunks, restarting the job and replaying the last batch between chunks."""
    rows = records(
        read_table(spark, data_dir, "topic_messages").orderBy(
            "arrived_at", "message_id"
        )
    )
    folder = get_run_folder(spark, "crashing")
    if spark.conf.get("test.shuffled") == "true":
        random.Random(1).shuffle(rows)
    chunk_size = len(rows) // 3
    for chunk in (rows[:chunk_size], rows[chunk_size:-chunk_size], rows[-chunk_size:]):
        job = job_class(folder)
        if Path(folder).exists():
            delete_last_commit(job)
        deliver(spark, job, chunk)
    return job


def assert_recovers_from_crashes(spark, query_name: str, data_dir: str) -> None:
    spark.conf.set("test.shuffled", query_name in ORDER_INDEPENDENT_QUERIES)
    assert_matches_reference_sql(
        getattr(queries, query_name)(spark, data_dir), query_name, data_dir
    )


FIRST_BATCH = [
    message(
        location="Alpha",
        timestamp="2024-07-01 12:00:00",
        temperature=41,
        vent=60,
        humidite=30,
    ),
    message(
        location="Beta",
        timestamp="2024-07-01 12:00:00",
        temperature=15,
        vent=5,
        humidite=20,
    ),
]
SECOND_BATCH = [
    message(
        location="Alpha",
        timestamp="2024-07-01 11:00:00",
        temperature=28,
        vent=35,
        humidite=30,
    ),
    {**message(), "value": b"not a document"},
]


@pytest.mark.parametrize(
    ("rules", "finally_alerting"),
    [
        (
            SummaryRules(),
            [
                ("Alpha", "chaleur", "modéré"),
                ("Alpha", "rafale", "modéré"),
                (None, "humidite", "élevé"),
            ],
        ),
        (
            SummaryRules(Order.SEVERITY, drop_unlocated=True),
            [("Alpha", "chaleur", "extrême"), ("Alpha", "rafale", "fort")],
        ),
    ],
)
def test_handler_receives_all_current_alerts_after_each_batch(
    spark, tmp_path, rules, finally_alerting
):
    alerts_per_batch = []

    def collect_alerts(alerts_df, batch_id):
        alerts_per_batch.append(
            to_sorted_tuples(alerts_df, "location", "hazard", "level")
        )

    job = RiskAlertStream(str(tmp_path / "job"), rules, collect_alerts)
    for batch in (FIRST_BATCH, SECOND_BATCH):
        deliver(spark, job, batch)
    assert alerts_per_batch == [
        [("Alpha", "chaleur", "extrême"), ("Alpha", "rafale", "fort")],
        finally_alerting,
    ]


def test_row_handler_receives_formatted_alerts(spark, tmp_path):
    def notify(row):
        (tmp_path / f"{row.hazard}.json").write_text(
            json.dumps([row.title, row.message])
        )

    deliver(
        spark,
        RiskAlertStream(str(tmp_path / "job"), handler=for_each_row(notify)),
        SECOND_BATCH,
    )
    alerts_by_hazard = {
        path.stem: json.loads(path.read_text()) for path in tmp_path.glob("*.json")
    }
    assert alerts_by_hazard["rafale"] == [
        "Risque de rafale",
        "2024-07-01 11:00:00\nRisque modéré de rafale à\nAlpha",
    ]
    assert alerts_by_hazard["humidite"] == [
        "Risque de humidite",
        "None\nRisque élevé de humidite à\nNone",
    ]


def test_streaming_query_has_name_and_five_second_trigger(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = RiskSummaryStream(str(tmp_path / "job"))
    land(create_dataframe(spark, "topic_messages", FIRST_BATCH), topic.path, "first")
    query = job.start(topic.stream(spark))
    try:
        query.processAllAvailable()
        assert query.name == "risk_summary"
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5000
    finally:
        query.stop()
    assert to_sorted_tuples(job.table.read(spark), "location") == [
        ("Alpha",),
        ("Beta",),
    ]


def test_city_stream_publishes_replayed_batch_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    watchlist = listed(spark, "city", "A")
    responses = [
        {"city": "A", "fetched_at": at(), "body": body}
        for body in ('{"main": {}}', "<html>")
    ]
    job = CityFeedStream(str(tmp_path / "job"), watchlist, topic)
    deliver(spark, job, responses, "city_responses")
    delete_last_commit(job)
    deliver(spark, job, [], "city_responses")
    assert (topic.read(spark).count(), job.rejected.read(spark).count()) == (1, 1)

    deliver(
        spark,
        CityFeedStream(str(tmp_path / "other"), watchlist, topic),
        responses,
        "city_responses",
    )
    assert topic.read(spark).count() == 2


def test_each_message_is_archived_or_quarantined_once(spark, tmp_path):
    job = TopicArchiveStream(str(tmp_path / "job"))
    deliver(
        spark,
        job,
        [
            *SECOND_BATCH,
            message(timestamp=text(at())),
            message(location="A", timestamp="soon"),
        ],
    )
    assert to_sorted_tuples(job.archive.read(spark), "message_id") == [(0,)]
    quarantined = records(job.quarantine.read(spark).orderBy("message_id"))
    assert [row["reason"] for row in quarantined] == [
        "unreadable",
        "no_location",
        "bad_time",
    ]
    assert quarantined[0]["value"] == b"not a document"


def test_retried_message_is_deduplicated_across_batches(spark, tmp_path):
    job = DedupStream(str(tmp_path / "job"))
    deliver(spark, job, [message(at(0), b"k"), message(at(0))])
    deliver(
        spark,
        job,
        [
            {**message(at(900), b"k"), "message_id": 7},
            {**message(at(900)), "message_id": 8},
        ],
    )
    assert to_sorted_tuples(job.table.read(spark), "message_id") == [(0,), (1,), (8,)]


def test_late_message_merges_two_frost_sessions(spark, tmp_path):
    job = FrostSessionStream(str(tmp_path / "job"))
    make_frost_message = partial(message, location="A", temperature=-1)
    deliver(
        spark,
        job,
        [
            make_frost_message(timestamp=text(event_time))
            for event_time in (at(0), at(8), at(12, seconds=1))
        ],
    )
    assert job.table.read(spark).count() == 3
    deliver(spark, job, [make_frost_message(timestamp=text(at(4)), temperature=-6)])
    assert to_sorted_tuples(
        job.table.read(spark), "started_at", "messages", "level"
    ) == [
        (at(0), 3, "sévère"),
        (at(12, seconds=1), 1, "léger"),
    ]


def test_future_timestamp_does_not_drop_subsequent_messages(spark, tmp_path):
    job = HourlyRiskStream(str(tmp_path / "job"))
    deliver(
        spark,
        job,
        [
            message(location="A", timestamp=event_time)
            for event_time in ("2031-01-01 00:00:00", text(at(0)))
        ],
    )
    deliver(
        spark, job, [message(location="A", timestamp=text(at(0.5)), temperature=45)]
    )
    first_window, _ = records(job.table.read(spark).orderBy("window_start"))
    assert (
        first_window["window_start"],
        first_window["messages"],
        first_window["risque_chaleur"],
    ) == (at(0), 2, "extrême")


def check_batch_cost(spark, job_class, folder: Path) -> None:
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in folder.rglob("*.parquet")
            if file not in existing_files
        )

    make_weather_message = partial(message, temperature=-1, vent=60, pluie_1h=1)
    job = job_class(str(folder))
    deliver(
        spark,
        job,
        [
            make_weather_message(
                at(n % 4), location=f"P{n // 4}", timestamp=text(at(5 * (n % 4)))
            )
            for n in range(2000)
        ],
    )
    existing_files = set(folder.rglob("*.parquet"))
    deliver(
        spark,
        job,
        [make_weather_message(at(30), location="P7", timestamp=text(at(16)))],
    )
    assert 0 < count_written_rows() <= 6 and all(
        file.exists() for file in existing_files
    )


def test_batch_write_volume_is_independent_of_table_size(in_parallel, tmp_path):
    job_classes = [
        HourlyRiskStream,
        SlidingGustStream,
        FrostSessionStream,
        FrostAfterRainStream,
        LatestConditionsStream,
    ]
    for future in [
        in_parallel(check_batch_cost, job_class, tmp_path / job_class.name)
        for job_class in [*job_classes, throttle.AlertThrottleStream]
    ]:
        future.result()


def test_idle_locations_are_evicted_and_late_messages_go_to_side_output(
    spark, tmp_path
):
    job = ExpiringRiskStream(str(tmp_path / "job"))
    deliver(
        spark,
        job,
        [
            message(at(0), location="Idle", temperature=41),
            message(at(0), location="Busy"),
        ],
    )
    late_message = message(
        at(13), location="Busy", temperature=41, timestamp=text(at(1))
    )
    deliver(
        spark,
        job,
        [
            message(at(6), location="Busy"),
            message(at(13), location="Busy"),
            late_message,
        ],
    )
    assert to_sorted_tuples(job.state.before(spark, 2), "location") == [("Busy",)]
    assert to_sorted_tuples(
        job.read(spark), "location", "live", "messages", "risque_chaleur"
    ) == [
        ("Busy", True, 3, "aucun"),
        ("Idle", False, 1, "extrême"),
    ]
    assert to_sorted_tuples(job.late.read(spark), "value", "delay_seconds") == [
        (late_message["value"], 12 * 3600)
    ]


def test_unknown_station_readings_go_to_side_output(spark, tmp_path):
    job = UnknownStationStream(
        str(tmp_path / "job"),
        create_dataframe(spark, "station_directory", [station("A", 0, 0)]),
    )
    deliver(
        spark,
        job,
        [reading("A", at()), reading("a", at(), temperature="7,5")],
        "station_readings",
    )
    assert to_sorted_tuples(job.table.read(spark), "station_id", "temperature") == [
        ("a", "7,5")
    ]


@pytest.mark.parametrize(
    ("slice_rows", "walked_alerts"),
    [(16, 0), (4096, 0), (16, 100), (16, throttle.MAX_SCAN_ALERTS)],
)
def test_throttling_matches_sequential_reference(spark, slice_rows, walked_alerts):
    rng = random.Random(3)
    alerts = [
        {
            "location": rng.choice(["Busy"] * 9 + ["Quiet"]),
            "hazard": rng.choice(["gel", "rafale"]),
            "arrived_at": at(minutes=10 * rng.randrange(6 * 23)),
            "severity": rng.choice([1] * 30 + [2] * 3 + [3]),
        }
        for _ in range(500)
    ]
    initial_alert = {
        "location": "Busy",
        "hazard": "gel",
        "arrived_at": at(-2),
        "message_id": -1,
        "severity": 2,
    }
    last_sent_by_key = {("Busy", "gel"): initial_alert}
    expected = []
    for message_id, alert in sorted(
        enumerate(alerts), key=lambda pair: (pair[1]["arrived_at"], pair[0])
    ):
        previous = last_sent_by_key.get(key := (alert["location"], alert["hazard"]))
        is_escalation = previous and alert["severity"] > previous["severity"]
        if (
            not previous
            or is_escalation
            or alert["arrived_at"] - previous["arrived_at"] >= at(6) - at(0)
        ):
            reason = (
                "first"
                if not previous
                else "escalation" if is_escalation else "reminder"
            )
            expected.append((message_id, reason))
            last_sent_by_key[key] = alert

    schema = "message_id bigint, location string, hazard string, arrived_at timestamp, severity int"
    last_sent_df = create_dataframe(spark, throttle.SENT_SCHEMA, [initial_alert])
    sent_df = throttle.throttle_alerts(
        create_dataframe(spark, schema, alerts),
        last_sent_df,
        6 * 3600,
        slice_rows,
        walked_alerts,
    )
    assert sorted(to_sorted_tuples(sent_df, "message_id", "reason")) == sorted(expected)
    assert {reason for _, reason in expected} == {"first", "escalation", "reminder"}


def test_out_of_order_alerts_are_throttled_by_arrival_time(spark, tmp_path):
    job = throttle.AlertThrottleStream(str(tmp_path / "job"))
    make_wind_message = partial(message, location="A", humidite=10)
    deliver(
        spark,
        job,
        [
            {**make_wind_message(at(1), vent=90), "message_id": 2},
            {**make_wind_message(at(3), vent=90), "message_id": 4},
        ],
    )
    deliver(
        spark,
        job,
        [
            {**make_wind_message(at(0), vent=35), "message_id": 1},
            {**make_wind_message(at(2), vent=35), "message_id": 3},
        ],
    )
    assert to_sorted_tuples(job.standing(spark), "message_id", "reason") == [
        (1, "first"),
        (2, "escalation"),
    ]
    assert to_sorted_tuples(
        job.outbox.read(spark), "message_id", "reason", "batch_id"
    ) == [(1, "first", 1), (2, "first", 0)]
    assert to_sorted_tuples(job.suppressed.read(spark), "message_id") == [(3,), (4,)]


def test_late_alerts_retract_and_restore_notifications_without_duplicates(
    spark, tmp_path
):
    job = throttle.AlertThrottleStream(str(tmp_path / "job"))

    def process_gusts(*gusts: tuple[int, int]) -> dict[int, str]:
        rows = [
            {
                **message(at(hour), location="A", humidite=10, vent=wind),
                "message_id": hour,
            }
            for hour, wind in gusts
        ]
        deliver(spark, job, rows)
        return dict(to_sorted_tuples(job.standing(spark), "message_id", "reason"))

    assert process_gusts((2, 35), (4, 55), (7, 35)) == {2: "first", 4: "escalation"}
    # The late alert retracts the latest outbox entry (hour 4), so the cooldown ends at hour 9 instead of 10.
    assert process_gusts((3, 90)) == {2: "first", 3: "escalation"}
    assert process_gusts((9, 35)) == {2: "first", 3: "escalation", 9: "reminder"}
    assert process_gusts((1, 90)) == {1: "first", 7: "reminder"}
    assert process_gusts((-3, 90)) == {-3: "first", 3: "reminder", 9: "reminder"}
    assert sorted(to_sorted_tuples(job.outbox.read(spark), "message_id")) == [
        (hour,) for hour in (-3, 1, 2, 3, 4, 7, 9)
    ]


def test_short_throttle_batches_match_reference_with_few_spark_jobs(spark, tmp_path):
    rng = random.Random(0)
    job = throttle.AlertThrottleStream(str(tmp_path))
    gusts = [
        (rng.randrange(40) / 2, rng.randrange(30), rng.choice([35, 35, 55, 90]))
        for _ in range(300)
    ]
    gusts, last_sent_by_location, expected = [*sorted(gusts), (30, 0, 35)], {}, set()
    for message_id, (hour, location, wind) in enumerate(gusts):
        sent_at, sent_wind = last_sent_by_location.get(location, (-99, 99))
        if wind > sent_wind or hour - sent_at >= 6:
            expected.add(
                (
                    message_id,
                    (
                        "escalation"
                        if wind > sent_wind
                        else (
                            "reminder" if location in last_sent_by_location else "first"
                        )
                    ),
                )
            )
            last_sent_by_location[location] = hour, wind

    rows = [
        message(at(hour), location=str(location), vent=wind, humidite=10)
        for hour, location, wind in gusts
    ]
    messages_df = create_dataframe(spark, "topic_messages", rows)
    for batch_id, start_id in enumerate(range(0, 301, 60)):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{tmp_path}-{batch_id}"
        )
        job.write(
            job.transform(
                messages_df.filter(
                    messages_df.message_id.between(start_id, start_id + 59)
                )
            ),
            batch_id,
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(
        to_sorted_tuples(job.outbox.read(spark), "message_id", "reason")
    ) == sorted(expected)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{tmp_path}-5")) < 10
    )


def test_frost_after_rain_batch_prunes_unrelated_days_and_shards(spark, tmp_path):
    job = FrostAfterRainStream(str(tmp_path / "job"))
    deliver(spark, job, [message(location="A", timestamp=text(at(23)), pluie_1h=1)])
    required_files = set(tmp_path.glob("job/evidence/**/*.parquet"))
    unrelated_events = [("A", 100), ("B", 23)]
    deliver(
        spark,
        job,
        [
            message(location=location, timestamp=text(at(hour)), pluie_1h=1)
            for location, hour in unrelated_events
        ],
    )
    for path in set(tmp_path.glob("job/evidence/**/*.parquet")) - required_files:
        path.write_text("spoilt on purpose")
    deliver(spark, job, [message(location="A", timestamp=text(at(25)), temperature=-1)])
    assert to_sorted_tuples(job.table.read(spark), "location", "wet_at") == [
        ("A", at(23))
    ]
