"""End-to-end tests for the CLI commands, from argument parsing to output tables."""

from __future__ import annotations

import json
import os

import pytest

from galewatch import cli
from galewatch.plans import get_named_queries
from galewatch.sources.inputs import table_path
from galewatch.sources.topics import FolderTopic, KafkaTopic
from tests.compare import to_sorted_tuples


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to an input table path and ``~name`` to a path in ``tmp_path``."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return table_path(awkward_dir, arg[1:])
        return str(tmp_path / arg[1:]) if arg.startswith("~") else arg

    return lambda command: cli.main([expand_arg(arg) for arg in command.split()])


def test_ingests_responses_from_json_files(spark, run, tmp_path):
    # These documents are synthetic test data.
    city = "São Paulo + 100%"
    documents = {
        f"cities/{city}/1.json": {"main": {"temp": 41, "humidity": 10}},
        "cities/Unwatched/1.json": {"main": {"temp": 41}},
        "stations/1.json": {
            "stations": [{"id": "A", "name": "Col"}],
            "hourly": {"A": [{"humidite": "50"}]},
        },
    }
    for name, document in documents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(json.dumps(document, indent=2))
        os.utime(tmp_path / name, (86400, 86400))
    (tmp_path / "cities.txt").write_text(city, encoding="utf-8")

    common_args = (
        "--city-responses ~cities --watchlist ~cities.txt --json-files --topic ~topic"
    )
    run(f"city-stream {common_args} --output ~city --once")
    run(
        f"feeds-to-alerts {common_args} --station-responses ~stations --station A --output ~all"
    )
    assert FolderTopic(str(tmp_path / "topic")).read(spark).count() == 3
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "all/risk/alerts")),
        "location",
        "timestamp",
        "level",
    ) == [
        ("Col", None, "modéré"),
        (city, "1970-01-02 00:00:00", "extrême"),
    ]


def test_station_load_accepts_catalogue_file_or_ids_and_time_range(
    spark, run, tmp_path
):
    (tmp_path / "stations.txt").write_text("stations[]=A1&\nstations[]=B&\n")
    base_command = (
        "station-load --readings @station_readings --directory @station_directory"
    )
    run(
        f"{base_command} --catalogue ~stations.txt --run-time 2024-03-05T14:20 --topic ~first"
    )
    run(
        f"{base_command} --station A1 B --start 2024-03-05T12:00 --end 2024-03-06 --topic ~second"
    )
    first, second = (
        to_sorted_tuples(FolderTopic(str(tmp_path / name)).read(spark), "value")
        for name in ("first", "second")
    )
    assert first and first == second


def test_station_risk_accounts_for_every_reading(spark, run, awkward_dir, tmp_path):
    run(
        "station-risk --readings @station_readings --directory @station_directory --output ~job --once"
    )
    listed_df = spark.read.parquet(str(tmp_path / "job/listed/stations"))
    unknown_df = spark.read.parquet(str(tmp_path / "job/unknown/readings"))
    readings_df = spark.read.parquet(table_path(awkward_dir, "station_readings"))
    assert (
        sum(count for (count,) in to_sorted_tuples(listed_df, "readings"))
        + unknown_df.count()
        == readings_df.count()
    )


def test_merging_republished_archive_leaves_summary_unchanged(spark, run, tmp_path):
    run("republish --observations @observations --topic ~topic")
    run("merge summary --observations @observations --topic ~topic --output ~stored")
    assert set(
        to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "stored/summary")), "changed_in"
        )
    ) == {("initial load",)}


def test_score_uses_previously_trained_model(spark, run, tmp_path):
    common_args = "temperature --readings @station_readings --directory @station_directory --model ~model"
    run(f"train {common_args} --before 2024-03-10")
    run(f"score {common_args} --since 2024-03-10 --output ~scores")
    scores_df = spark.read.parquet(str(tmp_path / "scores/temperature"))
    assert not scores_df.filter("forecast != temperature").isEmpty()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "station-load --readings a --directory b --station A --topic c --start 2024-03-05",
            "go together",
        ),
        ("risk-backfill --observations ~missing --output ~risk", "Path does not exist"),
        (
            "score rain --readings @station_readings --model ~none --since 2024-03-10 --output ~scores",
            "no model",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err


def test_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_loads_kafka_config_from_properties_file(tmp_path):
    # These settings are dummy test values.
    (tmp_path / "client.properties").write_text(
        "# login\nsecurity.protocol = SASL_SSL\n\nsasl.jaas.config=a b=c;\n"
    )
    command = f"risk --output out --topic weather --kafka broker:9093 --kafka-properties {tmp_path}/client.properties"
    topic = cli.topic_from_args(cli.build_parser().parse_args(command.split()))
    client_config = {"security.protocol": "SASL_SSL", "sasl.jaas.config": "a b=c;"}
    assert topic == KafkaTopic("broker:9093", "weather", client_config)


def test_quarantined_and_missing_readings_are_published_once(spark, run, tmp_path):
    station_args = "--readings @station_readings --directory @station_directory --catalogue @station_catalogue"
    run("validate --topic @topic_messages --output ~checked")
    counts = []
    for _ in range(2):
        run(
            "replay --quarantine ~checked --directory @station_directory --topic ~topic --output ~replay"
        )
        run(
            f"reconcile {station_args} --observations @observations --periods --values --topic ~topic --output ~audit"
        )
        counts.append(FolderTopic(str(tmp_path / "topic")).read(spark).count())
    assert 0 < counts[0] == counts[1]
    published_ids = set(
        to_sorted_tuples(FolderTopic(str(tmp_path / "topic")).read(spark), "source_id")
    )
    for table in ("reload", "corrections"):
        assert (
            set()
            < set(
                to_sorted_tuples(
                    spark.read.parquet(str(tmp_path / "audit" / table)), "reading_id"
                )
            )
            < published_ids
        )
    assert not spark.read.parquet(str(tmp_path / "audit/periods")).isEmpty()


def test_archive_is_maintained_by_job_or_standalone_commands(spark, run, tmp_path):
    run(
        "archive --topic @topic_messages --output ~kept --keep-days 36500 --maintain-every 1 --once"
    )
    run("maintain-archive --archive ~kept --retain-from 9000-01-01")
    assert [
        path.parts[-3] for path in (tmp_path / "kept/archive").rglob("*.parquet")
    ] == ["day=9999-12-31"]
    run("verify-archive --archive ~kept")
    next((tmp_path / "kept/archive").rglob("*.parquet")).unlink()
    with pytest.raises(SystemExit, match="in damaged files"):
        run("verify-archive --archive ~kept --first-day 9000-01-01")
    (tmp_path / "expired").mkdir()
    with pytest.raises(SystemExit, match="in damaged files"):
        run("restore-archive --archive ~kept --topic ~expired")
    run("restore-archive --archive ~kept --topic @topic_messages")
    run("verify-archive --archive ~kept")
    next((tmp_path / "kept/archive").rglob("*.parquet")).unlink()
    run("restore-archive --archive ~kept --topic ~expired --write-off")
    run("verify-archive --archive ~kept")
    with pytest.raises(SystemExit):
        run("maintain-archive --archive ~elsewhere --retain-from 2024-01-01")


def test_station_loads_propagate_to_change_feed_and_monitor(spark, run, tmp_path):
    period_args = "--start 2024-03-03 --end 2024-03-04"
    run(
        f"indexed-load --station-responses @station_responses --station A1 {period_args} --topic ~topic --output ~index"
    )
    run(
        "station-stream --readings @station_readings --directory @station_directory --topic ~topic --output ~s --once"
    )
    run("risk-changes --topic ~topic --output ~changes --notify operator:is_ --once")
    run("risk-monitor --topic ~topic --output ~monitor --batch-limit 3 --once")
    assert spark.read.parquet(str(tmp_path / "changes/receipts")).count() > 0
    progress = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "monitor/progress")),
        "batch",
        "messages",
        "backlog",
    )
    assert (
        sum(row[1] for row in progress)
        == FolderTopic(str(tmp_path / "topic")).read(spark).count()
    )
    assert progress[0][2] > 0 == progress[-1][2]
