"""Test topics, table storage and the shared checkpoint folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from galewatch import session
from galewatch.jobs import merges
from galewatch.operators.messages import to_messages
from galewatch.operators.summary import SummaryRules, summarize
from galewatch.sources.inputs import read_table
from galewatch.sources.log import BatchLog
from galewatch.sources.store import MicroBatchState, SnapshotTable, Table
from galewatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    scram_auth_options,
    to_kafka_records,
)
from tests.builders import at, create_dataframe, message, text
from tests.compare import records, to_sorted_tuples


def files(folder: Path) -> set[Path]:
    parquet_files = set(folder.rglob("*.parquet"))
    assert parquet_files
    return parquet_files


def make_observation(hour: int, temperature: float, arrival: int) -> dict:
    return {
        "location": "A",
        "timestamp": text(at(hour)),
        "temperature": temperature,
        "arrived_at": at(arrival),
    }


def test_publish_with_delivery_id_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = to_messages(
        create_dataframe(spark, "observations", [{"location": "A"}])
    )
    for delivery_id in ("monday", "monday", None, None):
        topic.publish(messages_df, delivery_id)
    assert topic.read(spark).count() == 3


def test_interrupted_publish_succeeds_on_retry(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = to_messages(
        create_dataframe(spark, "observations", [{"location": "A"}] * 2)
    )
    (tmp_path / "delivery-monday" / "_temporary").mkdir(parents=True)
    topic.publish(messages_df, "monday")
    assert topic.read(spark).count() == 2


def test_kafka_options_use_caller_settings():
    # These are dummy credentials.
    topic = KafkaTopic(
        "broker:9093",
        "weather",
        scram_auth_options("reader", 'not"real'),
        messages_per_batch=500,
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": (
            'org.apache.kafka.common.security.scram.ScramLoginModule required username="reader" password="not\\"real";'
        ),
    }
    read_options = {
        "subscribe": "weather",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert topic.read_options() == {
        **connection_options,
        **read_options,
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options() == {**connection_options, "topic": "weather"}
    assert "real" not in repr(topic)


def test_source_id_round_trips_through_kafka_header(spark):
    rows = [
        {"source_id": 42, "key": b"k", "value": b"{}"},
        {"source_id": None, "key": b"l", "value": b"{}"},
    ]
    sent_df = to_kafka_records(
        create_dataframe(spark, "source_id bigint, key binary, value binary", rows)
    )
    assert sent_df.dtypes[-1] == ("headers", "array<struct<key:string,value:binary>>")
    partition = F.when(F.col("key") == b"k", 0).otherwise(1)
    received_df = sent_df.withColumns(
        {"partition": partition, "offset": F.lit(5), "timestamp": F.current_timestamp()}
    )
    decoded_rows = records(from_kafka_records(received_df).orderBy("key"))
    assert [row["source_id"] for row in decoded_rows] == [42, None]
    assert decoded_rows[0]["message_id"] != decoded_rows[1]["message_id"]


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(str(tmp_path), "unwritten", "a int, day date", ("day",)).read(spark)
    assert df.dtypes == [("a", "int"), ("day", "date")] and df.isEmpty()


def test_table_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "summary").mkdir()
    (tmp_path / "summary" / "notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError):
        Table(str(tmp_path), "summary", "id bigint").replace(spark.range(1))
    assert (tmp_path / "summary" / "notes.txt").exists()


def test_snapshot_survives_failed_overwrite_and_allows_empty_overwrite(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), "alerts", "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(
            spark.range(1).filter(
                F.assert_true(F.col("id") < 0, "failed on purpose").isNull()
            )
        )
    assert to_sorted_tuples(table.read(spark)) == [(0,), (1,)]
    table.replace(spark.range(0))
    assert to_sorted_tuples(table.read(spark)) == []


def test_replayed_batch_reads_same_previous_state(spark, tmp_path):
    state = MicroBatchState(str(tmp_path), "state", "id bigint")
    for batch_id in (0, 0, 1, 2, 2):
        previous_state_df = state.before(spark, batch_id)
        assert previous_state_df.count() == batch_id
        state.save(previous_state_df.union(spark.range(1)), batch_id)


def test_log_is_compacted_and_survives_failures_and_replays(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    log = BatchLog(str(tmp_path), "sums", "id bigint, count bigint", sum_counts)
    batch_df = spark.range(2, numPartitions=1).withColumn(
        "count", F.lit(1).cast("bigint")
    )
    for batch_id in [*range(17), 16]:
        log.write_batch(batch_df, batch_id)
    with pytest.raises(Exception, match="failed on purpose"):
        log.write_batch(
            batch_df.filter(
                F.assert_true(F.col("id") < 0, "failed on purpose").isNull()
            ),
            17,
        )
    reopened_log = BatchLog(
        str(tmp_path), "sums", "id bigint, count bigint", sum_counts
    )
    assert to_sorted_tuples(reopened_log.read(spark)) == [(0, 17), (1, 17)]
    assert to_sorted_tuples(reopened_log.read(spark, before=16)) == [(0, 16), (1, 16)]
    assert (
        len({file.rpartition("/")[0] for file in reopened_log.read(spark).inputFiles()})
        == 3
    )
    assert not list(tmp_path.glob("sums/segment=3-3-*"))
    with pytest.raises(ValueError, match="later batches"):
        reopened_log.write_batch(batch_df, 0)


def test_restarted_log_deletes_superseded_segments(spark, tmp_path):
    for batch_id in range(17):
        log = BatchLog(str(tmp_path), "rows", "id bigint")
        log.write_batch(spark.range(1, numPartitions=1), batch_id)
    assert not list(tmp_path.glob("rows/segment=3-3-*")) and list(
        tmp_path.glob("rows/segment=9-9-*")
    )
    assert log.sweep(spark) == []
    assert len(files(tmp_path)) == 3 and log.read(spark).count() == 17


def test_merge_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = Table(str(tmp_path), "rows", "id bigint, part int", ("part",))
    table.replace(
        create_dataframe(spark, "id bigint, part int", [{"id": 1, "part": 0}])
    )

    def clear_partition_and_crash(self, df):
        for file in tmp_path.glob("rows/part=0/*.parquet"):
            file.unlink()
        raise SystemError("died on purpose")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Table, "replace_partitions", clear_partition_and_crash)
        table.merge(
            create_dataframe(spark, "id bigint, part int", [{"id": 2, "part": 0}]),
            lambda stored_df, new_df: stored_df.union(new_df),
        )
    for row_id in (3, 4):
        table.merge(
            create_dataframe(spark, "id bigint, part int", [{"id": row_id, "part": 0}]),
            lambda stored_df, new_df: stored_df.union(new_df),
        )
    assert to_sorted_tuples(table.read(spark), "id") == [(1,), (2,), (3,), (4,)]


def test_staged_table_is_deleted_when_replaced(spark):
    staged_df = session.stage_as_table(spark.range(3))
    folder = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    session.discard(spark.read.parquet(str(folder)))
    assert folder.exists()
    assert (
        session.stage_as_table(staged_df.filter("id > 0"), replaces=staged_df).count()
        == 2
    )
    assert not folder.exists()


def test_merge_rewrites_only_affected_day_partitions(spark, tmp_path):
    stored_rows = [
        make_observation(hour, temperature=1, arrival=50) for hour in (0, 24, 25)
    ]
    archive = merges.ObservationArchive(str(tmp_path))
    archive.load(create_dataframe(spark, "observations", stored_rows))
    first_day_files = files(tmp_path / "observations/day=2024-03-01")

    arrival_by_hour = {24: 50, 25: 51, 26: 0}
    incoming_rows = [
        message(at(arrival), location="A", timestamp=text(at(hour)))
        for hour, arrival in arrival_by_hour.items()
    ]
    archive.merge(create_dataframe(spark, "topic_messages", incoming_rows), "night")
    report = records(
        archive.table.report(spark, "night", "kept").orderBy("observed_at")
    )
    assert [row["action"] for row in report] == ["kept", "kept", "updated", "inserted"]
    assert [row["temperature"] for row in report] == [1, 1, None, None]
    assert first_day_files == files(tmp_path / "observations/day=2024-03-01")


@pytest.mark.parametrize(
    ("target", "stored", "incoming"),
    [
        (merges.ObservationArchive, "observations", "topic_messages"),
        (merges.ReadingArchive, "station_readings", "station_responses"),
        (merges.StoredSummary, "observations", "topic_messages"),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, target, stored, incoming):
    job = target(str(tmp_path))
    job.load(read_table(spark, awkward_dir, stored))
    job.merge(read_table(spark, awkward_dir, incoming), "first")
    merged_rows = to_sorted_tuples(job.table.read(spark))
    job.merge(read_table(spark, awkward_dir, incoming), "second")
    assert to_sorted_tuples(job.table.read(spark)) == merged_rows


def test_stored_summary_merge_uses_configured_level_order(spark, tmp_path):
    rules = SummaryRules(order="severity")
    summary = merges.StoredSummary(str(tmp_path), rules)
    extreme_heat_df = create_dataframe(
        spark, "observations", [{"location": "A", "temperature": 41}]
    )
    summary.load(extreme_heat_df)
    summary.merge(
        create_dataframe(
            spark, "topic_messages", [message(location="A", temperature=28)]
        ),
        "later",
    )
    assert to_sorted_tuples(
        summary.table.read(spark).drop("shard", "change", "changed_in")
    ) == to_sorted_tuples(summarize(extreme_heat_df, rules))


def test_daily_refresh_recomputes_only_days_with_new_rows(spark, tmp_path):
    rows = [
        make_observation(1, 41, arrival=2),
        make_observation(25, 41, arrival=26),
        make_observation(1, 28, arrival=99),
    ]
    observations_df = create_dataframe(spark, "observations", rows)
    assert merges.refresh_daily_risk(observations_df, str(tmp_path), until=at(48)) == [
        "2024-03-01",
        "2024-03-02",
    ]
    second_day_files = files(tmp_path / "daily_risk/day=2024-03-02")
    for _ in range(2):
        assert merges.refresh_daily_risk(
            observations_df, str(tmp_path), since=at(48)
        ) == ["2024-03-01"]
    daily_rows = records(
        merges.daily_risk_table(str(tmp_path)).read(spark).orderBy("day")
    )
    assert [(row["observations"], row["risque_chaleur"]) for row in daily_rows] == [
        (1, "modéré"),
        (1, "extrême"),
    ]
    assert second_day_files == files(tmp_path / "daily_risk/day=2024-03-02")


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first_folder, second_folder = (
        session.get_run_folder(spark, "job") for _ in range(2)
    )
    assert first_folder != second_folder and first_folder.startswith(
        spark.conf.get(session.CHECKPOINT_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_folder(unconfigured_spark)


def test_preferred_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with session.preferred_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
