"""Tests for daily archive maintenance: compaction, retention, crash recovery and safe file cleanup."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from galewatch.sources import archive as archive_module
from galewatch.sources import files
from galewatch.sources.archive import DayArchive
from galewatch.streaming.archive import TopicArchiveStream
from tests.builders import at, message, text
from tests.compare import to_sorted_tuples
from tests.test_streams import deliver, delete_last_commit

OLD = date(2024, 3, 1)
KEPT = date(2024, 3, 2)
NEWER = date(2024, 3, 3)


@pytest.fixture
def archive(tmp_path) -> DayArchive:
    return DayArchive(str(tmp_path), "archive", "id bigint, day date")


def append_batch(spark, archive: DayArchive, batch_id: int, *days: date) -> list[tuple]:
    rows = [(100 * batch_id + i, day) for i, day in enumerate(days)]
    values = ", ".join(f"({row_id}L, DATE'{day}')" for row_id, day in rows)
    archive.write_batch(spark.sql(f"VALUES {values} AS landed(id, day)"), batch_id)
    return rows


def content(spark, archive: DayArchive) -> list[tuple]:
    return sorted(to_sorted_tuples(archive.read(spark), "id", "day"))


def get_row_counts_by_file(archive: DayArchive) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(archive.path).rglob("*.parquet")
    }


def test_maintenance_compacts_and_expires_partitions_idempotently(spark, archive):
    rows = [
        row
        for batch_id in range(3)
        for row in append_batch(spark, archive, batch_id, OLD, KEPT, KEPT, NEWER)
    ]
    assert to_sorted_tuples(archive.report(spark)) == [
        (OLD, 3, 0, 3),
        (KEPT, 6, 0, 3),
        (NEWER, 3, 0, 3),
    ]
    assert archive.maintain(spark, KEPT) == []
    rows += append_batch(spark, archive, 3, OLD, KEPT)
    archive.maintain(spark, KEPT)

    assert to_sorted_tuples(archive.report(spark)) == [
        (OLD, 0, 4, 0),
        (KEPT, 7, 0, 1),
        (NEWER, 3, 0, 1),
    ]
    assert content(spark, archive) == [row for row in rows if row[1] != OLD]
    assert sorted(get_row_counts_by_file(archive).values()) == [3, 7]
    paths_before = set(Path(archive.path).rglob("*"))
    archive.maintain(spark, KEPT)
    assert set(Path(archive.path).rglob("*")) == paths_before

    archive.maintain(spark, NEWER)
    assert to_sorted_tuples(archive.report(spark), "removed") == [
        (0,),
        (4,),
        (7,),
    ] and list(get_row_counts_by_file(archive).values()) == [3]


def test_late_row_does_not_rewrite_full_files_or_other_partitions(spark, archive):
    append_batch(spark, archive, 0, *[KEPT] * 95, NEWER)
    archive.maintain(spark, KEPT, rows_per_file=20)
    unaffected_files = {
        path
        for path, row_count in get_row_counts_by_file(archive).items()
        if row_count >= 20 or str(NEWER) in str(path)
    }
    append_batch(spark, archive, 1, KEPT)
    archive.maintain(spark, KEPT, rows_per_file=20)
    [(_, retained_count, _, file_count), _] = to_sorted_tuples(archive.report(spark))
    assert (
        len(unaffected_files) > 1
        and unaffected_files < get_row_counts_by_file(archive).keys()
    )
    assert (
        retained_count == 96
        and 1 < file_count <= 5
        and sum(get_row_counts_by_file(archive).values()) == 97
    )


@pytest.mark.parametrize(
    ("owner", "step", "calls_before"),
    [
        pytest.param(DayArchive, "_merge", 0, id="before merging"),
        pytest.param(DayArchive, "_measure", 1, id="after merging"),
        pytest.param(files, "reveal", 0, id="while committing"),
        pytest.param(DayArchive, "sweep", 0, id="after committing"),
        pytest.param(files.TempFolderManager, "remove", 1, id="while deleting"),
    ],
)
def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    spark, archive, monkeypatch, owner, step, calls_before
):
    retained_rows = append_batch(spark, archive, 0, KEPT)
    archive.maintain(spark, KEPT)
    retained_rows += append_batch(spark, archive, 1, KEPT, NEWER, OLD)[:2]
    original_step = getattr(owner, step)
    allowed_calls = iter(range(calls_before))

    def inject_failure(*args):
        if next(allowed_calls, None) is None:
            raise SystemError("died on purpose")
        return original_step(*args)

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(owner, step, inject_failure)
        archive.maintain(spark, KEPT)
    assert [row for row in content(spark, archive) if row[1] != OLD] == retained_rows

    retained_rows += append_batch(spark, archive, 2, KEPT)
    assert archive.maintain(spark, KEPT) == []
    assert content(spark, archive) == retained_rows and sorted(
        get_row_counts_by_file(archive).values()
    ) == [1, 3]
    assert archive.manifest(spark).removed == {str(OLD): 1}


def test_compaction_is_not_committed_when_verification_fails(
    spark, archive, monkeypatch
):
    rows = append_batch(spark, archive, 0, KEPT, KEPT)
    original_merge = DayArchive._merge
    monkeypatch.setattr(
        DayArchive,
        "_merge",
        lambda self, df, *args: original_merge(self, df.replace(1, 2, "id"), *args),
    )
    with pytest.raises(OSError, match="does not hold"):
        archive.maintain(spark, KEPT)
    assert content(spark, archive) == rows


def test_read_days_includes_uncompacted_rows_and_prunes_partitions(spark, archive):
    rows = append_batch(spark, archive, 0, OLD, KEPT, NEWER)
    archive.maintain(spark, OLD)
    rows += append_batch(spark, archive, 1, OLD, KEPT)
    shutil.rmtree(next(Path(archive.path).glob(f"merged/*/day={OLD}")))
    assert sorted(
        to_sorted_tuples(archive.read_days(spark, KEPT, NEWER), "id", "day")
    ) == [row for row in rows if row[1] != OLD]
    assert archive.read_days(spark, date.max, date.max).isEmpty()


def test_verify_detects_missing_corrupt_and_altered_files(spark, archive):
    days = [date(2024, 3, day) for day in range(1, 5)]
    append_batch(spark, archive, 0, *days, *days)
    assert archive.verify(spark) == []
    archive.maintain(spark, OLD)
    assert archive.verify(spark) == []

    missing_path, corrupt_path, altered_path, intact_path = sorted(
        get_row_counts_by_file(archive)
    )
    for checksum_path in Path(archive.path).glob("merged/**/.*.crc"):
        checksum_path.unlink()
    shutil.rmtree(missing_path.parent)
    corrupt_path.write_text("spoilt on purpose")
    shutil.copy(intact_path, altered_path)
    faults = zip(
        days,
        (missing_path, corrupt_path, altered_path),
        ("missing", "unreadable", "altered"),
    )
    assert archive.verify(spark) == [
        (str(day), str(file.parent), fault, 2) for day, file, fault in faults
    ]
    assert archive.verify(spark, first=days[-1]) == []


def create_source_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "id bigint, day date")


def corrupt_file(path: Path) -> None:
    path.with_name(f".{path.name}.crc").unlink()
    path.write_text("spoilt on purpose")


def test_restore_rebuilds_damaged_files_and_preserves_intact_files_and_later_batches(
    spark, archive
):
    rows = append_batch(spark, archive, 0, *[KEPT] * 30, OLD) + append_batch(
        spark, archive, 1, *[KEPT] * 30, NEWER
    )
    archive.maintain(spark, OLD, rows_per_file=20)
    missing_path, corrupt_path, *intact_paths = sorted(get_row_counts_by_file(archive))
    rows += append_batch(spark, archive, 2, KEPT, OLD)
    shutil.rmtree(missing_path.parent)
    corrupt_file(corrupt_path)

    assert archive.restore(create_source_df(spark, rows)) == [] == archive.verify(spark)
    assert content(spark, archive) == rows and archive.sweep(spark) == []
    assert set(intact_paths) < get_row_counts_by_file(archive).keys() and sum(
        get_row_counts_by_file(archive).values()
    ) == len(rows)
    version = archive.manifest(spark).version
    assert (
        archive.restore(create_source_df(spark, rows)) == []
        and archive.manifest(spark).version == version
    )
    rows += append_batch(spark, archive, 3, KEPT)
    archive.maintain(spark, OLD)
    assert content(spark, archive) == rows


def test_partition_restore_is_all_or_nothing_and_losses_can_be_written_off(
    spark, archive
):
    days = incomplete_day, changed_day, source_ahead_day, complete_day = [
        date(2024, 3, day) for day in range(1, 5)
    ]
    append_batch(spark, archive, 0, *days, *days)
    archive.maintain(spark, OLD)
    for path in get_row_counts_by_file(archive):
        corrupt_file(path)
    source_rows = [
        (0, incomplete_day),
        (1, changed_day),
        (99, changed_day),
        (2, source_ahead_day),
        (6, source_ahead_day),
        (100, source_ahead_day),
        (3, complete_day),
        (7, complete_day),
    ]
    assert [
        damage.day for damage in archive.restore(create_source_df(spark, source_rows))
    ] == list(map(str, days[:3]))

    append_batch(spark, archive, 1, source_ahead_day, incomplete_day)
    unrestored = archive.restore(create_source_df(spark, source_rows))
    assert [damage.day for damage in unrestored] == list(
        map(str, days[:2])
    ) and archive.write_off(spark) == unrestored
    archive.maintain(spark, OLD)
    assert content(spark, archive) == sorted([*source_rows[3:], (101, incomplete_day)])
    assert (
        archive.manifest(spark).lost == {str(incomplete_day): 2, str(changed_day): 2}
        and archive.write_off(spark) == []
    )


def test_interrupted_restore_completes_on_retry(spark, archive, monkeypatch):
    rows = append_batch(spark, archive, 0, KEPT, KEPT)
    archive.maintain(spark, KEPT)
    corrupt_file(*get_row_counts_by_file(archive))

    def inject_failure(*_):
        raise SystemError("died on purpose")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(files, "reveal", inject_failure)
        archive.restore(create_source_df(spark, rows))
    assert archive.restore(create_source_df(spark, rows)) == [] == archive.sweep(spark)
    assert content(spark, archive) == rows and list(
        get_row_counts_by_file(archive).values()
    ) == [2]


def test_concurrent_compactions_allow_only_first_commit(spark, archive, monkeypatch):
    rows = append_batch(spark, archive, 0, KEPT)

    def commit_after_concurrent_run(*args):
        monkeypatch.undo()
        archive.compact(spark, KEPT)
        files.create_text(*args)

    monkeypatch.setattr(archive_module, "create_text", commit_after_concurrent_run)
    with pytest.raises(FileExistsError):
        archive.compact(spark, NEWER)
    assert content(spark, archive) == rows


def test_obsolete_files_from_previous_run_are_reported_but_not_deleted(
    spark, archive, monkeypatch
):
    rows = append_batch(spark, archive, 0, KEPT, OLD)
    previous_files = get_row_counts_by_file(archive).keys()
    monkeypatch.setattr(files.RUN_TEMP_FOLDERS, "_made", set())
    obsolete_paths = archive.maintain(spark, KEPT)
    assert previous_files < get_row_counts_by_file(
        archive
    ).keys() and obsolete_paths == archive.maintain(spark, KEPT)
    for path in obsolete_paths:
        shutil.rmtree(path)
    assert content(spark, archive) == rows[:1] and list(
        get_row_counts_by_file(archive).values()
    ) == [1]


def test_job_maintains_archive_and_can_replay_compacted_batch(spark, tmp_path):
    job = TopicArchiveStream(str(tmp_path / "job"), keep_days=2, maintain_every=2)
    timestamps = [text(datetime.now(timezone.utc).replace(tzinfo=None)), text(at(0))]
    for batch_id in range(3):
        if batch_id:
            delete_last_commit(job)
        rows = [message(location="A", timestamp=timestamp) for timestamp in timestamps]
        deliver(
            spark,
            job,
            [{"message_id": 2 * batch_id + i, **row} for i, row in enumerate(rows)],
        )
    assert to_sorted_tuples(job.archive.read(spark), "message_id") == [
        (0,),
        (2,),
        (4,),
        (5,),
    ]
    assert job.archive.manifest(spark).removed == {"2024-03-01": 2}
    with pytest.raises(ValueError, match="later batches"):
        job.archive.write_batch(job.archive.read(spark), 0)
