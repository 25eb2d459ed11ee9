"""A day-partitioned archive that a stream appends small files to and a maintenance job compacts.

Micro-batches are appended to a `BatchLog`. Maintenance compacts them into large files per day and drops days
that are past retention. Its only commit is a new manifest, which lists the compacted files and the last batch
they contain. Readers combine those files with later batches, so they see each row exactly once even if
maintenance is interrupted. Unused files are also derived from the manifest, and are deleted in a separate step.

The manifest also records each file's row count and checksum. These are used to detect damaged files and to
verify that data rebuilt from the source matches what was lost.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.session import discard, stage_as_table
from galewatch.sources.files import (
    RUN_TEMP_FOLDERS,
    create_text,
    list_folder,
    path_exists,
    read_text,
)
from galewatch.sources.log import BATCH_ID, BatchLog, Segment

# Yields files of roughly 100 MB for message data. The manifest has one entry per file.
ROWS_PER_FILE = 4_000_000


class ArchivePart(NamedTuple):
    """A subset of one day's rows. After compaction, it is the single file in the archive subfolder ``path``."""

    day: str
    path: str
    rows: int
    checksum: int


@dataclass(frozen=True)
class Manifest:
    """The compacted files for all batches up to ``through``, plus daily ``removed`` and ``lost`` row counts."""

    version: int = 0
    through: int = -1
    parts: list[ArchivePart] = field(default_factory=list)
    removed: dict[str, int] = field(default_factory=dict)
    lost: dict[str, int] = field(default_factory=dict)

    def parts_between(self, first: date, last: date) -> list[ArchivePart]:
        return [
            part
            for part in self.parts
            if first.isoformat() <= part.day <= last.isoformat()
        ]

    def successor(
        self,
        dropped: Iterable[ArchivePart],
        added: Iterable[ArchivePart] = (),
        **changes: object,
    ) -> Manifest:
        parts = sorted(set(self.parts).difference(dropped).union(added))
        return replace(self, version=self.version + 1, parts=parts, **changes)


class Damage(NamedTuple):
    """A compacted file that is ``missing``, fully or partly ``unreadable``, or has ``altered`` rows."""

    day: str
    path: str
    fault: str
    rows: int


def _summarize_by_day(parts: Iterable[ArchivePart]) -> dict[str, tuple[int, int]]:
    """Return the row count and checksum per day. Neither depends on how the rows are split into parts."""
    totals: dict[str, tuple[int, int]] = {}
    for part in parts:
        row_count, checksum = totals.get(part.day, (0, 0))
        totals[part.day] = row_count + part.rows, checksum ^ part.checksum
    return totals


def _add_part_counts(
    counts: dict[str, int], parts: Iterable[ArchivePart]
) -> dict[str, int]:
    """Return the daily ``counts`` with the row counts of ``parts`` added."""
    return dict(
        Counter(counts)
        + Counter({day: count for day, (count, _) in _summarize_by_day(parts).items()})
    )


class DayArchive(BatchLog):
    """An archive partitioned by ``day``, with a single writer and a single maintenance job.

    The two may run in separate applications. If they share one, maintenance must run between batches.
    """

    def __init__(self, folder: str, name: str, schema: str, order: Sequence[str] = ()):
        super().__init__(folder, name, schema, partition_by=["day"])
        self.order = list(order)

    def manifest(self, spark: SparkSession) -> Manifest:
        file_names = [
            name
            for name in list_folder(spark, f"{self.path}/_manifests")
            if name.endswith(".json")
        ]
        if not file_names:
            return Manifest()
        payload = json.loads(
            read_text(spark, f"{self.path}/_manifests/{file_names[-1]}")
        )
        return Manifest(
            **{**payload, "parts": [ArchivePart(*part) for part in payload["parts"]]}
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the archive. Filters on ``day`` benefit from partition pruning."""
        # List segments first, so that any that are compacted concurrently are covered by the manifest.
        segments = self._segments(spark)
        manifest = self.manifest(spark)
        df = self._merged(spark, manifest.parts).union(
            self._landed(spark, segments, manifest)
        )
        return df if before is None else df.filter(F.col(BATCH_ID) < before)

    def read_days(self, spark: SparkSession, first: date, last: date) -> DataFrame:
        """Read days ``first`` to ``last`` inclusive, using the manifest to avoid listing other compacted files."""
        segments = self._segments(spark)
        manifest = self.manifest(spark)
        in_range = F.col("day").between(
            *(F.lit(day.isoformat()).cast("date") for day in (first, last))
        )
        uncompacted_df = self._landed(spark, segments, manifest).filter(in_range)
        return self._merged(spark, manifest.parts_between(first, last)).union(
            uncompacted_df
        )

    def verify(
        self, spark: SparkSession, first: date = date.min, last: date = date.max
    ) -> list[Damage]:
        """Scan the compacted files in a date range and return those that no longer match the manifest.

        Maintenance never reopens full files, so nothing else would detect data loss while it is still
        recoverable from the topic. Run this between maintenance runs, since those remove files themselves.
        """
        return list(
            self._damaged(
                spark, self.manifest(spark).parts_between(first, last)
            ).values()
        )

    def restore(
        self, source_df: DataFrame, first: date = date.min, last: date = date.max
    ) -> list[Damage]:
        """Rebuild the damaged files in a date range from ``source_df`` and return those that remain damaged.

        A day's missing rows are the source rows found in neither an intact file nor a later batch. They are
        restored only if their count and checksum match the damaged files, so no row is duplicated or changed.
        A day is skipped if the source is incomplete for it or has rows for it that are not yet ingested.
        Restored rows get the last compacted batch's ID. Like `compact`, this commits once and deletes nothing.
        """
        spark = source_df.sparkSession
        manifest = self.manifest(spark)
        damaged = self._damaged(spark, manifest.parts_between(first, last))
        if not damaged:
            return []
        expected = _summarize_by_day(damaged)
        day_filter = F.col("day").cast("string").isin(list(expected))
        intact_parts = [
            part
            for part in manifest.parts
            if part.day in expected and part not in damaged
        ]
        existing_df = self._merged(spark, intact_parts).union(
            self._landed(spark, self._segments(spark), manifest).filter(day_filter)
        )
        candidate_df = source_df.filter(day_filter).withColumn(
            BATCH_ID, F.lit(manifest.through).cast("bigint")
        )
        checksum = self._checksum().alias("_checksum")
        missing_df = stage_as_table(
            candidate_df.select(*self.columns, checksum).join(
                existing_df.select(checksum), "_checksum", "left_anti"
            )
        )

        recoverable = {
            day: total
            for day, total in _summarize_by_day(
                self._measure(missing_df, F.lit(""))
            ).items()
            if total == expected[day]
        }
        if recoverable:
            replaced_parts = [part for part in damaged if part.day in recoverable]
            rebuilt_parts = self._merge(
                missing_df,
                recoverable,
                rows_per_file=max(part.rows for part in replaced_parts),
            )
            self._commit(spark, manifest.successor(replaced_parts, rebuilt_parts))
        discard(missing_df)
        return [file for file in damaged.values() if file.day not in recoverable]

    def write_off(
        self, spark: SparkSession, first: date = date.min, last: date = date.max
    ) -> list[Damage]:
        """Drop the damaged files in a date range from the manifest, so that reads and maintenance work again.

        Returns the dropped files. Their rows are counted as ``lost``, and `restore` no longer tries to recover them.
        """
        manifest = self.manifest(spark)
        damaged = self._damaged(spark, manifest.parts_between(first, last))
        if damaged:
            self._commit(
                spark,
                manifest.successor(
                    damaged, lost=_add_part_counts(manifest.lost, damaged)
                ),
            )
        return list(damaged.values())

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Replaying the last compacted batch is a no-op."""
        last_compacted = self.manifest(rows.sparkSession).through
        if batch_id < last_compacted:
            raise ValueError(
                f"{self.path} already holds later batches than {batch_id}; use a new folder"
            )
        if batch_id > last_compacted:
            super().write_batch(rows, batch_id)

    def maintain(
        self, spark: SparkSession, retain_from: date, rows_per_file: int = ROWS_PER_FILE
    ) -> list[str]:
        """Run `compact`, then `sweep`. Idempotent: a rerun completes an interrupted run and is otherwise a no-op."""
        self.compact(spark, retain_from, rows_per_file)
        return self.sweep(spark)

    def compact(
        self, spark: SparkSession, retain_from: date, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Expire days before ``retain_from`` and compact each other day to at most one file per ``rows_per_file``.

        Only the undersized files of days with new rows are rewritten, so a late message rewrites about one
        file rather than the whole partition. No files are deleted here.
        """
        manifest = self.manifest(spark)
        segments = self._segments(spark)
        uncompacted_df = self._landed(spark, segments, manifest)
        cutoff_day = retain_from.isoformat()
        incoming_parts = self._measure(uncompacted_df, F.lit("")) if segments else []
        expired_parts = [
            part for part in (*manifest.parts, *incoming_parts) if part.day < cutoff_day
        ]
        if not segments and not expired_parts:
            return

        new_parts = [part for part in incoming_parts if part.day >= cutoff_day]
        affected_days = {part.day for part in new_parts}
        small_parts = [
            part
            for part in manifest.parts
            if part.day in affected_days and part.rows < rows_per_file
        ]
        df = self._merged(spark, small_parts).union(
            uncompacted_df.filter(F.col("day") >= F.lit(cutoff_day).cast("date"))
        )
        compacted_parts = (
            self._merge(
                df, _summarize_by_day([*small_parts, *new_parts]), rows_per_file
            )
            if new_parts
            else []
        )

        through = segments[-1].last if segments else manifest.through
        removed = _add_part_counts(manifest.removed, expired_parts)
        self._commit(
            spark,
            manifest.successor(
                [*expired_parts, *small_parts],
                compacted_parts,
                through=through,
                removed=removed,
            ),
        )

    def report(self, spark: SparkSession, **measures: Column) -> DataFrame:
        """Return ``kept`` and ``removed`` row counts, ``measures`` and ``files`` for each day that ever had data."""
        df = self.read(spark).withColumn("file", F.input_file_name())
        aggregations = {
            "kept": F.count("*"),
            **measures,
            "files": F.count_distinct("file"),
        }
        retained_df = df.groupBy("day").agg(
            *(agg.alias(name) for name, agg in aggregations.items())
        )
        daily_df = retained_df.join(
            _day_counts_to_df(spark, self.manifest(spark).removed, "removed"),
            "day",
            "full",
        )
        metrics = ("kept", "removed", *measures, "files")
        return daily_df.select(
            "day",
            *(
                F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                for name in metrics
            ),
        )

    def unused(self, spark: SparkSession) -> list[str]:
        """Return the log's unused paths, plus replaced or expired files, uncommitted compactions and old manifests."""
        manifest = self.manifest(spark)
        live_paths = {f"{self.path}/{part.path}" for part in manifest.parts}
        live_ancestors = {
            path.rsplit("/", levels)[0] for path in live_paths for levels in (1, 2)
        }

        def find_orphans(folder: str) -> Iterator[str]:
            for path in (
                f"{folder}/{name}" for name in list_folder(spark, folder) if "=" in name
            ):
                if path not in live_paths:
                    yield from find_orphans(path) if path in live_ancestors else [path]

        stale_names = set(list_folder(spark, f"{self.path}/_manifests")) - {
            f"{manifest.version:012}.json"
        }
        stale_manifests = [
            f"{self.path}/_manifests/{name}" for name in sorted(stale_names)
        ]
        return [
            *super().unused(spark),
            *find_orphans(f"{self.path}/merged"),
            *stale_manifests,
        ]

    def last_batch(self, spark: SparkSession) -> int:
        return max(super().last_batch(spark), self.manifest(spark).through)

    def _segments(self, spark: SparkSession) -> list[Segment]:
        segments = super()._segments(spark)
        last_compacted = self.manifest(spark).through
        return [seg for seg in segments if seg.last > last_compacted]

    def _landed(
        self, spark: SparkSession, segments: Sequence[Segment], manifest: Manifest
    ) -> DataFrame:
        return self._rows(spark, segments).filter(F.col(BATCH_ID) > manifest.through)

    def _merged(self, spark: SparkSession, parts: Sequence[ArchivePart]) -> DataFrame:
        return self._read_folders(
            spark, f"{self.path}/merged", [f"{self.path}/{part.path}" for part in parts]
        )

    def _commit(self, spark: SparkSession, manifest: Manifest) -> None:
        create_text(
            spark,
            f"{self.path}/_manifests/{manifest.version:012}.json",
            json.dumps(asdict(manifest)),
        )

    def _checksum(self) -> Column:
        """Hash a row's content, excluding the batch ID because the source does not have it."""
        return F.xxhash64(*(name for name in self.columns if name != BATCH_ID))

    def _measure(self, rows: DataFrame, path_col: Column) -> list[ArchivePart]:
        """Count and checksum rows by day and path. Days are strings, as a bad clock can exceed Python's date range."""
        grouped = rows.groupBy(F.col("day").cast("string"), path_col)
        return [
            ArchivePart(*row)
            for row in grouped.agg(F.count("*"), F.bit_xor(self._checksum())).collect()
        ]

    def _read_back(
        self, spark: SparkSession, paths: Sequence[str], lenient: bool = False
    ) -> list[ArchivePart]:
        """Summarize the parts stored under the archive-relative ``paths``, skipping corrupt files if ``lenient``."""
        reader = spark.read.schema(f"{self.schema}, merge string, part int").option(
            "basePath", f"{self.path}/merged"
        )
        stored_df = reader.option("ignoreCorruptFiles", lenient).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )
        path_col = F.format_string(
            "merged/merge=%s/day=%s/part=%d",
            "merge",
            F.col("day").cast("string"),
            "part",
        )
        return self._measure(stored_df, path_col)

    def _damaged(
        self, spark: SparkSession, parts: Sequence[ArchivePart]
    ) -> dict[ArchivePart, Damage]:
        existing = {
            part for part in parts if path_exists(spark, f"{self.path}/{part.path}")
        }
        actual = {}
        if existing:
            actual = {
                part.path: part
                for part in self._read_back(
                    spark, [part.path for part in existing], lenient=True
                )
            }

        def classify_fault(part: ArchivePart) -> str:
            if part not in existing:
                return "missing"
            return (
                "altered"
                if part.path in actual and actual[part.path].rows >= part.rows
                else "unreadable"
            )

        damaged = (part for part in parts if actual.get(part.path) != part)
        return {
            part: Damage(
                part.day, f"{self.path}/{part.path}", classify_fault(part), part.rows
            )
            for part in damaged
        }

    def _merge(
        self, rows: DataFrame, expected: dict[str, tuple[int, int]], rows_per_file: int
    ) -> list[ArchivePart]:
        """Write a few large files per day, splitting large days across tasks, and validate by reading them back."""
        spark = rows.sparkSession
        folder = RUN_TEMP_FOLDERS.new(f"{self.path}/merged/merge=run")
        file_counts = {
            day: max(count // rows_per_file, 1) for day, (count, _) in expected.items()
        }
        bucketed_df = rows.join(
            F.broadcast(_day_counts_to_df(spark, file_counts, "files")), "day"
        ).select(
            *self.columns, F.pmod(F.xxhash64(*self.columns), "files").alias("part")
        )
        sorted_df = bucketed_df.repartition(
            sum(file_counts.values()), "day", "part"
        ).sortWithinPartitions("day", "part", *self.order)
        sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
            "day", "part"
        ).parquet(folder)

        parts = self._read_back(spark, [folder.removeprefix(f"{self.path}/")])
        if _summarize_by_day(parts) != expected:
            raise OSError(
                f"{folder} does not hold the rows that were merged; the archive is left as it was"
            )
        return parts


def _day_counts_to_df(
    spark: SparkSession, counts: dict[str, int], name: str
) -> DataFrame:
    """Convert daily counts to a DataFrame with a ``day`` column and a count column called ``name``."""
    columns = {
        "day": pa.array(list(counts), pa.string()),
        name: pa.array(list(counts.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "day", F.col("day").cast("date")
    )
