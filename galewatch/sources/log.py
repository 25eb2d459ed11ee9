"""Append-only tables for streaming writes, where the cost of a write depends only on the batch size.

Each batch writes a new segment, ``<name>/segment=<first>-<last>-<serial>-<unique>``, and then commits
it with a marker under ``_commits``. Nothing is ever overwritten, so a crash at any point leaves the
table unchanged. Readers merge the rows of all segments on read, and adjacent segments are compacted
every few batches, which keeps the segment count logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.sources.files import (
    RUN_TEMP_FOLDERS,
    claim_path,
    ensure_folder,
    list_folder,
    path_exists,
)

Transform = Callable[[DataFrame], DataFrame]

BATCH_ID = "batch_id"
SEGMENTS_PER_MERGE = 8
# About two days of five-second batches. Segments that reach this span are not compacted further.
MAX_SEGMENT_BATCHES = SEGMENTS_PER_MERGE**5


class Segment(NamedTuple):
    """The rows of batches ``first`` to ``last``. For identical ranges, the higher ``serial`` takes precedence."""

    first: int
    last: int
    serial: int
    name: str

    @staticmethod
    def named(name: str) -> Segment:
        return Segment(*map(int, name.split("-")[:3]), name)

    @property
    def span(self) -> int:
        return self.last - self.first + 1


class BatchLog:
    """An append-only log of micro-batches. Writes are idempotent: a replay supersedes the earlier attempt.

    ``combine`` reduces rows from any set of batches to fewer rows with the same schema, and must be safe
    to reapply to its own output. ``present`` transforms that output into the result of `read`. Without
    ``combine``, all rows are kept and include their ``batch_id``.
    """

    def __init__(
        self,
        folder: str,
        name: str,
        schema: str,
        combine: Transform | None = None,
        present: Transform | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.name = name
        self.path = f"{folder}/{name}"
        self.schema = schema if combine else f"{schema}, {BATCH_ID} bigint"
        self.combine = combine or (lambda rows: rows)
        self.present = present or (lambda rows: rows)
        self.partition_by = list(partition_by)

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was ``before`` the batch currently being written."""
        segments = [
            seg for seg in self._segments(spark) if before is None or seg.last < before
        ]
        return self.present(self.combine(self._rows(spark, segments)))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows written for the latest batch. The result is empty before the batch's first attempt."""
        return self._rows(
            spark,
            [seg for seg in self._segments(spark) if seg.first == seg.last == batch_id],
        )

    def read_partitions(self, spark: SparkSession, values: Sequence[str]) -> DataFrame:
        """Read the stored rows for ``values`` of the first partition column, without listing other partitions."""
        segment_paths = (
            f"{self.path}/segment={seg.name}" for seg in self._segments(spark)
        )
        folders = (
            f"{path}/{self.partition_by[0]}={value}"
            for path in segment_paths
            for value in values
        )
        return self._read_folders(
            spark,
            self.path,
            [folder for folder in folders if path_exists(spark, folder)],
        )

    def last_batch(self, spark: SparkSession) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((seg.last for seg in self._segments(spark)), default=-1)

    def unused(self, spark: SparkSession) -> list[str]:
        """Return the paths no reader needs: replaced segments, and failed attempts superseded by a later write."""
        committed = list_folder(spark, f"{self.path}/_commits")
        active = self._segments(spark)
        first_batch = active[0].first if active else self.last_batch(spark) + 1
        max_serial = max((seg.serial for seg in active), default=0)
        replaced = set(map(Segment.named, committed)).difference(active)
        entries = (name.partition("=") for name in list_folder(spark, self.path))
        inactive = {
            Segment.named(name) for prefix, _, name in entries if prefix == "segment"
        }.difference(active)
        obsolete = [
            seg
            for seg in inactive
            if seg in replaced or seg.last < first_batch or seg.serial < max_serial
        ]
        paths = [
            *(f"segment={seg.name}" for seg in obsolete),
            *(f"_commits/{seg.name}" for seg in replaced),
        ]
        return [f"{self.path}/{path}" for path in sorted(paths)]

    def sweep(self, spark: SparkSession) -> list[str]:
        """Delete the `unused` paths that this application wrote, and return the rest.

        The returned paths come from earlier runs. The library never deletes them, but their owner safely can.
        """
        return [
            path
            for path in self.unused(spark)
            if not RUN_TEMP_FOLDERS.remove(spark, path)
        ]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        claim_path(spark, self.folder, self.name)
        segments = self._segments(spark)
        if segments and segments[-1].last > batch_id:
            raise ValueError(
                f"{self.path} already holds later batches than {batch_id}; use a new folder"
            )
        serial = max((seg.serial for seg in segments), default=0) + 1
        self._compact(spark, [seg for seg in segments if seg.last < batch_id], serial)
        self._write(
            rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")),
            batch_id,
            batch_id,
            serial,
        )

    def _segments(self, spark: SparkSession) -> list[Segment]:
        """Return the committed segments not superseded by a wider or newer one, in batch order."""
        committed = map(Segment.named, list_folder(spark, f"{self.path}/_commits"))
        active: list[Segment] = []
        for seg in sorted(
            committed, key=lambda seg: (seg.first, -seg.last, -seg.serial)
        ):
            if not active or seg.first > active[-1].last:
                active.append(seg)
        return active

    def _rows(self, spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
        return self._read_folders(
            spark, self.path, [f"{self.path}/segment={seg.name}" for seg in segments]
        )

    def _read_folders(
        self, spark: SparkSession, base: str, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        return (
            spark.read.schema(self.schema)
            .option("basePath", base)
            .parquet(*folders)
            .select(self.columns)
        )

    def _write(self, rows: DataFrame, first: int, last: int, serial: int) -> Segment:
        path = RUN_TEMP_FOLDERS.new(f"{self.path}/segment={first}-{last}-{serial}")
        rows = rows.select(self.columns)
        if self.partition_by or last > first:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(path)
        name = path.rpartition("=")[2]
        ensure_folder(
            rows.sparkSession, RUN_TEMP_FOLDERS.add(f"{self.path}/_commits/{name}")
        )
        return Segment(first, last, serial, name)

    def _compact(
        self, spark: SparkSession, segments: list[Segment], serial: int
    ) -> None:
        """Compact adjacent segments of equal span.

        Replaced segments are not deleted until the next compaction, which gives in-flight reads time to finish.
        """
        cleaned_up = False
        while len(tail := segments[-SEGMENTS_PER_MERGE:]) == SEGMENTS_PER_MERGE:
            if tail[0].span > tail[-1].span or tail[0].span >= MAX_SEGMENT_BATCHES:
                break
            if not cleaned_up:
                self.sweep(spark)
                cleaned_up = True
            compacted = self._write(
                self.combine(self._rows(spark, tail)),
                tail[0].first,
                tail[-1].last,
                serial,
            )
            segments[-SEGMENTS_PER_MERGE:] = [compacted]
