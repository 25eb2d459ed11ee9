"""A time-range index over stored station responses, used to skip irrelevant files when loading a period."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.times import timestamp_literal
from galewatch.jobs.feeds import publish_stations
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.stations import (
    Period,
    parse_station_responses,
    extract_reading_times,
)
from galewatch.sources.inputs import read_path, read_response_files
from galewatch.sources.log import BATCH_ID, BatchLog
from galewatch.sources.store import repartition_side_output
from galewatch.sources.topics import Topic

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def overlaps(period: Period) -> Column:
    """Return whether an index entry's time range overlaps the period."""
    in_period = (F.col("first_at") < timestamp_literal(period.end)) & (
        F.col("last_at") >= timestamp_literal(period.start)
    )
    return in_period & (F.col("readings") > 0)


def _collect_file_hashes(df: DataFrame) -> set[int]:
    """Collect the distinct file hashes. One integer per file takes less driver memory than Spark's file listing."""
    return {row.file for row in df.select("file").distinct().collect()}


def _build_file_filter(hash_expr: str, file_hashes: Collection[int]) -> Column:
    return F.expr(
        f"{hash_expr} IN ({', '.join(f'{file_hash}L' for file_hash in file_hashes)})"
        if file_hashes
        else "false"
    )


class ResponseIndex:
    """An index of each response in ``source``: its ``file`` and the count, min and max of its valid reading times.

    The source is a Parquet table or, with ``json_files``, a folder with one file per response. Files are identified
    by path, size and modification time, so a rewritten file is reindexed and its stale entries are ignored.
    """

    def __init__(self, folder: str, source: str, json_files: bool = False):
        self.folder = folder
        self.source = source
        self.json_files = json_files
        schema = "file bigint, response_id bigint, readings bigint, first_at timestamp, last_at timestamp"
        self.table = BatchLog(folder, "response_index", schema)

    def update(self, spark: SparkSession) -> DataFrame:
        """Incrementally index new files, and return the entries for all current responses."""
        listing = spark.read.load(self.source, "binaryFile", recursiveFileLookup=True)
        current_hashes = _collect_file_hashes(
            listing.selectExpr(f"{_FILE_HASH_EXPR} AS file")
        )
        if new_hashes := current_hashes - _collect_file_hashes(self.table.read(spark)):
            entries = with_columns_no_pushdown(
                parse_station_responses(self._open(spark, new_hashes)),
                times=extract_reading_times(),
            ).select(
                "file",
                "response_id",
                F.coalesce(F.array_size("times"), F.lit(0))
                .cast("bigint")
                .alias("readings"),
                F.array_min("times").alias("first_at"),
                F.array_max("times").alias("last_at"),
            )
            self.table.write_batch(
                repartition_side_output(entries), self.table.last_batch(spark) + 1
            )
        return (
            self.table.read(spark)
            .filter(_build_file_filter("file", current_hashes))
            .drop(BATCH_ID)
        )

    def covering(self, spark: SparkSession, period: Period) -> DataFrame:
        """Return the indexed responses whose time range overlaps the period.

        Files with no matching response are never opened. In the rest, non-matches are dropped before parsing.
        """
        matches = (
            self.table.read(spark)
            .filter(overlaps(period))
            .select("file", "response_id")
        )
        return (
            self._open(spark, _collect_file_hashes(matches))
            .join(matches, ["file", "response_id"], "left_semi")
            .drop("file")
        )

    def load(
        self,
        requested_stations: DataFrame,
        topic: Topic,
        period: Period,
        coupled_rain: bool = True,
    ) -> DataFrame:
        """Publish the station feed's messages for the period, and return the index entries with a ``selected`` flag."""
        entries = self.update(requested_stations.sparkSession)
        publish_stations(
            self.covering(requested_stations.sparkSession, period),
            requested_stations,
            topic,
            self.folder,
            period,
            coupled_rain,
        )
        return entries.withColumn("selected", overlaps(period))

    def _open(self, spark: SparkSession, file_hashes: Collection[int]) -> DataFrame:
        if self.json_files:
            responses = read_response_files(
                spark.read, self.source, "station_responses"
            )
        else:
            responses = read_path(spark, self.source, "station_responses")
        return responses.filter(
            _build_file_filter(_FILE_HASH_EXPR, file_hashes)
        ).withColumn("file", F.expr(_FILE_HASH_EXPR))
