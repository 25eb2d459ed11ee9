"""Parquet output tables. All write operations are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.session import cached
from galewatch.sources.files import (
    TempFolderManager,
    claim_path,
    ensure_folder,
    list_folder,
    path_exists,
)

_SNAPSHOT = "snapshot"


def shard(key: str, num_shards: int) -> Column:
    """Return a hash partition column for tables with no natural partition key."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


@dataclass(frozen=True)
class Table:
    """A Parquet table stored in ``<folder>/<name>``. The declared schema includes the partition columns."""

    folder: str
    name: str
    schema: str | StructType
    partition_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read_folders(spark, [self.path])

    def read_partitions(self, spark: SparkSession, values: Iterable[str]) -> DataFrame:
        """Read the rows for ``values`` of the first partition column; see `collect_partition_values`.

        Unlike a filter on `read`, this avoids listing the files of other partitions.
        """
        return self._read_folders(
            spark, [f"{self.path}/{self.partition_by[0]}={value}" for value in values]
        )

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._overwrite(rows, "static")
        for staging_path in self._unfinished(rows.sparkSession):
            ensure_folder(rows.sparkSession, f"{staging_path}/_done")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark commits the new partitions after the last task has finished, so ``rows`` may be derived
        from the table itself.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self._overwrite(rows, "dynamic")

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``updates_df`` as ``combine(existing_df, updates_df)``.

        The result is fully staged before the partitions are overwritten. If the application crashes during
        the overwrite, the next merge completes it first, so no data is lost.
        """
        (partition_col,) = self.partition_by
        spark = updates_df.sparkSession
        temp_folders = TempFolderManager()
        for staging_path in self._unfinished(spark):
            self._swap_in(spark, staging_path)
        with cached(updates_df):
            partitions = collect_partition_values(updates_df, partition_col)
            if partitions:
                staging_path = temp_folders.new(f"{self._drafts}/merge")
                combine(self.read_partitions(spark, partitions), updates_df).select(
                    self._columns()
                ).write.parquet(staging_path)
                ensure_folder(spark, f"{staging_path}/_ready")
                self._swap_in(spark, staging_path)
                temp_folders.remove(spark, temp_folders.add(f"{staging_path}/_ready"))
                temp_folders.remove(spark, staging_path)

    @property
    def _drafts(self) -> str:
        return f"{self.folder}/_drafts/{self.name}"

    def _unfinished(self, spark: SparkSession) -> list[str]:
        staging_paths = [
            f"{self._drafts}/{name}" for name in list_folder(spark, self._drafts)
        ]
        return [
            p
            for p in staging_paths
            if path_exists(spark, f"{p}/_ready")
            and not path_exists(spark, f"{p}/_done")
        ]

    def _swap_in(self, spark: SparkSession, staging_path: str) -> None:
        self.replace_partitions(spark.read.schema(self.schema).parquet(staging_path))
        ensure_folder(spark, f"{staging_path}/_done")

    def _read_folders(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        existing = [folder for folder in folders if path_exists(spark, folder)]
        if not existing:
            return spark.createDataFrame([], self.schema).limit(0)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing)
            .select(self._columns())
        )

    def _columns(self) -> list[str]:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema.names

    def _overwrite(self, rows: DataFrame, overwrite_mode: str) -> None:
        claim_path(rows.sparkSession, self.folder, self.name)
        rows = rows.select(self._columns())
        rebalance_cols = [name for name in self.partition_by if name != _SNAPSHOT]
        if rebalance_cols:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *rebalance_cols)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


def repartition_side_output(rows: DataFrame) -> DataFrame:
    """Rebalance a sparse side output, so that each task does not write its own tiny file."""
    return rows.hint("rebalance")


def collect_partition_values(rows: DataFrame, partition_col: str) -> list[str]:
    """Collect the distinct partition values in ``rows``: at most one per calendar day or shard.

    Values are strings, because a date from a bad clock may not round-trip through Python.
    """
    distinct_df = rows.select(partition_col).distinct()
    return sorted(
        row[0]
        for row in distinct_df.select(F.col(partition_col).cast("string")).collect()
    )


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite a table and return its new contents."""
    table = Table(folder, name, rows.schema, partition_by)
    table.replace(rows)
    return table.read(rows.sparkSession)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten after every micro-batch while it has concurrent readers.

    A static overwrite would leave it empty for the duration of the batch, which in an alerts table
    would look like there are no alerts. The rows are therefore stored in a single partition,
    ``snapshot=current``, which stays in place until the new snapshot is complete.
    """

    folder: str
    name: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).drop(_SNAPSHOT)

    def replace(self, rows: DataFrame) -> None:
        with cached(rows):
            snapshot_df = rows.withColumn(_SNAPSHOT, F.lit("current"))
            self._table.replace_partitions(snapshot_df)
            if rows.isEmpty():
                self._table.replace(snapshot_df)

    @property
    def _table(self) -> Table:
        return Table(
            self.folder, self.name, f"{self.schema}, {_SNAPSHOT} string", (_SNAPSHOT,)
        )


@dataclass(frozen=True)
class MicroBatchState:
    """State carried over from one micro-batch to the next.

    Even and odd batches write to different tables, and a stream starts a batch only after the
    previous one completes. A replayed batch therefore reads the same state as its first attempt.
    """

    folder: str
    name: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        state_df = self._slot(batch_id - 1).read(spark)
        return state_df if batch_id > 0 else state_df.limit(0)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        self._slot(batch_id).replace(rows)

    def _slot(self, batch_id: int) -> Table:
        return Table(
            self.folder, f"{self.name}_{'odd' if batch_id % 2 else 'even'}", self.schema
        )
