"""Upsert rows into a stored table by key, tracking the changes made by each merge."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.sources.store import Table

ConflictResolver = Callable[[Column, Column], Column]

INITIAL_LOAD = "initial load"


def take_incoming(stored: Column, incoming: Column) -> Column:
    """Resolve a conflict by always taking the incoming row."""
    return incoming


def keep_latest_by(*fields: str) -> ConflictResolver:
    """Return a resolver that takes the incoming row only if it is strictly greater by ``fields``, compared in order."""

    def resolve(stored: Column, incoming: Column) -> Column:
        stored_version, incoming_version = (
            F.struct(*(row[name].alias(name) for name in fields))
            for row in (stored, incoming)
        )
        return F.when(incoming_version > stored_version, incoming).otherwise(stored)

    return resolve


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by ``partition``, which must be determined by the key.

    ``resolve`` receives a key's stored and incoming values as structs and returns the values to
    keep. Each row records its last change type in ``change`` and the merge that made it in
    ``changed_in``. A merge rewrites only the partitions that have incoming rows.
    """

    folder: str
    name: str
    schema: str
    keys: Sequence[str]
    partition: str
    resolve: ConflictResolver = take_incoming

    @property
    def table(self) -> Table:
        return Table(
            self.folder,
            self.name,
            f"{self.schema}, change string, changed_in string",
            (self.partition,),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.table.replace(_mark_inserted(df, INITIAL_LOAD))

    def upsert(self, df: DataFrame, merge_name: str) -> None:
        """Upsert rows, which must be unique by key. Key comparison is null-safe."""
        if self.table.exists(df.sparkSession):
            self.table.merge(
                df, lambda stored, incoming: self._merged(stored, incoming, merge_name)
            )
        else:
            self.table.replace_partitions(_mark_inserted(df, merge_name))

    def report(self, spark: SparkSession, merge_name: str, untouched: str) -> DataFrame:
        """Return the table with the ``action`` that the named merge took on each row."""
        action = F.when(F.col("changed_in") == merge_name, F.col("change")).otherwise(
            untouched
        )
        return (
            self.read(spark).withColumn("action", action).drop("change", "changed_in")
        )

    def _merged(
        self, stored: DataFrame, incoming: DataFrame, merge_name: str
    ) -> DataFrame:
        key_columns = [*self.keys, self.partition]
        values = F.struct(
            *(
                name
                for name in stored.columns
                if name not in (*key_columns, "change", "changed_in")
            )
        )
        target = stored.select(
            *key_columns, values.alias("old"), "change", "changed_in"
        )
        source = incoming.select(
            *(F.col(key).alias(f"new_{key}") for key in key_columns),
            values.alias("new"),
        )
        joined = target.join(
            source,
            [F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in self.keys],
            "full",
        )

        old_values = F.col("old")
        new_values = F.col("new")
        merged_values = F.col("kept")
        resolved = (
            F.when(old_values.isNull(), new_values)
            .when(new_values.isNull(), old_values)
            .otherwise(self.resolve(old_values, new_values))
        )
        change_type = F.when(old_values.isNull(), "inserted").when(
            merged_values != old_values, "updated"
        )
        return joined.withColumn("kept", resolved).select(
            *(F.coalesce(key, f"new_{key}").alias(key) for key in key_columns),
            "kept.*",
            F.coalesce(change_type, "change").alias("change"),
            F.when(change_type.isNotNull(), merge_name)
            .otherwise(F.col("changed_in"))
            .alias("changed_in"),
        )


def _mark_inserted(df: DataFrame, merge_name: str) -> DataFrame:
    return df.withColumns(
        {"change": F.lit("inserted"), "changed_in": F.lit(merge_name)}
    )
