"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    No broadcast is forced, since directories and watch lists grow with the data. Spark broadcasts
    the lookup table if its runtime size allows, and otherwise splits skewed partitions across tasks.
    Skew handling only applies to a join with its own shuffles, which is not the case next to an
    aggregation on the same key. Adding the key's hash to the join condition forces those shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"side_{key}" for key in keys]
    cast_keys = [
        F.col(lookup_key).cast(facts.schema[key].dataType.simpleString())
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions = [F.xxhash64(*keys) == F.xxhash64(*cast_keys)]
    conditions += [F.col(key) == cast_key for key, cast_key in zip(keys, cast_keys)]
    return facts.join(
        lookup.withColumnsRenamed(dict(zip(keys, lookup_keys))), conditions, how
    ).drop(*lookup_keys)


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, regardless of its estimated size.

    Use this for joins inside a loop, since every broadcast goes through the driver again, and for
    tables that are much larger in memory than on disk. Skewed partitions are still split.
    """
    return df.hint("merge")
