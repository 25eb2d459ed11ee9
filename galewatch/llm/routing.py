"""Shuffle many small values between numbered row groups, batched into lists instead of one row per value.

With one list per sender-receiver pair, lists would shrink to single values as the number of groups grows. Instead,
each sender addresses a bounded number of receiver ranges, and relay stages narrow those ranges. Each relay reads
one range from as many senders as there are ranges, so its input is about the size of one sender's output.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from galewatch.llm import arrays

ADDRESS_SCHEMA = "target long, origin long, receivers array<int>"
GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes values among ``groups`` groups. Up to ``fan_out`` groups need no relay stage; up to its square need one."""

    groups: int
    fan_out: int = 1024

    @property
    def branches(self) -> int:
        """The smallest branching factor that reaches all groups in the minimum number of stages.

        Using ``fan_out`` directly could leave the first stage with just two ranges, skewing all data onto a few relays.
        """
        num_stages = 1
        while self.fan_out**num_stages < self.groups:
            num_stages += 1
        return bisect_left(
            range(self.fan_out + 1),
            self.groups,
            key=lambda branches: branches**num_stages,
        )

    @property
    def first_width(self) -> int:
        width, branches = 1, self.branches
        while width * branches < self.groups:
            width *= branches
        return width

    def addressed(
        self, origin: int, receivers: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """Build `ADDRESS_SCHEMA` rows with a list column for each of ``values``. Runs in the task of group ``origin``."""
        return _group_by_target(
            self.first_width, origin, receivers=receivers.astype(np.int32), **values
        )

    def delivered(self, rows: DataFrame) -> GroupedData:
        """Shuffle rows built by `addressed` and group them by receiver, whose id ends up in ``target``."""
        width = self.first_width
        while width > 1:
            width //= self.branches
            relay_input = rows.withColumn(
                "origin", F.call_function("div", F.col("origin"), F.lit(self.branches))
            )
            rows = self.grouped(relay_input, "target", "origin").applyInArrow(
                _relay(width), rows.schema
            )
        return self.grouped(rows.drop("origin", "receivers"), "target")

    def grouped(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Repartition and group by ``keys``, scaling the partition count to keep the load per task constant."""
        num_partitions = max(
            self.groups // GROUPS_PER_TASK,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        return rows.repartition(num_partitions, *keys).groupBy(*keys)


def _group_by_target(width: int, origin: int, **values: np.ndarray) -> pa.Table:
    targets = values["receivers"].astype(np.int64) // width
    # Sorted receiver ids compress to almost nothing when shuffled to a relay.
    order = np.argsort(values["receivers"], kind="stable")
    offsets = arrays.run_offsets(targets[order])
    list_columns = {
        name: arrays.to_list_array(column[order], offsets)
        for name, column in values.items()
    }
    return pa.table(
        {
            "target": targets[order][offsets[:-1]],
            "origin": np.full(len(offsets) - 1, origin),
            **list_columns,
        }
    )


def _relay(width: int) -> Callable[[pa.Table], pa.Table]:
    def regroup(rows: pa.Table) -> pa.Table:
        values = {
            name: arrays.flatten_list_column(rows[name])[0]
            for name in rows.drop_columns(["target", "origin"]).column_names
        }
        return _group_by_target(width, rows["origin"][0].as_py(), **values)

    return regroup
