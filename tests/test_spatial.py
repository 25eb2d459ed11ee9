"""Test spatial searches in dense areas against brute force, and tracking of a synthetic storm."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from galewatch.operators.zones import connected_components
from galewatch.sources.inputs import read_table
from tests.builders import at, reading, station, write_tables
from tests.compare import to_sorted_tuples

DENSE_CELL_THRESHOLD = 6


@pytest.fixture(scope="module")
def directory() -> list[dict]:
    """Build a directory with a dense cluster spanning the antimeridian, plus co-located and polar stations."""
    rng = random.Random(11)

    def sample_coordinates(
        latitude: float, longitude: float, spread: float, count: int
    ) -> list[tuple[float, float]]:
        return [
            (
                latitude + rng.uniform(-spread, spread),
                (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    coordinates = (
        sample_coordinates(40, 180, 0.002, 120)
        + sample_coordinates(40, 180, 0.5, 100)
        + [(40.1, 179.9)] * 30
    )
    coordinates += [
        (90 - rng.random() / 2, rng.uniform(-180, 180)) for _ in range(20)
    ] + [(-40, 0.1)]
    return [
        station(f"S{i:03}", *point, name=rng.choice("AB"))
        for i, point in enumerate(coordinates)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, directory) -> str:
    rng = random.Random(12)
    readings = [
        reading(
            entry["station_id"],
            at(hour),
            temperature=rng.choice([-20, -1, 0, 3, 3, 4, 9, 15]),
        )
        for hour, sample_fraction in ((0, 0.6), (24, 0.1), (48, 0.01))
        for entry in directory
        if rng.random() < sample_fraction
    ]
    tables = {"station_directory": directory, "station_readings": readings}
    return write_tables(str(tmp_path_factory.mktemp("crowded")), tables)


def test_each_long_chain_forms_one_connected_component(spark):
    nodes_df = spark.range(600).select(F.col("id").alias("node"))
    edges_df = nodes_df.select("node", (F.col("node") + 1).alias("other")).filter(
        "other not in (500, 599, 600)"
    )
    components_df = connected_components(nodes_df, edges_df)
    sizes_df = components_df.groupBy("component").agg(F.min("node"), F.count("*"))
    assert sorted(to_sorted_tuples(sizes_df.drop("component"))) == [
        (0, 500),
        (500, 99),
        (599, 1),
    ]

    # If the optimizer's size estimate compounded on every iteration, it would have thousands of digits.
    estimated_bytes = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes < 10**200
