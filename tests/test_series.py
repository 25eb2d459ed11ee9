"""Test sliced time-series operators against sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from galewatch.analytics import bands, weather
from galewatch.operators import series
from galewatch.operators.dedup import station_temperatures
from galewatch.sources.inputs import read_table
from tests.builders import at, create_dataframe, reading
from tests.compare import assert_rows_equal, records


def reference_exponential_smoothing(
    temperatures: list[dict], half_life: int
) -> list[dict]:
    rows, previous = [], None
    for row in sorted(
        temperatures, key=lambda row: (row["station_id"], row["observed_at"])
    ):
        value = row["temperature"]
        if previous and previous["station_id"] == row["station_id"]:
            weight = 0.5 ** (
                (row["observed_at"] - previous["observed_at"]).total_seconds()
                / half_life
            )
            value = weight * previous["smoothed"] + (1 - weight) * value
        previous = {**row, "smoothed": value}
        rows.append(previous)
    return rows


@pytest.mark.parametrize(
    ("folder", "half_life"),
    [
        ("sample_dir", 10800),
        ("awkward_dir", 10800),
        ("awkward_dir", 600),
        ("awkward_dir", 500000),
    ],
)
def test_smoothing_matches_reference_implementation(spark, request, folder, half_life):
    readings_df = read_table(spark, request.getfixturevalue(folder), "station_readings")
    expected = reference_exponential_smoothing(
        records(station_temperatures(readings_df)), half_life
    )
    assert_rows_equal(
        records(weather.smoothed_temperatures(readings_df, half_life)), expected
    )


def test_smoothing_preserves_constant_series(spark):
    readings_df = create_dataframe(
        spark,
        "station_readings",
        [reading("A", at(hour**1.5), temperature=-7.5) for hour in range(200)],
    )
    assert [
        row["smoothed"] for row in records(weather.smoothed_temperatures(readings_df))
    ] == pytest.approx([-7.5] * 200)


@pytest.mark.parametrize("max_pause", [None, 7 * 3600])
def test_runs_are_merged_across_day_boundaries(spark, max_pause):
    rng = random.Random(5)
    rows = []
    for key, flip_probability in (("steady", 0.02), ("restless", 0.6)):
        hour = value = 0
        for _ in range(300):
            hour = hour + rng.choice([1, 1, 5, 7, 8, 60])
            value = 1 - value if rng.random() < flip_probability else value
            rows.append({"key": key, "observed_at": at(hour), "value": value})

    expected = []
    for key, group_rows in groupby(rows, lambda row: row["key"]):
        run = None
        for row in group_rows:
            observed_at = row["observed_at"]
            gap_exceeded = (
                run
                and max_pause
                and (observed_at - run["ended_at"]).total_seconds() > max_pause
            )
            if not run or gap_exceeded or run["value"] != row["value"]:
                if run:
                    run["next_start"] = observed_at
                run = {
                    "key": key,
                    "value": row["value"],
                    "started_at": observed_at,
                    "length": 0,
                    "next_start": None,
                }
                expected.append(run)
            run.update(ended_at=observed_at, length=run["length"] + 1)

    input_df = create_dataframe(
        spark, "key string, observed_at timestamp, value int", rows
    )
    runs_df = series.find_runs(input_df, "key", ["value"], max_pause=max_pause)
    assert_rows_equal(
        records(runs_df.withColumnRenamed("highest", "value").drop("series")), expected
    )


@pytest.mark.parametrize(("aggregate", "fold"), [(F.sum, sum), (F.max, max)])
def test_skewed_key_is_sliced_and_running_aggregate_spans_slices(
    spark, aggregate, fold
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    rows = [
        {"id": i, "key": rng.choice("aaab"), "value": rng.randrange(i + 1)}
        for i in range(400)
    ]
    sliced_df = series.assign_balanced_slices(
        create_dataframe(session, "id bigint, key string, value bigint", rows),
        "key",
        ["id"],
        size=16,
    )
    result = records(
        series.with_preceding_aggregate(
            sliced_df, "key", ["id"], "before", "value", aggregate
        )
    )

    assert len({row["slice"] for row in result if row["key"] == "a"}) >= 15
    assert max(Counter(row["slice"] for row in result).values()) <= 16
    for row in result:
        preceding_values = [
            other["value"] for other in rows[: row["id"]] if other["key"] == row["key"]
        ]
        assert row["before"] == (fold(preceding_values) if preceding_values else None)
