"""Test the count rollup by hazard, level and day. All observations are synthetic."""

from __future__ import annotations

from datetime import date

from galewatch.analytics.risk import count_rollup
from tests.builders import at, create_dataframe, text
from tests.compare import to_sorted_tuples
from tests.test_physical_plans import max_shuffle_rows


def make_observation(location: str | None, hours: float, **fields: object) -> dict:
    return {
        "location": location,
        "timestamp": text(at(hours)),
        "arrived_at": at(hours),
        **fields,
    }


def test_rollup_shuffle_does_not_exceed_input_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    rows = [
        make_observation(f"L{i}", hour, temperature=20)
        for i in range(200)
        for hour in (0, 1, 24, 25)
    ]
    assert (
        0
        < max_shuffle_rows(
            count_rollup(create_dataframe(session, "observations", rows))
        )
        <= len(rows)
    )


def test_subtotals_count_distinct_locations_and_skip_invalid_rows(spark):
    duplicate_row = make_observation("A", 1, obs_id=100, temperature=-6)
    rows = [
        make_observation("A", 0, temperature=-1),
        make_observation("A", 0, temperature=-6, arrived_at=at(5)),
        duplicate_row,
        duplicate_row,
        make_observation("A", 2),
        make_observation("A", 24, temperature=-6),
        make_observation("", 24, temperature=5),
        make_observation(None, 0, temperature=-6),
        make_observation("B", 0, temperature=-6, timestamp="never"),
        make_observation("B", 0, temperature=-6, timestamp=None),
    ]
    actual = to_sorted_tuples(
        count_rollup(create_dataframe(spark, "observations", rows))
    )
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert {row[1:3]: row[3:] for row in actual if row[0] == "gel"} == {
        ("aucun", first_day): (1, 1),
        ("aucun", second_day): (1, 1),
        ("aucun", None): (2, 2),
        ("sévère", first_day): (2, 1),
        ("sévère", second_day): (1, 1),
        ("sévère", None): (3, 1),
        (None, first_day): (3, 1),
        (None, second_day): (2, 2),
        (None, None): (5, 2),
    }
    assert (
        len(actual) == 9 + 4 * 6
        and [row[3:] for row in actual if row[1:3] == (None, None)] == [(5, 2)] * 5
    )
    assert count_rollup(create_dataframe(spark, "observations", [])).isEmpty()
