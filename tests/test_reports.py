"""Test reports against hand-computed expected rows. All locations and readings are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from galewatch.plans import get_named_queries
from tests.builders import at, reading, text, write_tables
from tests.compare import to_sorted_tuples

QUERIES = get_named_queries()
AS_OF = datetime(2024, 3, 8, 12)
SECOND = timedelta(seconds=1)


def make_observation(
    observed_at: datetime, arrived_at: datetime | None = None, **measurements: object
) -> dict:
    """Build an observation for location A that triggers no alerts unless ``measurements`` do."""
    return {
        "location": "A",
        "timestamp": text(observed_at),
        "arrived_at": arrived_at or observed_at,
        "humidite": "10",
        **measurements,
    }


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: to_sorted_tuples(
        QUERIES[name](spark, write_tables(str(tmp_path), tables))
    )


def test_exposure_is_split_at_midnight_and_capped_at_three_hours(report):
    rows = [
        make_observation(at(10), temperature=28),
        make_observation(at(11), temperature=15),
        make_observation(at(22), temperature=41),
    ]
    rows += [
        make_observation(at(30), temperature=28),
        make_observation(at(30), at(31), temperature=35),
    ]
    assert report("hazard_exposure", observations=rows) == [
        ("A", date(2024, 3, 1), "chaleur", "extrême", 7200),
        ("A", date(2024, 3, 1), "chaleur", "modéré", 3600),
        ("A", date(2024, 3, 2), "chaleur", "extrême", 3600),
        ("A", date(2024, 3, 2), "chaleur", "élevé", 10800),
    ]


def test_active_alerts_window_excludes_start_and_includes_end(report):
    window_start = AS_OF - timedelta(days=1)
    rows = [
        make_observation(window_start, vent=90),
        make_observation(window_start + SECOND, vent=60),
        make_observation(AS_OF, vent=35),
    ]
    rows += [
        make_observation(AS_OF + SECOND, AS_OF, vent=90),
        make_observation(AS_OF, AS_OF + SECOND, vent=90),
        {**rows[2], "obs_id": 2},
    ]
    assert report("active_alerts", observations=rows) == [
        ("A", "rafale", "fort", window_start + SECOND, 2)
    ]


def test_evidence_picks_earliest_tied_peak_and_ignores_out_of_range_values(report):
    wind_by_hour = {5: 60, 1: 35, 3: 60, 7: 401, 9: 10}
    rows = [
        make_observation(at(hour), vent=wind) for hour, wind in wind_by_hour.items()
    ]
    rows += [
        make_observation(at(11), temperature=-6),
        make_observation(at(12), temperature=-1),
        make_observation(at(13), temperature=-91),
    ]
    assert report("alert_evidence", observations=rows) == [
        ("A", "gel", 2, at(11), at(12), -6, at(11), 5, "sévère"),
        ("A", "rafale", 3, at(1), at(5), 60, at(3), 2, "fort"),
    ]


def test_lateness_uses_discrete_percentiles(report):
    delays = [-5, *range(1, 20), 7200.9]
    hours = [*range(1, 21), 0.5]
    rows = [
        make_observation(at(hour), at(hour, seconds=delay))
        for hour, delay in zip(hours, delays)
    ]
    assert report(
        "arrival_lateness", observations=[*rows, {**rows[3], "obs_id": 3}]
    ) == [("A", 21, 10, 19, 7200, 1)]


def test_pressure_baseline_is_three_to_four_hours_earlier(report):
    cases = {"three": (at(3), 997), "four": (at(4), 990), "small": (at(3), 997.001)}
    cases |= {
        "early": (at(3) - SECOND, 990),
        "late": (at(4) + SECOND, 990),
        "impossible": (at(3), 849),
    }
    rows = [reading(station_id, at(0), pression=1000) for station_id in cases]
    rows += [
        reading(station_id, observed_at, pression=pressure)
        for station_id, (observed_at, pressure) in cases.items()
    ]
    assert report("pressure_falls", station_readings=rows) == [
        ("four", at(4), at(0), 990, 10),
        ("three", at(3), at(0), 997, 3),
    ]


def test_dedup_keeps_latest_arrival_and_counts_exact_duplicates_once(report):
    rows = [
        make_observation(at(0), at(2), temperature=1),
        make_observation(at(0), at(2), temperature=2),
        make_observation(at(0), at(1), temperature=3),
    ]
    rows += [{**rows[1], "obs_id": 1}, {**rows[2], "obs_id": 2}]
    assert report("observation_dedup", observations=rows) == [
        ("A", at(0), 1, 2, None, "10", None, None, 3)
    ]
