"""Edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from galewatch.functions import times
from galewatch.functions.hazards import (
    HUMIDITY_HAZARD,
    FROST,
    GAPLESS_HEAT,
    GUST,
    HAZARDS,
    HEAT,
    NULLABLE_HUMIDITY_HAZARD,
    RAIN,
    Order,
)
from galewatch.functions.measures import feels_like, finite_or_null, parse_plain_decimal
from galewatch.operators.labels import classify
from tests.builders import create_dataframe
from tests.compare import records

NAN = float("nan")


def evaluate_expression(spark, schema: str, inputs, expression) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    column_names = [column.split()[0] for column in schema.split(",")]
    rows = [
        dict(zip(column_names, value if isinstance(value, tuple) else (value,)))
        for value in inputs
    ]
    result_df = create_dataframe(spark, f"number bigint, {schema}", rows).select(
        "number", expression.alias("result")
    )
    return [record["result"] for record in records(result_df.orderBy("number"))]


@pytest.mark.parametrize(
    ("hazard", "expected"),
    [
        (
            HEAT,
            {
                26.5: "aucun",
                27: "modéré",
                31.5: "modéré",
                32: "aucun",
                32.5: "aucun",
                33: "élevé",
            },
        ),
        (
            HEAT,
            {
                38.5: "élevé",
                39: "aucun",
                39.5: "aucun",
                40: "extrême",
                NAN: "extrême",
                None: "aucun",
            },
        ),
        (
            GAPLESS_HEAT,
            {26.5: "aucun", 32.5: "modéré", 33: "élevé", 39.5: "élevé", 40: "extrême"},
        ),
        (
            FROST,
            {
                0.5: "aucun",
                0: "léger",
                -1.5: "léger",
                -2: "modéré",
                -4.5: "modéré",
                -5: "sévère",
            },
        ),
        (FROST, {NAN: "aucun", None: "aucun"}),
        (
            GUST,
            {
                29.5: "aucun",
                30: "modéré",
                49.5: "modéré",
                50: "fort",
                79.5: "fort",
                80: "très fort",
                None: "aucun",
            },
        ),
        (
            HUMIDITY_HAZARD,
            {39: "bas", 40: "modéré", 69.9: "modéré", 70: "élevé", None: "élevé"},
        ),
        (NULLABLE_HUMIDITY_HAZARD, {39: "bas", 70: "élevé", None: None}),
    ],
)
def test_hazard_level_boundaries(spark, hazard, expected):
    assert evaluate_expression(
        spark, f"{hazard.measure} float", expected, hazard.level_of()
    ) == list(expected.values())


def test_rain_description_match_is_case_sensitive(spark):
    expected = {
        (70, "few clouds"): "probable",
        (69, "few clouds"): "aucun",
        (10, "light rain"): "probable",
        (None, "light rain"): "probable",
        (None, "few clouds"): "aucun",
        (10, "snow grains"): "probable",
        (90, "Rain"): "aucun",
        (90, None): "aucun",
    }
    assert evaluate_expression(
        spark, "humidite double, description string", expected, RAIN.level_of()
    ) == list(expected.values())


def test_unparseable_humidity_is_classified_as_high(spark):
    labelled = classify(
        create_dataframe(
            spark,
            "observations",
            [{"humidite": text} for text in ("n/a", "20%", " 20 ")],
        )
    )
    assert [row["risque_humidite"] for row in records(labelled.orderBy("obs_id"))] == [
        "élevé",
        "élevé",
        "bas",
    ]


def test_lexical_order_differs_from_severity_only_for_heat_and_gusts():
    assert HEAT.ordered(Order.LEXICAL) == ("aucun", "extrême", "modéré", "élevé")
    assert GUST.ordered(Order.LEXICAL) == ("aucun", "fort", "modéré", "très fort")
    assert [
        hazard for hazard in HAZARDS if hazard.ordered(Order.LEXICAL) != hazard.levels
    ] == [HEAT, GUST]


def test_parse_plain_decimal(spark):
    expected = {" 7.5 ": 7.5, "+3": 3.0, "-0.25": -0.25, "007": 7.0}
    expected |= dict.fromkeys(
        [
            "7,5",
            "74%",
            "1e3",
            "NaN",
            "",
            "5.",
            ".5",
            "- 1",
            "1\n",
            "\t1",
            "1d",
            "٣",
            None,
        ]
    )
    assert evaluate_expression(
        spark, "text string", expected, parse_plain_decimal("text")
    ) == list(expected.values())


def test_finite_or_null(spark):
    assert (
        evaluate_expression(
            spark,
            "x double",
            [1.5, NAN, math.inf, -math.inf, None],
            finite_or_null("x"),
        )
        == [1.5] + [None] * 4
    )


def test_feels_like(spark):
    expected = {
        (-10, 20): -17.9,
        (0, 4.81): -1.5,
        (0, 4.8): 0,
        (0, 4.79): -7.6,
        (5, 2): 3.2,
        (10, 30): 10,
        (12.34, 30): 12.34,
        (3.33, None): 3.33,
        (None, 20): None,
    }
    assert evaluate_expression(
        spark, "t double, v double", expected, feels_like("t", "v")
    ) == list(expected.values())


def test_parse_timestamp(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    invalid += [
        "2024-3-1 10:00:00",
        "2024-03-01 10:00",
        "2024-03-01T10:00:00",
        " 2024-03-01 10:00:00",
    ]
    parsed = evaluate_expression(
        spark, "text string", valid + invalid, times.parse_timestamp("text")
    )
    assert parsed == [datetime.fromisoformat(text) for text in valid] + [None] * len(
        invalid
    )


def test_utc_timestamp_and_day_ignore_session_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999999),
        datetime(2024, 11, 3, 4, 45),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    expected = ["2024-03-10 02:30:00", "2024-11-03 04:45:00", "1969-12-31 23:59:59"]
    assert (
        evaluate_expression(
            spark, "t timestamp", timestamps, times.format_utc_timestamp("t")
        )
        == expected
    )
    assert evaluate_expression(
        spark, "t timestamp", timestamps, times.utc_day("t")
    ) == [date.fromisoformat(t[:10]) for t in expected]


def test_format_utc_datetime_converts_to_utc():
    assert (
        times.format_utc_datetime(
            datetime(2024, 3, 1, 1, 0, 0, 5, timezone(timedelta(hours=2)))
        )
        == "2024-02-29 23:00:00"
    )
