"""Test sketch accuracy against exact counts and model performance on held-out readings."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from galewatch.analytics import sketches
from galewatch.functions.times import format_utc_datetime
from galewatch.models import climates, drift, forecasts
from galewatch.plans.estimates import queries
from galewatch.plans.statements import build_statement
from galewatch.sources.inputs import read_table
from tests.builders import at, create_dataframe, message, reading, station, text
from tests.compare import assert_rows_equal, records, run_sql

TRAIN_CUTOFF = queries.TRAIN_BEFORE.replace(tzinfo=None)
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir"]


def table(df) -> pd.DataFrame:
    return pd.DataFrame(records(df))


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_statement(name)).to_pandas()


def test_sketches_are_accurate_when_cardinality_far_exceeds_register_count(spark):
    locations_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("location"),
        F.concat(
            F.lit("2024-03-0"), (F.col("id") % 2 + 1).cast("string"), F.lit(" 00:00:00")
        ).alias("timestamp"),
    )
    observations = create_dataframe(spark, "observations", []).unionByName(
        locations_df, allowMissingColumns=True
    )
    estimates = records(
        sketches.alerting_locations(
            sketches.alerting_location_sketches(observations)
        ).orderBy("day")
    )
    assert [
        row[name] for row in estimates for name in ("locations_day", "locations_week")
    ] == pytest.approx([100_000, 100_000, 100_000, 200_000], rel=0.03)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        "": 3000,
        "Big": 900,
        "On the limit": 200,
        "Optional": 150,
        "Too small": 99,
    }
    counts |= {f"Single {i}": 1 for i in range(20_000 - sum(counts.values()))}
    locations = [*Counter(counts).elements(), None, None]
    random.Random(4).shuffle(locations)
    messages = create_dataframe(
        spark, "topic_messages", [message(location=location) for location in locations]
    ).repartition(5)
    heavy_hitters = records(
        sketches.heavy_hitter_locations(messages, share=0.01, shards=2)
    )
    assert {row["location"] for row in heavy_hitters} - {"Optional"} == {
        "",
        "Big",
        "On the limit",
    }
    assert all(
        row["total"] == 20_000 and abs(row["messages"] - counts[row["location"]]) <= 100
        for row in heavy_hitters
    )


@pytest.fixture(scope="module")
def temperatures(sample_dir) -> pd.DataFrame:
    return run_reference_sql(sample_dir, "station_temperatures")


def test_rain_model_beats_base_rate_baseline(spark, sample_dir, temperatures):
    valid_readings = temperatures.query(
        "0 <= humidite <= 100 and 850 <= pression <= 1100 and 0 <= vent_moyen <= 400"
    )
    base_rate = (
        valid_readings[valid_readings.observed_at < TRAIN_CUTOFF]
        .query("pluie_1h >= 0")
        .pluie_1h
        > 0
    ).mean()
    scored = table(queries.rain_model(spark, sample_dir))
    assert (
        len(scored) == (valid_readings.observed_at >= TRAIN_CUTOFF).sum()
        and scored.probability.between(0, 1).all()
    )

    labelled = scored.dropna()
    rained = labelled.rained.astype(bool)
    n_pos, n_neg = rained.sum(), (~rained).sum()
    assert (labelled.probability.rank()[rained].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) >= 0.9
    assert ((labelled.probability - rained) ** 2).mean() <= 0.65 * (
        (base_rate - rained) ** 2
    ).mean()


def test_frost_forecast_beats_persistence_baseline(spark, sample_dir, temperatures):
    daily_frost = (
        temperatures.groupby(
            ["station_id", temperatures.observed_at.dt.date]
        ).temperature.min()
        <= 0
    )
    scored = records(queries.frost_forecast(spark, sample_dir))
    expected = [
        {
            "station_id": station_id,
            "day": day,
            "frost_today": frost,
            "frost_next": daily_frost.get((station_id, day + timedelta(1))),
        }
        for (station_id, day), frost in daily_frost.items()
        if day >= TRAIN_CUTOFF.date()
    ]
    actual = [{name: row[name] for name in expected[0]} for row in scored]
    assert_rows_equal(actual, pd.DataFrame(expected).to_dict("records"))

    labelled = (
        pd.DataFrame(scored)
        .dropna()
        .astype({"frost_today": float, "frost_next": float})
    )
    persistence_error = ((labelled.frost_today - labelled.frost_next) ** 2).mean()
    assert (
        (labelled.probability - labelled.frost_next) ** 2
    ).mean() <= 0.9 * persistence_error


def test_temperature_forecast_beats_persistence_baseline(
    spark, sample_dir, temperatures
):
    hourly = (
        temperatures[temperatures.on_the_hour]
        .set_index(["station_id", "observed_at"])
        .temperature
    )
    scored = table(queries.temperature_forecast(spark, sample_dir))
    assert (
        len(scored) == (hourly.index.get_level_values(1) >= TRAIN_CUTOFF).sum()
        and np.isfinite(scored.forecast).all()
    )
    targets = hourly.reindex(
        pd.MultiIndex.from_arrays(
            [scored.station_id, scored.observed_at + timedelta(hours=3)]
        )
    )
    np.testing.assert_array_equal(scored.actual, targets)
    assert (scored.forecast - scored.actual).abs().mean() <= 0.6 * (
        scored.temperature - scored.actual
    ).abs().mean()


def test_humidity_imputation_beats_mean_baseline(spark, sample_dir, temperatures):
    train_mean = (
        temperatures[temperatures.observed_at < TRAIN_CUTOFF]
        .query("0 <= humidite <= 100")
        .humidite.mean()
    )
    scored = table(queries.humidity_imputation(spark, sample_dir))
    assert (
        len(scored) == (temperatures.observed_at >= TRAIN_CUTOFF).sum()
        and scored.estimate.between(0, 100).all()
    )
    assert (scored.estimate - scored.measured).abs().mean() <= 0.5 * (
        train_mean - scored.measured
    ).abs().mean()
    imputed = scored.measured.fillna(scored.estimate)
    labels = pd.cut(
        imputed, [0, 40, 70, 101], right=False, labels=["bas", "modéré", "élevé"]
    )
    assert list(scored.risque_humidite) == list(labels)


@pytest.mark.parametrize(
    ("model_class", "hidden", "hidden_after_days", "result"),
    [
        (forecasts.RainModel, ["pluie_1h", "pluie_3h"], 0, "probability"),
        (forecasts.HumidityEstimate, ["humidite", "point_de_rosee"], 0, "estimate"),
        (forecasts.FrostForecast, ["temperature"], 1, "probability"),
        (forecasts.TemperatureForecast, ["temperature"], 1, "forecast"),
    ],
)
def test_models_have_no_data_leakage(
    spark, sample_dir, tmp_path, model_class, hidden, hidden_after_days, result
):
    """Train and score twice to check that masking held-out values does not change the predictions."""
    readings = read_table(spark, sample_dir, "station_readings")
    extra_args = [read_table(spark, sample_dir, "station_directory")] * (
        model_class is forecasts.TemperatureForecast
    )

    def mask_readings_from(cutoff):
        is_before_cutoff = F.col("dh_utc") < format_utc_datetime(cutoff)
        return readings.withColumns(
            {name: F.when(is_before_cutoff, F.col(name)) for name in hidden}
        )

    def train_and_score(model_dir: str, training_df, scoring_df) -> dict:
        trained, reloaded = (model_class(model_dir, *extra_args) for _ in range(2))
        trained.train(trained.prepare(training_df), TRAIN_CUTOFF)
        rows = records(reloaded.score(reloaded.prepare(scoring_df), TRAIN_CUTOFF))
        return {tuple(row.values())[:2]: row[result] for row in rows}

    unmasked_predictions = train_and_score(str(tmp_path / "seeing"), readings, readings)
    scoring_cutoff = TRAIN_CUTOFF + timedelta(hidden_after_days)
    masked_predictions = train_and_score(
        str(tmp_path / "blind"),
        mask_readings_from(TRAIN_CUTOFF),
        mask_readings_from(scoring_cutoff),
    )
    assert len(masked_predictions) > 50
    assert masked_predictions == pytest.approx(
        {key: unmasked_predictions[key] for key in masked_predictions}, abs=1e-6
    )


def test_model_uses_fallback_without_training_data(spark, tmp_path):
    model = forecasts.FrostForecast(str(tmp_path))
    features_df = model.prepare(
        create_dataframe(
            spark, "station_readings", [reading("A", TRAIN_CUTOFF, temperature=-3)]
        )
    )
    model.train(features_df, TRAIN_CUTOFF)
    assert [
        row["probability"] for row in records(model.score(features_df, TRAIN_CUTOFF))
    ] == [1]


def test_locations_with_identical_readings_share_a_cluster(spark):
    rows = [
        {
            "location": location,
            "timestamp": text(at(hour)),
            "temperature": 0.1,
            "humidite": "50",
            "arrived_at": at(),
        }
        for location in "ABC"
        for hour in range(24)
    ]
    assert [
        row["cluster"]
        for row in records(
            climates.cluster_climates(create_dataframe(spark, "observations", rows))
        )
    ] == [0] * 3


def test_distinguishes_drift_from_other_sensor_faults(spark):
    rng = random.Random(8)
    faults = {
        "Warming": lambda day, true_temp: true_temp + 0.3 * day,
        "Cooling late": lambda day, true_temp: true_temp - 0.5 * max(day - 7, 0),
        "High up": lambda day, true_temp: true_temp - 6,
        "Stuck": lambda day, true_temp: 5.0,
        "Spiky": lambda day, true_temp: true_temp + 25 * (rng.random() < 0.05),
        **{f"Sound {i}": lambda day, true_temp: true_temp for i in range(5)},
    }
    readings = []
    for hour in range(0, 21 * 24, 3):
        true_temp = 5 * math.sin(hour * math.pi / 12) + 4 * math.sin(hour / 17)
        for name, apply_fault in faults.items():
            if rng.random() < 0.9:
                noise = 0 if name == "Stuck" else rng.gauss(0, 0.5)
                readings.append(
                    reading(
                        name,
                        at(hour),
                        temperature=round(apply_fault(hour / 24, true_temp) + noise, 1),
                    )
                )
    readings += [
        reading("Alone", at(hour), temperature=hour / 20) for hour in range(500)
    ]
    directory = [
        station(name, rng.random() / 4, rng.random() / 4) for name in faults
    ] + [station("Alone", 50, 50)]

    drift_df = drift.detect_sensor_drift(
        create_dataframe(spark, "station_readings", readings),
        create_dataframe(spark, "station_directory", directory),
    )
    by_station = {row["station_id"]: row for row in records(drift_df)}
    assert (
        by_station.keys() == {*faults, "Alone"}
        and by_station["Alone"]["reason"] == "not_comparable"
    )
    assert {name for name, row in by_station.items() if row["drifting"]} == {
        "Warming",
        "Cooling late",
    }
    assert by_station["Warming"]["drift_per_day"] == pytest.approx(0.3, abs=0.06)
    assert by_station["Cooling late"]["current_offset"] == pytest.approx(-6.25, abs=0.8)


def test_detects_slow_and_recent_drift_in_long_history(spark):
    rng = random.Random(9)
    offsets = {
        "Slow": lambda day: 0.04 * day,
        "Recent": lambda day: -0.3 * max(day - 135, 0),
    }
    offsets |= {f"Sound {i}": lambda day: 0 for i in range(5)}
    readings = [
        reading(
            name,
            at(hour, minutes=7 * station_index),
            temperature=round(
                4 * math.sin(hour / 40) + offset(hour / 24) + rng.gauss(0, 0.3), 1
            ),
        )
        for hour in range(0, 150 * 24, 4)
        for station_index, (name, offset) in enumerate(offsets.items())
    ]
    directory = [
        station(name, rng.random() / 4, rng.random() / 4)
        for name in [*offsets, "Silent"]
    ]
    drift_df = drift.detect_sensor_drift(
        create_dataframe(spark, "station_readings", readings),
        create_dataframe(spark, "station_directory", directory),
    )
    reasons = {row["station_id"]: row["reason"] for row in records(drift_df)}
    assert reasons == {
        **dict.fromkeys(offsets, "sound"),
        "Slow": "trend",
        "Recent": "offset",
        "Silent": "not_comparable",
    }
