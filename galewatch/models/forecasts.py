"""Station-level weather models.

Each model has three steps. ``prepare`` transforms raw readings into model input. ``train`` fits on
rows before a cutoff and saves the model, and ``score`` applies the saved model to rows at or after a
cutoff. To prevent leakage, features never use future data and training labels never cross the cutoff.
"""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.analytics.weather import fit_daily_cycles, time_of_day_angle
from galewatch.functions.hazards import HUMIDITY_HAZARD
from galewatch.functions.measures import HUMIDITY_RANGE, PRESSURE_RANGE, WIND_RANGE
from galewatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    on_the_hour,
    add_seconds,
    utc_day,
)
from galewatch.models.saved import GAUSSIAN_FAMILY, BINOMIAL_FAMILY, SavedModel, clip
from galewatch.operators import series
from galewatch.operators.dedup import station_temperatures
from galewatch.operators.joins import lookup_join
from galewatch.operators.spatial import placed_stations
from galewatch.sources.store import Table

STANDARD_PRESSURE = 1013


class StationModel(Protocol):
    """Common interface for the station-level models."""

    def prepare(self, readings: DataFrame) -> DataFrame: ...

    def train(self, prepared_df: DataFrame, before: datetime) -> None: ...

    def score(self, prepared_df: DataFrame, since: datetime) -> DataFrame: ...


def _filter_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(F.col("observed_at") < timestamp_literal(cutoff))


def _filter_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(F.col("observed_at") >= timestamp_literal(cutoff))


def _augment_with_masked(df: DataFrame, *columns: str) -> DataFrame:
    """Add a copy of each row with ``columns`` set to null, so the model learns to handle stations that lack them."""
    duplicated_df = df.withColumn("shown", F.explode(F.lit([True, False])))
    return duplicated_df.withColumns(
        {name: F.when(F.col("shown"), F.col(name)) for name in columns}
    )


class RainModel:
    """Predict the probability that a station records rain from its other measurements at the same time."""

    def __init__(self, model_dir: str):
        self.model = SavedModel(model_dir, BINOMIAL_FAMILY)

    def prepare(self, readings: DataFrame) -> DataFrame:
        latest_df = station_temperatures(
            readings, "humidite", "pression", "vent_moyen", "pluie_1h"
        )
        has_valid_features = (
            HUMIDITY_RANGE.holds("humidite")
            & PRESSURE_RANGE.holds("pression")
            & WIND_RANGE.holds("vent_moyen")
        )
        rainfall = F.col("pluie_1h")
        return (
            latest_df.filter(has_valid_features)
            .withColumn("rained", F.when(rainfall >= 0, rainfall > 0))
            .drop("pluie_1h")
        )

    def train(self, prepared_df: DataFrame, before: datetime) -> None:
        self.model.train(
            _filter_before(prepared_df, before), self._features(), F.col("rained")
        )

    def score(self, prepared_df: DataFrame, since: datetime) -> DataFrame:
        scored_df = self.model.predict(
            _filter_since(prepared_df, since), self._features(), untrained=F.lit(0.5)
        )
        return scored_df.select(
            "station_id",
            "observed_at",
            F.col("prediction").alias("probability"),
            "rained",
        )

    @staticmethod
    def _features() -> list[Column]:
        scaled_humidity = (F.col("humidite") - 70) / 10
        return [
            scaled_humidity,
            F.greatest(scaled_humidity, F.lit(0)),
            clip((F.col("pression") - STANDARD_PRESSURE) / 10, 5),
            clip(F.col("vent_moyen") / 20, 5),
            F.col("temperature") / 10,
        ]


class FrostForecast:
    """Predict the probability of next-day frost from a station's daily and trailing 7-day temperatures."""

    def __init__(self, model_dir: str):
        self.model = SavedModel(model_dir, BINOMIAL_FAMILY)

    def prepare(self, readings: DataFrame) -> DataFrame:
        daily_df = (
            station_temperatures(readings)
            .groupBy("station_id", utc_day("observed_at").alias("day"))
            .agg(
                F.min("temperature").alias("low"),
                F.avg("temperature").alias("mean"),
                F.max_by("temperature", "observed_at").alias("last"),
            )
        )
        station_window = Window.partitionBy("station_id").orderBy(F.unix_date("day"))
        trailing_week = station_window.rangeBetween(-6, 0)
        return daily_df.withColumns(
            {
                "week_low": F.avg("low").over(trailing_week),
                "week_mean": F.avg("mean").over(trailing_week),
                "frost_today": F.col("low") <= 0,
                "frost_next": F.min("low").over(station_window.rangeBetween(1, 1)) <= 0,
            }
        )

    def train(self, prepared_df: DataFrame, before: datetime) -> None:
        is_label_known = F.date_add("day", 1) < utc_day(timestamp_literal(before))
        self.model.train(
            prepared_df.filter(is_label_known), self._features(), F.col("frost_next")
        )

    def score(self, prepared_df: DataFrame, since: datetime) -> DataFrame:
        daily_df = prepared_df.filter(F.col("day") >= utc_day(timestamp_literal(since)))
        scored_df = self.model.predict(
            daily_df, self._features(), untrained=F.col("frost_today")
        )
        return scored_df.select(
            "station_id",
            "day",
            F.col("prediction").alias("probability"),
            "frost_today",
            "frost_next",
        )

    @staticmethod
    def _features() -> list[Column]:
        scaled_temperatures = [
            clip(F.col(name), 15) / 5
            for name in ("low", "mean", "last", "week_low", "week_mean")
        ]
        return [*scaled_temperatures, F.col("frost_today")]


class TemperatureForecast:
    """Forecast a station's temperature three hours ahead.

    The station's daily cycle explains most of the change, and is fitted and saved with the model.
    New stations fall back to features based on the sun's position and the previous day.
    """

    lead = 3 * HOUR

    def __init__(self, model_dir: str, directory: DataFrame):
        self.directory = directory
        self.model = SavedModel(model_dir, GAUSSIAN_FAMILY)
        self.cycles = Table(
            model_dir, "cycles", "station_id string, cosine double, sine double"
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            def temperature_at(offset_seconds: int) -> Column:
                return F.max("temperature").over(
                    window.rangeBetween(offset_seconds, offset_seconds)
                )

            return {
                "actual": temperature_at(self.lead),
                "last_change": F.col("temperature") - temperature_at(-self.lead),
                "change_yesterday": temperature_at(self.lead - DAY)
                - temperature_at(-DAY),
                "day_mean": F.avg("temperature").over(window.rangeBetween(1 - DAY, 0)),
            }

        hourly_df = station_temperatures(readings).filter(on_the_hour("observed_at"))
        windowed_df = series.with_bounded_window_columns(
            hourly_df, ["station_id"], build_window_columns, back=DAY, ahead=self.lead
        )
        longitudes = placed_stations(self.directory).select(
            "station_id", "position.longitude"
        )
        return lookup_join(windowed_df, longitudes, "station_id", "left")

    def train(self, prepared_df: DataFrame, before: datetime) -> None:
        history_df = _filter_before(prepared_df, before)
        self.cycles.replace(fit_daily_cycles(history_df))
        known_label_df = history_df.filter(
            add_seconds("observed_at", self.lead) < timestamp_literal(before)
        )
        training_df = _augment_with_masked(
            self._with_cycles(known_label_df), "cosine", "sine"
        )
        self.model.train(
            training_df,
            self._features(),
            clip(F.col("actual") - F.col("temperature"), 15),
        )

    def score(self, prepared_df: DataFrame, since: datetime) -> DataFrame:
        scored_df = self.model.predict(
            self._with_cycles(_filter_since(prepared_df, since)),
            self._features(),
            untrained=F.lit(0),
        )
        forecast = (F.col("temperature") + F.col("prediction")).alias("forecast")
        return scored_df.select(
            "station_id", "observed_at", "temperature", forecast, "actual"
        )

    def _with_cycles(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.cycles.read(df.sparkSession), "station_id", "left")

    def _features(self) -> list[Column]:
        def cycle_at(offset_seconds: int) -> Column:
            angle = time_of_day_angle(add_seconds("observed_at", offset_seconds))
            return F.col("cosine") * F.cos(angle) + F.col("sine") * F.sin(angle)

        deviation = F.col("temperature") - F.col("day_mean")
        solar_angle = time_of_day_angle("observed_at") + F.radians("longitude")
        cycle_features = [
            cycle_at(self.lead) - cycle_at(0),
            clip(deviation - cycle_at(0), 15),
            clip(F.col("last_change") - (cycle_at(0) - cycle_at(-self.lead)), 15),
        ]
        recent_changes = (deviation, F.col("last_change"), F.col("change_yesterday"))
        fallback_features = [
            F.cos(solar_angle),
            F.sin(solar_angle),
            *(clip(change, 15) for change in recent_changes),
        ]
        return [
            *cycle_features,
            *(
                F.when(F.col("cosine").isNull(), feature)
                for feature in fallback_features
            ),
        ]


class HumidityEstimate:
    """Estimate humidity from the other measurements, as a deviation from the station's mean.

    Per-station means are saved with the model. For a station that has never measured humidity,
    its mean temperature is used as a proxy for its climate.
    """

    def __init__(self, model_dir: str):
        self.model = SavedModel(model_dir, GAUSSIAN_FAMILY)
        self.usual = Table(
            model_dir,
            "usual",
            "station_id string, usual_measured double, usual_temperature double, usual_pression double",
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return station_temperatures(
            readings, "humidite", "pression", "vent_moyen", "pluie_1h"
        ).select(
            "station_id",
            "observed_at",
            "temperature",
            HUMIDITY_RANGE.keep("humidite").alias("measured"),
            PRESSURE_RANGE.keep("pression").alias("pression"),
            WIND_RANGE.keep("vent_moyen").alias("wind"),
            (F.col("pluie_1h") > 0).alias("rained"),
        )

    def train(self, prepared_df: DataFrame, before: datetime) -> None:
        history_df = _filter_before(prepared_df, before)
        means = (
            F.avg(name).alias(f"usual_{name}")
            for name in ("measured", "temperature", "pression")
        )
        self.usual.replace(history_df.groupBy("station_id").agg(*means))
        self.model.train(
            _augment_with_masked(self._with_usual(history_df), "usual_measured"),
            self._features(),
            F.col("measured"),
        )

    def score(self, prepared_df: DataFrame, since: datetime) -> DataFrame:
        scored_df = self.model.predict(
            self._with_usual(_filter_since(prepared_df, since)),
            self._features(),
            untrained=F.lit(50),
        )
        estimate = 50 + clip(F.col("prediction") - 50, 50)
        hazard_label = HUMIDITY_HAZARD.level_of(
            humidite=F.coalesce("measured", estimate)
        ).alias(HUMIDITY_HAZARD.label_column)
        return scored_df.select(
            "station_id",
            "observed_at",
            "measured",
            estimate.alias("estimate"),
            hazard_label,
        )

    def _with_usual(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.usual.read(df.sparkSession), "station_id", "left")

    @staticmethod
    def _features() -> list[Column]:
        is_mean_missing = F.col("usual_measured").isNull()
        climate_proxy = clip(F.coalesce("usual_temperature", "temperature"), 40) / 10
        return [
            F.col("usual_measured"),
            is_mean_missing,
            F.when(is_mean_missing, climate_proxy),
            F.when(is_mean_missing, climate_proxy * climate_proxy),
            clip(F.col("temperature") - F.col("usual_temperature"), 15),
            clip(
                F.col("pression")
                - F.coalesce("usual_pression", F.lit(STANDARD_PRESSURE)),
                40,
            ),
            clip(F.col("wind") - 15, 80),
            F.col("rained"),
            F.col("rained").isNull(),
        ]
