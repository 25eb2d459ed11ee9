"""Hazard definitions and the rules that classify each observation into a hazard level.

A rule produces a small integer, the level's *rank*, which is mapped to a label at the end. Ranks are
cheap to shuffle and aggregate, and `Order` determines which level a max aggregation selects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.functions import ColumnOrName, column


class Order(str, Enum):
    """Sort order for the levels of a hazard.

    ``LEXICAL`` compares labels by their UTF-8 bytes. Existing consumers of the summary expect this,
    but it lets a moderate heat or gust level outrank a more severe one. ``SEVERITY`` does not.
    """

    LEXICAL = "lexical"
    SEVERITY = "severity"


@dataclass(frozen=True)
class Band:
    """An interval of measure values that maps to a label. A bound of ``None`` is unbounded."""

    label: str
    low: float | None = None
    high: float | None = None
    low_closed: bool = True
    high_closed: bool = False

    def holds(self, value: Column) -> Column:
        in_range = value.isNotNull()
        if self.low is not None:
            in_range &= value >= self.low if self.low_closed else value > self.low
        if self.high is not None:
            in_range &= value <= self.high if self.high_closed else value < self.high
        return in_range


@dataclass(frozen=True)
class Hazard(ABC):
    """A named hazard whose ``levels`` are ordered from benign to most severe."""

    name: str
    levels: tuple[str, ...]

    @property
    def label_column(self) -> str:
        return f"risque_{self.name}"

    @property
    def rank_column(self) -> str:
        return f"rank_{self.name}"

    @property
    def benign(self) -> str:
        return self.levels[0]

    def ordered(self, order: Order) -> tuple[str, ...]:
        """Return the levels in ascending rank order, starting at rank 0."""
        if Order(order) is Order.SEVERITY:
            return self.levels
        return tuple(sorted(self.levels, key=str.encode))

    def rank(self, order: Order = Order.SEVERITY, **measures: Column) -> Column:
        """Return the rank of each row's level. ``measures`` override the columns of the same name."""
        ranks = {label: position for position, label in enumerate(self.ordered(order))}
        return self._rule(ranks, measures)

    def label(self, rank: ColumnOrName, order: Order = Order.SEVERITY) -> Column:
        """Map a rank to its label. The rank must have been computed with the same ``order``."""
        return F.get(F.lit(list(self.ordered(order))), column(rank))

    def level_of(self, **measures: Column) -> Column:
        """Return the level label for the given measures."""
        return self.label(self.rank(**measures))

    @abstractmethod
    def _rule(
        self, ranks: Mapping[str, int], measures: Mapping[str, Column]
    ) -> Column: ...


@dataclass(frozen=True)
class BandedHazard(Hazard):
    """A hazard classified by bucketing one numeric measure. The first matching band sets the level.

    Values outside every band are benign. Nulls get the ``unknown`` level, or null if that is ``None``.
    """

    measure: str
    bands: tuple[Band, ...]
    unknown: str | None

    def _rule(self, ranks: Mapping[str, int], measures: Mapping[str, Column]) -> Column:
        value = measures.get(self.measure, F.col(self.measure))
        rank = F.when(value.isNull(), F.lit(ranks.get(self.unknown)).cast("int"))
        for band in self.bands:
            rank = rank.when(band.holds(value), ranks[band.label])
        return rank.otherwise(ranks[self.benign])

    def threshold(self, label: str) -> float:
        """Return the threshold for a level: the bound of its band closest to the benign range."""
        band = next(band for band in self.bands if band.label == label)
        return band.high if band.high_closed else band.low


@dataclass(frozen=True)
class SkyConditionHazard(Hazard):
    """A rain hazard inferred from the description: a rain keyword, or a cloud keyword with high humidity.

    Keywords are matched as case-sensitive substrings. Measured rainfall is not used.
    """

    wet_word: str
    cloudy_word: str
    humid_from: float

    def _rule(self, ranks: Mapping[str, int], measures: Mapping[str, Column]) -> Column:
        description = measures.get("description", F.col("description"))
        is_humid = measures.get("humidite", F.col("humidite")) >= self.humid_from
        rain_expected = description.contains(self.wet_word) | (
            description.contains(self.cloudy_word) & is_humid
        )
        return F.when(rain_expected, ranks[self.levels[-1]]).otherwise(
            ranks[self.benign]
        )


# Default labels and thresholds: °C for heat and frost, km/h for gusts, % for humidity.
RAIN = SkyConditionHazard(
    "pluie", ("aucun", "probable"), wet_word="rain", cloudy_word="cloud", humid_from=70
)
HEAT = BandedHazard(
    "chaleur",
    ("aucun", "modéré", "élevé", "extrême"),
    measure="temperature",
    bands=(Band("modéré", 27, 32), Band("élevé", 33, 39), Band("extrême", 40)),
    unknown="aucun",
)
FROST = BandedHazard(
    "gel",
    ("aucun", "léger", "modéré", "sévère"),
    measure="temperature",
    bands=(
        Band("léger", -2, 0, low_closed=False, high_closed=True),
        Band("modéré", -5, -2, low_closed=False, high_closed=True),
        Band("sévère", high=-5, high_closed=True),
    ),
    unknown="aucun",
)
GUST = BandedHazard(
    "rafale",
    ("aucun", "modéré", "fort", "très fort"),
    measure="vent",
    bands=(Band("modéré", 30, 50), Band("fort", 50, 80), Band("très fort", 80)),
    unknown="aucun",
)
HUMIDITY_HAZARD = BandedHazard(
    "humidite",
    ("bas", "modéré", "élevé"),
    measure="humidite",
    bands=(Band("modéré", 40, 70), Band("élevé", 70)),
    unknown="élevé",
)
HAZARDS = (RAIN, HEAT, FROST, GUST, HUMIDITY_HAZARD)

# Corrected rules: no gaps between the heat bands, and null humidity is not classified as high.
GAPLESS_HEAT = replace(
    HEAT, bands=(Band("modéré", 27, 33), Band("élevé", 33, 40), Band("extrême", 40))
)
NULLABLE_HUMIDITY_HAZARD = replace(HUMIDITY_HAZARD, unknown=None)
CORRECTED_HAZARDS = (RAIN, GAPLESS_HEAT, FROST, GUST, NULLABLE_HUMIDITY_HAZARD)
