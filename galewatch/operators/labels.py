"""Classify observations into hazard levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import HAZARDS, Hazard, Order
from galewatch.functions.measures import parse_plain_decimal
from galewatch.operators.columns import explode_records


def with_ranks(
    observations: DataFrame,
    hazards: Sequence[Hazard] = HAZARDS,
    order: Order = Order.SEVERITY,
) -> DataFrame:
    """Add a ``rank_<hazard>`` column per hazard. Humidity arrives as a string and is parsed first."""
    if "humidite" not in observations.columns:
        return observations.withColumns(
            {hazard.rank_column: hazard.rank(order) for hazard in hazards}
        )
    ranks = {
        hazard.rank_column: hazard.rank(order, humidite=F.col("humidity_value"))
        for hazard in hazards
    }
    parsed = observations.withColumn("humidity_value", parse_plain_decimal("humidite"))
    return parsed.withColumns(ranks).drop("humidity_value")


def ranks_to_labels(
    ranked: DataFrame,
    hazards: Sequence[Hazard] = HAZARDS,
    order: Order = Order.SEVERITY,
) -> DataFrame:
    """Replace each ``rank_<hazard>`` column with its ``risque_<hazard>`` label, preserving column order."""
    labels = {
        h.rank_column: h.label(h.rank_column, order).alias(h.label_column)
        for h in hazards
    }
    return ranked.select([labels.get(name, name) for name in ranked.columns])


def classify(observations: DataFrame, hazards: Sequence[Hazard] = HAZARDS) -> DataFrame:
    """Add a ``risque_<hazard>`` label per hazard."""
    return ranks_to_labels(with_ranks(observations, hazards), hazards)


def max_rank_aggregates(hazards: Sequence[Hazard] = HAZARDS) -> list[Column]:
    """Return a max aggregate for each hazard's rank, aliased to the rank column's name."""
    return [F.max(hazard.rank_column).alias(hazard.rank_column) for hazard in hazards]


def rank_columns(hazards: Sequence[Hazard] = HAZARDS) -> list[str]:
    return [hazard.rank_column for hazard in hazards]


def label_columns(hazards: Sequence[Hazard] = HAZARDS) -> list[str]:
    return [hazard.label_column for hazard in hazards]


def label_schema(hazards: Sequence[Hazard] = HAZARDS) -> str:
    return ", ".join(f"{name} string" for name in label_columns(hazards))


def unpivot_hazards(
    ranked: DataFrame, *id_columns: str, hazards: Sequence[Hazard] = HAZARDS
) -> DataFrame:
    """Unpivot to one row per input row and hazard, with ``id_columns``, ``hazard`` and ``severity``.

    The ranks must use severity order, where 0 is benign and any higher rank triggers an alert.
    """
    records = (
        {"hazard": F.lit(h.name), "severity": F.col(h.rank_column)} for h in hazards
    )
    return ranked.select(*id_columns, explode_records(*records))


def level(hazards: Sequence[Hazard] = HAZARDS, severity: str = "severity") -> Column:
    """Return the ``level`` label for the ``hazard`` and ``severity`` columns from `unpivot_hazards`."""
    labels = [
        F.when(F.col("hazard") == hazard.name, hazard.label(severity))
        for hazard in hazards
    ]
    return F.coalesce(*labels).alias("level")
