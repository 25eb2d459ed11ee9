"""Build the per-location risk summary and generate alerts from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import HAZARDS, Hazard, Order
from galewatch.operators.columns import explode_records
from galewatch.operators.labels import (
    max_rank_aggregates,
    label_schema,
    ranks_to_labels,
    with_ranks,
)

ALERT_SCHEMA = "location string, timestamp string, hazard string, level string, title string, message string"

# Alert templates, and the placeholder for a null timestamp or location.
TITLE_TEMPLATE = "Risque de %s"
MESSAGE_TEMPLATE = "%s\nRisque %s de %s à\n%s"
NULL_PLACEHOLDER = "None"


@dataclass(frozen=True)
class SummaryRules:
    """Configuration for summarizing observations, shared by batch and streaming jobs.

    By default, labels are compared lexicographically and observations with a null location form
    their own group. `Order.SEVERITY` with ``drop_unlocated`` gives a more accurate summary.
    Streaming state stores ranks, so changing the rules requires a new checkpoint.
    """

    order: Order = Order.LEXICAL
    hazards: Sequence[Hazard] = HAZARDS
    drop_unlocated: bool = False

    @property
    def schema(self) -> str:
        return f"location string, timestamp string, {label_schema(self.hazards)}"


def summarize(
    observations: DataFrame,
    rules: SummaryRules = SummaryRules(),
    *extra_aggregates: Column,
) -> DataFrame:
    """Return each location's maximum timestamp string and, independently, its maximum level per hazard.

    Maxima are partially aggregated before the shuffle, so hot locations do not cause skew. They are
    unaffected by row order and duplicates. ``extra_aggregates`` are appended to the output.
    """
    if rules.drop_unlocated:
        observations = observations.filter(F.col("location").isNotNull())
    summary = (
        with_ranks(observations, rules.hazards, rules.order)
        .groupBy("location")
        .agg(
            F.max("timestamp").alias("timestamp"),
            *max_rank_aggregates(rules.hazards),
            *extra_aggregates,
        )
    )
    return ranks_to_labels(summary, rules.hazards, rules.order)


def combine_summary_rows(
    first: Column, second: Column, rules: SummaryRules = SummaryRules()
) -> Column:
    """Merge two summary structs for the same location, taking the maximum timestamp and level per hazard."""

    def get_max_level(hazard: Hazard) -> Column:
        levels = F.lit(list(hazard.ordered(rules.order)))
        positions = (
            F.array_position(levels, row[hazard.label_column])
            for row in (first, second)
        )
        return F.get(levels, (F.greatest(*positions) - 1).cast("int")).alias(
            hazard.label_column
        )

    latest_timestamp = F.greatest(first["timestamp"], second["timestamp"]).alias(
        "timestamp"
    )
    return F.struct(latest_timestamp, *map(get_max_level, rules.hazards))


def unpivot_summary(
    summary: DataFrame, hazards: Sequence[Hazard] = HAZARDS
) -> DataFrame:
    """Unpivot to one row per location and hazard, with its ``level`` and an ``alerting`` flag."""
    records = (
        {
            "hazard": F.lit(hazard.name),
            "level": F.col(hazard.label_column),
            "alerting": F.col(hazard.label_column) != hazard.benign,
        }
        for hazard in hazards
    )
    return summary.select("location", "timestamp", explode_records(*records))


def alerts(summary: DataFrame, hazards: Sequence[Hazard] = HAZARDS) -> DataFrame:
    """Return a formatted alert for every location and hazard whose level is not benign."""
    timestamp, location = (
        F.coalesce(name, F.lit(NULL_PLACEHOLDER)) for name in ("timestamp", "location")
    )
    return (
        unpivot_summary(summary, hazards)
        .filter("alerting")
        .select(
            "location",
            "timestamp",
            "hazard",
            "level",
            F.format_string(TITLE_TEMPLATE, "hazard").alias("title"),
            F.format_string(
                MESSAGE_TEMPLATE, timestamp, "level", "hazard", location
            ).alias("message"),
        )
    )
