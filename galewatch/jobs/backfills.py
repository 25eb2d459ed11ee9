"""Backfill jobs that rebuild tables from their full input. A rerun overwrites the previous output."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.analytics.quality import OK, with_validation_status
from galewatch.functions.times import utc_day
from galewatch.operators import stations
from galewatch.operators.messages import parse_messages, with_observed_at
from galewatch.operators.summary import SummaryRules, alerts, summarize
from galewatch.schemas import MESSAGE_SCHEMA, OBSERVATION_FIELDS
from galewatch.session import cached
from galewatch.sources.store import Table, repartition_side_output, write_table


class RiskTables(NamedTuple):
    """The summary and alert tables written by the risk job."""

    summary: DataFrame
    alerts: DataFrame


class SplitTables(NamedTuple):
    """The accepted and rejected output tables. Each input row appears in exactly one of them."""

    accepted: DataFrame
    set_aside: DataFrame


def backfill_risk(
    observations: DataFrame, folder: str, rules: SummaryRules = SummaryRules()
) -> RiskTables:
    """Apply the risk stream's rules to archived observations, and write the summary and alert tables."""
    summary = write_table(summarize(observations, rules), folder, "summary")
    return RiskTables(
        summary, write_table(alerts(summary, rules.hazards), folder, "alerts")
    )


def backfill_station_history(
    readings: DataFrame, directory: DataFrame, folder: str
) -> SplitTables:
    """Write cleaned readings with their station names, partitioned by day.

    Readings with an unknown station or invalid timestamp are written raw to a separate table.
    """
    enriched_df = with_observed_at(
        stations.with_station_name(readings, directory, "left"), "dh_utc"
    )
    rejection_reason = F.when(F.col("entry_id").isNull(), "unknown_station").when(
        F.col("observed_at").isNull(), "bad_time"
    )

    observations = stations.to_station_observations(
        enriched_df.filter(rejection_reason.isNull())
    )
    fields = [name for name in OBSERVATION_FIELDS if name in observations.columns]
    history = observations.select(
        "reading_id", "station_id", utc_day("observed_at").alias("day"), *fields
    )
    rejected_df = enriched_df.filter(rejection_reason.isNotNull()).select(
        *readings.columns, rejection_reason.alias("reason")
    )
    return SplitTables(
        write_table(history, folder, "observations", "day"),
        write_table(repartition_side_output(rejected_df), folder, "set_aside"),
    )


def quarantine_table(folder: str) -> Table:
    """Return the table of raw messages that failed validation, with their status in ``verdict``."""
    return Table(folder, "quarantine", f"{MESSAGE_SCHEMA}, verdict string")


def validate_and_quarantine(messages: DataFrame, folder: str) -> SplitTables:
    """Write valid messages in parsed form, and quarantine invalid ones raw with their validation status."""
    is_valid = F.col("verdict") == OK
    validated_df = with_validation_status(parse_messages(messages)).withColumn(
        "value", F.when(~is_valid, F.col("value"))
    )
    with cached(validated_df):
        valid_df = validated_df.filter(is_valid).select(
            "message_id", "arrived_at", *OBSERVATION_FIELDS
        )
        quarantined_df = repartition_side_output(
            validated_df.filter(~is_valid).select(*messages.columns, "verdict")
        )
        return SplitTables(
            write_table(valid_df, folder, "valid"),
            write_table(quarantined_df, folder, "quarantine"),
        )
