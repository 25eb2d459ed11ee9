"""Queries that classify archived observations and report on their hazards."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from galewatch.analytics import bands, risk
from galewatch.functions.hazards import Order
from galewatch.jobs.backfills import backfill_risk
from galewatch.operators.labels import classify, label_columns
from galewatch.operators.summary import SummaryRules, summarize, unpivot_summary
from galewatch.session import get_run_folder
from galewatch.sources.inputs import read_table
from galewatch.sources.store import write_table

ALERTS_AS_OF = datetime(2024, 3, 8, 12, tzinfo=timezone.utc)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def hazard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation with its rain, heat, frost, gust and humidity risk levels."""
    return classify(_read_observations(spark, data_dir)).select(
        "obs_id", "location", *label_columns()
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard archive summary: the lexicographic maximum label per location and hazard."""
    return summarize(_read_observations(spark, data_dir))


def risk_summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the standard summary to one row per location and hazard, including non-alerting levels."""
    return unpivot_summary(summarize(_read_observations(spark, data_dir)))


def risk_summary_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe level per location and hazard, excluding observations without a location."""
    return summarize(
        _read_observations(spark, data_dir),
        SummaryRules(Order.SEVERITY, drop_unlocated=True),
    )


def risk_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary and alert messages from the archive, using the same rules as the streaming job."""
    return backfill_risk(
        _read_observations(spark, data_dir), get_run_folder(spark, "risk_backfill")
    ).alerts


def custom_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per location and user-defined risk band."""
    return bands.count_observations_by_band(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "risk_bands")
    )


def active_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF
) -> DataFrame:
    """Return the alerts for the 24 hours before ``as_of``, using only the data available at that time."""
    return risk.active_alerts(_read_observations(spark, data_dir), as_of)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and peak observation of each heat, frost and gust alert."""
    return risk.alert_evidence(_read_observations(spark, data_dir))


def risk_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where lexicographic ordering, gaps between heat bands or unknown humidity distort the summary."""
    return risk.audit_summary_rules(_read_observations(spark, data_dir))


def risk_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each location's risk levels as validity intervals for point-in-time lookups."""
    history = risk.level_history(_read_observations(spark, data_dir))
    return write_table(history, get_run_folder(spark, "level_history"), "level_history")


def hazard_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerting observations into episodes with a start, end and most severe level."""
    return risk.alert_episodes(_read_observations(spark, data_dir))


def hazard_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at each alert level per location and day."""
    return risk.daily_alert_exposure(_read_observations(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days of high heat."""
    return risk.heat_waves(_read_observations(spark, data_dir))


def hazard_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest and windiest at-risk locations per day."""
    return risk.top_locations(_read_observations(spark, data_dir))


def hazard_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and locations by hazard, level and day, with rollup subtotals."""
    return risk.count_rollup(_read_observations(spark, data_dir))


def compound_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hazard co-occurrence and its lift over the rate expected by chance."""
    return risk.hazard_cooccurrence(_read_observations(spark, data_dir))
