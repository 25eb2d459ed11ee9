"""End-to-end pipeline that runs both producers and then the risk job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from galewatch.jobs.feeds import publish_cities, publish_stations
from galewatch.operators.summary import SummaryRules
from galewatch.session import run_concurrently
from galewatch.sources.topics import Topic
from galewatch.streaming.risk import RiskAlertStream


def run_alert_pipeline(
    city_responses: DataFrame,
    watchlist: DataFrame,
    station_responses: DataFrame,
    requested_stations: DataFrame,
    topic: Topic,
    folder: str,
    rules: SummaryRules = SummaryRules(),
) -> DataFrame:
    """Publish both feeds, run the risk job on all available messages, and return its alert table."""
    spark = city_responses.sparkSession
    run_concurrently(
        spark,
        lambda: publish_cities(city_responses, watchlist, topic, folder),
        lambda: publish_stations(station_responses, requested_stations, topic, folder),
    )
    job = RiskAlertStream(f"{folder}/risk", rules)
    job.catch_up(topic.stream(spark))
    return job.table.read(spark)
