"""Producer jobs that convert stored provider data into observation messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators import cities, stations
from galewatch.operators.dedup import deduplicate_deliveries
from galewatch.operators.joins import lookup_join
from galewatch.operators.messages import to_messages
from galewatch.operators.stations import Period
from galewatch.schemas import OBSERVATION_FIELDS
from galewatch.session import cached, materialize, run_concurrently
from galewatch.sources.store import Table, repartition_side_output
from galewatch.sources.topics import Topic

REJECTED_CITY_SCHEMA = (
    "response_id bigint, city string, fetched_at timestamp, body string, reason string"
)


def rejected_cities_table(folder: str) -> Table:
    """Return the table of watchlist city responses that contained no measures."""
    return Table(folder, "rejected_city_responses", REJECTED_CITY_SCHEMA)


def unreadable_stations_table(folder: str) -> Table:
    """Return the table of station responses from which no readings could be parsed."""
    return Table(
        folder,
        "unreadable_station_responses",
        "response_id bigint, fetched_at timestamp, body string",
    )


def unknown_stations_table(folder: str) -> Table:
    """Return the table of raw readings whose station is missing from their response's station metadata."""
    schema = "response_id bigint, fetched_at timestamp, station_id string, position int, reading string"
    return Table(folder, "unknown_station_readings", schema)


def publish_cities(
    responses: DataFrame, watchlist: DataFrame, topic: Topic, folder: str
) -> None:
    """Publish one message per usable response for a watchlist city, and quarantine the unusable responses."""
    with cached(parse_watchlist_responses(responses, watchlist)) as parsed_df:
        run_concurrently(
            parsed_df.sparkSession,
            lambda: topic.publish(
                to_messages(cities.city_observations(parsed_df), "response_id")
            ),
            lambda: rejected_cities_table(folder).replace(
                repartition_side_output(cities.rejected_city_responses(parsed_df))
            ),
        )


def parse_watchlist_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Parse the responses for watchlist cities, retaining the raw body only for unusable ones."""
    parsed_df = cities.parse_city_responses(cities.watched(responses, watchlist))
    return parsed_df.withColumn("body", F.when(~F.col("usable"), F.col("body")))


def catalogued_observations(
    station_lists: DataFrame, coupled_rain: bool = True
) -> DataFrame:
    """Convert reading lists to observations, for stations listed in the same response's metadata."""
    readings = stations.with_reading_fields(
        stations.explode_readings(station_lists.filter("known"))
    )
    observations = stations.to_station_observations(readings, coupled_rain)
    return observations.withColumn("extra_fields", stations.extract_unknown_fields())


def classify_station_lists(
    responses: DataFrame, requested_stations: DataFrame
) -> DataFrame:
    """Return each requested station's reading list (``known`` or not) and each non-``readable`` response, in one pass."""
    is_readable = F.col("lists").isNotNull()
    station_lists = stations.parse_station_responses(responses).select(
        "response_id",
        "fetched_at",
        is_readable.alias("readable"),
        F.when(~is_readable, F.col("body")).alias("body"),
        "lists",
    )
    station_lists = station_lists.select("*", F.inline_outer("lists")).drop("lists")
    flagged_df = lookup_join(
        station_lists,
        requested_stations.select("station_id", F.lit(True).alias("wanted")).distinct(),
        "station_id",
        "left",
    )
    return flagged_df.filter(F.col("wanted") | ~F.col("readable")).drop("wanted")


def publish_stations(
    responses: DataFrame,
    requested_stations: DataFrame,
    topic: Topic,
    folder: str,
    period: Period | None = None,
    coupled_rain: bool = True,
) -> None:
    """Publish one message per reading from ``requested_stations``, optionally filtered to a period.

    Responses without readings are quarantined. So are readings whose station is missing from the
    response's metadata, since publishing them would raise alerts with no location.
    """
    with cached(classify_station_lists(responses, requested_stations)) as station_lists:

        def publish() -> None:
            observations = catalogued_observations(
                station_lists.drop("body", "readable"), coupled_rain
            )
            if period:
                observations = observations.filter(period.holds("timestamp"))
            topic.publish(to_messages(observations, "response_id"))

        run_concurrently(
            station_lists.sparkSession,
            publish,
            lambda: unknown_stations_table(folder).replace(
                repartition_side_output(
                    stations.explode_readings(station_lists.filter("not known"))
                )
            ),
            lambda: unreadable_stations_table(folder).replace(
                repartition_side_output(station_lists.filter("not readable"))
            ),
        )


def publish_period(
    readings: DataFrame,
    directory: DataFrame,
    requested_stations: DataFrame,
    period: Period,
    topic: Topic,
) -> DataFrame:
    """Publish and return the observations in the flat export for ``requested_stations`` within ``period``."""
    enriched_df = stations.with_station_name(
        readings.filter(period.holds("dh_utc")),
        stations.filter_by_stations(directory, requested_stations),
    )
    observations = materialize(stations.to_station_observations(enriched_df))
    topic.publish(to_messages(observations, "reading_id"))
    return observations


def republish_archive(observations: DataFrame, topic: Topic) -> None:
    """Replay the deduplicated archive to the topic, to backfill a new consumer."""
    topic.publish(
        to_messages(deduplicate_deliveries(observations, *OBSERVATION_FIELDS), "obs_id")
    )
