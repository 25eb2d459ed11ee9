"""Streaming jobs for the city and station feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.jobs.feeds import REJECTED_CITY_SCHEMA, parse_watchlist_responses
from galewatch.operators import cities, stations
from galewatch.operators.messages import to_messages
from galewatch.schemas import TABLE_SCHEMAS
from galewatch.session import cached
from galewatch.sources.log import BatchLog
from galewatch.sources.store import repartition_side_output
from galewatch.sources.topics import Topic
from galewatch.streaming.job import StreamJob, get_query_id


class CityFeedStream(StreamJob):
    """Publishes poll responses for watchlist cities as they arrive, and quarantines the failed ones.

    Each publish uses an idempotency key built from the batch id and the query id, which is stable for the
    lifetime of the checkpoint. A folder-backed topic can therefore detect a replayed batch without mistaking
    a new job's batch with the same id for one.
    """

    name = "city_feed"

    def __init__(self, folder: str, watchlist: DataFrame, topic: Topic):
        super().__init__(folder)
        self.watchlist, self.topic = watchlist, topic
        self.rejected = BatchLog(
            folder, "rejected_city_responses", REJECTED_CITY_SCHEMA
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_watchlist_responses(batch, self.watchlist)) as parsed_df:
            messages_df = to_messages(
                cities.city_observations(parsed_df), "response_id"
            )
            self.topic.publish(
                messages_df,
                f"{self.name}-{get_query_id(batch.sparkSession)}-{batch_id}",
            )
            self.rejected.write_batch(
                repartition_side_output(cities.rejected_city_responses(parsed_df)),
                batch_id,
            )


class StationFeedStream(StreamJob):
    """Publishes readings as they arrive, enriched from a station directory that can change while the job runs.

    The directory's ``entries`` are a second stream, so a new entry triggers a batch on its own, and a
    replayed batch sees the same directory as its first attempt. A reading that matches a station is published
    with status ``direct`` and the station's latest name. An unmatched reading is buffered in raw form and
    published with status ``released`` by the batch that adds its station. Later entries do not rename readings
    that were already published. Idempotency keys are built as in `CityFeedStream`.
    """

    name = "station_feed"

    def __init__(self, folder: str, entries: DataFrame, topic: Topic):
        super().__init__(folder)
        self.entries, self.topic = entries, topic
        self.directory = BatchLog(
            folder,
            "directory",
            "station_id string, entry_id bigint, name string",
            self._newest,
        )
        self.published = BatchLog(
            folder, "published", "reading_id bigint, station_id string, status string"
        )

    @staticmethod
    def _newest(entries: DataFrame) -> DataFrame:
        return stations.get_latest_entries(entries, "name")

    def _waiting(self, directory: DataFrame) -> BatchLog:
        """Return the log of readings pending as of ``directory``. Compaction drops those already released."""
        filter_unmatched = partial(stations.unmatched_readings, directory=directory)
        return BatchLog(
            self.folder, "held", TABLE_SCHEMAS["station_readings"], filter_unmatched
        )

    def held(self, spark: SparkSession) -> DataFrame:
        """Return the raw readings whose station is not yet in the directory."""
        return self._waiting(self.directory.read(spark)).read(spark)

    def transform(self, source: DataFrame) -> DataFrame:
        entries_df = self.entries.select(
            F.struct(*self.directory.columns).alias("entry")
        )
        return source.unionByName(entries_df, allowMissingColumns=True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Join station names once for all three outputs, and again only if the batch updates the directory."""
        spark = batch.sparkSession
        is_reading = F.col("entry").isNull()
        directory = self.directory.read(spark, before=batch_id)
        pending_log = self._waiting(directory)
        with cached(stations.with_station_name(batch, directory, "left")) as joined_df:
            direct_df = joined_df.filter(is_reading).withColumn(
                "status", F.lit("direct")
            )
            entries_df = joined_df.filter(~is_reading).select("entry.*")
            if entries_df.isEmpty():
                self._deliver(direct_df, pending_log, batch_id)
                return
            self.directory.write_batch(self._newest(entries_df), batch_id)
            released_df = stations.filter_by_stations(
                pending_log.read(spark, before=batch_id), entries_df
            )
            released_df = released_df.withColumn("status", F.lit("released"))
            readings_df = direct_df.select(released_df.columns).unionByName(released_df)
            with cached(
                stations.with_station_name(
                    readings_df, self.directory.read(spark), "left"
                )
            ) as enriched_df:
                self._deliver(enriched_df, pending_log, batch_id)

    def _deliver(
        self, readings: DataFrame, pending_log: BatchLog, batch_id: int
    ) -> None:
        """Publish and log the readings that matched a station, and buffer the unmatched ones."""
        is_matched = F.col("entry_id").isNotNull()
        messages_df = to_messages(
            stations.to_station_observations(readings.filter(is_matched)), "reading_id"
        )
        self.topic.publish(
            messages_df, f"{self.name}-{get_query_id(readings.sparkSession)}-{batch_id}"
        )
        self.published.write_batch(readings.filter(is_matched), batch_id)
        pending_log.write_batch(
            repartition_side_output(readings.filter(~is_matched)), batch_id
        )
