"""Idempotent jobs that incrementally merge new rows into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.analytics.risk import daily_risk
from galewatch.functions.times import timestamp_literal, utc_day
from galewatch.operators import stations
from galewatch.operators.dedup import (
    get_latest_observations,
    get_latest_readings,
    get_latest_rows,
    cast_readings,
)
from galewatch.operators.labels import label_schema
from galewatch.operators.messages import (
    parse_messages,
    filter_valid_location_and_time,
    parse_timed_observations,
)
from galewatch.operators.summary import SummaryRules, combine_summary_rows, summarize
from galewatch.operators.upserts import KeyedTable, keep_latest_by
from galewatch.schemas import OBSERVATION_FIELDS, RISK_FIELDS, observation_schema
from galewatch.sources.store import Table, collect_partition_values, shard

_ARCHIVED_FIELDS = [name for name in OBSERVATION_FIELDS if name != "timestamp"]
STORED_MEASURES = (
    "temperature",
    "pression",
    "humidite",
    "point_de_rosee",
    "vent_moyen",
    "pluie_3h",
    "pluie_1h",
)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("observed_at"))


class ObservationArchive:
    """Observations keyed by location and timestamp, partitioned by day. Only a later arrival overwrites a row."""

    def __init__(self, folder: str):
        self.table = KeyedTable(
            folder,
            "observations",
            f"{observation_schema(_ARCHIVED_FIELDS)}, observed_at timestamp, arrived_at timestamp, day date",
            keys=("location", "observed_at"),
            partition="day",
            resolve=keep_latest_by("arrived_at"),
        )

    def load(self, observations: DataFrame) -> None:
        self.table.load(_with_day(get_latest_observations(observations)))

    def merge(self, messages: DataFrame, merge_name: str) -> None:
        """Upsert the latest message per location and timestamp, recording ``merge_name`` on changed rows."""
        incoming_df = parse_timed_observations(messages, OBSERVATION_FIELDS)
        incoming_df = incoming_df.select(
            *_ARCHIVED_FIELDS, "observed_at", "arrived_at", "message_id"
        )
        updates = get_latest_rows(
            incoming_df, self.table.keys, ["arrived_at", "message_id"]
        )
        self.table.upsert(_with_day(updates), merge_name)


class ReadingArchive:
    """Typed readings keyed by station and timestamp, partitioned by day. Only a later fetch overwrites a row."""

    def __init__(self, folder: str):
        measures_ddl = ", ".join(f"{name} double" for name in STORED_MEASURES)
        self.table = KeyedTable(
            folder,
            "readings",
            f"station_id string, observed_at timestamp, {measures_ddl}, received_at timestamp, day date",
            keys=("station_id", "observed_at"),
            partition="day",
            resolve=keep_latest_by("received_at"),
        )

    def load(self, readings: DataFrame) -> None:
        latest_readings = get_latest_readings(readings, *STORED_MEASURES)
        self.table.load(
            _with_day(latest_readings.withColumnRenamed("loaded_at", "received_at"))
        )

    def merge(self, responses: DataFrame, merge_name: str) -> None:
        """Upsert the most recently fetched reading per station and timestamp, including unnamed stations."""
        order_columns = ["fetched_at", "response_id", "position"]
        incoming_df = cast_readings(
            stations.flatten_responses(responses), STORED_MEASURES
        )
        updates = get_latest_rows(
            incoming_df.select(*self.table.keys, *STORED_MEASURES, *order_columns),
            self.table.keys,
            order_columns,
        )
        self.table.upsert(
            _with_day(updates.withColumnRenamed("fetched_at", "received_at")),
            merge_name,
        )


class StoredSummary:
    """A risk summary that is updated incrementally from new messages, without rescanning the archive."""

    def __init__(
        self, folder: str, rules: SummaryRules = SummaryRules(), shards: int = 8
    ):
        self.rules, self.shards = rules, shards
        self.table = KeyedTable(
            folder,
            "summary",
            f"{rules.schema}, shard int",
            keys=("location",),
            partition="shard",
            resolve=partial(combine_summary_rows, rules=rules),
        )

    def load(self, observations: DataFrame) -> None:
        self.table.load(self._summary(observations))

    def merge(self, messages: DataFrame, merge_name: str) -> None:
        self.table.upsert(
            self._summary(parse_messages(messages, RISK_FIELDS)), merge_name
        )

    def _summary(self, observations: DataFrame) -> DataFrame:
        return summarize(observations, self.rules).withColumn(
            "shard", shard("location", self.shards)
        )


def daily_risk_table(folder: str) -> Table:
    """Return the table maintained by `refresh_daily_risk`."""
    return Table(
        folder,
        "daily_risk",
        f"location string, day date, observations bigint, {label_schema()}",
        ("day",),
    )


def build_day_filter(
    timestamp: Column, days: Sequence[str], max_ranges: int = 64
) -> Column:
    """Build a pushdown-friendly predicate for timestamp strings that start with one of the sorted ``days``.

    Consecutive days are merged into one range. Beyond ``max_ranges``, the smallest gaps are scanned as well.
    """
    ordinals = [date.fromisoformat(max(day, "0001-01-01")).toordinal() for day in days]
    largest_gap_indices = sorted(
        range(1, len(days)), key=lambda i: ordinals[i - 1] - ordinals[i]
    )[: max_ranges - 1]
    boundaries = sorted(
        [
            0,
            *(i for i in largest_gap_indices if ordinals[i] - ordinals[i - 1] > 1),
            len(days),
        ]
    )
    range_filters = (
        timestamp.between(days[start], f"{days[end - 1]} 23:59:59")
        for start, end in pairwise(boundaries)
    )
    return reduce(or_, range_filters) & F.left(timestamp, F.lit(10)).isin(*days)


def refresh_daily_risk(
    observations: DataFrame,
    folder: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> list[str]:
    """Recompute the day partitions that received observations at or after ``since``, and return those days.

    Only rows that arrived before ``until`` are included. A late correction can lower a day's level,
    so each affected day is rebuilt from all of its rows. Other partitions are not rewritten, and the
    scan skips row groups whose timestamps fall outside the affected days.
    """
    if until:
        observations = observations.filter(
            F.col("arrived_at") < timestamp_literal(until)
        )
    new_observations = (
        observations.filter(F.col("arrived_at") >= timestamp_literal(since))
        if since
        else observations
    )
    affected_days = collect_partition_values(
        _with_day(filter_valid_location_and_time(new_observations)), "day"
    )
    if affected_days:
        day_filter = build_day_filter(F.col("timestamp"), affected_days)
        daily_risk_table(folder).replace_partitions(
            daily_risk(observations.filter(day_filter))
        )
    return affected_days
