"""Streaming risk jobs that aggregate the topic into a running summary per location and derive alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from galewatch.functions.hazards import HUMIDITY_HAZARD, FROST, GUST, HEAT
from galewatch.functions.measures import parse_plain_decimal
from galewatch.functions.times import parse_timestamp
from galewatch.operators import stations
from galewatch.operators.labels import (
    max_rank_aggregates,
    label_schema,
    ranks_to_labels,
    with_ranks,
)
from galewatch.operators.messages import parse_messages
from galewatch.operators.summary import ALERT_SCHEMA, SummaryRules, alerts, summarize
from galewatch.schemas import RISK_FIELDS, TABLE_SCHEMAS
from galewatch.session import materialize
from galewatch.sources.log import BatchLog
from galewatch.sources.store import SnapshotTable, repartition_side_output
from galewatch.streaming.job import StreamJob

BatchHandler = Callable[[DataFrame, int], None]

CONSOLE_ROWS = 100


def to_console(rows: DataFrame, batch_id: int) -> None:
    """Print the first rows of a batch. The full output is available in the job's table."""
    print(f"Batch {batch_id}")
    rows.show(CONSOLE_ROWS, truncate=False)


def for_each_row(notify: Callable[[Row], None]) -> BatchHandler:
    """Return a batch handler that calls ``notify`` on the executors for every row.

    The calls are repeated if a batch is replayed. See also `RowNotifier`.
    """
    return lambda rows, batch_id: rows.foreach(notify)


class RiskSummaryStream(StreamJob):
    """Maintains one row per location and emits the full summary after every batch.

    There is no watermark, so late messages are always included and state never expires. The rows
    overwrite ``table`` and are then passed to ``handler``, if provided.
    """

    name = "risk_summary"
    output_mode = "complete"

    def __init__(
        self,
        folder: str,
        rules: SummaryRules = SummaryRules(),
        handler: BatchHandler | None = None,
    ):
        super().__init__(folder)
        self.rules, self.handler = rules, handler

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(
            self.folder, "summary", f"{self.rules.schema}, messages bigint"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return summarize(
            parse_messages(source, RISK_FIELDS),
            self.rules,
            F.count("*").alias("messages"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(batch)
        if self.handler:
            self.handler(self.table.read(batch.sparkSession), batch_id)


class RiskAlertStream(RiskSummaryStream):
    """Emits all current alerts after every batch instead of the underlying summary."""

    name = "risk_alerts"

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.folder, "alerts", ALERT_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return alerts(super().transform(source), self.rules.hazards)


STATION_HAZARDS = (HEAT, FROST, GUST, HUMIDITY_HAZARD)


class StationRiskStream(StreamJob):
    """Tracks the most severe levels per station id, so that stations sharing a name are not merged.

    Readings are aggregated to one row per station before the directory join, which avoids skew from
    high-volume stations. If a station is added to the directory later, its earlier readings are included.
    """

    name = "station_risk"
    output_mode = "complete"

    def __init__(self, folder: str, directory: DataFrame):
        super().__init__(folder)
        self.directory = directory
        label_fields = label_schema(STATION_HAZARDS)
        schema = f"station_id string, name string, readings bigint, last_reading timestamp, {label_fields}"
        self.table = SnapshotTable(folder, "stations", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        measures = {
            "temperature": parse_plain_decimal("temperature"),
            "vent": parse_plain_decimal("vent_moyen"),
        }
        max_ranks_df = (
            with_ranks(source.withColumns(measures), STATION_HAZARDS)
            .groupBy("station_id")
            .agg(
                F.count("*").alias("readings"),
                F.max(parse_timestamp("dh_utc")).alias("last_reading"),
                *max_rank_aggregates(STATION_HAZARDS),
            )
        )
        return ranks_to_labels(max_ranks_df, STATION_HAZARDS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize first: state is committed only by an action that fully consumes every partition.
        self.table.replace(
            stations.with_station_name(materialize(batch), self.directory)
        )


class UnknownStationStream(StreamJob):
    """Writes the side output of `StationRiskStream`: raw readings with no matching directory entry."""

    name = "unknown_stations"

    def __init__(self, folder: str, directory: DataFrame):
        super().__init__(folder)
        self.directory = directory
        self.table = BatchLog(folder, "readings", TABLE_SCHEMAS["station_readings"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_batch(
            repartition_side_output(stations.unmatched_readings(batch, self.directory)),
            batch_id,
        )


def create_station_risk_jobs(
    folder: str, directory: DataFrame
) -> tuple[StationRiskStream, UnknownStationStream]:
    """Create the jobs for matched and unmatched readings. Run both on the same source to cover every reading."""
    return StationRiskStream(f"{folder}/listed", directory), UnknownStationStream(
        f"{folder}/unknown", directory
    )
