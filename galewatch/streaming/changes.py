"""Change feed for the risk job: emits a level only when a message changes it, not on every batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galewatch.operators.columns import explode_records
from galewatch.operators.labels import rank_columns, with_ranks
from galewatch.operators.messages import parse_messages
from galewatch.operators.summary import SummaryRules
from galewatch.schemas import RISK_FIELDS
from galewatch.session import cached
from galewatch.sources.log import BatchLog
from galewatch.streaming.job import StreamJob
from galewatch.streaming.notify import NotifyCallback, RowNotifier

CHANGE_TYPES = {
    "message_id": "bigint",
    "hazard": "string",
    "location": "string",
    "arrived_at": "timestamp",
    "old_level": "string",
    "new_level": "string",
    "alerts": "boolean",
}


def get_first_occurrences(observations: DataFrame, rules: SummaryRules) -> DataFrame:
    """Return the earliest ``arrival`` per location and rank combination. Later ones cannot raise a level.

    There are only a few hundred combinations, so partial aggregation reduces a high-volume location to
    that many rows before the shuffle.
    """
    if rules.drop_unlocated:
        observations = observations.filter(F.col("location").isNotNull())
    grouped = with_ranks(observations, rules.hazards, rules.order).groupBy(
        "location", *rank_columns(rules.hazards)
    )
    return grouped.agg(F.min(F.struct("arrived_at", "message_id")).alias("arrival"))


def detect_level_changes(
    occurrences: DataFrame, previous_changes: DataFrame, rules: SummaryRules
) -> DataFrame:
    """Return the level changes, with their new ``rank``, that ``occurrences`` add to ``previous_changes``.

    ``occurrences`` is the output of `get_first_occurrences`.
    """
    records = (
        {"hazard": F.lit(hazard.name), "rank": F.col(hazard.rank_column)}
        for hazard in rules.hazards
    )
    ranks_df = occurrences.select(
        "location", "arrival", explode_records(*records)
    ).filter(F.col("rank").isNotNull())
    locations_df = occurrences.select(F.col("location").alias("touched"))
    history_df = previous_changes.join(
        locations_df, F.col("location").eqNullSafe(F.col("touched")), "left_semi"
    )
    # Previous changes have a null arrival and sort first, so a late message cannot override them.
    timeline_df = ranks_df.unionByName(
        history_df.select("location", "hazard", "rank"), allowMissingColumns=True
    )
    window = (
        Window.partitionBy("location", "hazard")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    escalations_df = timeline_df.withColumn(
        "old_rank", F.max("rank").over(window)
    ).filter(
        F.col("arrival").isNotNull()
        & (F.col("rank") > F.coalesce("old_rank", F.lit(-1)))
    )

    def to_label(rank_col: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("hazard") == h.name, h.label(rank_col, rules.order))
                for h in rules.hazards
            )
        )

    benign = F.coalesce(
        *(
            F.when(F.col("hazard") == hazard.name, hazard.benign)
            for hazard in rules.hazards
        )
    )
    labels = {
        "old_level": to_label("old_rank"),
        "new_level": to_label("rank"),
        "alerts": to_label("rank") != benign,
    }
    return (
        escalations_df.select("*", "arrival.*")
        .withColumns(labels)
        .select(*CHANGE_TYPES, "rank")
    )


class RiskChangeStream(StreamJob):
    """Appends a row whenever a message sets or changes a summary level, and sends notifications for alerts.

    Messages are processed in arrival order, so if the topic is in that order, the output is independent of
    batch boundaries. Levels only increase, so the table size is bounded by the number of levels per location.
    The table is also the job's only state, so a batch's changes and levels are committed atomically.
    For ``notify``, see `RowNotifier`.
    """

    name = "risk_changes"

    def __init__(
        self,
        folder: str,
        rules: SummaryRules = SummaryRules(),
        notify: NotifyCallback | None = None,
    ):
        super().__init__(folder)
        self.rules = rules
        self.table = BatchLog(
            folder,
            "changes",
            ", ".join([*map(" ".join, CHANGE_TYPES.items()), "rank int"]),
        )
        self.notifier = notify and RowNotifier(
            folder, notify, identity=["message_id", "hazard"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(source, RISK_FIELDS).select(
            "message_id", "arrived_at", *RISK_FIELDS
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(get_first_occurrences(batch, self.rules)) as occurrences_df:
            changes_df = detect_level_changes(
                occurrences_df, self.table.read(spark, before=batch_id), self.rules
            )
            self.table.write_batch(changes_df, batch_id)
        if self.notifier:
            self.notifier(
                self.table.read_batch(spark, batch_id)
                .filter("alerts")
                .select(*CHANGE_TYPES),
                batch_id,
            )

    def levels(self, spark: SparkSession) -> DataFrame:
        """Return the current ``level`` per location and hazard, matching the running summary."""
        return (
            self.table.read(spark)
            .groupBy("location", "hazard")
            .agg(F.max_by("new_level", "rank").alias("level"))
        )
