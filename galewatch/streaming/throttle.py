"""Alert throttling: notify on a new or escalated hazard, and otherwise at most once per quiet period.

A live micro-batch is shorter than the quiet period. Only a few of a key's alerts can then be sent (the first of
each severity before and after its quiet period ends), so the key is resolved from a single aggregated row.

During catch-up, a key's alerts span a longer time. Most keys still have few alerts, so after a count check
they are collected into one row and scanned in order.

Only hot keys need successor chains, which no task has to hold in full. The next notification depends only on
the previous one: it is the next alert that is more severe or falls after the quiet period. Every alert's
successor can therefore be computed in parallel, over balanced slices of the timeline, and the notifications are
the chain of successors from a key's start. Pointer jumping traverses it in O(log n) joins for a chain of length n.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from galewatch.functions.hazards import HAZARDS
from galewatch.functions.times import HOUR
from galewatch.operators import series
from galewatch.operators.columns import explode_records
from galewatch.operators.dedup import get_latest_rows
from galewatch.operators.joins import lookup_join
from galewatch.operators.labels import level, unpivot_hazards, with_ranks
from galewatch.operators.messages import parse_messages
from galewatch.schemas import RISK_FIELDS
from galewatch.session import discard, materialize, stage_as_table
from galewatch.sources.log import BatchLog
from galewatch.streaming.job import StreamJob

THROTTLE_KEYS = ["location", "hazard"]
SENT_SCHEMA = "location string, hazard string, arrived_at timestamp, message_id bigint, severity int"
SEVERITIES = range(max(len(hazard.levels) for hazard in HAZARDS) - 1)
# Maximum number of alerts collected into one row, which is about 330 KB at this limit.
MAX_SCAN_ALERTS = 2**13

_ALERT_FIELDS = ("arrived_at", "message_id", "severity")
_NOTIFICATIONS_TYPE = "array<struct<alert: struct<arrived_at: timestamp, message_id: bigint, severity: int>, reason: string>>"
_ALERT_ID_COLUMNS = [*THROTTLE_KEYS, *_ALERT_FIELDS]


def _to_nodes(df: DataFrame) -> DataFrame:
    return df.select(
        F.struct(*THROTTLE_KEYS).alias("key"), F.struct(*_ALERT_FIELDS).alias("alert")
    )


def _is_due(alert: Column, previous: Column, quiet_seconds: int) -> Column:
    return (
        F.unix_micros(alert["arrived_at"]) - F.unix_micros(previous["arrived_at"])
        >= quiet_seconds * 1_000_000
    )


def _scan_alerts(alerts: Column | str, last_sent: Column, quiet_seconds: int) -> Column:
    """Scan a sorted array of alerts following ``last_sent`` and return each notification's ``alert`` and ``reason``."""

    def append_if_notifiable(sent: Column, alert: Column) -> Column:
        previous = F.coalesce(F.try_element_at(sent, F.lit(-1))["alert"], last_sent)
        reason = F.when(previous.isNull(), "first").when(
            alert["severity"] > previous["severity"], "escalation"
        )
        reason = reason.when(_is_due(alert, previous, quiet_seconds), "reminder")
        notification = F.struct(alert.alias("alert"), reason.alias("reason"))
        return F.when(reason.isNull(), sent).otherwise(
            F.concat(sent, F.array(notification))
        )

    return F.aggregate(
        alerts, F.array().cast(_NOTIFICATIONS_TYPE), append_if_notifiable
    )


def _throttle_by_scan(nodes: DataFrame, quiet_seconds: int) -> DataFrame:
    """Return the notifications for keys whose alerts are known to fit in a single row."""
    already_sent, alert = F.col("old"), F.col("alert")
    alerts_by_key = nodes.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(~already_sent, alert))).alias("alerts"),
        F.max(F.when(already_sent, alert)).alias("last"),
    )
    return alerts_by_key.select(
        "key.*", F.inline(_scan_alerts("alerts", F.col("last"), quiet_seconds))
    ).select(*THROTTLE_KEYS, "alert.*", "reason")


def _find_successors(
    nodes: DataFrame, quiet_seconds: int, rows_per_slice: int
) -> DataFrame:
    """Pair each ``alert`` with the ``next`` one to send if it were sent. Alerts with no successor are omitted."""
    arrival_micros = F.unix_micros("alert.arrived_at")
    events = (
        {"at": arrival_micros, "due": F.lit(False)},
        {"at": arrival_micros + quiet_seconds * 1_000_000, "due": F.lit(True)},
    )
    timeline = nodes.select("key", "alert", explode_records(*events)).withColumn(
        "real", ~F.col("due")
    )
    sliced = series.assign_balanced_slices(
        timeline, "key", ["at", "real", "alert"], rows_per_slice
    )

    above_severity = {
        f"above_{k}": F.when(
            F.col("real") & (F.col("alert.severity") > k), F.col("alert")
        )
        for k in SEVERITIES
    }
    later_frame = (Window.unboundedPreceding, -1)
    later_slices_window = (
        Window.partitionBy("key").orderBy(F.desc("slice")).rowsBetween(*later_frame)
    )
    first_in_later_slices = (
        sliced.groupBy("key", "slice")
        .agg(*(F.min(value).alias(name) for name, value in above_severity.items()))
        .select(
            "key",
            "slice",
            *(
                F.min(name).over(later_slices_window).alias(name)
                for name in above_severity
            ),
        )
    )
    within_slice_window = (
        Window.partitionBy("key", "slice")
        .orderBy(*map(F.desc, ("at", "real", "alert")))
        .rowsBetween(*later_frame)
    )
    next_by_severity = F.array(
        *(
            F.coalesce(F.min(value).over(within_slice_window), name)
            for name, value in above_severity.items()
        )
    )
    candidate = F.get(
        next_by_severity, F.when(F.col("due"), 0).otherwise(F.col("alert.severity"))
    )
    candidates = sliced.join(first_in_later_slices, ["key", "slice"]).select(
        "key", "alert", candidate.alias("next")
    )
    return (
        candidates.filter(F.col("next").isNotNull())
        .groupBy("key", "alert")
        .agg(F.min("next").alias("next"))
    )


def _throttle_by_successors(
    nodes: DataFrame, quiet_seconds: int, rows_per_slice: int
) -> DataFrame:
    """Return the notifications for keys with any number of alerts, using pointer jumping."""
    start_nodes = nodes.groupBy("key").agg(
        F.min("alert").alias("alert"), F.max("old").alias("old")
    )
    successors = stage_as_table(_find_successors(nodes, quiet_seconds, rows_per_slice))

    # ``reached`` marks rows known to be on the chain. Each iteration doubles how far ahead ``next`` points.
    reached_starts = start_nodes.select("key", "alert", F.lit(True).alias("reached"))
    pointers = stage_as_table(successors.join(reached_starts, ["key", "alert"], "left"))
    while not (
        frontier := pointers.filter(F.col("reached") & F.col("next").isNotNull())
    ).isEmpty():
        newly_reached = frontier.select(
            "key", F.col("next").alias("alert"), F.lit(True).alias("arrived")
        )
        next_hops = (
            pointers.filter(F.col("next").isNotNull())
            .select("key", "alert", "next")
            .toDF("key", "next", "beyond")
        )
        doubled = lookup_join(
            pointers.join(newly_reached, ["key", "alert"], "left"),
            next_hops,
            ["key", "next"],
            "left",
        ).select(
            "key",
            "alert",
            F.col("beyond").alias("next"),
            F.coalesce("reached", "arrived").alias("reached"),
        )
        pointers = stage_as_table(doubled, replaces=pointers)

    reason = F.when(
        F.col("next.severity") > F.col("alert.severity"), "escalation"
    ).otherwise("reminder")
    chain_edges = successors.join(
        pointers.filter("reached"), ["key", "alert"], "left_semi"
    )
    follow_ups = chain_edges.select("key.*", "next.*", reason.alias("reason"))
    sent = materialize(
        follow_ups.union(
            start_nodes.filter(~F.col("old")).select("key.*", "alert.*", F.lit("first"))
        )
    )
    discard(successors)
    discard(pointers)
    return sent


def throttle_alerts(
    alerts: DataFrame,
    last_sent: DataFrame,
    quiet_seconds: int,
    rows_per_slice: int = series.ROWS_PER_SLICE,
    max_scan_alerts: int = MAX_SCAN_ALERTS,
) -> DataFrame:
    """Return the alerts to send, each with its ``reason``, given each key's last notification before them.

    Neither ``rows_per_slice`` nor ``max_scan_alerts`` affects the result.
    """
    if quiet_seconds <= 0:
        raise ValueError("the quiet period must be positive")
    last_sent_nodes = _to_nodes(last_sent).withColumn("old", F.lit(True))
    nodes = (
        _to_nodes(alerts).withColumn("old", F.lit(False)).unionByName(last_sent_nodes)
    )
    hot_keys = stage_as_table(
        nodes.groupBy("key")
        .count()
        .filter(F.col("count") > max_scan_alerts)
        .select("key")
    )
    sent = _throttle_by_scan(
        lookup_join(nodes, hot_keys, "key", "left_anti"), quiet_seconds
    )
    if not hot_keys.isEmpty():
        sent = sent.union(
            _throttle_by_successors(
                lookup_join(nodes, hot_keys, "key", "left_semi"),
                quiet_seconds,
                rows_per_slice,
            )
        )
    sent = materialize(sent)
    discard(hot_keys)
    return sent


def _classify_keys(alerts_with_last_sent: DataFrame, quiet_seconds: int) -> DataFrame:
    """Return each key's number of ``alerts`` and the processing ``path`` that resolves them.

    The path is ``overtaken`` if the earliest alert, ``since``, is not after the ``last`` one sent. Otherwise it is
    ``lasting`` if the alerts span a quiet period, and ``brief`` if not. ``sends`` is only valid for ``brief`` keys,
    where it holds the notifications.
    """
    alert = F.struct(*_ALERT_FIELDS)
    last_sent = F.col("last")
    bucket = 2 * (F.col("severity") - 1) + _is_due(
        alert, last_sent, quiet_seconds
    ).eqNullSafe(True).cast("int")
    first_per_bucket = (
        F.min(F.when(F.col("kind") == bucket_id, alert))
        for bucket_id in range(2 * len(SEVERITIES))
    )
    key_stats = (
        alerts_with_last_sent.withColumn("kind", bucket)
        .groupBy(*THROTTLE_KEYS, "last")
        .agg(
            F.sort_array(F.array_compact(F.array(*first_per_bucket))).alias("firsts"),
            F.max(alert).alias("latest"),
            F.min(F.when(alert <= last_sent, alert)).alias("since"),
            F.count("*").alias("alerts"),
        )
    )
    spans_quiet_period = _is_due(F.col("latest"), F.get("firsts", 0), quiet_seconds)
    path = (
        F.when(F.col("since").isNotNull(), "overtaken")
        .when(spans_quiet_period, "lasting")
        .otherwise("brief")
    )
    return key_stats.select(
        *THROTTLE_KEYS,
        "alerts",
        "since",
        path.alias("path"),
        _scan_alerts("firsts", last_sent, quiet_seconds).alias("sends"),
    )


def _latest(sent: DataFrame) -> DataFrame:
    """Return the latest notification per key. A later batch takes precedence, even if its last alert is earlier."""
    return get_latest_rows(
        sent, THROTTLE_KEYS, ["settled_in", "arrived_at", "message_id"]
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return get_latest_rows(revisions, _ALERT_ID_COLUMNS, ["settled_in"])


class AlertThrottleStream(StreamJob):
    """Appends the first alert, each escalation, and a reminder after ``quiet_seconds`` to an ``outbox``.

    Messages are evaluated in arrival order, regardless of delivery order and batch boundaries. If an alert is
    delivered after a later one was sent, e.g. from a lagging partition, its location and hazard are recomputed
    from that alert onward. The job stores ``suppressed`` alerts for this purpose and reads them only in that case.

    The outbox is append-only and receives each alert at most once. If an entry's reason later changes, or it
    should not have been sent, the correction is written to ``revisions``. `standing` applies these corrections.
    """

    name = "alert_throttle"

    def __init__(self, folder: str, quiet_seconds: int = 6 * HOUR):
        super().__init__(folder)
        self.quiet = quiet_seconds
        versioned_schema = f"{SENT_SCHEMA}, settled_in bigint"
        self.outbox = BatchLog(
            folder, "outbox", f"{SENT_SCHEMA}, level string, reason string"
        )
        self.suppressed = BatchLog(folder, "suppressed", SENT_SCHEMA)
        self.revisions = BatchLog(
            folder,
            "revisions",
            f"{versioned_schema}, new_reason string",
            _get_latest_revisions,
        )
        self.last_sent = BatchLog(folder, "last_sent", versioned_schema, _latest)

    def standing(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the outbox with revisions applied: the notifications that in-order delivery would have produced."""
        entries = self.outbox.read(spark, before).join(
            self.revisions.read(spark, before), _ALERT_ID_COLUMNS, "left"
        )
        reason = F.when(F.col("settled_in").isNull(), F.col("reason")).otherwise(
            F.col("new_reason")
        )
        return entries.select(
            *_ALERT_ID_COLUMNS, "level", reason.alias("reason")
        ).filter(F.col("reason").isNotNull())

    def transform(self, source: DataFrame) -> DataFrame:
        messages = parse_messages(source, RISK_FIELDS).filter(
            F.col("location").isNotNull()
        )
        return unpivot_hazards(
            with_ranks(messages), "location", "arrived_at", "message_id"
        ).filter("severity > 0")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stage as a table instead of caching, so that joins are planned from the batch's actual size.
        batch = stage_as_table(batch)
        all_last_sent = self.last_sent.read(spark, before=batch_id)
        last_sent = all_last_sent.join(
            batch.select(*THROTTLE_KEYS).distinct(), THROTTLE_KEYS, "left_semi"
        )
        classified_keys, metrics = self._sorted_keys(batch, last_sent)
        sent = (
            classified_keys.filter("path = 'brief'")
            .select(*THROTTLE_KEYS, F.inline("sends"))
            .select(*THROTTLE_KEYS, "alert.*", "reason")
        )
        if metrics.get("lasting"):
            long_span_keys = classified_keys.filter("path = 'lasting'")
            alerts, previous_sent = (
                materialize(lookup_join(df, long_span_keys, THROTTLE_KEYS, "left_semi"))
                for df in (batch, last_sent)
            )
            sent = sent.unionByName(throttle_alerts(alerts, previous_sent, self.quiet))
        last_sent_updates = sent.select(_ALERT_ID_COLUMNS)
        if metrics.get("overtaken_from") is not None:
            out_of_order_keys = classified_keys.filter("path = 'overtaken'").select(
                *THROTTLE_KEYS, "since"
            )
            new_notifications, chain_tails = self._settle_again(
                batch, out_of_order_keys, metrics["overtaken_from"], batch_id
            )
            sent = sent.unionByName(new_notifications)
            last_sent_updates = last_sent_updates.union(chain_tails)
        self.outbox.write_batch(sent.select("*", level()), batch_id)
        self.last_sent.write_batch(
            last_sent_updates.withColumn("settled_in", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        if metrics.get("suppressing"):
            unsent = batch.join(
                self.outbox.read_batch(spark, batch_id), _ALERT_ID_COLUMNS, "left_anti"
            )
            self.suppressed.write_batch(unsent, batch_id)
        discard(batch)
        discard(classified_keys)

    def _sorted_keys(
        self, batch: DataFrame, last_sent: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the staged output of `_classify_keys` and observed metrics that tell which further steps to run."""
        alert = F.struct(*_ALERT_FIELDS)
        observation = Observation()
        path = F.col("path")
        alerts_with_last_sent = lookup_join(
            batch,
            last_sent.select(*THROTTLE_KEYS, alert.alias("last")),
            THROTTLE_KEYS,
            "left",
        )
        classified_keys = _classify_keys(alerts_with_last_sent, self.quiet).observe(
            observation,
            F.count_if(path == "lasting").alias("lasting"),
            F.count_if((path != "brief") | (F.col("alerts") > F.size("sends"))).alias(
                "suppressing"
            ),
            F.min(F.unix_micros("since.arrived_at")).alias("overtaken_from"),
        )
        return stage_as_table(classified_keys), observation.get

    def _settle_again(
        self,
        batch: DataFrame,
        out_of_order_keys: DataFrame,
        earliest_micros: int,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute each key from its ``since`` alert onward and write the resulting revisions.

        Returns the notifications missing from the outbox, and the tail of each key's notification chain.
        No ``since`` precedes ``earliest_micros``, so older row groups of suppressed alerts are skipped.
        """
        spark = batch.sparkSession
        is_affected = F.struct(*_ALERT_FIELDS) >= F.col("since")
        outbox, suppressed = (
            table.read(spark, before=batch_id)
            for table in (self.outbox, self.suppressed)
        )
        is_recent = F.col("arrived_at") >= F.timestamp_micros(F.lit(earliest_micros))
        recent_alerts = reduce(
            DataFrame.union,
            (df.select(_ALERT_ID_COLUMNS) for df in (batch, outbox, suppressed)),
        ).filter(is_recent)
        alerts = materialize(
            lookup_join(recent_alerts, out_of_order_keys, THROTTLE_KEYS)
            .filter(is_affected)
            .select(_ALERT_ID_COLUMNS)
            .distinct()
        )
        current = materialize(
            lookup_join(
                self.standing(spark, before=batch_id), out_of_order_keys, THROTTLE_KEYS
            )
        )
        last_unaffected = get_latest_rows(
            current.filter(~is_affected), THROTTLE_KEYS, ["arrived_at", "message_id"]
        ).select(_ALERT_ID_COLUMNS)
        recomputed = throttle_alerts(alerts, last_unaffected, self.quiet)

        outbox_ids = outbox.filter(is_recent).select(_ALERT_ID_COLUMNS)
        new_reasons = recomputed.join(
            outbox_ids, _ALERT_ID_COLUMNS, "left_semi"
        ).withColumnRenamed("reason", "new_reason")
        compared = current.filter(is_affected).join(
            new_reasons, _ALERT_ID_COLUMNS, "full"
        )
        revised = compared.filter(~F.col("reason").eqNullSafe(F.col("new_reason")))
        self.revisions.write_batch(
            revised.withColumn("settled_in", F.lit(batch_id).cast("bigint")), batch_id
        )
        return recomputed.join(
            outbox_ids, _ALERT_ID_COLUMNS, "left_anti"
        ), last_unaffected.union(recomputed.select(_ALERT_ID_COLUMNS))
