"""Repair and replay quarantined messages so that their hazards still reach the risk job.

Two producer errors are recoverable without data loss: a reading that was sent raw because its station
was unknown at the time, and a number that was sent as a quoted string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.analytics.quality import OK, with_validation_status
from galewatch.functions.documents import as_text, members, decode_utf8
from galewatch.functions.measures import parse_plain_decimal
from galewatch.functions.times import utc_day
from galewatch.jobs.backfills import quarantine_table
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.labels import level, unpivot_hazards, with_ranks
from galewatch.operators.messages import (
    parse_messages,
    filter_valid_location_and_time,
    to_messages,
)
from galewatch.operators.stations import with_station_name
from galewatch.schemas import FLOAT_FIELDS, OBSERVATION_FIELDS, RISK_FIELDS
from galewatch.sources.outbox import Outbox
from galewatch.sources.store import write_table
from galewatch.sources.topics import Topic

_MEASURES = (*FLOAT_FIELDS, "vent_moyen")


def _parse_json_number(written: Column) -> Column:
    """Parse a JSON number, or a JSON string containing a plain decimal, as a float."""
    text = as_text(written)
    return F.when(
        written.rlike(r"^[-\d]") | parse_plain_decimal(text).isNotNull(),
        text.try_cast("float"),
    )


def repair_messages(messages: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the repaired observation fields and their validation ``verdict`` to each message.

    A message with no location and a string ``id_station`` is treated as a raw reading. Its location is the
    station's current name, falling back to the id, and its time and wind come from ``dh_utc`` and
    ``vent_moyen``, even if those are missing. Quoted plain decimals are then cast to numbers. All other
    values are unchanged, and messages that are not JSON objects get null fields.
    """
    raw_fields = F.col("written")
    station_id = F.col("station_id")
    parsed = with_columns_no_pushdown(
        parse_messages(messages),
        written=F.when(
            F.col("readable"), F.map_from_entries(members(decode_utf8("value")))
        ),
    )
    is_raw = F.col("location").isNull() & raw_fields["id_station"].startswith('"')
    typed = with_columns_no_pushdown(
        parsed,
        station_id=F.when(is_raw, as_text(raw_fields["id_station"])),
        dh_utc=as_text(raw_fields["dh_utc"]),
        numbers=F.transform(
            F.array(*(raw_fields[name] for name in _MEASURES)), _parse_json_number
        ),
    )
    measures = {name: F.col("numbers")[index] for index, name in enumerate(_MEASURES)}
    repaired = with_station_name(typed.drop("written"), directory, "left").withColumns(
        {
            **measures,
            "location": F.coalesce("location", "name", station_id),
            "timestamp": F.when(station_id.isNull(), F.col("timestamp")).otherwise(
                F.col("dh_utc")
            ),
            "vent": F.when(station_id.isNull(), measures["vent"]).otherwise(
                measures["vent_moyen"]
            ),
        }
    )
    return with_validation_status(repaired).select(
        *messages.columns, "verdict", *OBSERVATION_FIELDS
    )


def replay_quarantine(
    quarantine: DataFrame, directory: DataFrame, topic: Topic, folder: str
) -> DataFrame:
    """Publish the quarantined messages that are valid after repair, and return the outcome for every message.

    Invalid messages are kept, raw and with their new verdict, in the quarantine table in ``folder``, which can
    itself be replayed. An outbox in the same folder makes reruns idempotent: no message is published twice.
    """
    repairs = repair_messages(
        quarantine.withColumnRenamed("verdict", "rejected_as"), directory
    )
    repairs = write_table(repairs, folder, "repairs")
    is_valid = F.col("verdict") == OK
    Outbox(folder, "replayed", topic).publish_new(
        to_messages(repairs.filter(is_valid), "message_id")
    )
    quarantine_table(folder).replace(repairs.filter(~is_valid))
    return repairs


def recovered_risks(accepted: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return each location, day and hazard whose severity is raised by the ``replayed`` observations.

    ``old_level`` is the highest level among the originally ``accepted`` observations, or null if the day had none.
    ``new_level`` is the highest among the replayed ones, and is always an alert level. ``alerting`` counts the
    replayed observations that show the hazard.
    """
    is_late = F.col("late")
    severity = F.col("severity")
    combined = accepted.select(*RISK_FIELDS, F.lit(False).alias("late")).union(
        replayed.select(*RISK_FIELDS, F.lit(True))
    )
    ranked = with_ranks(filter_valid_location_and_time(combined)).withColumn(
        "day", utc_day("observed_at")
    )
    daily_severity = (
        unpivot_hazards(ranked, "location", "day", "late")
        .groupBy("location", "day", "hazard")
        .agg(
            F.max(F.when(~is_late, severity)).alias("old"),
            F.max(F.when(is_late, severity)).alias("new"),
            F.count_if(is_late & (severity > 0)).alias("alerting"),
        )
    )
    level_cols = (
        level(severity=name).alias(f"{name}_level") for name in ("old", "new")
    )
    escalated = daily_severity.filter(F.col("new") > F.coalesce("old", F.lit(0)))
    return escalated.select("location", "day", "hazard", *level_cols, "alerting")
