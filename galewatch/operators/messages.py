"""Serialize observations to topic messages and parse them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.documents import concat_json_objects, decode_utf8
from galewatch.functions.measures import finite_or_null
from galewatch.functions.times import parse_timestamp
from galewatch.operators.columns import with_columns_no_pushdown, with_parsed_json
from galewatch.schemas import FLOAT_FIELDS, OBSERVATION_FIELDS, observation_schema


def parse_messages(
    messages: DataFrame,
    fields: Sequence[str] = OBSERVATION_FIELDS,
    numeric_type: str = "float",
) -> DataFrame:
    """Parse each message's ``value`` into observation fields and add a ``readable`` flag.

    No rows are dropped. A field with the wrong JSON type, such as a quoted number, becomes null
    without affecting the others. If the value is not a single UTF-8 JSON object, all fields are
    null. Requesting fewer ``fields`` speeds up parsing.
    """
    string_fields = [name for name in fields if name not in FLOAT_FIELDS]
    parsed = with_parsed_json(
        messages,
        decode_utf8("value"),
        observation_schema(fields, numeric_type),
        string_fields,
    )
    return parsed.select(
        *messages.columns, F.col("document").isNotNull().alias("readable"), "document.*"
    )


def with_observed_at(df: DataFrame, timestamp_column: str = "timestamp") -> DataFrame:
    """Add ``observed_at``, parsed from ``timestamp_column``. Invalid timestamps become null."""
    return with_columns_no_pushdown(df, observed_at=parse_timestamp(timestamp_column))


def filter_valid_location_and_time(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null location and a valid timestamp, and add ``observed_at``."""
    with_location = observations.filter(F.col("location").isNotNull())
    return with_observed_at(with_location).filter(F.col("observed_at").isNotNull())


def parse_timed_observations(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse location, timestamp and ``fields``, keeping messages with a location and a valid timestamp."""
    return filter_valid_location_and_time(
        parse_messages(
            messages, list(dict.fromkeys(["location", "timestamp", *fields]))
        )
    )


def to_messages(
    observations: DataFrame, source_id_column: str | None = None
) -> DataFrame:
    """Serialize each observation to a ``key, value, source_id`` row with a new random key.

    The value contains the observation fields present in the input, including explicit nulls. JSON
    has no NaN or infinity, so these become null. If the input has an ``extra_fields`` column, the
    members of its JSON object are appended to the value.
    """
    fields = [
        finite_or_null(name).alias(name) if name in FLOAT_FIELDS else F.col(name)
        for name in OBSERVATION_FIELDS
        if name in observations.columns
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if "extra_fields" in observations.columns:
        observations = with_columns_no_pushdown(observations, declared_fields=value)
        value = concat_json_objects(F.col("declared_fields"), F.col("extra_fields"))
    return observations.select(
        F.uuid().cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        (F.col(source_id_column) if source_id_column else F.lit(None))
        .cast("bigint")
        .alias("source_id"),
    )


def union_feeds(
    feeds: dict[str, DataFrame], wind_factors: dict[str, float] | None = None
) -> DataFrame:
    """Union the named feeds by column name, keeping duplicates. Missing columns are filled with null.

    Each feed's wind speed is multiplied by its conversion factor, e.g. 3.6 for metres per second.
    """
    merged = None
    for name, observations in feeds.items():
        wind = F.col("vent") * (wind_factors or {}).get(name, 1.0)
        feed = observations.withColumns({"feed": F.lit(name), "vent": wind})
        merged = (
            feed
            if merged is None
            else merged.unionByName(feed, allowMissingColumns=True)
        )
    return merged
