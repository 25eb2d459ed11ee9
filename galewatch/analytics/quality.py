"""Data quality reports for the feeds, the message topic and the archive."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.functions.documents import (
    is_one_object,
    deduplicate_entries,
    tag_strings,
    tagged_json_type,
    parse_json,
    untag_string,
    decode_utf8,
)
from galewatch.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    WIND_RANGE,
    finite_or_null,
    parse_plain_decimal,
)
from galewatch.functions.times import (
    DAY,
    HOUR,
    period_index,
    seconds_between,
    utc_day,
    parse_timestamp,
)
from galewatch.operators import series
from galewatch.operators.cities import parse_city_responses
from galewatch.operators.columns import with_columns_no_pushdown, explode_records
from galewatch.operators.dedup import deduplicate_deliveries
from galewatch.operators.joins import lookup_join
from galewatch.operators.messages import filter_valid_location_and_time
from galewatch.operators.stations import parse_catalogue
from galewatch.schemas import FLOAT_FIELDS, OBSERVATION_FIELDS
from galewatch.session import materialize

OK = "ok"


def with_validation_status(parsed: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to parsed messages with the first failed check, or ``ok`` if all pass."""
    checks = {
        "empty": F.octet_length("value") > 0,
        "unreadable": F.col("readable"),
        "no_location": F.col("location") != "",
        "bad_time": parse_timestamp("timestamp").isNotNull(),
        "bad_temperature": TEMPERATURE_RANGE.holds("temperature"),
        "bad_wind": WIND_RANGE.holds("vent"),
        "bad_humidity": HUMIDITY_RANGE.holds(parse_plain_decimal("humidite")),
    }
    failures = (
        F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()
    )
    return parsed.withColumn("verdict", F.coalesce(*failures, F.lit(OK)))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types that producers send, flagging those lost in parsing."""
    text = decode_utf8("value")
    tagged_fields = F.when(
        is_one_object(text), parse_json(tag_strings(text), "map<string, string>")
    )
    documents = with_columns_no_pushdown(messages, document=tagged_fields)
    field, json_type = F.col("field"), F.col("kind")
    in_schema = field.isin(*OBSERVATION_FIELDS)
    type_mismatch = field.isin(*FLOAT_FIELDS) & (json_type != "number")
    return (
        documents.select(
            "arrived_at",
            F.inline(
                deduplicate_entries(F.map_keys("document"), F.map_values("document"))
            ),
        )
        .groupBy(
            untag_string("key").alias("field"), tagged_json_type("value").alias("kind")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumns(
            {
                "declared": in_schema,
                "lost": (json_type != "null") & (~in_schema | type_mismatch),
            }
        )
    )


def summarize_poll_failures(responses: DataFrame) -> DataFrame:
    """Return each city's poll and failure counts, longest failure streak and last success time.

    Failures with the same number of preceding successes belong to the same streak.
    """
    order_by = ["fetched_at", "response_id"]
    parsed = parse_city_responses(responses, "main struct<humidity: string>")
    polls = materialize(
        parsed.select("city", *order_by, F.col("usable").cast("int").alias("success"))
    )
    sliced = series.assign_balanced_slices(polls, "city", order_by)
    with_streak_ids = series.with_preceding_aggregate(
        sliced, "city", order_by, "streak", "success", F.sum
    )
    succeeded = F.col("success") == 1
    return (
        with_streak_ids.groupBy("city", F.coalesce("streak", F.lit(0)))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~succeeded).alias("failures"),
            F.max(F.when(succeeded, F.col("fetched_at"))).alias("last_success"),
        )
        .groupBy("city")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("failures").alias("failures"),
            F.max("failures").alias("longest_streak"),
            F.max("last_success").alias("last_success"),
        )
    )


def profile_fields(observations: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and finite min/max per arrival day and field."""
    null_string = F.lit(None).cast("string")
    null_float = F.lit(None).cast("float")
    records = (
        {
            "field": F.lit(index),
            "text": null_string if name in FLOAT_FIELDS else F.col(name),
            "number": F.col(name) if name in FLOAT_FIELDS else null_float,
        }
        for index, name in enumerate(OBSERVATION_FIELDS)
    )
    has_value = F.col("text").isNotNull() | F.col("number").isNotNull()
    return (
        deduplicate_deliveries(observations, "arrived_at", *OBSERVATION_FIELDS)
        .select(utc_day("arrived_at").alias("day"), explode_records(*records))
        .groupBy("day", "field", "text", "number")
        .count()
        .groupBy("day", "field")
        .agg(
            F.sum("count").alias("observations"),
            F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("nulls"),
            F.count_if(has_value).alias("distinct_values"),
            F.min(finite_or_null("number")).alias("lowest"),
            F.max(finite_or_null("number")).alias("highest"),
        )
        .withColumn("field", F.get(F.lit(list(OBSERVATION_FIELDS)), F.col("field")))
    )


def arrival_lateness(observations: DataFrame) -> DataFrame:
    """Compute exact delay percentiles in seconds and the out-of-order delivery count per location."""
    # Break arrival-time ties by observation time so that ties never count as out of order.
    order_by = ["arrived_at", "observed_at", "obs_id"]
    deliveries = filter_valid_location_and_time(
        deduplicate_deliveries(observations, "location", "timestamp", "arrived_at")
    )
    sliced = series.assign_balanced_slices(
        deliveries.select("location", *order_by), "location", order_by
    )
    delay_counts = materialize(
        series.with_preceding_aggregate(
            sliced, "location", order_by, "newest_seen", "observed_at", F.max
        )
        .groupBy(
            "location", seconds_between("observed_at", "arrived_at").alias("delay")
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("observed_at") < F.col("newest_seen")).alias("overtaken"),
        )
        .withColumn("slice", F.floor(F.col("delay") / DAY))
    )
    totals = delay_counts.groupBy("location").agg(F.sum("count").alias("observations"))
    ranked = lookup_join(
        series.with_preceding_aggregate(
            delay_counts, "location", ["delay"], "shorter", "count", F.sum
        ),
        totals,
        "location",
    )
    cumulative_count = F.coalesce("shorter", F.lit(0)) + F.col("count")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                cumulative_count * 100 >= F.col("observations") * percent,
                F.col("delay"),
            )
        )

    return ranked.groupBy("location", "observations").agg(
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        F.sum("overtaken").alias("out_of_order"),
    )


def reporting_gaps(observations: DataFrame, longer_than: int = 6 * HOUR) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds between a location's consecutive observations.

    No such gap fits inside a time bucket of ``longer_than`` seconds, so each bucket is pre-aggregated
    to its first and last timestamp. This leaves only a few rows per location and day to sort.
    """
    buckets = (
        filter_valid_location_and_time(observations.select("location", "timestamp"))
        .groupBy("location", period_index("observed_at", longer_than).alias("block"))
        .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    )
    previous_time = F.lag("last").over(Window.partitionBy("location").orderBy("block"))
    return (
        buckets.select(
            "location",
            previous_time.alias("gap_start"),
            F.col("first").alias("gap_end"),
        )
        .withColumn("seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("seconds") > longer_than)
    )


def find_name_variants(observations: DataFrame) -> DataFrame:
    """Map location names that differ only in case, spacing or Unicode composition to their most frequent spelling."""

    # Spark has no built-in NFC normalization. The UDF only receives the distinct non-ASCII spellings.
    @F.arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name).lower()
            for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    location = F.col("location")
    normalized = F.coalesce(
        normalize_names(
            F.when(F.octet_length(location) > F.length(location), location)
        ),
        F.lower(location),
    )
    spellings = materialize(
        deduplicate_deliveries(observations.filter(location.isNotNull()), "location")
        .groupBy("location")
        .agg(F.count("*").alias("observations"))
        .withColumn("folded", F.trim(F.regexp_replace(normalized, " +", " ")))
    )
    canonical_names = (
        spellings.filter(F.col("folded") != "")
        .groupBy("folded")
        .agg(
            F.count("*").alias("variants"),
            F.min(F.struct(-F.col("observations"), "location")).alias("best"),
        )
        .filter("variants > 1")
        .select("folded", F.col("best.location").alias("canonical"))
    )
    return lookup_join(spellings, canonical_names, "folded").select(
        "location", "canonical", "observations"
    )


def catalogue_coverage(
    catalogue: DataFrame, directory: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report whether each catalogued station is in the directory, with its reading count and last reading time."""
    catalogue_counts = (
        parse_catalogue(catalogue)
        .groupBy("station_id")
        .agg(F.count("*").alias("lines"))
    )
    in_directory = (
        directory.select("station_id").distinct().withColumn("listed", F.lit(True))
    )
    reading_stats = readings.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.max(parse_timestamp("dh_utc")).alias("last_reading"),
    )
    joined = catalogue_counts.join(in_directory, "station_id", "left").join(
        reading_stats, "station_id", "left"
    )
    return joined.fillna({"listed": False, "readings": 0})


def watchlist_coverage(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile watchlist entries with polls per city, including cities that appear on only one side."""
    entries = (
        watchlist.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("entries"))
    )
    polls = responses.groupBy("city").agg(
        F.count("*").alias("polls"), F.max("fetched_at").alias("last_poll")
    )
    return entries.join(polls, "city", "full").fillna(0, ["entries", "polls"])
