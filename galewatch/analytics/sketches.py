"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.hazards import HAZARDS
from galewatch.functions.measures import TEMPERATURE_RANGE, WIND_RANGE
from galewatch.functions.times import utc_day
from galewatch.operators.dedup import deduplicate_deliveries
from galewatch.operators.labels import with_ranks
from galewatch.operators.messages import parse_messages, filter_valid_location_and_time
from galewatch.sources.store import shard

# 2^14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def weather_quantiles(observations: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate temperature and wind percentiles per location. Results are observed values, never interpolated."""
    valid_ranges = {"temperature": TEMPERATURE_RANGE, "vent": WIND_RANGE}
    deliveries = deduplicate_deliveries(
        observations.filter(F.col("location").isNotNull()), "location", *valid_ranges
    )
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(valid_range.keep(name)).alias("observations"),
            F.percentile_approx(
                valid_range.keep(name), list(QUANTILES.values()), round(1 / rank_error)
            ).alias("values"),
        )
        for name, valid_range in valid_ranges.items()
    )
    quantile_columns = (
        F.col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        deliveries.groupBy("location")
        .agg(F.array(*summaries).alias("summaries"))
        .select("location", F.inline("summaries"))
        .filter("observations > 0")
        .select("location", "measure", "observations", *quantile_columns)
    )


def alerting_location_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the alerting locations per day and hazard.

    Locations are hashed first because the sketch ignores the empty string, which is a valid location.
    """
    ranked = with_ranks(filter_valid_location_and_time(observations)).withColumn(
        "place", F.xxhash64("location")
    )
    sketches = (
        F.struct(
            F.lit(hazard.name).alias("hazard"),
            (F.max(hazard.rank_column) > 0).alias("alerted"),
            F.hll_sketch_agg(
                F.when(F.col(hazard.rank_column) > 0, F.col("place")), HLL_PRECISION
            ).alias("sketch"),
        )
        for hazard in HAZARDS
    )
    return (
        ranked.groupBy(utc_day("observed_at").alias("day"))
        .agg(F.array(*sketches).alias("sketches"))
        .select("day", F.inline("sketches"))
        .filter("alerted")
        .drop("alerted")
    )


def alerting_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct alerting locations per day and trailing 7-day window, using only the daily sketches."""
    exploded = sketches.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("age")
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"), "hazard")
        .agg(
            F.max(daily_estimate).alias("locations_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations_week"),
        )
        .filter(F.col("locations_day").isNotNull())
        .withColumn("locations_week", F.greatest("locations_week", "locations_day"))
    )


def heavy_hitter_locations(
    messages: DataFrame, share: float = 0.001, shards: int = 16
) -> DataFrame:
    """Find all locations that send at least ``share`` of the messages, with no false positives below ``share / 2``.

    A frequent-items sketch with m counters overestimates by at most 3.5/m of its input; m is sized to
    keep this under a quarter of ``share``. Locations are split across ``shards`` sketches so that no single
    task merges them all. Any location above the threshold is in the top 1/threshold of its shard.
    """
    threshold = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        "location",
        F.lit(math.ceil(1 / threshold) + 1),
        F.lit(math.ceil(14 / share)),
    )
    with_location = parse_messages(messages, ["location"]).filter(
        F.col("location").isNotNull()
    )
    return (
        with_location.groupBy(shard("location", shards))
        .agg(F.count("*").alias("total"), top_k.alias("top"))
        .agg(
            F.sum("total").alias("total"), F.flatten(F.collect_list("top")).alias("top")
        )
        .select("total", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(
            F.col("item").alias("location"), F.col("count").alias("messages"), "total"
        )
    )
