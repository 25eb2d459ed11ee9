"""Classify observations using a caller-supplied table of bands (value ranges)."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from galewatch.functions.hazards import Band
from galewatch.functions.measures import parse_plain_decimal
from galewatch.operators.columns import with_columns_no_pushdown, explode_records
from galewatch.operators.dedup import deduplicate_deliveries
from galewatch.operators.joins import lookup_join
from galewatch.schemas import FLOAT_FIELDS

MEASURES = (*FLOAT_FIELDS, "humidite")
MAX_INLINE_BANDS = 200


def count_observations_by_band(
    observations: DataFrame, bands: DataFrame, max_inline: int = MAX_INLINE_BANDS
) -> DataFrame:
    """Count each location's observations per band.

    For each profile and hazard, an observation is assigned to the most severe matching band, with
    ties broken by lowest id. Up to ``max_inline`` bands are inlined as column expressions;
    a larger table is joined instead.
    """
    bands = bands.filter(F.col("measure").isin(*MEASURES))
    band_rows = bands.limit(max_inline + 1).collect()
    if len(band_rows) <= max_inline:
        matches = _match_bands_inline(observations, band_rows)
    else:
        matches = _match_bands_by_join(observations, bands)
    counts = matches.groupBy("location", "band_id").agg(
        F.count("*").alias("observations")
    )
    enriched = lookup_join(
        counts,
        bands.select("band_id", "profile", "hazard", "label", "severity"),
        "band_id",
    )
    return enriched.select(
        "location", "band_id", "profile", "hazard", "label", "severity", "observations"
    )


def _measured(observations: DataFrame, measures: list[str]) -> DataFrame:
    """Return deduplicated deliveries that have a location, with measures cast to double and NaN set to null."""

    def parse_measure(name: str) -> Column:
        number = (
            F.col(name).cast("double")
            if name in FLOAT_FIELDS
            else parse_plain_decimal(name)
        )
        return F.nanvl(number, F.lit(None))

    deliveries = deduplicate_deliveries(
        observations.filter(F.col("location").isNotNull()), "location", *measures
    )
    return (
        with_columns_no_pushdown(
            deliveries, **{name: parse_measure(name) for name in measures}
        )
        if measures
        else deliveries
    )


def _match_bands_inline(observations: DataFrame, bands: list[Row]) -> DataFrame:
    def band_id_if_matched(row: Row) -> Column:
        band = Band(row.label, row.low, row.high, row.low_closed, row.high_closed)
        return F.when(band.holds(F.col(row.measure)), F.lit(row.band_id).cast("bigint"))

    sorted_bands = sorted(
        bands, key=lambda row: (row.profile, row.hazard, -row.severity, row.band_id)
    )
    match_exprs = [
        F.coalesce(*map(band_id_if_matched, candidates))
        for _, candidates in groupby(
            sorted_bands, key=lambda row: (row.profile, row.hazard)
        )
    ]
    measurements = _measured(observations, sorted({row.measure for row in bands}))
    matched_band_id = F.explode(F.array(*match_exprs).cast("array<bigint>")).alias(
        "band_id"
    )
    return measurements.select("location", matched_band_id).filter(
        F.col("band_id").isNotNull()
    )


def _match_bands_by_join(observations: DataFrame, bands: DataFrame) -> DataFrame:
    records = ({"measure": F.lit(name), "value": F.col(name)} for name in MEASURES)
    unpivoted = _measured(observations, list(MEASURES)).select(
        "obs_id", "location", explode_records(*records)
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    meets_lower_bound = (
        low.isNull() | (value > low) | (F.col("low_closed") & (value == low))
    )
    meets_upper_bound = (
        high.isNull() | (value < high) | (F.col("high_closed") & (value == high))
    )
    precedence = F.struct(-F.col("severity").cast("bigint"), "band_id")
    return (
        lookup_join(unpivoted.filter(value.isNotNull()), bands, "measure")
        .filter(meets_lower_bound & meets_upper_bound)
        .groupBy("obs_id", "location", "profile", "hazard")
        .agg(F.min_by("band_id", precedence).alias("band_id"))
    )
