"""Operators for the station feed: multi-station responses, raw readings, the directory and the catalogue."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch import schemas
from galewatch.functions import documents
from galewatch.functions.measures import feels_like, parse_plain_decimal
from galewatch.functions.times import as_utc, format_utc_datetime, parse_timestamp
from galewatch.operators.columns import with_columns_no_pushdown
from galewatch.operators.joins import lookup_join

# The entry of `hourly` that lists field names instead of a station's readings.
PARAMETERS_ENTRY = "_params"
CATALOGUE_LINE_PATTERN = r"^[ \t\r\n]*stations\[\]=([A-Za-z0-9]+)&?[ \t\r\n]*\z"
LOOKBACK = timedelta(hours=2)

_HANDLED_FIELDS = sorted(
    {"id_station", *schemas.READING_FIELDS, *schemas.OBSERVATION_FIELDS}
)
_UNKNOWN_FIELD_HINT_PATTERN = rf'[{{,]\s*"(?!(?:{"|".join(_HANDLED_FIELDS)})")'


def parse_station_responses(responses: DataFrame) -> DataFrame:
    """Add ``lists``, an array with each station's id, ``known`` flag, name and raw readings JSON.

    Names come from the response's own station list, so no join is needed. If an id is duplicated
    there, the last entry is used. ``lists`` is null if the body has no ``hourly`` object or is nested
    deeper than `documents.MAX_NESTING_DEPTH`. Each station's readings are extracted as raw text,
    so a malformed entry does not affect the others.
    """

    def parse_station(entry: Column) -> Column:
        return documents.extract_members(
            entry, id=documents.as_text, name=documents.as_text
        )

    parts = documents.extract_members(
        F.when(documents.is_one_object("body"), F.col("body")),
        stations=lambda stations_json: F.reverse(
            F.transform(documents.elements(stations_json), parse_station)
        ),
        hourly=lambda hourly_json: F.when(
            hourly_json.startswith("{"), documents.members(hourly_json)
        ),
    )
    parsed = with_columns_no_pushdown(
        with_columns_no_pushdown(responses, parts=parts),
        listed_ids=F.col("parts.stations.id"),
    )

    def build_station_struct(entry: Column) -> Column:
        position = F.coalesce(
            F.array_position("listed_ids", entry["key"]), F.lit(0)
        ).cast("int")
        return F.struct(
            entry["key"].alias("station_id"),
            (position > 0).alias("known"),
            F.get("parts.stations", position - 1)["name"].alias("name"),
            entry["value"].alias("readings"),
        )

    entries = F.filter("parts.hourly", lambda entry: entry["key"] != PARAMETERS_ENTRY)
    return with_columns_no_pushdown(
        parsed, lists=F.transform(entries, build_station_struct)
    ).select(*responses.columns, "lists")


def extract_reading_times() -> Column:
    """Return the valid timestamps of all readings in a parsed response's ``lists``, without exploding them."""
    readings = F.flatten(
        F.transform(
            "lists.readings", lambda readings_json: documents.elements(readings_json)
        )
    )
    raw_timestamps = F.transform(
        readings, lambda reading: documents.as_text(documents.member(reading, "dh_utc"))
    )
    return F.array_compact(
        F.transform(raw_timestamps, lambda text: parse_timestamp(text))
    )


def explode_station_lists(parsed: DataFrame) -> DataFrame:
    """Explode to one row per response and station. Apply filters here, before exploding the readings."""
    return parsed.select("response_id", "fetched_at", F.inline("lists"))


def explode_readings(lists: DataFrame) -> DataFrame:
    """Explode to one row per reading, with its ``position`` in the list and its raw JSON as ``reading``."""
    passthrough_columns = [name for name in lists.columns if name != "readings"]
    exploded = F.posexplode(documents.elements("readings")).alias("position", "reading")
    return lists.select(*passthrough_columns, exploded).filter(
        F.col("reading").startswith("{")
    )


def with_reading_fields(readings: DataFrame) -> DataFrame:
    """Add the fields of each raw ``reading`` as string columns."""
    fields = documents.restore_raw_values(
        documents.parse_json("reading", schemas.READING_SCHEMA),
        "reading",
        schemas.READING_FIELDS,
    )
    return readings.select("*", F.inline(F.array(fields)))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten stored responses to one row per reading, with its station and its fields as strings."""
    return with_reading_fields(
        explode_readings(explode_station_lists(parse_station_responses(responses)))
    )


def extract_unknown_fields(reading_column: str = "reading") -> Column:
    """Return a JSON object of a raw reading's unrecognized fields, if it has any.

    Values are preserved verbatim. Most readings have none, so a regex pre-check avoids parsing them.
    """
    unknown_fields = F.filter(
        documents.members(reading_column),
        lambda entry: ~entry["key"].isin(_HANDLED_FIELDS),
    )
    return F.when(
        F.col(reading_column).rlike(_UNKNOWN_FIELD_HINT_PATTERN),
        documents.build_json_object(unknown_fields),
    )


def fill_missing_rain(coupled: bool = True) -> dict[str, Column]:
    """Return expressions that fill nulls in the two numeric rain columns with 0.

    With ``coupled``, which is the feed's rule, both amounts become 0 if either is null. Otherwise
    only the null amount is replaced.
    """
    amounts = {name: F.col(name) for name in ("pluie_3h", "pluie_1h")}
    both_present = amounts["pluie_3h"].isNotNull() & amounts["pluie_1h"].isNotNull()
    return {
        name: F.when(both_present if coupled else amount.isNotNull(), amount).otherwise(
            0.0
        )
        for name, amount in amounts.items()
    }


def clean_readings(readings: DataFrame, coupled_rain: bool = True) -> DataFrame:
    """Convert raw readings to observation fields. Other columns pass through.

    Measures that are not plain decimals become null. Timestamp and humidity remain strings, and no
    range validation is applied. Stations do not report min/max temperature or air quality.
    """
    numeric_columns = ("temperature", "pression", "vent", "pluie_3h", "pluie_1h")
    null_double = F.lit(None).cast("double")
    return (
        readings.drop("point_de_rosee", "vent_direction")
        .withColumnsRenamed({"dh_utc": "timestamp", "vent_moyen": "vent"})
        .withColumns({name: parse_plain_decimal(name) for name in numeric_columns})
        .withColumns(
            {
                **fill_missing_rain(coupled_rain),
                "temperature_ressentie": feels_like("temperature", "vent"),
                "temperature_min": null_double,
                "temperature_max": null_double,
                "qualite_air": null_double,
            }
        )
    )


def to_station_observations(
    named_readings: DataFrame, coupled_rain: bool = True
) -> DataFrame:
    """Clean the readings and use the station ``name`` as their ``location``."""
    return clean_readings(named_readings, coupled_rain).withColumnRenamed(
        "name", "location"
    )


def parse_catalogue(catalogue: DataFrame) -> DataFrame:
    """Extract a ``station_id`` from each line of the form ``stations[]=<id>&``. Other lines are dropped."""
    station_id = F.regexp_extract("line", CATALOGUE_LINE_PATTERN, 1).alias("station_id")
    return catalogue.select(station_id).filter(F.col("station_id") != "")


def filter_by_stations(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the rows whose ``station_id`` is in ``stations``, without introducing duplicates."""
    return lookup_join(
        rows, stations.select("station_id").distinct(), "station_id", "left_semi"
    )


def unmatched_readings(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the readings whose station has no entry in the directory."""
    return lookup_join(
        readings, directory.select("station_id").distinct(), "station_id", "left_anti"
    )


def get_latest_entries(directory: DataFrame, *columns: str) -> DataFrame:
    """Return ``entry_id`` and the given columns from each station's latest directory entry."""
    return (
        directory.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.max("entry_id").alias("entry_id"),
            *(F.max_by(c, "entry_id").alias(c) for c in columns),
        )
    )


def with_station_name(
    readings: DataFrame, directory: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the station's current ``name`` and its ``entry_id``, which is null for unmatched stations."""
    return lookup_join(
        readings, get_latest_entries(directory, "name"), "station_id", how
    )


@dataclass(frozen=True)
class Period:
    """An interval of observation time, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def looking_back(cls, run_time: datetime, lookback: timedelta = LOOKBACK) -> Period:
        """Return the period from ``run_time - lookback``, truncated to the hour, to the end of the run's UTC day."""
        run_time = as_utc(run_time)
        start = (run_time - lookback).replace(minute=0, second=0, microsecond=0)
        midnight = run_time.replace(hour=0, minute=0, second=0, microsecond=0)
        return cls(start, midnight + timedelta(days=1))

    def holds(self, text: str) -> Column:
        """Check that a string column is a valid timestamp in the period. The bounds are pushed down to the scan."""
        in_range = (F.col(text) >= format_utc_datetime(self.start)) & (
            F.col(text) < format_utc_datetime(self.end)
        )
        return in_range & parse_timestamp(text).isNotNull()
