"""Schemas for messages, feed responses and input tables."""

from __future__ import annotations

from collections.abc import Iterable

# The fields of an observation message, in the order in which they are published.
OBSERVATION_TYPES = {
    "location": "string",
    "temperature": "float",
    "temperature_ressentie": "float",
    "temperature_min": "float",
    "temperature_max": "float",
    "pression": "float",
    "humidite": "string",
    "vent": "float",
    "description": "string",
    "qualite_air": "float",
    "timestamp": "string",
    "pluie_3h": "float",
    "pluie_1h": "float",
}
OBSERVATION_FIELDS = tuple(OBSERVATION_TYPES)
FLOAT_FIELDS = tuple(
    name for name, data_type in OBSERVATION_TYPES.items() if data_type == "float"
)

# The fields that the risk summary reads.
RISK_FIELDS = (
    "location",
    "temperature",
    "humidite",
    "vent",
    "description",
    "timestamp",
)

# The fields of a station reading. The provider sends all of them as strings.
READING_FIELDS = (
    "dh_utc",
    "temperature",
    "pression",
    "humidite",
    "point_de_rosee",
    "vent_moyen",
    "vent_direction",
    "pluie_3h",
    "pluie_1h",
)


def observation_schema(
    fields: Iterable[str] = OBSERVATION_FIELDS, numeric_type: str = "float"
) -> str:
    """Build a DDL schema string for the given observation fields, using ``numeric_type`` for the numeric ones."""
    return ", ".join(
        f"{name} {numeric_type if name in FLOAT_FIELDS else 'string'}"
        for name in fields
    )


MESSAGE_SCHEMA = "message_id bigint, key binary, value binary, arrived_at timestamp"
READING_SCHEMA = ", ".join(f"{name} string" for name in READING_FIELDS)

CITY_DOCUMENT_SCHEMA = (
    "main struct<temp: double, feels_like: double, temp_min: double, temp_max: double,"
    " pressure: double, humidity: string>,"
    " wind struct<speed: double>, coord struct<lat: double, lon: double>"
)

TABLE_SCHEMAS = {
    "observations": f"obs_id bigint, {observation_schema()}, arrived_at timestamp",
    "topic_messages": MESSAGE_SCHEMA,
    "city_responses": "response_id bigint, city string, fetched_at timestamp, body string",
    "city_watchlist": "city string",
    "station_responses": "response_id bigint, fetched_at timestamp, body string",
    "station_readings": f"reading_id bigint, station_id string, {READING_SCHEMA}, loaded_at timestamp",
    "station_directory": (
        "entry_id bigint, station_id string, name string,"
        " latitude double, longitude double, elevation int"
    ),
    "station_catalogue": "line string",
    "risk_bands": (
        "band_id bigint, profile string, hazard string, measure string, label string,"
        " severity int, low double, high double, low_closed boolean, high_closed boolean"
    ),
}
