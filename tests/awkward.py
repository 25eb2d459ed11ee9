"""A synthetic dataset in which nearly every row is an edge case.

Values fall on thresholds, timestamps fall on gap limits and cross midnight, arrival times tie, and
one hot location holds a third of the rows. Some documents are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.builders import at, message, station, text

NAN, INFINITY = float("nan"), float("inf")

HOT_LOCATION = "Grande Ville"
LOCATIONS = [HOT_LOCATION] * 5 + [
    "",
    " ",
    None,
    "Île",
    "Île",
    "ÎLE ",
    "grande  ville",
    'A "b"\\',
    "～",
    "\U0001f32a",
]
TEMPERATURES = [
    -99.5,
    -90,
    -5,
    -4.5,
    -2,
    -0.0,
    0,
    0.5,
    9.5,
    10,
    26.5,
    27,
    32,
    33,
    39,
    39.5,
    40,
    60,
    60.5,
    None,
]
WINDS = [-1, 0, 4.5, 29.5, 30, 49.5, 50, 80, 400, 400.5, None]
HUMIDITIES = [
    "0",
    "39.9",
    "40",
    " 69.9 ",
    "+70",
    "100",
    "255",
    "74%",
    "7,5",
    "1e2",
    "NaN",
    "70\n",
    ".5",
    "",
    None,
]
DESCRIPTIONS = ["rain", "Rain", "terrain", "clouds", "clear", "", None]
INVALID_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05T10:00:00",
    "2024-03-05 10:00:00\n",
]
OUTLIER_TIMES = ["1969-12-31 23:30:00", "1970-01-01 00:30:00", "2000-01-01 00:00:00"]
OUTLIER_TIMES += ["0001-01-10 05:00:00", "1582-10-10 12:00:00", "9999-12-31 20:00:00"]
TIME_STEPS_SECONDS = [
    1,
    600,
    3600,
    3600,
    3600,
    10800,
    10800,
    10801,
    14400,
    14401,
    21600,
    21601,
    90000,
]

DIRECTORY = [
    station("A1", 10, 10, "Old name"),
    station("A1", 45.0, 179.95, "Twin"),
    station("a1", 45.1, -179.9, "Twin"),
    station("01", 45.0, 179.95, "Twin"),
    station("1", 45.2, -180.0, None),
    station("B", 45.35, -179.7, "Chain"),
    station("C", 45.6, -179.7, "Half placed"),
    station("D", 45.85, -179.7, "Silent"),
    station("N1", 90, 20, "Pole"),
    station("N2", 89.9, -160, "Pole"),
    station("N3", 89.85, 21, "Near the pole"),
    station("U", 45.0, 179.9, "Moved away"),
    station("U", -999, -999, "Half placed"),
    station("V", None, 3, "Nowhere"),
    station("W", NAN, 3, "Nowhere"),
    station(None, 45.0, 179.9, "Twin"),
]
STATIONS = ["A1"] * 5 + ["a1", "01", "1", "B", "C", "N1", "N2", "N3", "U", "X9", " A1"]


def _make_band(
    profile, hazard, measure, severity, low, high, low_closed=True, high_closed=False
) -> dict:
    return {"label": f"{measure} {severity}", **locals()}


BANDS = [
    _make_band("farm", "gel", "temperature", 1, None, 0.5, high_closed=True),
    _make_band(
        "farm", "gel", "temperature", 2, -5, -2, low_closed=False, high_closed=True
    ),
    _make_band("farm", "gel", "vent", 2, 30, None),
    _make_band("farm", "mould", "humidite", 1, 70, 100),
    _make_band("port", "any", "pluie_1h", 0, None, None),
    _make_band("port", "any", "Temperature", 9, None, None),
    _make_band("port", "any", "description", 9, None, None),
]


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps with gaps exactly at, or one second over, the limits that the queries use."""
    times = [at(24 * 2 + rng.randrange(6))]
    while len(times) < count:
        next_time = times[-1] + timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
        times.append(
            next_time.replace(minute=0, second=0) if rng.random() < 0.6 else next_time
        )
    return times


def _random_time_text(rng: random.Random, time: datetime) -> str | None:
    return (
        rng.choice(INVALID_TIMES + OUTLIER_TIMES) if rng.random() < 0.05 else text(time)
    )


def _random_arrival_time(rng: random.Random, time: datetime) -> datetime:
    arrival = time + timedelta(
        seconds=rng.choice([-1.5, 0, 0.75, 21600, 21600.5, 21601, 200000])
    )
    return (
        arrival.replace(minute=0, second=0, microsecond=0)
        if rng.random() < 0.4
        else arrival
    )


def _sample_with_runs(rng: random.Random, values: list, count: int) -> list:
    samples = [rng.choice(values)]
    while len(samples) < count:
        samples.append(samples[-1] if rng.random() < 0.6 else rng.choice(values))
    return samples


def _generate_events(
    rng: random.Random, events_per_location: int
) -> list[tuple[dict, datetime]]:
    rows = []
    for location in LOCATIONS:
        temperatures = _sample_with_runs(rng, TEMPERATURES, events_per_location)
        for time, temperature in zip(
            _generate_timestamps(rng, events_per_location), temperatures
        ):
            fields = {
                "location": location,
                "temperature": temperature,
                "vent": rng.choice(WINDS),
                "humidite": rng.choice(HUMIDITIES),
                "description": rng.choice(DESCRIPTIONS),
                "pluie_1h": rng.choice([0, 0, 0.5, None]),
                "timestamp": _random_time_text(rng, time),
            }
            rows.append((fields, _random_arrival_time(rng, time)))
    return rows


def _generate_observations(rng: random.Random) -> list[dict]:
    events = _generate_events(rng, 70)
    for day in range(14):
        night = {
            "location": "Steady",
            "temperature": 5.5,
            "timestamp": text(at(24 * day + 1)),
        }
        noon = {
            "location": "Steady",
            "temperature": 45 if day == 4 else 33,
            "timestamp": text(at(24 * day + 12)),
        }
        events += [(night, at(24 * day + 2)), (noon, at(24 * day + 13))]
    rows = []
    for obs_id, (fields, arrival) in zip(
        rng.sample(range(-5000, 5000), len(events)), events
    ):
        row = {"obs_id": obs_id, "arrived_at": arrival, **fields}
        if fields["location"] != "Steady" and rng.random() < 0.06:
            row[rng.choice(["temperature", "vent", "pression"])] = rng.choice(
                [NAN, INFINITY, -INFINITY]
            )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for index, (fields, arrival) in enumerate(_generate_events(rng, 45)):
        if rng.random() < 0.1:
            fields[rng.choice(["temperature", "vent", "extra", "Location"])] = (
                rng.choice(["12", [1], {"a": 1}, True])
            )
        if rng.random() < 0.1:
            fields["humidite"] = rng.choice([74, 39.5])
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.08:
            truncated = value[: rng.randrange(len(value))]
            value = rng.choice(
                [
                    None,
                    b"",
                    b"{}",
                    b"null",
                    truncated,
                    b"[" + value + b"]",
                    value + b"}",
                    b"\xff" + value,
                ]
            )
        row = {
            "key": rng.choice([b"%d" % index] * 8 + [None, b"\xff"]),
            "value": value,
            "arrived_at": arrival,
        }
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(
                {**row, "arrived_at": arrival + timedelta(hours=rng.choice([0, 1, 90]))}
            )
    rng.shuffle(rows)
    return rows


def _random_measure_text(rng: random.Random, value: object) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(["", "n/a", "7,5", "1e1", "5.", " 5 ", "5.0", "-0", None])
    return None if value is None else str(value)


def _generate_raw_readings(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "dh_utc": _random_time_text(rng, time),
            "temperature": _random_measure_text(rng, temperature),
            "pression": _random_measure_text(
                rng, rng.choice([849, 850, 1000.1, 1003.1, 1006, 1100])
            ),
            "humidite": rng.choice(HUMIDITIES),
            "vent_moyen": _random_measure_text(rng, rng.choice([*WINDS, 4.8])),
            "pluie_3h": _random_measure_text(rng, rng.choice([0, 1.5, -1, None])),
            "pluie_1h": _random_measure_text(rng, rng.choice([0, 0.1, -1, None])),
        }
        for time, temperature in zip(
            _generate_timestamps(rng, count),
            _sample_with_runs(rng, TEMPERATURES, count),
        )
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    return [
        {"station_id": station_id, "loaded_at": at(24 * rng.randrange(8, 11)), **fields}
        for station_id in STATIONS
        for fields in _generate_raw_readings(rng, 75)
    ]


def _damaged(rng: random.Random, body: str) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(
            [
                None,
                "",
                "<html>",
                "[]",
                '{"main": 3, "hourly": []}',
                body[: rng.randrange(len(body))],
            ]
        )
    return body


def _generate_station_responses(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(30):
        requested_ids = rng.sample(sorted(set(STATIONS)), 4)
        station_entries = [
            {
                "id": station_id,
                "name": rng.choice([*LOCATIONS, f"Station {station_id}"]),
            }
            for station_id in requested_ids[:3] + requested_ids[:1]
        ]
        hourly = {
            station_id: _generate_raw_readings(rng, rng.randrange(1, 12))
            for station_id in requested_ids
        }
        hourly[rng.choice(["_params", "B2", "B3"])] = rng.choice(
            [["temperature"], [], "n/a", {"dh_utc": "x"}, None]
        )
        document = rng.choice(
            [
                {"stations": [*station_entries, 7, {"id": requested_ids[1]}]},
                {"stations": station_entries},
                {},
            ]
        )
        body = json.dumps({**document, "hourly": hourly})
        rows.append(
            {"fetched_at": at(24 * rng.randrange(8, 12)), "body": _damaged(rng, body)}
        )
    return rows


def _generate_city_responses(rng: random.Random) -> list[dict]:
    coordinates = [
        (45.05, -179.99),
        (45.0, 179.95),
        (89.95, 100),
        (0, 0),
        (91, 0),
        ("45", 179.95),
        (None, None),
    ]
    rows = []
    for city in [location for location in LOCATIONS if location is not None]:
        for time in _generate_timestamps(rng, 45):
            document = {
                "coord": dict(zip(("lat", "lon"), rng.choice(coordinates))),
                "weather": rng.choice(
                    [
                        [],
                        ["rain"],
                        [
                            {"description": rng.choice(DESCRIPTIONS)},
                            {"description": "rain"},
                        ],
                    ]
                ),
                "main": {
                    "temp": rng.choice([*TEMPERATURES, "n/a"]),
                    "humidity": rng.choice([69, 70, "80", None]),
                },
                "wind": rng.choice(
                    [None, 3, {"speed": rng.choice([8.3, 8.4, 13.9, 25])}]
                ),
            }
            fetched_at = time + timedelta(microseconds=rng.choice([0, 0, 1, 999999]))
            rows.append(
                {
                    "city": city,
                    "fetched_at": fetched_at,
                    "body": _damaged(rng, json.dumps(document)),
                }
            )
    return rows


def _generate_archived_readings(readings: list[dict]) -> list[dict]:
    """Convert a sample of the hot station's readings to archived observations, some with different measure values."""
    rng, rows = random.Random(5), []
    for obs_id, reading in enumerate(readings, 10_000):
        if reading["station_id"] == "A1" and rng.random() < 0.4:
            temperature, wind = (
                next(
                    (value for value in values if str(value) == reading[name]),
                    rng.choice(values),
                )
                for name, values in (
                    ("temperature", TEMPERATURES),
                    ("vent_moyen", WINDS),
                )
            )
            fields = {
                "location": "Twin",
                "timestamp": reading["dh_utc"],
                "temperature": temperature,
                "vent": wind,
            }
            rows.append(
                {"obs_id": obs_id, "arrived_at": reading["loaded_at"], **fields}
            )
    return rows


def _generate_raw_messages(readings: list[dict]) -> list[dict]:
    """Convert a sample of readings to the raw messages that are published while their station is unknown."""
    fields = ("dh_utc", "temperature", "vent_moyen", "humidite")
    return [
        message(
            reading["loaded_at"],
            id_station=reading["station_id"],
            **{name: reading[name] for name in fields},
        )
        for reading in readings[::40]
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [
        "stations[]=A1&",
        "\tstations[]=A1\r\n",
        "stations[]=01&",
        "stations[]=B&",
        "stations[]=X9&",
    ]
    lines += [
        "stations[]=Z&",
        "# stations[]=C&",
        "stations[]=&",
        "stations[]=a1&&",
        "stations[]=é&",
        "",
        None,
    ]
    tables = {
        "observations": _generate_observations(rng),
        "topic_messages": _generate_messages(rng),
        "station_readings": _generate_readings(rng),
        "station_responses": _generate_station_responses(rng),
        "city_responses": _generate_city_responses(rng),
        "station_directory": DIRECTORY,
        "station_catalogue": [{"line": line} for line in lines],
        "city_watchlist": [
            {"city": city}
            for city in [HOT_LOCATION, HOT_LOCATION, None, "", "Île", "Never polled"]
        ],
        "risk_bands": BANDS,
    }
    tables["observations"] += _generate_archived_readings(tables["station_readings"])
    tables["topic_messages"] += _generate_raw_messages(tables["station_readings"])
    return tables
