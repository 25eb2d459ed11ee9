"""Test message parsing and serialization. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import uuid
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galewatch.analytics.quality import detect_schema_drift
from galewatch.functions import documents
from galewatch.operators.columns import with_parsed_json
from galewatch.operators.messages import union_feeds, parse_messages, to_messages
from galewatch.schemas import CITY_DOCUMENT_SCHEMA, FLOAT_FIELDS, OBSERVATION_FIELDS
from tests.builders import START, create_dataframe
from tests.compare import records, to_sorted_tuples


def messages(spark, *payloads: bytes | None):
    return create_dataframe(
        spark,
        "topic_messages",
        [{"value": payload, "arrived_at": START} for payload in payloads],
    )


def parse_payloads(spark, *payloads: bytes | None) -> list[dict]:
    """Return the non-null fields of each payload, or None for a payload that cannot be parsed."""
    rows = records(parse_messages(messages(spark, *payloads)).orderBy("message_id"))
    fields_per_row = [
        {name: row[name] for name in OBSERVATION_FIELDS if row[name] is not None}
        for row in rows
    ]
    assert all(
        row["readable"] or not fields for row, fields in zip(rows, fields_per_row)
    )
    return [
        fields if row["readable"] else None for row, fields in zip(rows, fields_per_row)
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = [
        b'"12"',
        b'"NaN"',
        b'""',
        b"true",
        b"[1, [2]]",
        b'{"vitesse": {"a": 1}}',
    ]
    payloads = (
        b'{"vent": %s, "temperature": 1.5, "location": "A"}' % value
        for value in invalid_values
    )
    assert parse_payloads(spark, *payloads) == [
        {"location": "A", "temperature": 1.5}
    ] * len(invalid_values)


def test_string_fields_accept_any_json_type_and_keys_are_case_sensitive(spark):
    payload = b'{"humidite": 74, "location": " \\u00e9\\"", "description": {"a": [1.0]}, "Vent": 3, "timestamp": false}'
    expected = {
        "humidite": "74",
        "location": ' é"',
        "description": '{"a":[1.0]}',
        "timestamp": "false",
    }
    assert parse_payloads(spark, payload, b" {}\n") == [expected, {}]


def test_string_fields_preserve_number_formatting(spark):
    payload = b'{"humidite" : 74.50, "location":1E2, "timestamp":-0, "description":"\\"location\\":1.50", "vent":2.50}'
    expected = {
        "humidite": "74.50",
        "location": "1E2",
        "timestamp": "-0",
        "description": '"location":1.50',
        "vent": 2.5,
    }
    other_payloads = b'{"humidite":-0.50e1}', b'{"humidite":07.5}'
    assert parse_payloads(spark, payload, *other_payloads) == [
        expected,
        {"humidite": "-0.50e1"},
        None,
    ]


def test_string_fields_preserve_nested_literals(spark):
    nested = b'{"description": {"humidite": 1.5, "a b": " 1.50"}, "humidite": [74.50], "x": {"location": 1.0}}'
    duplicate_keys = b'{"humidite": 1.50, "humidite": "2.50", "location": "0", "loc\\u0061tion": 1e999}\n'
    assert parse_payloads(spark, nested, duplicate_keys) == [
        {"description": '{"humidite":1.5,"a b":" 1.50"}', "humidite": "[74.50]"},
        {"humidite": "2.50", "location": "1e999"},
    ]


def test_deeply_nested_and_large_payloads_parse_without_data_loss(spark):
    deep_json = b"[" * 200 + b"1.5" + b"]" * 200
    large_json = b"[" + b'{"a":"\\""},' * 50_000 + b"1.50]"
    payloads = (
        b'{"description": %s, "vent": 2, "_seal": 1, "_fault": "x"}' % value
        for value in (deep_json, large_json)
    )
    assert parse_payloads(spark, *payloads) == [
        {"description": value.decode(), "vent": 2} for value in (deep_json, large_json)
    ]


def test_valid_message_is_parsed_once(spark, monkeypatch):
    monkeypatch.setattr(
        documents,
        "is_one_object",
        lambda text: F.raise_error("checked again").cast("boolean"),
    )
    monkeypatch.setattr(
        documents, "member", lambda text, name: F.raise_error("cut out").cast("string")
    )
    payload = b'{"location": "\\u00cele", "humidite": 74, "vent": 2.50, "other": [{"vent": "x"}]}'
    assert parse_payloads(spark, payload) == [
        {"location": "Île", "humidite": "74", "vent": 2.5}
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats(-1e30, 1e30) | st.text('ab "\\[]{},:é\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a"[]é', max_size=2), children, max_size=3),
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(JSON_VALUES, min_size=40, max_size=40),
    indent=st.sampled_from([None, 1]),
)
def test_extracted_members_and_elements_match_stdlib_json(spark, values, indent):
    json_df = create_dataframe(
        spark,
        "id bigint, text string",
        [{"text": json.dumps(value, indent=indent)} for value in values],
    )
    expressions = (
        documents.build_json_object(documents.members("text")),
        documents.elements("text"),
        documents.member("text", "a"),
    )
    for value, (object_json, elements, member_json) in zip(
        values, json_df.orderBy("id").select(*expressions).collect()
    ):
        members = value if isinstance(value, dict) else {}
        assert json.loads(object_json) == members
        assert [json.loads(element) for element in elements] == (
            value if isinstance(value, list) else []
        )
        assert (
            (json.loads(member_json) == members["a"])
            if "a" in members
            else member_json == ""
        )


def test_single_pass_extraction_matches_per_member_extraction(spark):
    too_deep = "[" * 70 + "]" * 70
    nested = '[1.50, {"b": 2}]'
    escapes = r'"$1\u0000\\"'
    expected = {
        f' {{"b": {escapes}, "x": {{"a": 0}}, "\\u0061" : {nested}}}\n': (
            nested,
            escapes,
        ),
        '{"a": 1, "a": null}': ("null", ""),
        f'{{"a": 1, "b": {too_deep}}}': ("", ""),
        **dict.fromkeys(["{}", '[{"a": 1}]', '"a"'], ("", "")),
        None: (None, None),
    }
    json_df = create_dataframe(
        spark, "text string", [{"text": text} for text in expected]
    )
    single_pass = documents.extract_members(
        "text", a=lambda value: value, b=lambda value: value
    )
    for expression in (
        single_pass,
        F.struct(*(documents.member("text", name) for name in "ab")),
    ):
        assert {
            text: tuple(values)
            for text, values in json_df.select("text", expression).collect()
        } == expected


def test_payload_must_be_a_single_utf8_json_object(spark):
    valid_json = b'{"location": "A"}'
    payloads = [
        None,
        b"",
        b"null",
        b'"A"',
        b"7",
        b"[%s]" % valid_json,
        valid_json + b"}",
        valid_json + valid_json,
        valid_json + b" x",
    ]
    payloads += [
        b"{'location': 'A'}",
        b'{"vent": NaN}',
        b'{"location": "\xe9"}',
        b'{"location": "A",}',
    ]
    assert parse_payloads(spark, *payloads) == [None] * len(payloads)


def test_rejects_json_corrupted_by_truncation_splicing_or_extra_data(spark):
    valid_json = (
        '{"coord":{"lon":-42.5,"lat":4e1},"weather":[{"description":"a \\"b\\" \\u00e9"},null],'
        '"main":{"temp":"n/a","pressure":1018,"humidity":true},"wind":{"speed":3.25},"cod":200}'
    )
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in range(len(valid_json))
    ]
    fragments = [
        ",",
        "}",
        "]",
        " ",
        '"',
        "{",
        "[",
        "null",
        '"pression":1000',
        ',"complete":true}',
        ',{"seal":"0"}',
        valid_json,
    ]
    payloads += [
        "".join(parts)
        for count in (1, 2, 3)
        for extra in product(fragments, repeat=count)
        for parts in ((valid_json, *extra), (*extra, "{}"))
    ]
    payloads += [
        '{"location":"A"},"document":{"location":"B"}',
        '{"main":{"temp":1}},"wind":{"speed":3}',
    ]
    payloads += [
        valid_json[:pos] + valid_json[start:]
        for pos in range(0, len(valid_json), 3)
        for start in range(0, len(valid_json), 5)
    ]
    json_df = create_dataframe(
        spark, "text string", [{"text": text} for text in payloads]
    )
    parsed_df = with_parsed_json(json_df, "text", f"struct<{CITY_DOCUMENT_SCHEMA}>")

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert [
        row["text"]
        for row in records(parsed_df)
        if (row["document"] is not None) != is_json_object(row["text"])
    ] == []


MEASUREMENTS = st.floats(width=32, allow_nan=False, allow_infinity=False)
OBSERVATIONS = st.fixed_dictionaries(
    {
        name: st.none() | (MEASUREMENTS if name in FLOAT_FIELDS else st.text())
        for name in OBSERVATION_FIELDS
    }
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(OBSERVATIONS, min_size=10, max_size=20))
def test_serialization_round_trip(spark, rows):
    parsed_df = parse_messages(
        to_messages(create_dataframe(spark, "observations", rows), "obs_id")
    ).orderBy("source_id")
    assert records(parsed_df.select(*OBSERVATION_FIELDS)) == rows


def test_messages_have_unique_keys_and_explicit_nulls(spark):
    rows = records(
        to_messages(
            create_dataframe(
                spark, "observations", [{"vent": float("inf"), "location": "é"}] * 3
            )
        )
    )
    assert len({uuid.UUID(row["key"].decode()) for row in rows}) == 3
    assert json.loads(rows[0]["value"]) == {
        **dict.fromkeys(OBSERVATION_FIELDS),
        "location": "é",
    }


def test_feeds_are_unioned_by_name_with_per_feed_wind_factor(spark):
    city_df = create_dataframe(
        spark,
        "vent double, description string",
        [{"vent": 10, "description": "mist"}] * 2,
    )
    station_df = create_dataframe(
        spark, "pluie_1h double, vent double", [{"vent": 10, "pluie_1h": 1}]
    )
    union_df = union_feeds({"city": city_df, "station": station_df}, {"city": 3.6})
    expected = [("city", 36, "mist", None)] * 2 + [("station", 10, None, 1)]
    assert (
        to_sorted_tuples(union_df, "feed", "vent", "description", "pluie_1h")
        == expected
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    long_text = json.dumps('\\"' * 20000).encode()
    payload = (
        b'{"vent": 1, "vent": "1", "": null, "a": {"x": 1, "x": 2}, "b": "[1]", "c": -1, "d": %s}'
        % long_text
    )
    assert to_sorted_tuples(
        detect_schema_drift(messages(spark, payload)), "field", "kind", "lost"
    ) == [
        ("", "null", False),
        ("a", "object", True),
        ("b", "string", True),
        ("c", "number", True),
        ("d", "string", True),
        ("vent", "string", True),
    ]
