"""Column expressions for parsing and serializing JSON.

`parse_json_object` parses a JSON string into typed fields, in a single pass for valid input. When the
JSON type or original formatting of a value matters, `member`, `members` and `elements` extract its raw
text from valid JSON, one nesting level at a time. The first character of that text identifies its type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.functions import ColumnOrName, column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Raw values cannot be extracted from an object if any of its members is nested deeper than this.
MAX_NESTING_DEPTH = 64

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NON_STRUCTURAL_PATTERN = r'[^"\[\]{}]*'
_CONTAINER_PATTERN = (
    rf"[\[{{]{_NON_STRUCTURAL_PATTERN}+(?:(?:{_STRING_PATTERN}|" * MAX_NESTING_DEPTH
    + "(?!)"
    + rf"){_NON_STRUCTURAL_PATTERN})*+[\]}}]" * MAX_NESTING_DEPTH
)
_VALUE_PATTERN = rf"(?>{_STRING_PATTERN}|[-+.\w]+|{_CONTAINER_PATTERN})"
_COLON_PATTERN = r"\s*:\s*"
# Match values that Spark may have reformatted: first in the parsed output, then in the source JSON.
_REFORMATTED_VALUE_PATTERN = r'^(?:[\[{"]|0$|-?\d+\.\d)'
_UNQUOTED_MEMBER_PATTERN = rf'"{_COLON_PATTERN}[-\d\[{{]'
_SEAL, _FAULT = "_seal", "_fault"
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Apply ``expression`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), expression)[0]


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(column(payload).cast("string"))


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON with ``from_json``, rejecting single quotes and unquoted NaN."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def _seal(text: ColumnOrName) -> Column:
    """Return the hash of ``text``, for use as a sentinel that the input cannot spoof."""
    return F.xxhash64(text).cast("string")


def is_one_object(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one JSON object.

    ``from_json`` alone returns the same all-null row for ``{}`` and for malformed input, ignores trailing
    content, and can skip syntax errors while recovering from a type mismatch. This check reads no data
    fields. It wraps the text in an array followed by a sentinel, which parses as the second of two
    elements only if the text is one complete value.
    """
    sentinel = _seal(text)
    array_json = F.concat(
        F.lit("["), column(text), F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    element_checks = F.transform(
        parse_json(array_json, "array<struct<seal: string>>"),
        lambda entry, index: entry.isNotNull()
        & ((entry["seal"] == sentinel) | (index == 0)),
    )
    return F.coalesce(element_checks == F.array(F.lit(True), F.lit(True)), F.lit(False))


def parse_json_object(
    text: ColumnOrName, schema: str, raw_paths: Sequence[str] = ()
) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one JSON object.

    A sentinel is appended as the last member. If the parser reaches it without error, the text is well formed.
    Only on error is the text parsed again, to distinguish a type mismatch, which nulls just that field, from
    invalid syntax. For ``raw_paths``, see `restore_raw_values`.
    """
    extended_schema = (
        StructType.fromDDL(schema).add(_SEAL, "string").add(_FAULT, "string")
    )

    def parse(text: Column) -> Column:
        sentinel = _seal(text)
        suffix = F.concat(F.lit(f',"{_SEAL}":"'), sentinel, F.lit('"}'))
        text_with_sentinel = F.overlay(
            text.cast("binary"), suffix.cast("binary"), F.octet_length(text), 1
        ).cast("string")

        def validate(parsed: Column) -> Column:
            is_valid = (
                parsed[_FAULT].isNull()
                & (parsed[_SEAL] == sentinel)
                & text.endswith("}")
            )
            return F.when(
                is_valid | is_one_object(text), parsed.dropFields(_SEAL, _FAULT)
            )

        parsed = F.from_json(
            text_with_sentinel,
            extended_schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _FAULT},
        )
        return restore_raw_values(_evaluate_once(parsed, validate), text, raw_paths)

    return _evaluate_once(column(text), parse)


def restore_raw_values(
    parsed: Column, text: ColumnOrName, paths: Sequence[str]
) -> Column:
    """Restore the string fields of ``parsed`` at the dotted ``paths`` to their original formatting in ``text``.

    Spark would convert the number ``74.50`` to the string ``74.5``. Few documents contain such a value,
    and the raw fields are extracted only for those that may.
    """
    if not paths:
        return parsed
    path_segments = [path.split(".") for path in paths]
    raw_values = F.transform(
        F.array(*(reduce(member, names, text) for names in path_segments)),
        _unquote_value,
    )

    def restore(fields: Column) -> Column:
        def replace_fields(values: Column) -> Column:
            return reduce(
                lambda struct, index: struct.withField(paths[index], values[index]),
                range(len(paths)),
                fields,
            )

        parsed_values = F.array(
            *(reduce(getitem, names, fields) for names in path_segments)
        )
        maybe_reformatted = F.exists(
            parsed_values, lambda value: value.rlike(_REFORMATTED_VALUE_PATTERN)
        ).eqNullSafe(True)
        restored_values = F.zip_with(
            raw_values, parsed_values, lambda first, second: F.coalesce(first, second)
        )
        return F.when(
            maybe_reformatted & column(text).rlike(_UNQUOTED_MEMBER_PATTERN),
            _evaluate_once(restored_values, replace_fields),
        ).otherwise(fields)

    return _evaluate_once(parsed, restore)


def _object_pattern(*names: str) -> str:
    """Build a regex matching a JSON object, with a capture group for the value of each key in ``names``.

    The keys are not regex-escaped, so they must not contain special characters.
    """
    key_patterns = (
        "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in name)
        for name in names
    )
    capture_patterns = "".join(
        rf'"{name}"{_COLON_PATTERN}({_VALUE_PATTERN})|' for name in key_patterns
    )
    return rf"^\s*+\{{(?:\s*+(?:{capture_patterns}{_STRING_PATTERN}{_COLON_PATTERN}{_VALUE_PATTERN})\s*+,?+)*+\}}\s*+"


def member(text: ColumnOrName, name: str) -> Column:
    """Extract the raw JSON value of key ``name`` from a valid object, or an empty string if it is absent.

    For duplicate keys, the last value is returned. ``name`` must not contain special characters.
    """
    return F.regexp_extract(text, _object_pattern(name), 1)


def extract_members(
    text: ColumnOrName, **parsers: Callable[[Column], Column]
) -> Column:
    """Build a struct by applying each parser to the `member` of the same name, in one pass over ``text``."""
    # Valid JSON never contains a raw NUL, so it is a safe delimiter. Non-matching text is left unsplit.
    replacement = "".join(f"\0${group}" for group in range(1, len(parsers) + 1))

    def build_struct(parts: Column) -> Column:
        return F.struct(
            *(
                parsers[name](parts[group]).alias(name)
                for group, name in enumerate(parsers, 1)
            )
        )

    raw_values = F.split(
        F.regexp_replace(text, _object_pattern(*parsers), replacement), "\0"
    )
    return _evaluate_once(
        F.concat(raw_values, F.lit([""] * len(parsers))), build_struct
    )


def members(text: ColumnOrName) -> Column:
    """Extract the ``key`` and raw JSON ``value`` of each member of a valid object.

    Duplicate keys are resolved by `deduplicate_entries`. Other JSON types yield an empty array.
    """
    raw_entries = F.regexp_extract_all(
        text,
        F.lit(
            rf"\G(?:^\s*+\{{|\s*+,)\s*+({_STRING_PATTERN}{_COLON_PATTERN}{_VALUE_PATTERN})"
        ),
        1,
    )

    def split_entry(entry: Column) -> Column:
        key = as_text(F.regexp_extract(entry, f"^{_STRING_PATTERN}", 0))
        return F.struct(
            key.alias("key"),
            F.regexp_replace(entry, f"^{_STRING_PATTERN}{_COLON_PATTERN}", "").alias(
                "value"
            ),
        )

    return _evaluate_once(
        F.transform(raw_entries, split_entry),
        lambda entries: deduplicate_entries(entries["key"], entries["value"]),
    )


def elements(text: ColumnOrName) -> Column:
    """Extract the raw JSON of each element of a valid array. Other JSON types yield an empty array."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:^\s*+\[|\s*+,)\s*+({_VALUE_PATTERN})"), 1
    )


def as_text(value: Column) -> Column:
    """Unquote a JSON string, or minify any other JSON value. Return null for a JSON null or missing value."""
    return _evaluate_once(value, _unquote_value)


def _unquote_value(value: Column) -> Column:
    unquoted = F.when(~value.contains("\\"), F.replace(value, F.lit('"')))
    minified = F.when(
        ~value.isin("", "null"),
        F.regexp_replace(value, rf"({_STRING_PATTERN})|\s+", "$1"),
    )
    return F.when(
        value.startswith('"'), unquoted.otherwise(F.get_json_object(value, "$"))
    ).otherwise(minified)


def deduplicate_entries(keys: Column, values: Column) -> Column:
    """Zip a parsed JSON object's entries into ``key``/``value`` structs, keeping the last of any duplicate key."""
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    count = F.size(keys)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == count - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        deduplicated
    )


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix the content of every JSON string with a quote, so ``"1"`` and ``1`` differ when parsed as strings."""
    return F.regexp_replace(text, _STRING_PATTERN, r'"\\$0')


def untag_string(text: ColumnOrName) -> Column:
    """Remove the prefix from a key or string parsed from the output of `tag_strings`."""
    return F.substr(text, F.lit(2))


def tagged_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a value parsed as a string from the output of `tag_strings`."""
    json_type = F.when(column(value).isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(column(value).startswith(first_char), type_name)
    return json_type.otherwise("number")


def build_json_object(entries: Column) -> Column:
    """Serialize entries from `members` as a JSON object, leaving their raw values unchanged."""

    def serialize_entry(entry: Column) -> Column:
        return F.concat(
            F.btrim(F.to_json(F.array(entry["key"])), F.lit("[]")),
            F.lit(":"),
            entry["value"],
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(entries, serialize_entry), ","), F.lit("}")
    )


def concat_json_objects(first: Column, second: Column) -> Column:
    """Concatenate the members of two JSON objects. ``first`` must be non-empty; ``second`` may be null or empty."""
    suffix = F.nullif(F.substr(second, F.lit(2)), F.lit("}"))
    prefix = F.substr(first, F.lit(1), F.length(first) - 1)
    return F.coalesce(F.concat(prefix, F.lit(","), suffix), first)
