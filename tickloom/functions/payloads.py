"""Strict parsing and lossless serialization of JSON message payloads."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

_JSON_READ_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Generated randomly per process to avoid collisions with payload content.
_END_SENTINEL = uuid.uuid4().hex[:12]

# JSON type by a value's first character after ``tag_strings``. Any other character indicates a number.
_TYPE_BY_INITIAL = {
    " ": "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_documents(raw_json: Column, object_schema: str) -> Column:
    """Parse the JSON as the first element of a two-element array, to be unwrapped by ``extract_single_object``.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the input in an array prevents
    this unless the input closes the array itself, so input containing ``]`` is followed by a sentinel that the
    parser must reach. The sentinel uses the ``ticker`` field, which is present in every payload schema.
    """
    suffix = F.when(
        raw_json.contains("]"), f',{{"ticker":"{_END_SENTINEL}"}}]'
    ).otherwise(",null]")
    return F.from_json(
        F.concat(F.lit("["), raw_json, suffix),
        f"ARRAY<{object_schema}>",
        _JSON_READ_OPTIONS,
    )


def extract_single_object(documents: ColumnOrName, raw_json: Column) -> Column:
    """Return the parsed object if the input was exactly one complete JSON object, otherwise null."""
    sentinel = F.get(documents, 1)
    is_complete = F.when(
        raw_json.contains("]"), sentinel["ticker"] == _END_SENTINEL
    ).otherwise(F.isnull(sentinel))
    return F.when((F.size(documents) == 2) & is_complete, F.get(documents, 0))


def text_field(payload: Column, name: str, raw_json: Column) -> Column:
    """Extract a string or numeric field as text, preserving its formatting. Return null for other JSON types.

    Spark returns booleans, objects and arrays as JSON text and reformats floating-point numbers. Only the rare
    values that resemble one of these are checked against the raw JSON.
    """
    value = payload[name]
    raw_prefix = _raw_value_prefix(name, raw_json)
    is_float = (
        value.contains(".") & ~value.contains(":") & value.rlike(r"^-?\d++\.[-\dE]++\z")
    )
    is_ambiguous = (
        value.isin("true", "false")
        | F.left(value, F.lit(1)).isin("{", "[", '"')
        | is_float
    )
    resolved = F.when(raw_prefix.startswith("'"), value).when(
        raw_prefix.rlike(r"^-?\d"), raw_prefix
    )
    return F.when(is_ambiguous, resolved).otherwise(value)


def number_field(payload: Column, name: str, raw_json: Column) -> Column:
    """Extract a numeric field, allowing NaN and Infinity. Return null for Spark's aliases, such as ``"+INF"``."""
    value = payload[name]
    is_infinity_alias = (F.abs(value) == float("inf")) & _raw_value_prefix(
        name, raw_json
    ).rlike(r"INF|^'\+")
    return F.when(is_infinity_alias, None).otherwise(value)


def _raw_value_prefix(name: str, raw_json: Column) -> Column:
    """Return the leading word or number of a top-level field's raw value, prefixed with an apostrophe if quoted.

    A marker field is inserted before every field with that name, and parsing then selects the top-level marker.
    """
    key_pattern = rf'(?<!\\)"\Q{name}\E"\s*+:\s*+'
    annotated = F.regexp_replace(
        raw_json, rf'{key_pattern}"([-+\w]*+)', f'"{_END_SENTINEL}":"\'$1",$0'
    )
    annotated = F.regexp_replace(
        annotated, rf'{key_pattern}(?!")([-+.\w]*+)', f'"{_END_SENTINEL}":"$1",$0'
    )
    return F.from_json(annotated, f"STRUCT<`{_END_SENTINEL}`: STRING>")[_END_SENTINEL]


def tag_strings(raw_json: Column) -> Column:
    """Prefix every JSON string, including field names, with a space.

    A space is inserted after every quote, which is harmless after a closing quote. When the result is parsed as
    ``MAP<STRING, STRING>``, each value's first character identifies its original JSON type. See ``type_code``.
    """
    return F.replace(raw_json, F.lit('"'), F.lit('" '))


def untag_string(tagged: ColumnOrName) -> Column:
    """Restore the original value of a string parsed from ``tag_strings`` output."""
    return F.replace(F.substr(tagged, F.lit(2)), F.lit('" '), F.lit('"'))


def type_code(value: Column) -> Column:
    """Return an integer code for the JSON type of a value parsed from ``tag_strings`` output."""
    first_char = F.coalesce(F.substring(value, 1, 1), F.lit("n"))
    return F.instr(F.lit("".join(_TYPE_BY_INITIAL)), first_char)


def type_name(code: Column) -> Column:
    """Return the JSON type name for a ``type_code``."""
    return F.get(F.lit(["number", *_TYPE_BY_INITIAL.values()]), code)


def to_json_bytes(struct: Column) -> Column:
    """Serialize a struct to UTF-8 JSON, keeping null fields and writing UTC timestamps with microsecond precision."""
    return F.to_json(struct, _JSON_WRITE_OPTIONS).cast("binary")
