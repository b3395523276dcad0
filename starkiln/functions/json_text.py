"""Strict JSON parsing with Spark's variant type, and JSON serialization of rows.

`from_json` is too permissive for validating a feed: it accepts single quotes and quoted numbers, and it
cannot distinguish a missing field from one of the wrong type.

Spark's parser rejects strings over 20 million characters, field names over 50,000 characters, and nesting deeper
than about a thousand levels. Input that exceeds these limits is treated as invalid JSON.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps `schema_of_variant` type names to JSON type names.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# Matches a string, or a run of more digits than a double can represent. The parser rejects numbers over 1000 digits.
STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|(\d{320})\d++'


def parse_json_with_checksum(text: Column) -> Column:
    """Parse the text as the first element of an array that ends with a checksum of the text.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the second
    element only if the text contains exactly one value. Pass the result to `extract_verified_json`.
    If parsing fails, it is retried with overlong numbers truncated.
    """

    def try_parse(value: Column) -> Column:
        return try_parse_json(
            concat(lit("["), value, lit(","), _checksum(text), lit("]"))
        )

    return coalesce(
        try_parse(text), try_parse(regexp_replace(text, STRING_OR_LONG_NUMBER, "$1$2"))
    )


def extract_verified_json(parsed: Column, text: Column) -> Column:
    """Return the parsed value, or null unless the text is exactly one valid JSON value."""
    checksum_matches = try_variant_get(parsed, "$[1]", "string") == _checksum(text)
    return when(checksum_matches, try_variant_get(parsed, "$[0]", "variant"))


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def json_field(document: Column | str, name: str) -> Column:
    """Return an object's field as a variant, or null if it is missing. The name is case-sensitive."""
    return try_variant_get(document, f"$.{name}", "variant")


def json_fields(document: Column | str) -> Column:
    """Return an object's fields as a map of variants, or null if the value is not an object."""
    return try_variant_get(document, "$", "map<string, variant>")


def json_type(value: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null', or SQL null for a missing value."""
    spark_type = regexp_extract(schema_of_variant(value), r"\A[A-Z]+", 0)
    return map_from_arrays(lit(list(JSON_TYPES)), lit(list(JSON_TYPES.values())))[
        spark_type
    ]


def is_not_number(value: Column, *, integer: bool) -> Column:
    """Return true if the value is present, non-null and not a JSON number (a 64-bit integer if `integer` is set)."""
    allowed_types = "VOID|BIGINT" if integer else "VOID|BIGINT|DECIMAL|DOUBLE"
    return schema_of_variant(value).rlike(rf"\A(?:{allowed_types})").eqNullSafe(False)


def row_as_json(columns: Sequence[str]) -> Column:
    """Serialize the columns losslessly as a JSON object, keeping null fields and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*columns), options)
