"""Strict parsers for raw text. Each returns null for malformed input instead of raising.

Spark's casts and JSON reader are too permissive for validation: they accept `NaN` and `1d` as
numbers, accept a bare year as a timestamp, and ignore trailing content after a JSON value.
"""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_SPACE = r"\p{IsWhite_Space}"
# All whitespace sorts below this character, so a cheap comparison skips the regex for Chinese names.
_WHITESPACE_UPPER_BOUND = "\u3001"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_TIME = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A{_SPACE}*+{pattern}{_SPACE}*+\z"


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    return text.isNull() | (
        (text < _WHITESPACE_UPPER_BOUND) & text.rlike(rf"\A{_SPACE}*+\z")
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null for blank text."""
    return _extract_or_null(text, rf"(?s)\A{_SPACE}*+(.*[^{_SPACE}])")


def parse_integer(text: Column) -> Column:
    return _extract_or_null(text, _anchor_with_whitespace(f"({_INTEGER})")).try_cast(
        "bigint"
    )


def parse_decimal(text: Column) -> Column:
    """Parse decimal notation as a double. Overflow yields positive or negative infinity."""
    return _extract_or_null(text, _anchor_with_whitespace(f"({_DECIMAL})")).cast(
        "double"
    )


def parse_number(text: Column) -> Column:
    """Parse decimal notation as a finite double. Overflow yields null."""
    return F.nullif(
        F.nullif(parse_decimal(text), F.lit(float("inf"))), F.lit(float("-inf"))
    )


def is_non_finite_literal(text: Column) -> Column:
    """Check for a NaN or infinity literal. The JSON reader renders overflow as a quoted Infinity."""
    return text.rlike(
        "(?i)" + _anchor_with_whitespace(r'(?:[+-]?(?:nan|inf|infinity)|"-?Infinity")')
    )


def format_integer(number: Column) -> Column:
    """Format a number truncated toward zero, normalizing spreadsheet values such as `3017.0`."""
    overflows_bigint = F.abs(number) >= 2.0**63
    digits = number.try_cast("bigint").cast("string")
    return F.when(overflows_bigint, F.format_string("%.0f", number)).otherwise(digits)


def parse_time(text: Column) -> Column:
    """Parse `yyyy-M-d H:m:s`, padded or not, ignoring fractional seconds and outer whitespace."""
    return _extract_or_null(
        text, _anchor_with_whitespace(rf"({_DATE_TIME})(?:\.\d++)?")
    ).try_cast("timestamp")


def parse_leading_time(text: Column) -> Column:
    """Parse a `yyyy-M-d H:m:s` prefix, ignoring any trailing text."""
    return _extract_or_null(text, rf"\A({_DATE_TIME})").try_cast("timestamp")


def parse_time_before_dot(text: Column) -> Column:
    """Parse the text before the first dot, or all of it if there is none, as `yyyy-M-d H:m:s`."""
    return _extract_or_null(text, rf"\A({_DATE_TIME})(?:\.|\z)").try_cast("timestamp")


def parse_json(text: Column, schema: str) -> Column:
    """Parse text containing exactly one standard JSON value, using the given DDL schema.

    The text is wrapped in a two-element array that ends with a random sentinel. If the text adds
    elements or closes the array early, the sentinel check fails and the result is null.
    """
    nonce = 10**17 + secrets.randbelow(10**17)
    sentinel = json.dumps(_build_sentinel_value(nonce, DataType.fromDDL(schema)))
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)

    def has_valid_sentinel(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.get(elements, 1).cast("string").contains(
            str(nonce)
        )

    return F.get(F.get(F.filter(F.array(parsed), has_valid_sentinel), 0), 0)


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object as a string map, which distinguishes null values from missing keys."""
    return parse_json(text, "map<string,string>")


def _build_sentinel_value(nonce: int, data_type: DataType) -> object:
    """Build a minimal JSON value of `data_type` that contains `nonce`."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(nonce, data_type.elementType)]
    if isinstance(data_type, MapType):
        return {"": _build_sentinel_value(nonce, data_type.valueType)}
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_sentinel_value(nonce, data_type[0].dataType)}
    return nonce
