"""Parse JSON strings and convert their loosely typed values. Unparseable input becomes null."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_MINUTE
from tallyhouse.functions.text import strip

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_TIMESTAMP_PADDING = "0000-00-00T00:00:00"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
# Randomly generated so that a payload cannot forge it; see ``_wrap_in_envelope``.
_SENTINEL_KEY = f"s{secrets.token_hex(8)}"
_NEGATIVE_LITERAL_PATTERN = r"\A-[0.]*+[1-9]"
# Variants store integers of up to 18 digits as integers, and all other numbers as decimals or doubles.
_FLOAT_TYPE_PATTERN = r"\A(?:DOUBLE|DECIMAL\((?:\d+,[1-9]|(?:\d|1[0-8]),0))"


def parse_json(text: Column | str, schema: str = "variant") -> Column:
    """Parse strict JSON using ``schema``. Values that do not match the schema become null."""

    def unwrap_envelope(values: Column) -> Column:
        has_sentinel = (F.size(values) == 2) & F.try_variant_get(
            F.get(values, 1), f"$.{_SENTINEL_KEY}", "boolean"
        )
        return F.when(has_sentinel, F.try_variant_get(values[0], "$", schema))

    return _evaluate_once(
        F.try_variant_get(
            F.try_parse_json(_wrap_in_envelope(text)),
            f"$.{_SENTINEL_KEY}",
            "array<variant>",
        ),
        unwrap_envelope,
    )


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse JSON into a struct ``schema`` of strings or variants, at about half the cost of ``parse_json``.

    ``from_json`` is faster, but it also fails on valid JSON that does not match the schema, such as
    a string where an object is expected. Only the rows it fails on fall back to ``parse_json``.
    """
    schema_with_sentinel = f"{schema.removesuffix('>')},{_SENTINEL_KEY}:boolean>"
    parsed = F.from_json(
        _wrap_in_envelope(text),
        f"struct<{_SENTINEL_KEY}:array<{schema_with_sentinel}>,unread:string>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(envelope: Column) -> Column:
        values = envelope[_SENTINEL_KEY]
        is_fully_parsed = (
            envelope.unread.isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL_KEY]
        )
        return F.when(is_fully_parsed, values[0]).otherwise(
            parse_json(text, schema_with_sentinel)
        )

    return _evaluate_once(parsed, unwrap_envelope)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(is_string(value), value.cast("string"))


def integer_value(value: Column) -> Column:
    """Cast a variant to int. Accepts numbers (truncated toward zero), booleans and integer strings."""
    literal = strip(value.cast("string"))
    from_string = F.when(literal.rlike(_INTEGER_PATTERN), literal.try_cast("int"))
    return F.when(is_string(value), from_string).otherwise(value.try_cast("int"))


def decimal_text(value: Column, key: Column, raw_json: Column | str) -> Column:
    """Convert a variant holding a number or numeric string to a string that can be cast to decimal.

    The parser rounds numbers in scientific notation to doubles, so the original literal is recovered
    from the numbers that appear under ``key`` in ``raw_json``.
    """
    candidates = F.regexp_extract_all(
        raw_json, F.concat(F.lit('"'), key, F.lit(r'"\s*:\s*(-?\d[\d.eE+-]*)'))
    )
    raw_literal = F.get(
        F.filter(
            candidates,
            lambda number: number.try_cast("double") == value.try_cast("double"),
        ),
        0,
    )

    def limit_magnitude(literal: Column) -> Column:
        # Replace extreme exponents: rescaling 1e-999999999 exactly would stall the task.
        magnitude = F.abs(literal.try_cast("double"))
        underflow_value = F.when(is_negative_literal(literal), "-1e-9").otherwise("0")
        return F.when(
            literal.rlike(_DECIMAL_PATTERN),
            F.when(magnitude < 1e-9, underflow_value).when(magnitude < 1e38, literal),
        )

    is_double = F.schema_of_variant(value) == "DOUBLE"
    return _evaluate_once(
        F.coalesce(F.when(is_double, raw_literal), strip(value.cast("string"))),
        limit_magnitude,
    )


def is_negative_literal(literal: Column) -> Column:
    """Check whether a decimal literal is strictly negative, however small its magnitude."""
    return literal.rlike(_NEGATIVE_LITERAL_PATTERN)


def float_text(value: Column, text: Column) -> Column:
    """Return the canonical string form of a variant holding a JSON float, or null for other types.

    ``text`` is the string form from either parser: one produces ``2.0260301E7``, the other ``20260301``.
    """

    def format_double(number: Column) -> Column:
        double_str = number.cast("string")
        fixed_point = F.regexp_replace(
            double_str.try_cast("decimal(38,21)").cast("string"), r"(?<=\d)0+\z", ""
        )
        exponent = F.format_string(
            "e%+03d", F.substring_index(double_str, "E", -1).try_cast("int")
        )
        return (
            F.when(~double_str.contains("E"), double_str)
            .when((F.abs(number) >= 1e-4) & (F.abs(number) < 1e16), fixed_point)
            .otherwise(
                F.concat(F.regexp_replace(double_str, r"(\.0)?E.*", ""), exponent)
            )
        )

    return F.when(
        F.schema_of_variant(value).rlike(_FLOAT_TYPE_PATTERN),
        _evaluate_once(text.try_cast("double"), format_double),
    )


def timestamp_value(text: Column) -> Column:
    """Parse an extended ISO 8601 date with optional time and offset into a timestamp. Defaults to UTC.

    A plain cast would also accept ``2026-03`` or ``09:15``, and would apply the session time zone.
    """
    local_datetime = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1)
    suffix_pos = F.length(local_datetime) + 1
    as_utc = F.concat(
        local_datetime, F.substr(F.lit(_TIMESTAMP_PADDING), suffix_pos), F.lit("Z")
    ).try_cast("timestamp")
    zone = F.substr(text, suffix_pos)
    minutes = F.substring(zone, 2, 2).try_cast("bigint") * 60 + F.substring(
        zone, 5, 2
    ).try_cast("bigint")
    offset = (
        F.when(zone.startswith("+"), minutes)
        .when(zone.startswith("-"), -minutes)
        .otherwise(0)
    )
    return F.timestamp_micros(F.unix_micros(as_utc) - offset * MICROS_PER_MINUTE)


def _wrap_in_envelope(text: Column | str) -> Column:
    """Wrap JSON text in an envelope so that trailing content can be detected.

    Spark's parsers stop after the first value, and would otherwise accept ``{"a": 1} junk``. The input
    is valid if the array holds exactly one value followed by the sentinel. Input that closes the array
    early cannot forge the sentinel or reopen the array, since both require the random key.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
