"""Parse order payloads in the JVM, preserving the type information that the cleaning rules need.

Every payload is parsed once into a struct of strings (``_texts``), which is enough for typical
documents (the fast path). Strings cannot distinguish a missing key from null, or ``0`` from ``"0"``,
so only the remaining documents are also parsed with their JSON types (``_variant``).

A rule set calls ``parse_orders``, builds its rules from the predicates defined here, and passes them
to ``finalize_orders``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.model import AMOUNT_FIELDS, ORDER_FIELDS, REQUIRED_STRING_FIELDS
from tallyhouse.operators.execution import prevent_filter_pushdown

_INTEGER_FIELDS = ("quantity", "quantity_in_stock")
_DECIMAL_FIELDS = (*AMOUNT_FIELDS, "retailer_rating")
_TYPED_FIELDS = ("sold_at", *_INTEGER_FIELDS, *_DECIMAL_FIELDS)
_STRING_FIELDS = tuple(name for name in ORDER_FIELDS if name not in _TYPED_FIELDS)
_DEFAULT_ZERO_FIELDS = ("discount", "tax")

# String forms of the JSON values that count as empty. Actual JSON strings can have the same text.
_EMPTY_VALUE_STRINGS = ("0", "0.0", "-0.0", "false", "[]", "{}")
# Matches a first character that only a string can have, then two plain integers and four plain decimals.
_FAST_PATH_PATTERN = r"\A[^-\d\[{tf](?: \d{1,9}){2}(?: \d{1,10}(?:\.\d\d?)?){4}\z"
# Matches the suffix of a value that may be a number in Java's scientific notation.
_EXPONENT_PATTERN = r"E-?\d++(?: |\z)"
# Variants do not allow duplicate keys. Such documents use this fallback, so unvalidated numbers are discarded.
_PLACEHOLDER_JSON = '{"price": null}'


def parse_orders(documents: DataFrame) -> DataFrame:
    """Parse ``payload``, adding intermediate columns and a typed column per timestamp or numeric field.

    Missing, null and unparseable values become null, except that a missing discount or tax defaults to 0.
    """
    return reduce(
        lambda df, projection: df.withColumns(projection),
        _build_parse_projections(),
        documents,
    )


def finalize_orders(parsed_df: DataFrame, **rule_cols: Column) -> DataFrame:
    """Add the string fields and ``rule_cols`` to parsed documents, and drop the intermediate columns.

    A non-string value in a string field is returned as JSON text, with numbers formatted as in
    bronze. A rule column overrides the field of the same name.
    """
    resolved_names = list(dict.fromkeys([*_TYPED_FIELDS, *rule_cols]))
    df = parsed_df.withColumns(rule_cols).drop("_variant", "_integers", "_decimals")
    formatted_cols = {
        name: F.coalesce(F.col("_floats")[idx], text(name))
        for idx, name in enumerate(_STRING_FIELDS)
    }
    string_cols = {
        name: value
        for name, value in formatted_cols.items()
        if name not in resolved_names
    }
    return (
        prevent_filter_pushdown(df, "_texts", "_floats", *resolved_names)
        .withColumns(string_cols)
        .drop("_texts", "_floats")
    )


def with_string_fields(documents: DataFrame, *names: str) -> DataFrame:
    """Extract only the named fields, without validation or trimming. Non-string values become null."""
    parsed_df = documents.withColumn(
        "_values",
        json_values.parse_object("payload", _build_struct_schema(names, "variant")),
    )
    string_cols = {
        name: json_values.string_value(F.col(f"_values.{ORDER_FIELDS[name].path}"))
        for name in names
    }
    return prevent_filter_pushdown(
        parsed_df.withColumns(string_cols).drop("_values"), *names
    )


def text(name: str) -> Column:
    """Return a field as a string, or null if it is missing or null."""
    return F.col(f"_texts.{ORDER_FIELDS[name].path}")


def is_object(section: str | None = None) -> Column:
    """Check whether the payload, or the given section of it, is a JSON object."""
    return F.isnotnull(f"_texts.{section}" if section else "_texts")


def is_absent(key: str) -> Column:
    """Check whether the payload is an object without this top-level key. An explicit null counts as present."""
    return ~_is_fast_path() & _variant_at_path(f"$.{key}").isNull()


def empty_field_conditions(names: Iterable[str]) -> Column:
    """Return the names of the given required fields that are missing, null, "", zero, false, [] or {}.

    Whitespace-only strings do not count as empty.
    """

    def build_field_struct(name: str) -> Column:
        path = f"$.{ORDER_FIELDS[name].path}"
        return F.struct(
            F.lit(name).alias("field"),
            F.lit(path).alias("path"),
            text(name).alias("text"),
        )

    def is_empty(field: Column) -> Column:
        is_empty_non_string = field.text.isin(
            *_EMPTY_VALUE_STRINGS
        ) & ~json_values.is_string(_variant_at_path(field.path))
        return field.text.isNull() | (field.text == "") | is_empty_non_string

    return F.when(_is_fast_path(), F.array()).otherwise(
        F.filter(F.array(*map(build_field_struct, names)), is_empty).field
    )


def is_unparseable(name: str) -> Column:
    """Check whether a typed field has a non-null raw value that failed conversion."""
    return F.isnull(name) & text(name).isNotNull()


def is_negative(name: str) -> Column:
    """Check whether an amount is negative before rounding, e.g. -0.001, which is stored as 0.00."""
    return ~_is_fast_path() & json_values.is_negative_literal(_decimal_field_text(name))


def has_string_customer_name() -> Column:
    name = "customer_name"
    return text(name).isNotNull() & (
        _is_fast_path() | json_values.is_string(_variant_field(name))
    )


@cache
def _build_parse_projections() -> tuple[dict[str, Column], ...]:
    """Build the projections that ``parse_orders`` applies in order.

    Fields of the same type are converted together in an array. A separate expression per field would
    triple the plan size and generate a method too large for the JVM to compile.
    """
    variant = F.coalesce(
        F.try_parse_json("payload"), F.parse_json(F.lit(_PLACEHOLDER_JSON))
    )
    decimal_keys = F.lit(
        [ORDER_FIELDS[name].path.rpartition(".")[2] for name in _DECIMAL_FIELDS]
    )
    paths = F.lit([f"$.{ORDER_FIELDS[name].path}" for name in _STRING_FIELDS])
    floats = F.zip_with(
        paths,
        F.array(*map(text, _STRING_FIELDS)),
        lambda path, raw: json_values.float_text(_variant_at_path(path), raw),
    )
    return (
        {
            "_texts": json_values.parse_object(
                "payload", _build_struct_schema(ORDER_FIELDS, "string")
            )
        },
        {"_variant": F.when(is_object() & ~_can_use_fast_path(), variant)},
        {
            "sold_at": json_values.timestamp_value(text("sold_at")),
            "_integers": _convert_fields(
                _INTEGER_FIELDS,
                lambda value, idx: json_values.integer_value(value),
                "int",
            ),
            "_decimals": _convert_fields(
                _DECIMAL_FIELDS,
                lambda value, idx: json_values.decimal_text(
                    value, decimal_keys[idx], "payload"
                ),
                "string",
            ),
            "_floats": F.when(~_is_fast_path(), floats),
        },
        {
            **{
                name: F.col("_integers")[idx]
                for idx, name in enumerate(_INTEGER_FIELDS)
            },
            **{name: _decimal_field(name) for name in _DECIMAL_FIELDS},
        },
    )


def _can_use_fast_path() -> Column:
    """Return true only if every predicate in this module can be evaluated from ``_texts`` alone."""
    numeric_strings = [
        F.coalesce(text(name), F.lit("missing" if ORDER_FIELDS[name].required else "0"))
        for name in (*_INTEGER_FIELDS, *_DECIMAL_FIELDS)
    ]
    matches_pattern = F.concat_ws(
        " ", F.substring(text("customer_name"), 1, 1), *numeric_strings
    ).rlike(_FAST_PATH_PATTERN)
    # Null rather than false if a required string is null, which also rules out the fast path.
    maybe_empty = F.arrays_overlap(
        F.array(*map(text, REQUIRED_STRING_FIELDS)), F.lit(["", *_EMPTY_VALUE_STRINGS])
    )
    return (
        matches_pattern
        & maybe_empty.eqNullSafe(False)
        & ~F.concat_ws(" ", *map(text, _STRING_FIELDS)).rlike(_EXPONENT_PATTERN)
    )


def _is_fast_path() -> Column:
    return F.isnull("_variant")


def _convert_fields(
    names: Sequence[str], convert: Callable[[Column, Column], Column], element_type: str
) -> Column:
    fast_path_values = F.array(*map(text, names)).try_cast(f"array<{element_type}>")
    return F.when(_is_fast_path(), fast_path_values).otherwise(
        F.transform(F.array(*map(_variant_field, names)), convert)
    )


def _decimal_field(name: str) -> Column:
    literal = _decimal_field_text(name)
    if name in _DEFAULT_ZERO_FIELDS:
        literal = F.when(is_absent(name), "0").otherwise(literal)
    return literal.try_cast(ORDER_FIELDS[name].type)


def _decimal_field_text(name: str) -> Column:
    return F.col("_decimals")[_DECIMAL_FIELDS.index(name)]


def _variant_field(name: str) -> Column:
    return _variant_at_path(f"$.{ORDER_FIELDS[name].path}")


def _variant_at_path(path: Column | str) -> Column:
    return F.variant_get("_variant", path, "variant")


def _build_struct_schema(names: Iterable[str], leaf_type: str) -> str:
    """Build a DDL struct schema for the named fields, nested as in the order document."""
    sections: dict[str, list[str]] = {"": []}
    for name in names:
        section, _, key = ORDER_FIELDS[name].path.rpartition(".")
        sections.setdefault(section, []).append(f"{key}:{leaf_type}")
    fields = sections.pop("") + [
        f"{section}:struct<{','.join(subfields)}>"
        for section, subfields in sections.items()
    ]
    return f"struct<{','.join(fields)}>"
