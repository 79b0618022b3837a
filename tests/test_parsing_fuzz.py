"""Fuzz tests comparing the JVM and Python JSON parsers on randomly mutated synthetic orders."""

import json
import random
import re
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.cleaning import document
from tallyhouse.model import (
    MONEY_TYPE,
    ORDER_FIELDS,
    RATING_TYPE,
    REQUIRED_STRING_FIELDS,
)
from tests.support import ABSENT, make_source_rows, order, records, source

JSON_FRAGMENTS = [
    *'{}[]",:\\ -+.e0159\t\n',
    "",
    "",
    "null",
    "true",
    "\\u00e9",
    "é",
    '"x":1,',
    "]}",
    ",null]",
    "NaN",
    "/**/",
]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0.0",
    "1e3",
    "7.005",
    "[]",
    "{}",
    "[0]",
    '""',
    '"0"',
    '"false"',
    '" 4 "',
]
DECIMAL_LIMITS = {MONEY_TYPE: 10**10, RATING_TYPE: 10}
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"


def generate_mutated_payload(rng: random.Random) -> str:
    payload = order(extra={"tags": ["gift", 1.5, None]})
    for _ in range(rng.choice([1, 1, 2, 3])):
        value_matches = list(
            re.finditer(r'(?<=: )("[^"]*"|[\d.]+|\{[^{}]*\})', payload)
        )
        value_matches += re.finditer(r'(?<=: )("[^"]*"|[\d.]+)', payload)
        start = rng.randrange(len(payload) + 1)
        mutations = [
            (start, start + rng.choice([0, 1, 1, 3, 999]), rng.choice(JSON_FRAGMENTS))
        ]
        if value_matches:
            value_start, value_end = rng.choice(value_matches).span()
            offset = rng.randrange(value_start, value_end)
            mutations += [
                (value_start, value_end, rng.choice(JSON_VALUES)),
                (offset, offset + rng.randrange(2), rng.choice(JSON_FRAGMENTS)),
            ]
        start, end, replacement = rng.choice(mutations)
        payload = payload[:start] + replacement + payload[end:]
    return payload


def parse_json_object(payload: str) -> dict | None:
    with suppress(ValueError):
        value = json.loads(payload, parse_float=Decimal, parse_constant=int)
        return value if isinstance(value, dict) else None


def get_nested_value(value, path: str):
    for key in path.split("."):
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def cast_value(value, data_type: str):
    with suppress(ValueError, TypeError, ArithmeticError):
        if data_type == "int" and -(2**31) <= int(value) < 2**31:
            return int(value)
        if data_type == "timestamp" and re.fullmatch(ISO_TIMESTAMP_PATTERN, value):
            timestamp = datetime.fromisoformat(value)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        if data_type in DECIMAL_LIMITS and not isinstance(value, (bool, list)):
            amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return amount if abs(amount) < DECIMAL_LIMITS[data_type] else None
    return None


def test_parser_matches_python_on_mutated_payloads(spark):
    rng = random.Random(11)
    documents = source(
        spark, make_source_rows(*(generate_mutated_payload(rng) for _ in range(8_000)))
    ).repartition(8)
    check_columns = {
        "is_object": document.is_object(),
        "empty": document.empty_field_conditions(REQUIRED_STRING_FIELDS),
    }
    rows = records(
        document.finalize_orders(document.parse_orders(documents), **check_columns)
    )
    assert 0.3 < sum(row["is_object"] for row in rows) / len(rows) < 0.9

    for row in rows:
        parsed = parse_json_object(row["payload"])
        assert row["is_object"] == (parsed is not None), row["payload"]
        if parsed is None:
            continue
        values = {
            name: get_nested_value(parsed, field.path)
            for name, field in ORDER_FIELDS.items()
        }
        values |= {name: 0 for name in ("discount", "tax") if values[name] is ABSENT}
        assert row["empty"] == [
            name
            for name in REQUIRED_STRING_FIELDS
            if values[name] is ABSENT or not values[name]
        ]
        for name, field in ORDER_FIELDS.items():
            if field.type != "string":
                assert row[name] == cast_value(values[name], field.type), (
                    name,
                    row["payload"],
                )
            elif isinstance(values[name], str):
                assert row[name] == values[name], (name, row["payload"])

    for row in records(
        document.with_string_fields(documents, "order_id", "retailer_id")
    ):
        for name in ("order_id", "retailer_id"):
            value = get_nested_value(
                parse_json_object(row["payload"]), ORDER_FIELDS[name].path
            )
            assert row[name] == (value if isinstance(value, str) else None), (
                name,
                row["payload"],
            )
