"""Tests for the strict and lenient cleaning rules. The documents are synthetic, and many are deliberately malformed."""

import json
from datetime import datetime

import pytest

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.cleaning.lenient import repair_orders
from tallyhouse.cleaning.strict import judge_orders
from tests.support import ABSENT, make_source_rows, to_money, order, records, source


def written(name: str, json_text: str) -> str:
    """Build an order payload with ``json_text`` inserted verbatim as the value of field ``name``."""
    return order(**{name: "<value>"}).replace('"<value>"', json_text)


def run_cleaner(spark, cleaner, payloads) -> list[dict]:
    return records(
        cleaner(source(spark, make_source_rows(*payloads))).orderBy("doc_seq")
    )


FIELD_PARSING_CASES = {
    "sold_at": {
        '"2026-03-01"': datetime(2026, 3, 1),
        '"2026-03-01T09:15"': datetime(2026, 3, 1, 9, 15),
        '"2026-03-01T09:15Z"': datetime(2026, 3, 1, 9, 15),
        '"2026-03-01 00:15+07:00"': datetime(2026, 2, 28, 17, 15),
        '"2026-03-01 23:59:59.000001-00:30"': datetime(2026, 3, 2, 0, 29, 59, 1),
        '"2026-03-01T00:00:00+23:59"': datetime(2026, 2, 28, 0, 1),
        '"2026-09-27 02:30:00"': datetime(2026, 9, 27, 2, 30),
        '"2024-02-29"': datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                '"2026-02-29"',
                '"2026-03-01T24:00"',
                '"2026-03-01T09:15:60"',
                '"0000-01-01"',
            ]
        ),
        **dict.fromkeys(
            [
                '"2026-03-01Z"',
                '"2026-03-01T09:15:00.1234567"',
                '"2026-03-01T09:15+07:60"',
            ]
        ),
        **dict.fromkeys(
            [
                '"2026"',
                '"09:15"',
                '" 2026-03-01"',
                '"2026-03-01\\n"',
                '""',
                "20260301",
                "null",
            ]
        ),
    },
    "quantity": {
        "3": 3,
        "2.9": 2,
        "-2.9": -2,
        "0.5": 0,
        "1e2": 100,
        "true": 1,
        "false": 0,
        "2147483647.5": 2**31 - 1,
        '"3"': 3,
        '"+03"': 3,
        '"\\u00a0-3\\t"': -3,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                '"2.7"',
                '"2.0"',
                '"1e2"',
                '"true"',
                '"1_000"',
                '"٣"',
                '"1 2"',
                "2147483648",
                "1e30",
                "[1]",
            ]
        ),
    },
    "price": {
        "1.005": to_money("1.01"),
        '"-1.005"': to_money("-1.01"),
        "2.6749999999999998": to_money("2.67"),
        "12345678.5": to_money("12345678.5"),
        '" 1.5e+2 "': to_money(150),
        '".5"': to_money(0.5),
        '"5."': to_money(5),
        "9999999999.994": to_money("9999999999.99"),
        '"1e-999999999"': to_money(0),
        '"0e999"': to_money(0),
        "100.49999999999999999e-2": to_money(1),
        '"100.49999999999999999e-2"': to_money(1),
        "100.5e-2": to_money("1.01"),
        **dict.fromkeys(
            [
                "9999999999.995",
                '"1e999999999"',
                "1e999",
                '"NaN"',
                '"Infinity"',
                '"1,5"',
                '"1d"',
            ]
        ),
        **dict.fromkeys(["true", '""', '"0x10"', "{}", "null"]),
    },
    "retailer_rating": {
        "9.994": to_money("9.99"),
        "9.995": None,
        '"4.25"': to_money("4.25"),
        "10": None,
    },
    "customer_phone_number": {
        "5550100": "5550100",
        "1.0": "1.0",
        "true": "true",
        '[1, "a"]': '[1,"a"]',
        "null": None,
    },
}


@pytest.mark.parametrize("name", FIELD_PARSING_CASES)
def test_parses_field_values_from_json_text(spark, name):
    rows = run_cleaner(
        spark, judge_orders, [written(name, text) for text in FIELD_PARSING_CASES[name]]
    )
    assert (
        dict(zip(FIELD_PARSING_CASES[name], (row[name] for row in rows)))
        == FIELD_PARSING_CASES[name]
    )


def test_first_failed_rule_sets_reject_reason(spark):
    non_objects = [
        None,
        "",
        "null",
        "7",
        f"[{order()}]",
        order()[:-1],
        order() + "}",
        order() + " x",
    ]
    non_objects += [
        f"{order()},{order()}",
        order() + "]}",
        order().replace('"', "'"),
        written("tax", "NaN"),
    ]
    non_objects += [f"{order()},{order()}]", f"{order()},{order()}]}}"]
    non_objects += [
        order() + '],"x":[1',
        order() + '],"envelope_closed":true} junk',
        order() + ',{}],"x":[1',
    ]
    non_objects += [
        written("tax", "01"),
        written("street", '"\\q"'),
        written("customer_email", "tru"),
    ]
    expected_reasons = {
        **dict.fromkeys(non_objects, "payload must be a JSON object"),
        **{
            order(order_id=v, price=-1): "missing order_id"
            for v in (ABSENT, None, "", "\t\u2003")
        },
        order(sold_at=ABSENT, quantity="x"): "invalid order fields: sold_at",
        order(quantity=None, price="x"): "invalid order fields: quantity",
        order(quantity=0, price=ABSENT): "invalid order fields: price",
        order(discount=None, tax=None): "invalid order fields: discount",
        order(tax=None): "invalid order fields: tax",
        order(quantity=0.9, price=-1): "quantity must be greater than 0",
        order(price=-0.001, tax=-1): "price must be greater than or equal to 0",
        **{
            written("price", value): "price must be greater than or equal to 0"
            for value in ('"-1e-400"', "-1e-400")
        },
        order(
            tax="-1e-50", customer=None
        ): "discount and tax must be greater than or equal to 0",
        order(retailer=[], payment=ABSENT): "missing or invalid retailer",
        order(customer_id=0, product_name=False, street=[], payment={}): (
            "missing required field(s): customer_id, product_name, street, payment_type, method_provider"
        ),
        **{
            written("street", falsy): "missing required field(s): street"
            for falsy in ("-0", "0.00", "0e3", "{ }")
        },
        order(
            quantity_in_stock="many", retailer_rating="good"
        ): "invalid optional field: quantity_in_stock",
        order(retailer_rating=True): "invalid optional field: rating",
        **dict.fromkeys(
            [
                order(customer_id="0", product_name="false", street="[]"),
                order(customer_name="  "),
            ]
        ),
        **dict.fromkeys(
            [
                order(discount=ABSENT, tax=ABSENT),
                order(price=-0.0, discount=99),
                f" \n{order()}\t",
            ]
        ),
        **dict.fromkeys(
            [order(order_id=0), order(quantity_in_stock=None, retailer_rating=7)]
        ),
    }
    rows = run_cleaner(spark, judge_orders, expected_reasons)
    assert (
        dict(zip(expected_reasons, (row["reject_reason"] for row in rows)))
        == expected_reasons
    )


def test_duplicate_json_key_does_not_bypass_numeric_validation(spark):
    [row] = run_cleaner(spark, judge_orders, [order(price=-5)[:-1] + ', "tax": 1}'])
    assert row["reject_reason"] is not None


def test_order_ids_are_trimmed_only_when_accepted(spark):
    raw_ids = ["\u00a0A 1\t", 42, 0, False, "0", "", []]
    accepted = run_cleaner(
        spark, judge_orders, [order(order_id=value) for value in raw_ids[:4]]
    )
    rejected = run_cleaner(
        spark, judge_orders, [order(order_id=value, quantity=0) for value in raw_ids]
    )
    assert [row["order_id"] for row in accepted] == ["A 1", "42", "0", "false"]
    assert [row["order_id"] for row in rejected] == [
        "\u00a0A 1\t",
        "42",
        None,
        None,
        "0",
        None,
        None,
    ]


def test_both_parsers_use_bronze_number_format_in_string_fields(spark):
    numbers = [
        "20260301.0",
        "84901234567.0",
        "0.0001",
        "7.0",
        "7",
        "12.50",
        "1e2",
        "-0.00001234",
        "1e16",
        "1.5E300",
    ]
    numbers += ["123456789012345678901234", "9999999.5", "-3e15"]
    # A section that is not a JSON object routes the payload to the fallback parser.
    payloads = [written("order_id", number) for number in numbers]
    payloads += [
        order(order_id="<value>", payment="cash").replace('"<value>"', number)
        for number in numbers
    ]
    rows = run_cleaner(spark, judge_orders, [*payloads, order(order_id="1.0E7")])
    assert [row["order_id"] for row in rows] == [
        *(json.dumps(json.loads(number)) for number in numbers * 2),
        "1.0E7",
    ]


def test_lenient_rules_default_missing_values_and_clamp_negatives(spark):
    payloads = [
        order(price=ABSENT, quantity=ABSENT, customer=ABSENT),
        order(quantity=-3, price=-0.001),
    ]
    missing, negative = run_cleaner(spark, repair_orders, payloads)
    assert (missing["price"], missing["quantity"], missing["customer_name"]) == (
        0,
        1,
        None,
    )
    assert (missing["failed_field"], missing["load_problem"]) == (
        None,
        "customer is not an object",
    )
    assert (negative["price"], negative["quantity"], negative["load_problem"]) == (
        0,
        1,
        None,
    )


def test_lenient_rules_report_first_unrepairable_field(spark):
    expected_failures = {
        "[]": "payload",
        order(sold_at="soon", price=None): "sold_at",
        order(price=None, quantity=None): "price",
        order(quantity=None, customer=None): "quantity",
        **{order(customer=value): "customer" for value in (None, "Ada", [], {})},
        **{
            order(customer_name=value): "customer"
            for value in (None, 12, True, ["Ada"])
        },
        **{order(customer_name=value): None for value in ("12", "true", "")},
    }
    rows = run_cleaner(spark, repair_orders, expected_failures)
    assert (
        dict(zip(expected_failures, (row["failed_field"] for row in rows)))
        == expected_failures
    )


def test_customer_names_are_trimmed_and_title_cased(spark):
    names = [
        " o'vel-ANN 3rd\u2003",
        "TRẦN gia BẢO",
        "van_der  berg",
        "李mei ling",
        "đỗ",
        "a😀b",
        "",
    ]
    rows = run_cleaner(
        spark, repair_orders, [order(customer_name=name) for name in names]
    )
    assert [row["customer_name"] for row in rows] == [
        name.strip().title() for name in names
    ]


def test_with_string_fields_extracts_only_json_strings(spark):
    payloads = [
        order(order_id=" 7 ", customer=1),
        order(order_id=7),
        order() + "]",
        '{"ORDER_ID": "x"}',
        None,
    ]
    rows = run_cleaner(
        spark, lambda df: with_string_fields(df, "order_id", "customer_id"), payloads
    )
    actual = [(row["order_id"], row["customer_id"]) for row in rows]
    assert actual == [(" 7 ", None), (None, "C-1"), *[(None, None)] * 3]
