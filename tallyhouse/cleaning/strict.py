"""Strict validation rules, which determine the documents that are accepted as clean orders."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import document
from tallyhouse.functions.text import first_matching_name, strip
from tallyhouse.model import MEASURE_FIELDS, ORDER_SECTIONS, REQUIRED_STRING_FIELDS

NOT_AN_OBJECT = "payload must be a JSON object"
MISSING_ORDER_ID = "missing order_id"


def judge_orders(documents: DataFrame) -> DataFrame:
    """Validate documents, replacing ``payload`` with typed order fields and ``reject_reason`` (null if accepted).

    Accepted orders get a trimmed id. Rejected orders keep the raw id, or null if there is none, so
    they can be traced to the source. Supports both batch and streaming DataFrames.
    """
    validated_df = document.finalize_orders(
        document.parse_orders(documents),
        reject_reason=reject_reason(),
        _has_id=F.size(document.empty_field_conditions(["order_id"])) == 0,
    )
    order_id = F.when(is_accepted(), strip("order_id")).when(
        F.col("_has_id"), F.col("order_id")
    )
    return validated_df.withColumn("order_id", order_id).drop("payload", "_has_id")


def get_accepted_orders(documents: DataFrame) -> DataFrame:
    """Return the documents that pass every rule, as clean orders."""
    return judge_orders(documents).filter(is_accepted()).drop("reject_reason")


def is_accepted() -> Column:
    return F.col("reject_reason").isNull()


def route() -> Column:
    """Return the destination of a validated row: 'clean' or 'rejected'."""
    return F.when(is_accepted(), "clean").otherwise("rejected")


@cache
def reject_reason() -> Column:
    """Return the first rule that a parsed document fails. Messages match the reject reasons already stored."""
    order_id = document.text("order_id")
    order_rules = {
        NOT_AN_OBJECT: ~document.is_object(),
        MISSING_ORDER_ID: order_id.isNull() | (strip(order_id) == ""),
        **{
            f"invalid order fields: {name}": F.col(name).isNull()
            for name in ("sold_at", *MEASURE_FIELDS)
        },
        "quantity must be greater than 0": F.col("quantity") <= 0,
        "price must be greater than or equal to 0": document.is_negative("price"),
        "discount and tax must be greater than or equal to 0": (
            document.is_negative("discount") | document.is_negative("tax")
        ),
        **{
            f"missing or invalid {section}": ~document.is_object(section)
            for section in ORDER_SECTIONS
        },
    }
    missing_fields = document.empty_field_conditions(
        name for name in REQUIRED_STRING_FIELDS if name != "order_id"
    )
    optional_field_rules = {
        "invalid optional field: quantity_in_stock": document.is_unparseable(
            "quantity_in_stock"
        ),
        "invalid optional field: rating": document.is_unparseable("retailer_rating"),
    }
    return F.coalesce(
        first_matching_name(order_rules),
        F.when(
            F.size(missing_fields) > 0,
            F.concat(
                F.lit("missing required field(s): "), F.array_join(missing_fields, ", ")
            ),
        ),
        first_matching_name(optional_field_rules),
    )
