"""Lenient validation rules, which repair invalid values where possible instead of rejecting the order."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning import document
from tallyhouse.functions.text import first_matching_name, strip, title_case
from tallyhouse.model import AMOUNT_FIELDS, ORDER_SECTIONS, REQUIRED_STRING_FIELDS


def repair_orders(documents: DataFrame) -> DataFrame:
    """Add the repaired order fields and two error columns, both null if the document can be loaded.

    A missing price defaults to 0, quantity is at least 1, and the customer name is trimmed and
    title-cased. ``failed_field`` names the first field that cannot be repaired. ``load_problem``
    reports any other error that would prevent loading the order into the star schema.
    """
    repaired_df = document.finalize_orders(
        document.parse_orders(documents), **repairs()
    )
    return repaired_df.withColumn("customer_name", title_case(strip("customer_name")))


@cache
def repairs() -> dict[str, Column]:
    """Return expressions for the repaired values and error columns of a parsed document."""
    needs_default_quantity = document.is_absent("quantity") | (F.col("quantity") < 1)
    repaired_cols = {
        "sold_at": F.col("sold_at"),
        "price": F.when(document.is_absent("price"), 0).otherwise(F.col("price")),
        "discount": F.col("discount"),
        "tax": F.col("tax"),
        "quantity": F.when(needs_default_quantity, 1).otherwise(F.col("quantity")),
    }
    repair_failures = {
        "payload": ~document.is_object(),
        **{name: value.isNull() for name, value in repaired_cols.items()},
        "customer": ~document.is_absent("customer")
        & ~document.has_string_customer_name(),
    }
    optional_numeric_fields = ("quantity_in_stock", "retailer_rating")
    load_problems = {
        **{
            f"{section} is not an object": ~document.is_object(section)
            for section in ORDER_SECTIONS
        },
        **{
            f"{name} is missing": document.text(name).isNull()
            for name in REQUIRED_STRING_FIELDS
        },
        **{f"{name} is negative": repaired_cols[name] < 0 for name in AMOUNT_FIELDS},
        **{
            f"{name} is unreadable": document.is_unparseable(name)
            for name in optional_numeric_fields
        },
    }
    return {
        **repaired_cols,
        "failed_field": first_matching_name(repair_failures),
        "load_problem": first_matching_name(load_problems),
    }
