"""Row-level data quality rules. ``checks`` counts their violations and ``findings`` lists them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank, concat_matching_names
from tallyhouse.model import AMOUNT_FIELDS, DIMENSIONS, REQUIRED_STRING_FIELDS
from tallyhouse.sources.warehouse import Snapshot


def blank_fields() -> dict[str, Column]:
    """Return named predicates that flag null or blank required fields in a silver row."""
    return {
        **{f"blank:{name}": is_blank(name) for name in REQUIRED_STRING_FIELDS},
        "blank:sold_at": F.isnull("sold_at"),
    }


def values_out_of_range() -> dict[str, Column]:
    """Return named predicates that flag out-of-range values in a silver row. Null optional values are not flagged."""
    non_negative_fields = (*AMOUNT_FIELDS, "quantity_in_stock", "retailer_rating")
    rules = {
        "quantity_not_positive": "quantity <= 0",
        **{f"negative:{name}": f"{name} < 0" for name in non_negative_fields},
        "discount_above_gross": "discount > price * quantity",
        "rating_above_5": "retailer_rating > 5",
    }
    return {name: F.expr(condition) for name, condition in rules.items()}


def rows_without_fact(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the silver rows that are not referenced by any fact's lineage columns."""
    lineage_cols = ["silver_id", "batch_id"]
    return silver.join(
        facts.select(*lineage_cols).distinct(), lineage_cols, "left_anti"
    )


def with_missing_dimensions(facts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``missing_dimensions``, a comma-separated list of dimensions with no match for the fact's key."""
    match_cols = {dimension.name: f"_has_{dimension.name}" for dimension in DIMENSIONS}
    for dimension in DIMENSIONS:
        members = snapshot.table(dimension.table).selectExpr(
            dimension.key, f"true AS {match_cols[dimension.name]}"
        )
        facts = facts.join(members, dimension.key, "left")
    missing = concat_matching_names(
        {name: F.isnull(match_col) for name, match_col in match_cols.items()}
    )
    return facts.withColumn("missing_dimensions", missing).drop(*match_cols.values())
