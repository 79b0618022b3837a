"""Exact decimal arithmetic for monetary amounts, using ``quantity``, ``price``, ``discount`` and ``tax``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"


def gross_amount() -> Column:
    return F.expr(f"CAST(quantity * price AS {AMOUNT_TYPE})")


def net_amount() -> Column:
    return F.expr(f"CAST(quantity * price - discount + tax AS {AMOUNT_TYPE})")


def coalesce_zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(col))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
