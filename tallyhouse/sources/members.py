"""Join facts to their dimension tables.

These joins use no hints. Spark broadcasts a dimension while its files are small; otherwise it
uses a shuffle join, and adaptive query execution splits skewed fact partitions across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import CUSTOMER, DATE, TABLES, WALK_IN_CUSTOMER, Dimension
from tallyhouse.sources.warehouse import Snapshot


def join_dimensions(
    facts: DataFrame, tables: Snapshot, *dimensions: Dimension, how: str = "inner"
) -> DataFrame:
    """Join facts to the given dimensions. The default inner join drops facts with an unmatched foreign key."""
    for dimension in dimensions:
        dimension_df = tables.table(dimension.table).select(*TABLES[dimension.table])
        facts = facts.join(dimension_df, dimension.key, how)
    return facts


def with_customer_id(facts: DataFrame, tables: Snapshot) -> DataFrame:
    """Add ``customer_id``, dropping rows for unmatched customers and the shared walk-in account."""
    customers = tables.table(CUSTOMER.table).filter(
        F.col("customer_id") != WALK_IN_CUSTOMER
    )
    return facts.join(customers.select("customer_key", "customer_id"), "customer_key")


def with_age(facts: DataFrame, tables: Snapshot) -> DataFrame:
    """Inner join facts to the date dimension, adding ``full_date`` and ``age_days`` (0 on its latest date)."""
    age_days = F.datediff(max_calendar_date(tables), "full_date").alias("age_days")
    return facts.join(
        tables.table(DATE.table).select("date_key", "full_date", age_days), "date_key"
    )


def max_calendar_date(tables: Snapshot) -> Column:
    """Return the latest date in the date dimension (the warehouse's as-of date) as a scalar subquery."""
    return tables.table(DATE.table).agg(F.max("full_date")).scalar()
