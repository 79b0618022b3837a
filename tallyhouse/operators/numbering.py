"""Row numbers, running totals and surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.execution import shuffle_partitions
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.scratch import materialize

KEY_BUCKETS = 2**16
# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROWS_PER_PARTITION = 2**33


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


class RunningTotals(NamedTuple):
    """Rows with running totals, and the grand total of each amount."""

    rows: DataFrame
    totals: dict[str, int | Decimal]


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> NumberedRows:
    """Number all rows from 1 by ``order``, which must have no ties, in a single shuffle.

    Rows are range-partitioned, numbered within each partition and materialized, which keeps the sampled
    range bounds stable across retries. Each partition is then offset by the row count of those before it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = F.monotonically_increasing_id() % _ROWS_PER_PARTITION + 1
    partitioned = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), name: local_row_number}
        )
    )
    offsets, totals = _compute_partition_offsets(partitioned, {name: F.lit(1)})
    return NumberedRows(
        partitioned.withColumn(name, offsets[name] + F.col(name)).drop("_range"),
        totals[name],
    )


def number_rows_by_offset(
    df: DataFrame, group_keys: Sequence[str], counter: str, name: str
) -> DataFrame:
    """Number materialized rows from 1 by non-null ``group_keys`` and a ``counter`` with no gaps within a group.

    Only one row per group is sorted, to compute the offset added to that group's counter.
    """
    group_stats = df.groupBy(*group_keys).agg(
        F.max(counter).alias("_last"), F.count("*").alias("_rows")
    )
    cumulative_counts = running_totals(
        group_stats, group_keys, _end=F.col("_rows")
    ).rows
    offsets = broadcast_if_small(
        materialize(
            cumulative_counts.select(
                *group_keys, (F.col("_end") - F.col("_last")).alias("_shift")
            )
        )
    )
    return (
        df.join(offsets, list(group_keys))
        .withColumn(name, F.col(counter) + F.col("_shift"))
        .drop("_shift")
    )


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> RunningTotals:
    """Add a running total for each integer or decimal amount, using partition offsets as in ``number_rows``."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    offsets, totals = _compute_partition_offsets(partitioned, amounts)
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: offsets[name] + F.sum(amount).over(cumulative_window)
        for name, amount in amounts.items()
    }
    # Repartition by ID for one range per task: hashing so few values would cause collisions.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    return RunningTotals(repartitioned.withColumns(running_sums).drop("_range"), totals)


def assign_surrogate_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], above: int
) -> DataFrame:
    """Assign an unused surrogate key greater than ``above`` to each row whose ``key`` is null.

    Only those rows are shuffled. They are hashed into buckets by their unique ``natural_key``, and bucket ``n``
    assigns key offsets equal to ``n`` modulo ``KEY_BUCKETS``. Keys have gaps but, unlike
    ``monotonically_increasing_id``, are deterministic across task retries and changes in partitioning.
    """
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    numbered = (
        df.filter(F.isnull(key))
        .withColumn("_lane", F.pmod(F.xxhash64(*natural_key), F.lit(KEY_BUCKETS)))
        .withColumn(key, index_in_bucket * KEY_BUCKETS + F.col("_lane") + (above + 1))
    )
    return df.filter(F.isnotnull(key)).unionByName(numbered.drop("_lane"))


def _compute_partition_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> tuple[dict[str, Column], dict]:
    """Return each amount's sum over preceding partitions and its grand total. Collects one row per partition."""
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    sums = {row["_range"]: row for row in partition_totals.collect()}
    offsets, totals = {}, {}
    for name in amounts:
        subtotals = (
            sums[index][name] if index in sums else 0
            for index in range(max(sums, default=0) + 1)
        )
        *prefix_sums, totals[name] = accumulate(subtotals, initial=0)
        offsets[name] = F.expr(f"array({', '.join(map(str, prefix_sums))})[_range]")
    return offsets, totals
