"""Helpers that control partitioning, filter pushdown and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPREAD_BYTES_PER_CORE = 32 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores, most of which would otherwise be idle.

    Payloads compress so well that one row group can take many seconds to parse. The decision uses only
    the file listing and does not change the data. Large scans and scans of many files are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) <= cores // 2:
        return df
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores)
        if estimated_bytes <= cores * SPREAD_BYTES_PER_CORE
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prevent_filter_pushdown(rows: DataFrame, *expensive_columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing ``expensive_columns``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a payload once per reference. The generator used here acts as an optimizer barrier.
    """
    other_columns = [name for name in rows.columns if name not in expensive_columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*expensive_columns))))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently. An error is raised only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently; see ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
