"""Per-key window operations (lag, running sum, runs of equal rows) that split hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero

_CHUNK_BITS = 14


def id_chunk(id_column: Column | str) -> Column:
    """Return the chunk index for rows ordered by a unique integer. Each chunk holds at most 16,384 rows."""
    return F.shiftright(id_column, _CHUNK_BITS)


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``key`` and sorted by ``order``, which must have no ties.

    A standard window sends all rows of a key to one task. The ``hot`` keys are instead split into chunks
    by ``piece``, an integer that is non-decreasing in ``order``. Each chunk is windowed independently, and
    one summary row per chunk carries state across chunk boundaries. Other keys use a standard window.
    """

    key: str
    order: Sequence[Column | str]
    piece: Column
    hot: Sequence

    def with_previous(
        self, df: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add the struct ``name`` with the ``columns`` of the key's previous row, or null for its first row."""
        values = F.struct(*columns)
        chunked = self._cut(df)
        result = chunked.withColumn(name, F.lag(values).over(self._in_piece))
        if self.hot:
            last_values = self._summaries(
                chunked, F.max_by(values, F.struct(*self.order)).alias("_carried")
            )
            previous_values = last_values.withColumn(
                "_carried", F.lag("_carried").over(self._over_pieces)
            )
            result = self._attach(result, previous_values).withColumn(
                name, F.coalesce(name, "_carried")
            )
        return result.drop("_piece", "_carried")

    def with_sums(self, df: DataFrame, amount: str) -> DataFrame:
        """Add each key's running total of ``amount`` as ``running`` and its grand total as ``overall``."""
        chunked = self._cut(df)
        result = chunked.withColumns(_window_sums(amount, self._in_piece))
        if self.hot:
            chunk_totals = self._summaries(chunked, F.sum(amount).alias("_own"))
            offsets = chunk_totals.withColumns(
                _window_sums("_own", self._over_pieces)
            ).selectExpr(
                self.key,
                "_piece",
                "running - _own AS _before",
                "overall - _own AS _elsewhere",
            )
            result = self._attach(result, offsets).withColumns(
                {
                    "running": F.col("running") + coalesce_zero("_before"),
                    "overall": F.col("overall") + coalesce_zero("_elsewhere"),
                }
            )
        return result.drop("_piece", "_before", "_elsewhere")

    def runs(
        self,
        df: DataFrame,
        columns: Sequence[str],
        measures: Mapping[str, tuple[Callable, Column | str]],
    ) -> DataFrame:
        """Return one row per run of consecutive rows with equal ``columns``, numbered per key as ``version_no``.

        Each measure is an aggregate function and its input column. Partial results are re-aggregated when a
        run spans a chunk boundary, so the function must support that, as ``min``, ``max`` and ``sum`` do.
        """
        values = F.struct(*columns)
        is_run_start = ~values.eqNullSafe(F.lag(values).over(self._in_piece))
        partial_runs = (
            self._cut(df)
            .withColumn("_starts", is_run_start.cast("int"))
            .withColumn(
                "version_no", F.sum("_starts").over(_cumulative_window(self._in_piece))
            )
            .groupBy(self.key, "_piece", "version_no", *columns)
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in measures.items()
                )
            )
        )
        if not self.hot:
            return partial_runs.drop("_piece")

        chunk_boundaries = self._summaries(
            partial_runs,
            F.min_by(values, "version_no").alias("_first"),
            F.max_by(values, "version_no").alias("_last"),
            F.max("version_no").alias("_runs"),
        )
        continues_run = F.col("_first").eqNullSafe(
            F.lag("_last").over(self._over_pieces)
        )
        cumulative_runs = F.sum(F.col("_runs") - F.col("_continues")).over(
            _cumulative_window(self._over_pieces)
        )
        offsets = chunk_boundaries.withColumn(
            "_continues", continues_run.cast("int")
        ).select(self.key, "_piece", (cumulative_runs - F.col("_runs")).alias("_shift"))
        merged_runs = (
            self._attach(partial_runs.filter(self._is_hot), offsets)
            .groupBy(
                self.key,
                (F.col("version_no") + F.col("_shift")).alias("version_no"),
                *columns,
            )
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                )
            )
        )
        return (
            partial_runs.filter(~self._is_hot).drop("_piece").unionByName(merged_runs)
        )

    @property
    def _is_hot(self) -> Column:
        return F.col(self.key).isNotNull() & F.col(self.key).isin(list(self.hot))

    @property
    def _in_piece(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_piece").orderBy(*self.order)

    @property
    def _over_pieces(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("_piece")

    def _cut(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_piece", F.when(self._is_hot, self.piece).otherwise(0))

    def _summaries(self, chunked: DataFrame, *aggregates: Column) -> DataFrame:
        return chunked.filter(self._is_hot).groupBy(self.key, "_piece").agg(*aggregates)

    def _attach(self, chunked: DataFrame, summaries: DataFrame) -> DataFrame:
        return chunked.join(summaries, [self.key, "_piece"], "left")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _window_sums(amount: str, window: WindowSpec) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "running": F.sum(amount).over(_cumulative_window(window)),
        "overall": F.sum(amount).over(unbounded_window),
    }
