"""Partition a corpus into shards of nearly equal byte size using histogram sort.

The method follows Kalé and Krishnan, "A comparison based parallel sorting algorithm" (1993). Each
pass counts the exact bytes below a set of probe keys, then refines the probes wherever a splitter
is outside the tolerance. The passes read only keys and sizes. Documents are shuffled once, at the end.
"""

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import temp_column_name
from tallyhouse.operators.scratch import materialize

RECORD_OVERHEAD_BYTES = 16
PART_BYTES = 256 * 2**20
MAX_PROBES = 2**18
MAX_FAN_OUT = 256

# Sort key: (text hash, document id).
SortKey = tuple[int, int]
_MIN_KEY = (-(2**63), -(2**63))


class _HistogramBin(NamedTuple):
    """Byte size and row count between two probes. All keys are between ``low`` and ``high``, inclusive."""

    low: SortKey
    high: SortKey
    size: int
    rows: int


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed per-record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a consecutive index within the shard), and repartition rows into that order.

    Rows are sorted by a hash of ``text`` and ``seed``, then by ``doc_id``, giving a deterministic shuffle
    in which duplicate texts are adjacent. Each shard boundary deviates from its target by at most
    ``tolerance`` times the shard size, or half the largest document if that is greater. Duplicate texts
    are split across shards only when that bound requires it. Null texts and ids are treated as ordinary
    values, rows with the same text and id stay in one shard, and empty input gives an empty result.
    Existing ``shard`` and ``slot`` columns are overwritten.

    A shard larger than ``part_bytes`` is split into several partitions, so no task processes all of it.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("shards must be at least 1 and tolerance at least 0")
    sort_key = [
        F.xxhash64("text", F.lit(seed)),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_KEY[1])),
    ]
    keys_df = materialize(
        docs.select(*sort_key, record_size()).toDF("code", "id", "size")
    )
    total_bytes, max_record_bytes, row_count = (
        keys_df.agg(F.sum("size"), F.max("size"), F.count("*")).fillna(0).first()
    )
    parts_per_shard = max(1, math.ceil(total_bytes / n_shards / part_bytes))

    root_bin = _HistogramBin(_MIN_KEY, (2**63 - 1, 2**63 - 1), total_bytes, row_count)
    target_offsets = [
        total_bytes * i / (n_shards * parts_per_shard)
        for i in range(1, n_shards * parts_per_shard)
    ]
    splitters, row_offsets = _find_splitters(
        keys_df,
        root_bin,
        target_offsets,
        tolerance * total_bytes / n_shards / parts_per_shard,
        max_record_bytes,
    )
    slot_offsets = row_offsets - row_offsets[::parts_per_shard].repeat(parts_per_shard)

    partition_col = temp_column_name()
    assigned_df = docs.withColumn(
        partition_col, _bin_index(docs.sparkSession, splitters, *sort_key)
    )
    row_idx = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(*sort_key)) - 1
    )
    slot_offset = F.from_json(F.lit(str(slot_offsets.tolist())), "array<bigint>")[
        F.col(partition_col)
    ]
    shard_cols = {
        "shard": F.floor(F.col(partition_col) / parts_per_shard).cast("int"),
        "slot": slot_offset + row_idx,
    }
    return (
        assigned_df.repartitionById(n_shards * parts_per_shard, partition_col)
        .withColumns(shard_cols)
        .drop(partition_col)
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write ``shard_by_bytes`` output to a new directory: one subdirectory per shard, one file per partition."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def _find_splitters(
    keys_df: DataFrame,
    root_bin: _HistogramBin,
    target_offsets: list[float],
    tolerance_bytes: float,
    max_record_bytes: int,
) -> tuple[list[SortKey], np.ndarray]:
    """Return the splitter keys and the row offset of every partition.

    The splitters are the lower bounds of all partitions after the first, excluding trailing empty ones.
    """
    bins = [root_bin]
    while True:
        cum_bytes = np.cumsum([0, *(hist_bin.size for hist_bin in bins)]).tolist()
        edges, bins_to_refine = [], set()
        for target in target_offsets:
            bin_idx = max(bisect_left(cum_bytes, target) - 1, 0)
            error, edge = min(
                (abs(cum_bytes[edge] - target), edge) for edge in (bin_idx, bin_idx + 1)
            )
            edges.append(edge)
            low, high, *_ = hist_bin = bins[bin_idx]
            if low != high and error > (
                tolerance_bytes
                if low[0] != high[0]
                else max(tolerance_bytes, max_record_bytes / 2)
            ):
                bins_to_refine.add(hist_bin)
        if not bins_to_refine:
            cum_rows = np.cumsum([0, *(hist_bin.rows for hist_bin in bins)])
            return [bins[edge].low for edge in edges if edge < len(bins)], cum_rows[
                [0, *edges]
            ]
        fan_out = min(MAX_FAN_OUT, max(2, MAX_PROBES // len(bins_to_refine)))
        nearby_edges = {edge + step for edge in edges for step in (-1, 0, 1)}
        probes = {hist_bin.low for i, hist_bin in enumerate(bins) if i in nearby_edges}
        bins = _build_histogram(
            keys_df,
            sorted(
                probes.union(
                    *(
                        _generate_probes(hist_bin, fan_out)
                        for hist_bin in bins_to_refine
                    )
                )
            ),
        )


def _generate_probes(hist_bin: _HistogramBin, fan_out: int) -> set[SortKey]:
    """Return probe keys evenly spaced by text hash, or by id if the bin contains a single hash."""

    def split_range(low: int, high: int) -> list[int]:
        return [high - (high - low) * step // fan_out for step in range(1, fan_out)]

    (low_hash, low_id), (high_hash, high_id) = hist_bin.low, hist_bin.high
    if low_hash == high_hash:
        return {(low_hash, doc_id) for doc_id in split_range(low_id, high_id)}
    return {(text_hash, _MIN_KEY[1]) for text_hash in split_range(low_hash, high_hash)}


def _build_histogram(keys_df: DataFrame, probes: list[SortKey]) -> list[_HistogramBin]:
    """Return the non-empty bins between the probes, collecting only one row per bin to the driver."""
    min_max_exprs = [
        agg_func(name) for agg_func in (F.min, F.max) for name in ("code", "id")
    ]
    bin_idx = _bin_index(keys_df.sparkSession, probes, F.col("code"), F.col("id"))
    histogram_df = (
        keys_df.withColumn("cell", bin_idx)
        .groupBy("cell")
        .agg(*min_max_exprs, F.sum("size"), F.count("*"))
    )
    # The minimum hash and minimum id may come from different rows and form a key below the bin's probe.
    lower_bounds = [_MIN_KEY, *probes]
    return [
        _HistogramBin(max(row[1:3], lower_bounds[row.cell]), row[3:5], *row[5:])
        for row in sorted(histogram_df.collect())
    ]


def _bin_index(
    spark: SparkSession, probes: list[SortKey], code: Column, doc_id: Column
) -> Column:
    """Return a row's bin index: the number of sorted probes less than or equal to its key."""
    broadcast_probes = spark.sparkContext.broadcast(
        _encode_sort_keys(np.array(probes, np.int64).reshape(-1, 2))
    )

    @F.arrow_udf("int")
    def assign_bins(hashes: pa.Array, ids: pa.Array) -> pa.Array:
        keys = _encode_sort_keys(np.column_stack([hashes, ids]))
        return pa.array(
            np.searchsorted(broadcast_probes.value, keys, side="right"), pa.int32()
        )

    return assign_bins(code, doc_id)


def _encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    return (keys ^ np.int64(-(2**63))).astype(">i8").view("S16").ravel()
