"""Pack tokenised documents into training sequences of several allowed lengths.

As in Ding et al., "Fewer truncations improve language modeling" (2024), a document is split only
if it exceeds the maximum sequence length, and the chunks are packed with best-fit decreasing. Here
the sequences may differ in length: a new sequence gets the length with the lowest cost per expected
token, and after packing each is shrunk to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import to_list_array, lengths_to_offsets

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_TEXT_BYTES = 16 * 2**20
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, capacity int, n_tokens int, "
    "doc_ids array<bigint>, starts array<int>, lengths array<int>, token_ids array<int>"
)


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is a fixed ``overhead`` plus a linear term and a quadratic attention term. The two terms
    are equal at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def estimate_pool_count(docs: DataFrame) -> int:
    """Return the number of pools needed for about ``POOL_TEXT_BYTES`` of ``text`` per pool."""
    text_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    return text_bytes // POOL_TEXT_BYTES + 1


def pack_sequences(
    tokenised_df: DataFrame, costs: Mapping[int, float], pools: int
) -> DataFrame:
    """Pack ``token_ids`` into one row per sequence, including every input token exactly once.

    ``costs`` maps each allowed sequence length to its cost. Each output row has a unique
    ``sequence_id``, a ``capacity``, and ``n_tokens`` unpadded ``token_ids``. The parallel arrays
    ``doc_ids``, ``starts`` and ``lengths`` record the source of each chunk. Rows with null or empty
    ``token_ids`` are skipped, a null ``doc_id`` is preserved, and rows are not deduplicated.
    Ties are broken by the lower id. Other columns are ignored.

    Chunks are hash-partitioned into ``pools`` that are packed independently. The hash covers id, offset
    and tokens, which avoids skew from long documents and from duplicate or null ids.
    """
    if not costs or min(costs) < 1 or pools < 1:
        raise ValueError("at least one positive length and one pool are needed")
    costs, max_length = dict(sorted(costs.items())), max(costs)
    starts = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.size("token_ids") - 1, F.lit(0)), F.lit(max_length)
        )
    )
    chunks_df = (
        tokenised_df.select(
            F.col("doc_id").cast("bigint"), starts.alias("start"), "token_ids"
        )
        .withColumn(
            "token_ids",
            F.slice("token_ids", F.col("start") + 1, max_length).cast("array<int>"),
        )
        .filter(F.size("token_ids") > 0)
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("doc_id", "start", "token_ids"), F.lit(pools)).cast(
                "int"
            ),
        )
    )
    chunks_by_pool = chunks_df.repartitionById(pools, "pool").groupBy("pool")
    return chunks_by_pool.applyInArrow(
        lambda pool: _pack_pool(pool, costs), _SEQUENCES_SCHEMA
    )


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Run best-fit bin packing in input order and return each item's bin and each bin's final capacity."""
    bin_ids = []
    loads = []
    free_sizes = []
    bins_by_free_size = {}
    remaining = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        else:
            free_size = min(
                (size for size in costs if size >= length),
                key=lambda size: costs[size] / min(size, remaining),
            )
            bin_id = len(loads)
            loads.append(0)
        if not bins_by_free_size.setdefault(free_size - length, []):
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bin_ids.append(bin_id)
        loads[bin_id] += length
        remaining -= length
    return bin_ids, [
        min((size for size in costs if size >= load), key=costs.get) for load in loads
    ]


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    chunks = pool.append_column("length", pc.list_value_length(pool["token_ids"]))
    order = pc.sort_indices(
        chunks,
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")],
    )
    bin_ids, capacities = pack_best_fit(chunks["length"].take(order).to_pylist(), costs)
    packed = (
        chunks.take(order.take(np.argsort(bin_ids, kind="stable")))
        .combine_chunks()
        .to_batches()[0]
    )
    chunk_offsets = lengths_to_offsets(np.bincount(bin_ids))
    token_offsets = lengths_to_offsets(packed["length"].to_numpy())[chunk_offsets]
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(capacities)),
            "capacity": pa.array(capacities, pa.int32()),
            "n_tokens": pa.array(np.diff(token_offsets), pa.int32()),
            "doc_ids": to_list_array(packed["doc_id"], chunk_offsets),
            "starts": to_list_array(packed["start"], chunk_offsets),
            "lengths": to_list_array(packed["length"], chunk_offsets),
            "token_ids": to_list_array(packed["token_ids"].flatten(), token_offsets),
        }
    )
