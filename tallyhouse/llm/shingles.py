"""Build distinct word shingle sets for a similarity join, sorted by ascending document frequency.

Each shingle is represented by a 56-bit hash, called its token. Its rank packs the logarithm of its
document frequency into the bits above the token, so sorting ranks as integers puts rare shingles first.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    add_computed_columns,
    release_memory,
    iter_releasing_memory,
    iter_slices,
    text_or_empty,
)
from tallyhouse.llm.words import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    split_on_whitespace,
    window_hashes,
    count_remaining_words,
)
from tallyhouse.operators.execution import shuffle_partitions
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.merge import get_earliest_rows
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import find_hot_keys_from_counts, salted_join

TOKEN_BYTES = 7
STEPS_PER_DOUBLING = 3
BUCKET_SHINGLES = 2_000_000
MIN_BUCKET_SHINGLES = 30_000
# A shingle is hot if its per-slice counts, ignoring those below MIN_SLICE_SETS, sum to at least HOT_SHINGLE_SETS.
MIN_SLICE_SETS = 3
HOT_SHINGLE_SETS = 2_000
MAX_HOT_SHINGLES = 1_000_000


class ShingleSets(NamedTuple):
    """Deduplicated shingle sets and the documents that map to them.

    ``members`` maps each ``doc_id`` to ``n_shingles`` and ``class_id``, the smallest id with an identical set.
    ``sets`` holds each class's ``set_id``, ``size``, and the sorted ``ranks`` of the shingles it shares
    with another class. Unshared shingles are the rarest, and only their count is needed.
    """

    members: DataFrame
    sets: DataFrame


def build_ranked_shingle_sets(docs: DataFrame, width: int) -> ShingleSets:
    """Build ranked sets in two passes over the texts: deduplicate identical sets, then count their shingles."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash")
    )
    summary_schema = "n_shingles bigint, fingerprint binary, common array<struct<token bigint, sets bigint>>"
    summaries = materialize(
        add_computed_columns(
            texts, partial(_summarise_sets, width=width), summary_schema
        ).drop("text")
    )
    members = _assign_class_ids(summaries.drop("common"))
    representatives = members.where("doc_id = class_id")
    join_keys = ["doc_id", "text_hash"]
    duplicates = materialize(
        summaries.select(*join_keys).join(representatives, join_keys, "left_anti")
    )

    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 1
    parallelism = min(
        shuffle_partitions(docs.sparkSession), total_shingles / MIN_BUCKET_SHINGLES
    )
    buckets = math.ceil(max(total_shingles / BUCKET_SHINGLES, parallelism))
    shared_ranks = _rank_shared_shingles(
        anti_join(texts, duplicates, join_keys),
        width,
        buckets,
        _broadcast_hot_shingles(summaries),
    )
    sizes = representatives.select(
        F.col("doc_id").alias("set_id"), F.col("n_shingles").alias("size")
    )
    return ShingleSets(members.drop("text_hash"), sizes.join(shared_ranks, "set_id"))


def estimate_frequency(rank: Column) -> Column:
    """Estimate the number of sets containing a shingle from its rank."""
    return F.pow(2.0, F.shiftright(rank, 8 * TOKEN_BYTES) / STEPS_PER_DOUBLING)


def _assign_class_ids(summaries: DataFrame) -> DataFrame:
    documents = materialize(get_earliest_rows(summaries, ["doc_id"], "text_hash"))
    groups = documents.where("n_shingles > 0").groupBy("fingerprint")
    duplicates = materialize(
        groups.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).where(
            "n > 1"
        )
    )
    joined = salted_join(
        documents,
        duplicates,
        "fingerprint",
        "doc_id",
        find_hot_keys_from_counts(duplicates, "fingerprint", "n"),
        "left",
    )
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return materialize(joined.select("doc_id", "text_hash", "n_shingles", class_id))


def _broadcast_hot_shingles(summaries: DataFrame) -> Broadcast:
    """Broadcast the most frequent tokens and their counts. The list affects partitioning but never filters shingles."""
    counts = (
        summaries.select(F.inline("common"))
        .groupBy("token")
        .agg(F.sum("sets").alias("sets"))
    )
    hot = (
        counts.where(F.col("sets") >= HOT_SHINGLE_SETS)
        .orderBy(F.desc("sets"), "token")
        .limit(MAX_HOT_SHINGLES)
    )
    return summaries.sparkSession.sparkContext.broadcast(
        hot.toArrow().to_pandas().set_index("token")["sets"]
    )


def _rank_shared_shingles(
    texts: DataFrame, width: int, buckets: int, hot: Broadcast
) -> DataFrame:
    """Shuffle shingles into buckets for counting, then collect the sorted ranks of each set's shared shingles."""
    postings = texts.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        partial(_build_postings, width=width, buckets=buckets, hot=hot),
        "bucket int, tokens binary, set_ids binary",
    )
    return (
        postings.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _rank_bucket(bucket, hot.value), "set_id bigint, rank bigint"
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.array_distinct(F.collect_list("rank"))).alias("ranks"))
    )


def _build_token_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts()
    shingle_hashes = window_hashes(word_hashes, width)
    is_valid = count_remaining_words(words) >= width
    for text_idx in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        start, end = words.bounds[text_idx : text_idx + 2]
        shingle_hashes[start], is_valid[start] = (
            window_hashes(word_hashes[start:end], width)[0],
            True,
        )
    tokens = (shingle_hashes[is_valid] >> np.uint64(64 - 8 * TOKEN_BYTES)).view(
        np.int64
    )
    offsets = lengths_to_offsets(is_valid)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.diff(tokens, prepend=-1) != 0
    is_first[offsets[:-1][word_counts > 0]] = True
    return tokens[is_first], lengths_to_offsets(is_first)[offsets]


def _summarise_sets(texts: pa.Array, width: int) -> dict:
    """Compute each set's size and fingerprint. Counts of the slice's frequent tokens are stored on its first row."""
    tokens, offsets = _build_token_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(tokens[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    sorted_tokens = np.sort(
        tokens[
            np.repeat(
                ~pd.Index(fingerprints, dtype=object).duplicated(), np.diff(offsets)
            )
        ]
    )
    runs = run_offsets(sorted_tokens)
    is_common = np.diff(runs) >= MIN_SLICE_SETS
    counts = pa.StructArray.from_arrays(
        [sorted_tokens[runs[:-1][is_common]], np.diff(runs)[is_common]],
        ["token", "sets"],
    )
    common_offsets = np.array([0] + [len(counts)] * len(texts))
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": fingerprints,
        "common": to_list_array(counts, common_offsets),
    }


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one packed row per slice and bucket. Hot shingles are salted by set id, as their counts are known."""
    for batch in iter_releasing_memory(batches):
        for row_slice in iter_slices(batch["text"]):
            tokens, offsets = _build_token_sets(batch["text"][row_slice], width)
            set_ids = np.repeat(batch["doc_id"][row_slice].to_numpy(), np.diff(offsets))
            bucket_ids = (tokens % buckets).astype(np.min_scalar_type(buckets))
            is_hot = hot.value.index.get_indexer(tokens) >= 0
            bucket_ids[is_hot] = pd.util.hash_array(set_ids[is_hot]) % buckets
            order = np.argsort(bucket_ids, kind="stable")
            packed = (
                tokens[order]
                .astype("<i8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :TOKEN_BYTES]
            )
            bucket_ids, set_ids = bucket_ids[order], set_ids[order]
            runs = [
                slice(*bounds) for bounds in pairwise(run_offsets(bucket_ids).tolist())
            ]
            yield pa.record_batch(
                {
                    "bucket": pa.array(
                        [int(bucket_ids[run.start]) for run in runs], pa.int32()
                    ),
                    "tokens": pa.array(
                        [packed[run].tobytes() for run in runs], pa.binary()
                    ),
                    "set_ids": pa.array(
                        [set_ids[run].tobytes() for run in runs], pa.binary()
                    ),
                }
            )


def _unpack_tokens(postings: pa.RecordBatch) -> np.ndarray:
    packed = np.frombuffer(b"".join(postings["tokens"].to_pylist()), np.uint8).reshape(
        -1, TOKEN_BYTES
    )
    return np.pad(packed, [(0, 0), (0, 8 - TOKEN_BYTES)]).view("<i8").ravel()


def _count_repeated_tokens(chunks: list[pa.RecordBatch]) -> pd.Series:
    """Return the count of each token that occurs more than once."""
    offsets = (
        lengths_to_offsets(
            np.array(
                [pc.sum(pc.binary_length(chunk["tokens"])).as_py() for chunk in chunks]
            )
        )
        // TOKEN_BYTES
    )
    tokens = np.empty(offsets[-1], np.int64)
    for chunk, (start, end) in zip(chunks, pairwise(offsets)):
        tokens[start:end] = _unpack_tokens(chunk)
    tokens.sort()
    return pd.Series(tokens[1:][tokens[1:] == tokens[:-1]]).value_counts() + 1


def _rank_bucket(bucket: pa.Table, hot: pd.Series) -> pa.Table:
    """Rank a bucket's shared tokens one slice at a time, so only the counting step needs a full copy."""
    chunks = [
        batch[row_slice]
        for batch in bucket.to_batches()
        for row_slice in iter_slices(batch["set_ids"])
    ]
    counts = _count_repeated_tokens(chunks)
    frequencies = pd.concat([hot, counts[~counts.index.isin(hot.index)]])
    log_frequencies = np.ceil(
        STEPS_PER_DOUBLING * np.log2(frequencies.to_numpy())
    ).astype(np.int64)
    set_ids, ranks = [], []
    for chunk in chunks:
        tokens = _unpack_tokens(chunk)
        indices = frequencies.index.get_indexer(tokens)
        is_shared = indices >= 0
        ranks.append(
            log_frequencies[indices[is_shared]] << 8 * TOKEN_BYTES | tokens[is_shared]
        )
        set_ids.append(
            np.frombuffer(b"".join(chunk["set_ids"].to_pylist()), np.int64)[is_shared]
        )
    release_memory()
    return pa.table({"set_id": np.concatenate(set_ids), "rank": np.concatenate(ranks)})
