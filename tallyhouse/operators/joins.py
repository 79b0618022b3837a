"""Joins that avoid shuffling wide rows and broadcast only data of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**19
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a broadcast if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df``, plus false positives, without shuffling ``rows``.

    Only a Bloom filter of ``FILTER_WORDS`` 64-bit words, built from ``keys_df``, is broadcast.
    The false positive rate grows with the number of keys, so an exact join must follow.
    The join keys must have the same types on both sides.
    """
    return _join_bloom_filter(rows, keys_df, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(rows, keys_df, keys, "left_anti")


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an exact semi-join, shuffling only the rows that match the Bloom filter."""
    return bloom_semi_join(rows, keys_df, keys).join(
        keys_df.select(*keys), list(keys), "left_semi"
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an exact anti-join, shuffling only the rows that match the Bloom filter."""
    keys_df = keys_df.select(*keys)
    false_positives = bloom_semi_join(rows, keys_df, keys).join(
        keys_df, list(keys), "left_anti"
    )
    return bloom_anti_join(rows, keys_df, keys).unionByName(false_positives)


def _join_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == bloom_filter["_word"])
        & (bloom_filter["_bits"].bitwiseAND(bit_mask) != 0),
        how,
    )
