"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one
segment unchanged. Exact segment matches identify candidate windows, which are verified with the algorithm of
Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming" (1999).

Edit distance is measured in words: lowercased runs of letters and digits. Case, punctuation and line
breaks are ignored, and each word insertion, deletion or substitution counts as one edit.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    add_computed_columns,
    iter_slices,
    temp_column_name,
    text_or_empty,
)
from tallyhouse.llm.words import EncodedWords, extract_lowercase_words, window_hashes
from tallyhouse.operators.scratch import materialize

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 5
BLOCK_BYTES = 32 * 2**20
# Longer segments are indexed by a prefix of this many words. This can add candidates but never misses a match.
MAX_SEGMENT_WORDS = 8
_MATCHES_TYPE = "array<struct<item_id bigint, distance int, item_words int>>"


def match_benchmark(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
    output: str = "matches",
) -> DataFrame:
    """Add an ``output`` column with the ``item_id``, minimum edit ``distance`` and ``item_words`` of each match.

    An item matches if its edit distance to some span of ``text`` is at most ``error_rate`` times the
    item's length. Null items and items with fewer than ``min_item_words`` words are skipped to avoid
    chance matches. Null or empty documents get an empty array, and items are deduplicated. All rows
    are preserved, and any existing ``output`` column is overwritten.

    Items are broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    The documents are never shuffled.
    """
    if not 0 <= error_rate < 1 or min_item_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_item_words at least 1"
        )
    items = items.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / block_bytes
    )
    block_matches_col = temp_column_name()
    result_df = docs.withColumn(output, F.array().cast(_MATCHES_TYPE))
    for block_id in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_segment_index(block_items, error_rate, min_item_words)
        )
        # Materialize earlier passes so that executors hold only one block in memory at a time.
        previous_df = materialize(result_df) if block_id else result_df
        block_matches_df = add_computed_columns(
            previous_df,
            partial(_find_matches, index=index, name=block_matches_col),
            f"{block_matches_col} {_MATCHES_TYPE}",
        )
        result_df = block_matches_df.withColumn(
            output, F.sort_array(F.concat(output, block_matches_col))
        ).drop(block_matches_col)
    return result_df


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows whose text matches any benchmark item, preserving all columns."""
    matches_col = temp_column_name()
    return (
        match_benchmark(docs, items, error_rate, output=matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def min_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    The current column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return min_distance


def _build_segment_index(
    items: pa.Table, error_rate: float, min_words: int
) -> tuple[list[tuple], dict[int, pd.DataFrame]]:
    """Return each item's (id, word hashes, max edits), and segment tables (``code``, ``item``, ``offset``) keyed by width."""
    patterns, segments_by_width = [], {}
    texts = items["text"].combine_chunks()
    for batch_slice in iter_slices(texts):
        words = extract_lowercase_words(texts[batch_slice], digits=True)
        for item_id, hashes in zip(
            items["item_id"][batch_slice].to_pylist(),
            np.split(words.hashes(), words.bounds[1:-1]),
        ):
            if len(hashes) < min_words:
                continue
            max_edits = math.floor(round(error_rate * len(hashes), 9))
            for start, end in pairwise(
                i * len(hashes) // (max_edits + 1) for i in range(max_edits + 2)
            ):
                width = min(end - start, MAX_SEGMENT_WORDS)
                segment_hash = window_hashes(hashes[start:end], width).view(np.int64)[0]
                segments_by_width.setdefault(width, []).append(
                    (segment_hash, len(patterns), start)
                )
            patterns.append((item_id, hashes, max_edits))
    return patterns, {
        width: pd.DataFrame(segments, columns=["code", "item", "offset"])
        for width, segments in segments_by_width.items()
    }


def _find_candidate_starts(
    words: EncodedWords, hashes: np.ndarray, segments_by_width: dict[int, pd.DataFrame]
) -> dict[tuple[int, int], list[int]]:
    """Return candidate start positions per (text, item), assuming no edits before the matching segment."""
    starts = {}
    for width, segments in segments_by_width.items():
        ngram_hashes = pd.Series(
            window_hashes(hashes, width).view(np.int64), name="code"
        )
        hits = (
            ngram_hashes[ngram_hashes.isin(segments["code"])]
            .reset_index()
            .merge(segments, on="code")
        )
        text_indices = np.searchsorted(words.bounds, hits["index"], side="right") - 1
        for *pair, start in zip(
            text_indices.tolist(),
            hits["item"].tolist(),
            (hits["index"] - hits["offset"]).tolist(),
        ):
            starts.setdefault(tuple(pair), []).append(start)
    return starts


def _merge_candidate_windows(
    starts: list[int], pattern_length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate windows, merging overlaps so that no word is verified twice for the same item."""
    first_start, *remaining_starts = sorted(starts)
    window_start = first_start - max_edits
    window_end = first_start + pattern_length + max_edits
    for start in remaining_starts:
        if start - max_edits > window_end:
            yield window_start, window_end
            window_start = start - max_edits
        window_end = start + pattern_length + max_edits
    yield window_start, window_end


def _find_matches(texts: pa.Array, index: Broadcast, name: str) -> dict:
    patterns, segments_by_width = index.value
    words = extract_lowercase_words(texts, digits=True)
    hashes = words.hashes()
    matches = [[] for _ in range(len(texts))]
    for (text_index, item_index), starts in _find_candidate_starts(
        words, hashes, segments_by_width
    ).items():
        item_id, pattern, max_edits = patterns[item_index]
        text_start, text_end = words.bounds[text_index : text_index + 2]
        windows = (
            hashes[max(start, text_start) : min(end, text_end)]
            for start, end in _merge_candidate_windows(starts, len(pattern), max_edits)
        )
        distance = min(
            min_edit_distance(pattern.tolist(), window.tolist()) for window in windows
        )
        if distance <= max_edits:
            matches[text_index].append((item_id, distance, len(pattern)))
    return {name: matches}
