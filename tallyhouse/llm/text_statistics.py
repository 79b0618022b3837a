"""Surface-level text statistics used to learn quality rules and quality scores."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns
from tallyhouse.llm.words import (
    EncodedWords,
    encode_lists,
    run_offsets,
    segment_sums,
    split_on_whitespace,
    utf8_bytes,
    window_hashes,
    count_remaining_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_digits",
    "n_exclamations",
    "n_capital_words",
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word_repeats",
)
# Maps each ratio column to its (numerator, denominator) columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
}
FEATURES = ("n_words", *RATIO_COLUMNS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for the full ``text``, replacing columns with the same names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on
    line feeds, ignoring blank lines; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    ``n_top_word_repeats`` counts occurrences of the most frequent word, excluding the first.
    All statistics are 0 for null or blank text.
    """
    with_counts = add_computed_columns(
        docs, _count, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    return with_counts.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in RATIO_COLUMNS.items()
        }
    )


def _count(texts: pa.Array) -> dict:
    words = split_on_whitespace(texts)
    vocab_bytes, offsets = utf8_bytes(words.vocabulary)

    def count_chars(chars: str) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(chars.encode()))[vocab_bytes], offsets
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    digit_counts = count_chars(string.digits)
    is_all_caps = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 2
    )
    lines = _encode_lines(texts)
    return {
        "n_words": words.counts(),
        "word_chars": words.total(lengths),
        "n_symbols": words.total(count_chars(SYMBOLS)),
        "n_digits": words.total(digit_counts),
        "n_exclamations": words.total(count_chars("!?")),
        "n_capital_words": words.total(is_all_caps),
        "n_letterless_words": words.total(
            count_chars(string.punctuation) + digit_counts == lengths
        ),
        "n_lines": lines.counts(),
        "n_dup_lines": _count_repeats(lines, np.add),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_top_word_repeats": _count_repeats(words, np.maximum),
    }


def _encode_lines(texts: pa.Array) -> EncodedWords:
    lines = pc.split_pattern(texts, "\n")
    cleaned_lines = pc.if_else(pc.ascii_is_space(lines.values), "", lines.values)
    return encode_lists(pa.ListArray.from_arrays(lines.offsets, cleaned_lines))


def _count_repeats(words: EncodedWords, agg_func: np.ufunc) -> np.ndarray:
    """Count each word's occurrences after the first, and aggregate per text with ``agg_func`` (sum or max)."""
    text_word_keys = np.sort(words.owners() << 32 | words.codes)
    runs = run_offsets(text_word_keys)
    repeats = np.zeros_like(words.counts())
    agg_func.at(repeats, text_word_keys[runs[:-1]] >> 32, np.diff(runs) - 1)
    return repeats


def _count_repeated_ngram_words(words: EncodedWords) -> np.ndarray:
    starts = np.flatnonzero(count_remaining_words(words) >= REPEAT_WINDOW)
    ngram_keys = (
        window_hashes(words.hashes(), REPEAT_WINDOW).view(np.int64) ^ words.owners()
    )
    duplicate_starts = starts[
        pd.Series(ngram_keys[starts]).duplicated(keep=False).to_numpy()
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + shift] = True
    return segment_sums(is_covered, words.bounds)
