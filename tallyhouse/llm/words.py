"""Dictionary-encode the words in a batch of texts so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The Fibonacci hashing multiplier (2**64 divided by the golden ratio), which is odd and has well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Word ``i`` is ``vocabulary[codes[i]]``; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one count or flag per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.codes], self.bounds)


def encode_lists(lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode each list as the words of one text, skipping empty strings."""
    strings = lists.flatten()
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    encoded = strings.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        lengths_to_offsets(is_nonempty)[list_offsets(lists)],
    )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return encode_lists(pc.ascii_split_whitespace(texts))


def extract_lowercase_words(texts: pa.Array, digits: bool) -> EncodedWords:
    """Extract lowercased runs of letters and their combining marks, including digits if ``digits`` is set."""
    raw_words = split_on_whitespace(texts)
    entries = pc.ascii_trim(pc.utf8_lower(raw_words.vocabulary), ".,;:!?")
    # The regex is slow and most entries are already a single word, so skip purely alphabetic ones.
    needs_split = pc.invert(pc.utf8_is_alpha(entries))
    char_class = r"\pL\pN" if digits else r"\pL"
    separated = pc.replace_substring_regex(
        entries.filter(needs_split), rf"^\pM+|[^{char_class}\pM][^{char_class}]*", " "
    )
    parts = split_on_whitespace(pc.replace_with_mask(entries, needs_split, separated))
    expanded = to_list_array(parts.codes, parts.bounds).take(raw_words.codes)
    return EncodedWords(
        parts.vocabulary,
        expanded.flatten().to_numpy(),
        list_offsets(expanded)[raw_words.bounds],
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= HASH_MULTIPLIER
        windows[:-shift] += hashes[shift:]
    return windows


def count_remaining_words(words: EncodedWords) -> np.ndarray:
    """Count the words from each position to the end of its text, including the current word."""
    return np.repeat(words.bounds[1:], words.counts()) - np.arange(len(words.codes))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets."""
    lengths = pc.binary_length(strings).to_numpy()
    joined = pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
