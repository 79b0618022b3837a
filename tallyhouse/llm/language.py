"""Language identification using word frequencies with character n-gram backoff.

The method follows Jauhiainen et al., "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. Out-of-vocabulary words are scored by their longest known character n-grams.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    add_computed_columns,
    iter_releasing_memory,
    iter_slices,
    text_or_empty,
)
from tallyhouse.llm.words import (
    lengths_to_offsets,
    owners,
    extract_lowercase_words,
    utf8_bytes,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.65
# Feature level for whole words. Level n > 0 holds character n-grams.
WORD_LEVEL = 0
# Features unseen in a language are smoothed to this fraction of the model's minimum frequency.
UNSEEN_DISCOUNT = 0.1
_COUNTS_SCHEMA = "lang string, level int, feature string, uses bigint"


class LanguageModel(NamedTuple):
    """A fitted model. ``features`` has ``lang``, ``level``, ``feature`` and ``gain`` (log frequency relative to an unseen feature)."""

    languages: list[str]
    longest_ngram: int
    features: pa.Table


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    min_frequency: float = 5e-6,
    max_features: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on the frequent words and n-grams of documents with a non-null ``lang``.

    N-gram counts are derived from the distinct words, so the texts are scanned once. The model keeps at
    most ``1 / min_frequency`` features per language and level, and ``max_features`` in total. Rarer
    words are handled by backoff. If no labelled document contains a word, the model has no languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    word_counts_df = _sum_counts(labelled_df.mapInArrow(_count_words, _COUNTS_SCHEMA))
    feature_counts_df = word_counts_df.union(
        _sum_counts(
            word_counts_df.mapInArrow(
                partial(_count_ngrams, longest=longest_ngram), _COUNTS_SCHEMA
            )
        )
    )
    totals_df = materialize(
        feature_counts_df.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
    )
    features = (
        feature_counts_df.join(broadcast_if_small(totals_df), ["lang", "level"])
        .withColumn("frequency", F.col("uses") / F.col("total"))
        .filter(F.col("frequency") >= min_frequency)
        .orderBy(F.desc("frequency"), "lang", "level", "feature")
        .limit(max_features)
        .select(
            "lang",
            "level",
            "feature",
            F.log(F.col("frequency") / (UNSEEN_DISCOUNT * min_frequency)).alias("gain"),
        )
        .toArrow()
    )
    return LanguageModel(
        sorted(features["lang"].unique().to_pylist()), longest_ngram, features
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score`` (0 to 1), based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    Ties are broken by language in ascending order. Text in an unseen script ties across all languages
    and scores 0. All rows are preserved, and existing columns with either name are overwritten.
    """
    languages = model.languages
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(model)
    )
    return add_computed_columns(
        docs,
        lambda texts: _predict(texts, languages, lookup_tables.value),
        "lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a confidence of at least ``min_score``, leaving columns unchanged.

    If the model has no languages, only rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    nested_df = docs.select("text", F.struct("*").alias("row"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_language(nested_df, model).filter(is_identified).select("row.*")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.groupBy("lang", "level", "feature").agg(F.sum("uses").alias("uses"))
    )


def _build_counts_batch(
    lang: pa.Scalar, level: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    num_features = len(features)
    columns = [
        pa.repeat(lang, num_features),
        np.full(num_features, level, np.int32),
        features,
        counts.astype(np.int64),
    ]
    return pa.record_batch(columns, ["lang", "level", "feature", "uses"]).filter(
        counts > 0
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in iter_releasing_memory(batches):
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, docs in _split_by_language(batches):
        for batch_slice in iter_slices(docs["text"]):
            vocabulary, codes, _ = extract_lowercase_words(
                docs["text"][batch_slice], digits=False
            )
            yield _build_counts_batch(
                lang,
                WORD_LEVEL,
                vocabulary,
                np.bincount(codes, minlength=len(vocabulary)),
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for lang, word_counts in _split_by_language(batches):
        for level in range(1, longest + 1):
            ngrams, word_indices = _features(word_counts["feature"], level)
            encoded_ngrams = ngrams.dictionary_encode()
            counts = np.bincount(
                encoded_ngrams.indices.to_numpy(),
                word_counts["uses"].to_numpy()[word_indices],
            )
            yield _build_counts_batch(lang, level, encoded_ngrams.dictionary, counts)


def _features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features at ``level`` and the index of each one's source word. Spaces mark word boundaries."""
    if level == WORD_LEVEL:
        return words, np.arange(len(words))
    padded = pc.binary_join_element_wise(" ", words, " ", "") if level > 1 else words
    data, _ = utf8_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(char_offsets) - 1, pa.py_buffer(char_offsets), pa.py_buffer(data)
    )
    word_indices = owners(lengths_to_offsets(pc.utf8_length(padded).to_numpy()))
    num_windows = max(0, len(characters) - level + 1)
    within_word = word_indices[:num_windows] == word_indices[level - 1 :]
    ngrams = pc.binary_join_element_wise(
        *(characters[offset : offset + num_windows] for offset in range(level)), ""
    )
    return ngrams.filter(within_word), word_indices[:num_windows][within_word]


def _build_lookup_tables(model: LanguageModel) -> list[tuple]:
    """Build (level, distinct features, per-language feature indices and gains) tuples in backoff order."""
    lookup_tables = []
    for level in (WORD_LEVEL, *range(model.longest_ngram, 0, -1)):
        level_rows = model.features.filter(pc.field("level") == level)
        encoded_features = level_rows["feature"].combine_chunks().dictionary_encode()
        feature_indices, gains = (
            encoded_features.indices.to_numpy(),
            level_rows["gain"].to_numpy(),
        )
        language_masks = [
            pc.equal(level_rows["lang"], lang).to_numpy() for lang in model.languages
        ]
        lookup_tables.append(
            (
                level,
                encoded_features.dictionary,
                [(feature_indices[mask], gains[mask]) for mask in language_masks],
            )
        )
    return lookup_tables


def _compute_word_gains(
    vocabulary: pa.Array, num_languages: int, lookup_tables: list[tuple]
) -> np.ndarray:
    """Compute each word's gain per language: the mean over its known features at the first backoff level with a match."""
    gains = np.zeros((num_languages, len(vocabulary)), np.float32)
    unscored_indices = np.arange(len(vocabulary))
    for level, known_features, gains_by_language in lookup_tables:
        features, word_indices = _features(vocabulary.take(unscored_indices), level)
        match_indices = pc.index_in(features, known_features).fill_null(-1).to_numpy()
        word_indices = word_indices[match_indices >= 0]
        match_indices = match_indices[match_indices >= 0]
        match_counts = np.bincount(word_indices, minlength=len(unscored_indices))
        for language_index, (feature_indices, feature_gains) in enumerate(
            gains_by_language
        ):
            dense_gains = np.zeros(len(known_features))
            dense_gains[feature_indices] = feature_gains
            gains[language_index, unscored_indices] = np.bincount(
                word_indices, dense_gains[match_indices], len(unscored_indices)
            ) / np.maximum(match_counts, 1)
        unscored_indices = unscored_indices[match_counts == 0]
    return gains


def _predict(texts: pa.Array, languages: list[str], lookup_tables: list[tuple]) -> dict:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = extract_lowercase_words(texts, digits=False)
    gains = _compute_word_gains(words.vocabulary, len(languages), lookup_tables)
    text_indices = words.owners()
    word_counts = words.counts()
    # Words are not independent, so scale the summed gains by 1 / sqrt(word count) before the softmax.
    logits = np.array(
        [
            np.bincount(text_indices, language_gains[words.codes], len(texts))
            for language_gains in gains
        ]
    ) / np.sqrt(word_counts.clip(1))
    max_probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    coverage = words.total(gains.any(axis=0)) / word_counts.clip(1)
    predicted_indices = np.where(word_counts > 0, logits.argmax(axis=0), len(languages))
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        "score": max_probability * coverage,
    }
