"""Queries that run each corpus operator with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import match_benchmark
from tallyhouse.llm.html_extraction import extract_main_text, select_content_paths
from tallyhouse.llm.jaccard import group_near_duplicates
from tallyhouse.llm.language import fit_language_model, identify_language
from tallyhouse.llm.packing import (
    pack_sequences,
    estimate_pool_count,
    compute_training_costs,
)
from tallyhouse.llm.pii import find_personal_data
from tallyhouse.llm.quality_ranking import (
    find_best_threshold,
    fit_ranking_weights,
    build_preference_pairs,
    score_quality,
)
from tallyhouse.llm.quality_rules import apply_rules, fails_base_rules, learn_rules
from tallyhouse.llm.sharding import record_size, shard_by_bytes
from tallyhouse.llm.text_statistics import with_statistics
from tallyhouse.llm.tokens import tokenize
from tallyhouse.llm.warc_reader import read_archives, resolve_revisits
from tallyhouse.llm.warc_writer import write_archives
from tallyhouse.operators.execution import repartition_small_scan
from tallyhouse.operators.scratch import materialize, scratch_location

SHARDS = 40
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# PII kinds that are detected by format alone, without a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_texts(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_table(spark, location, name))


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_texts(spark, location).withColumn("held_out", _fold_id(4) == 2)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, location: str, ranks_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_texts(spark, location), ranks_file)


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Tokenise and pack documents. The vocabulary defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    tokenised_df = tokenize(
        docs, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    return pack_sequences(
        tokenised_df, compute_training_costs(), estimate_pool_count(docs)
    )


def archived_pages(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives at ``output_path``, read them back, and return each record's metadata."""
    output_path = output_path or scratch_location(spark, "archives")
    write_archives(read_table(spark, location, "pages"), output_path)
    records_df = resolve_revisits(
        read_archives(spark, output_path),
        payload_bytes=F.octet_length("payload").cast("bigint"),
        payload_digest=F.sha1("payload"),
        response_page=F.col("page_id"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
        "refers_to"
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Group documents into connected components, using an 80% Jaccard threshold on five-word shingles."""
    return group_near_duplicates(read_texts(spark, location))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word edit distance."""
    matched_df = match_benchmark(
        read_texts(spark, location), read_table(spark, location, "benchmark")
    )
    return matched_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("min_distance"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans as a ``kind:start:end`` list, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_texts(spark, location)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Flag the documents to keep, applying the two fixed rules and then rules learned from the labels."""
    statistics = _document_statistics(spark, location)
    rules = learn_rules(
        statistics.filter(~fails_base_rules()), read_table(spark, location, "labels")
    )
    flagged_df = apply_rules(statistics, rules)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rule"
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a ranking model trained without the labels of the 20% marked ``held_out``."""
    held_out = (_fold_id(5) == 0).alias("held_out")
    statistics = _document_statistics(spark, location)
    labels = read_table(spark, location, "labels").filter(~held_out)
    weights = fit_ranking_weights(statistics, build_preference_pairs(labels))
    scored_df = score_quality(
        statistics, weights, find_best_threshold(statistics, weights, labels)
    )
    return scored_df.select("doc_id", held_out, "score", "predicted")


def balanced_shards(
    spark: SparkSession, location: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with its size and text checksum computed after the shuffle."""
    return shard_by_bytes(read_table(spark, location, "documents"), n_shards).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias(
            "text_crc32"
        ),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main text, using content paths selected across pages from the same host."""
    pages = read_texts(spark, location, "pages")
    extracted_df = extract_main_text(pages, select_content_paths(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _document_statistics(spark: SparkSession, location: str) -> DataFrame:
    return materialize(
        with_statistics(read_texts(spark, location).select("doc_id", "text")).drop(
            "text"
        )
    )
