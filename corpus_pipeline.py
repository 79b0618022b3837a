"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names.

Every stage handles text of any length, null or empty text, and empty input. Identical rows are
treated the same way, and rows with a null ``doc_id`` are never considered duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import drop_unidentified, fit_language_model
from tallyhouse.llm.pii import mask_personal_data
from tallyhouse.llm.queries import pack_documents, read_table, read_texts
from tallyhouse.operators.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that match no known language.

    Also drops text that is null, empty or has no letters. If no document has a ``lang``, nothing else is dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars`` if present."""
    masked_df = mask_personal_data(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_private_details),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
