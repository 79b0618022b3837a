"""Predict a product's category from its name tokens and brand.

Each feature votes for its most frequent category, weighted by how specific it is to that category.
The model consists only of counts, so a product's own label can be subtracted exactly, giving
a leave-one-out prediction for every labelled product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.model import PRODUCT
from tallyhouse.operators.merge import get_earliest_rows
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.warehouse import read_tables


def product_category_model(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's stored and predicted category, with nulls imputed in ``filled_category``."""
    return predict_categories(read_tables(spark, location).table(PRODUCT.table))


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict a category for every product. The prediction is null only if no other product is labelled."""
    features = products.select(
        "product_id", "product_category", F.explode(_product_features()).alias("clue")
    )
    features_with_counts = salted_join(
        features, _aggregate_feature_labels(features), "clue", "product_id"
    )

    # Leaving a product out only lowers its own category's count, so the top two categories are enough.
    def exclude_own_label(candidate: Column) -> Column:
        adjusted_count = candidate.products - candidate.category.eqNullSafe(
            F.col("product_category")
        ).cast("int")
        return F.struct(
            (-adjusted_count).alias("deficit"), candidate.category.alias("category")
        )

    other_product_count = F.col("seen_in") - F.isnotnull("product_category").cast("int")
    scores = (
        features_with_counts.withColumn(
            "vote", F.array_min(F.transform("leaders", exclude_own_label))
        )
        .filter("vote.deficit < 0")
        .groupBy("product_id", F.col("vote.category").alias("predicted_category"))
        .agg(
            F.sum(
                F.pow(F.col("vote.deficit") / (other_product_count + 1), 2).cast(
                    "decimal(18,12)"
                )
            ).alias("score")
        )
    )
    predictions = get_earliest_rows(
        scores, ["product_id"], F.struct(-F.col("score"), "predicted_category")
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "product_category",
        "predicted_category",
        F.coalesce("product_category", "predicted_category").alias("filled_category"),
    )


def _product_features() -> Column:
    """Return a product's name tokens, its brand and a constant feature that votes for the most common category."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    extra_features = F.array_compact(
        F.array(F.concat(F.lit("brand:"), F.lower(F.trim("product_brand"))), F.lit("*"))
    )
    return F.array_union(tokens, extra_features)


def _aggregate_feature_labels(features: DataFrame) -> DataFrame:
    """Return each feature's labelled product count and its two most frequent categories."""
    counts = (
        features.filter("product_category IS NOT NULL")
        .groupBy("clue", "product_category")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("clue").orderBy(F.desc("count"), "product_category")
    )
    top_categories = (
        counts.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("clue")
        .agg(
            F.expr(
                "collect_list(struct(product_category AS category, count AS products)) AS leaders"
            )
        )
    )
    return top_categories.join(
        counts.groupBy("clue").agg(F.sum("count").alias("seen_in")), "clue"
    )
