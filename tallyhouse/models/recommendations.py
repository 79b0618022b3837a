"""Recommend products based on each customer's category affinity.

The model is a mixture of popularity rankings: one per category, weighted by the customer's purchases
in it, and a global ranking that acts as a prior for preferences not yet observed. Within a ranking,
a product's probability is proportional to its buyer count.

Product order within a ranking is the same for all customers. The exact top-k recommendations can
therefore be found from the top of each ranking, without scoring every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.model import FACTS, PRODUCT
from tallyhouse.operators.execution import shuffle_partitions
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.members import with_age, with_customer_id, join_dimensions
from tallyhouse.sources.warehouse import read_tables

# Weight of the global popularity prior, as an equivalent number of customer purchases.
GLOBAL_POPULARITY_WEIGHT = 10.0
_GLOBAL_RANKING = "all"
# Number of top products stored inline in each ranking's summary. Only heavy buyers need more.
HEAD_PRODUCTS = 64
_RANK_BLOCK_SIZE = 4_096


def product_recommendations(
    spark: SparkSession, location: str, top_k: int = 10, held_out_days: int = 60
) -> DataFrame:
    """Return the top unpurchased products for each identified customer, ignoring the last ``held_out_days``."""
    tables = read_tables(spark, location)
    training_df = with_age(tables.table(FACTS), tables).filter(
        F.col("age_days") >= held_out_days
    )
    customer_products = with_customer_id(
        training_df.select("customer_key", "product_key").distinct(), tables
    )
    purchases = join_dimensions(customer_products, tables, PRODUCT).select(
        "customer_id", "product_id", "product_category"
    )
    return recommend(materialize(purchases), top_k)


def recommend(purchases: DataFrame, top_k: int) -> DataFrame:
    """Rank products per customer from distinct rows of ``customer_id``, ``product_id``, ``product_category``."""
    purchases_by_ranking = purchases.withColumn(
        "shelf", F.explode(F.array(F.lit(_GLOBAL_RANKING), _category_ranking_key()))
    )
    popularity = purchases_by_ranking.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    rankings = number_rows(
        popularity, ["shelf", F.desc("buyers"), "product_id"], "slot"
    ).rows
    candidates = (
        _generate_candidates(
            purchases_by_ranking,
            rankings,
            top_k,
            general_weight=GLOBAL_POPULARITY_WEIGHT / max(purchases.count(), 1),
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = candidates.select(
        "customer_id", F.row_number().over(rank_window).alias("rank_no"), "product_id"
    )
    return ranked.filter(F.col("rank_no") <= top_k)


def _generate_candidates(
    purchases_by_ranking: DataFrame,
    rankings: DataFrame,
    top_k: int,
    general_weight: float,
) -> DataFrame:
    """Select enough top products from each of a customer's rankings to include ``top_k`` unpurchased ones.

    The first products come from the ranking's ``head`` array. Lower ranks are repartitioned in blocks, so
    that no single task generates all candidates for a customer who has bought most of the catalogue.
    """
    purchase_counts = materialize(
        purchases_by_ranking.groupBy("customer_id", "shelf").agg(
            F.count("*").alias("owned")
        )
    )
    category_weight = F.when(
        F.col("shelf") != _GLOBAL_RANKING, F.col("owned") / F.col("shelf_buyers")
    )
    customer_rankings = salted_join(
        purchase_counts, _summarize_rankings(rankings), "shelf", "customer_id"
    ).withColumns(
        {
            "weight": coalesce_zero(category_weight) + general_weight,
            "depth": F.least("products", F.col("owned") + top_k),
        }
    )
    head = F.slice("head", 1, F.least("depth", F.lit(HEAD_PRODUCTS)).cast("int"))
    last_position = F.col("top") + F.col("depth") - 1
    tail_positions = materialize(
        customer_rankings.filter(F.col("depth") > HEAD_PRODUCTS)
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.col("top") + HEAD_PRODUCTS, last_position, F.lit(_RANK_BLOCK_SIZE)
                )
            ),
        )
        .repartition(shuffle_partitions(rankings.sparkSession), "customer_id", "start")
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    "start",
                    F.least(last_position, F.col("start") + (_RANK_BLOCK_SIZE - 1)),
                )
            ),
        )
        .select("customer_id", "weight", "slot")
    )
    head_candidates = customer_rankings.select("customer_id", "weight", F.inline(head))
    return head_candidates.unionByName(
        salted_join(tail_positions, rankings.drop("shelf"), "slot", "customer_id")
    )


def _summarize_rankings(rankings: DataFrame) -> DataFrame:
    """Return each ranking's first position (``top``), product and buyer counts, and top products (``head``)."""
    totals = rankings.groupBy("shelf").agg(
        F.min("slot").alias("top"),
        F.count("*").alias("products"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    rank = F.row_number().over(Window.partitionBy("shelf").orderBy("slot"))
    top_products = rankings.withColumn("place", rank).filter(
        F.col("place") <= HEAD_PRODUCTS
    )
    head = F.sort_array(F.collect_list(F.struct("slot", "product_id", "buyers"))).alias(
        "head"
    )
    return materialize(totals.join(top_products.groupBy("shelf").agg(head), "shelf"))


def _category_ranking_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("category:"), "product_category"), F.lit("uncategorised")
    )
