"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import FACTS, PRODUCT
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.members import with_customer_id, join_dimensions
from tallyhouse.sources.warehouse import read_tables


def frequent_product_sets(
    spark: SparkSession, location: str, min_baskets: int = 5
) -> DataFrame:
    """Return every set of two or more products that co-occur in at least ``min_baskets`` baskets.

    A basket is the set of products one identified customer bought at one retailer on one day.
    """
    tables = read_tables(spark, location)
    purchases = join_dimensions(
        with_customer_id(tables.table(FACTS), tables), tables, PRODUCT
    )
    items = F.sort_array(F.collect_set("product_id")).alias("items")
    baskets = (
        purchases.groupBy("customer_key", "retailer_key", "date_key")
        .agg(items)
        .filter("size(items) > 1")
    )
    frequent_itemsets = find_frequent_itemsets(baskets, min_baskets).filter(
        "size(items) > 1"
    )
    return frequent_itemsets.selectExpr(
        "array_join(items, ',') AS product_ids", "size(items) AS set_size", "baskets"
    )


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Mine the exact frequent itemsets from the baskets' sorted ``items``, adding one item per level.

    Each intermediate row holds a frequent ``prefix``, the suffix ``items`` that may extend it, and the
    number of baskets sharing both. An item below minimum support for a prefix is also pruned from all of
    that prefix's extensions, so more rows become identical and merge. Nothing is collected or broadcast.
    """
    itemsets_by_level = []
    projected = baskets.select(
        F.array().cast("array<string>").alias("prefix"),
        "items",
        F.lit(1).alias("weight"),
    )
    while True:
        aggregated = projected.groupBy("prefix", "items").agg(
            F.sum("weight").alias("weight")
        )
        materialized = materialize(
            aggregated.withColumn(
                "row_id", F.unhex(F.sha1(F.to_json(F.struct("prefix", "items"))))
            )
        )
        if itemsets_by_level and materialized.isEmpty():
            return union_by_name(itemsets_by_level)
        extensions = materialized.select(
            "row_id", "prefix", "weight", F.explode("items").alias("item")
        )
        extensions = extensions.withColumn(
            "candidate", F.to_json(F.array_append("prefix", F.col("item")))
        )
        support_counts = extensions.groupBy("candidate").agg(
            F.sum("weight").alias("baskets")
        )
        frequent_itemsets = materialize(
            support_counts.filter(F.col("baskets") >= min_baskets)
        )
        itemsets_by_level.append(
            frequent_itemsets.select(
                F.from_json("candidate", "array<string>").alias("items"), "baskets"
            )
        )
        projected = (
            salted_join(extensions, frequent_itemsets, "candidate", "row_id")
            .groupBy("row_id", "prefix", "weight")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .selectExpr("*", "posexplode(items) AS (place, item)")
            .filter("place + 1 < size(items)")
            .withColumn("prefix", F.array_append("prefix", F.col("item")))
            .selectExpr(
                "prefix", "slice(items, place + 2, size(items)) AS items", "weight"
            )
        )
