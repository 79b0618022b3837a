"""Rank orders by how improbable they are under a model fitted on all orders.

The model is a set of conditional histograms: price given product, hour given retailer, retailer
given customer, and so on. A feature's surprisal is the log ratio of the typical frequency in its group
to the frequency of the order's value, and the anomaly score is the sum of the surprisals. Counts
need no sampling or feature scaling and, unlike a mean, are robust to outliers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import gross_amount, net_amount
from tallyhouse.functions.dates import MICROS_PER_HOUR, time_bucket
from tallyhouse.model import MEASURE_FIELDS, SILVER
from tallyhouse.operators.merge import latest
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import find_hot_keys_from_counts, salted_join
from tallyhouse.sources.warehouse import read_tables

_ENTITY_COLUMNS = ("customer_id", "product_id", "retailer_id")


def order_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each accepted order with its ``anomaly_score``, rank and top feature."""
    silver_df = read_tables(spark, location).table(SILVER)
    order_versions = silver_df.select(
        "order_id",
        "silver_id",
        "sold_at",
        *MEASURE_FIELDS,
        *_ENTITY_COLUMNS,
        "province_city",
        "payment_type",
    )
    return score_orders(materialize(latest(order_versions, ["order_id"], "silver_id")))


def score_orders(orders: DataFrame) -> DataFrame:
    """Score silver rows that are unique by ``silver_id``; ``rank_no`` 1 is the most anomalous.

    Global histograms have a bounded number of bins and are inlined as literals. Per-entity histograms
    are joined once per entity column.
    """
    global_features = _global_features()
    entity_features = _entity_features()
    scored = orders.withColumns(_global_surprisals(orders, global_features))
    for entity_column, features in entity_features.items():
        feature_hash = F.xxhash64(entity_column, *features.values())
        entity_surprisals = materialize(
            _entity_surprisals(orders, entity_column, features)
        )
        hot_keys = find_hot_keys_from_counts(entity_surprisals, "habit", "count")
        scored = salted_join(
            scored.withColumn("habit", feature_hash),
            entity_surprisals.drop("count"),
            "habit",
            "silver_id",
            hot_keys,
        )

    feature_names = [
        *global_features,
        *(name for features in entity_features.values() for name in features),
    ]
    surprisals = {name: F.col(_surprisal_column_name(name)) for name in feature_names}
    top_feature = F.greatest(
        *(
            F.struct(surprisal.alias("by"), F.lit(name).alias("name"))
            for name, surprisal in surprisals.items()
        )
    )
    result = scored.select(
        "order_id",
        "silver_id",
        "sold_at",
        *_ENTITY_COLUMNS,
        net_amount().alias("net_amount"),
        sum(surprisals.values()).alias("anomaly_score"),
        top_feature["name"].alias("main_signal"),
    )
    return number_rows(result, [F.desc("anomaly_score"), "silver_id"], "rank_no").rows


def _global_features() -> dict[str, Column]:
    """Return the binned features used to compare an order with all other orders."""
    gross = gross_amount().cast("double")
    return {
        "price": _log_scale_bin(F.col("price")),
        "quantity": _log_scale_bin(F.col("quantity")),
        "order_value": _log_scale_bin(net_amount()),
        "discount_rate": _log_scale_bin(F.try_divide(F.col("discount") * 20, gross)),
        "tax_rate": _log_scale_bin(
            F.try_divide(F.col("tax") * 100, gross - F.col("discount"))
        ),
    }


def _entity_features() -> dict[str, dict[str, Column]]:
    """Map each entity column to the features used to compare orders of the same entity."""
    return {
        "product_id": {"price_for_product": _log_scale_bin(F.col("price") * 100)},
        "retailer_id": {
            "hour_for_retailer": F.pmod(
                time_bucket("sold_at", 3 * MICROS_PER_HOUR), F.lit(8)
            )
        },
        "customer_id": {
            "retailer_for_customer": F.col("retailer_id"),
            "city_for_customer": F.col("province_city"),
            "payment_for_customer": F.col("payment_type"),
        },
    }


def _log_scale_bin(value: Column) -> Column:
    """Return a signed bin index on a base-3 logarithmic scale."""
    return (F.signum(value) * F.ceil(F.log(3.0, F.abs(value.cast("double")) + 1))).cast(
        "int"
    )


def _surprisal_column_name(feature_name: str) -> str:
    return f"{feature_name}_surprise"


def _surprise(frequency: Column, window: WindowSpec) -> Column:
    """Return the log ratio of the window's typical frequency to a value's frequency, floored at 0.

    Each row represents ``count`` orders, and ``frequency`` orders in its window share its value. A customer
    who uses a different retailer every time thus scores 0, while a loyal customer's rare switch scores high.
    """
    mean_frequency = F.sum(F.col("count") * frequency.cast("decimal(18,0)")).over(
        window
    ) / F.sum("count").over(window)
    return F.greatest(F.log(mean_frequency.cast("double") / frequency), F.lit(0.0))


def _global_surprisals(
    orders: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Build a surprisal lookup per feature. Amounts span under 100 bins, so the histograms are safe to collect."""
    bins = {
        name: F.coalesce(value.cast("string"), F.lit("none"))
        for name, value in features.items()
    }
    binned = orders.select(F.posexplode(F.array(*bins.values())).alias("signal", "bin"))
    counts = binned.groupBy("signal", "bin").count()
    surprisal_rows = counts.select(
        "signal", "bin", _surprise(F.col("count"), Window.partitionBy("signal"))
    ).collect()
    lookups = [
        json.dumps(
            {
                key: surprisal
                for feature_index, key, surprisal in surprisal_rows
                if feature_index == index
            }
        )
        for index in range(len(bins))
    ]
    return {
        _surprisal_column_name(name): F.from_json(F.lit(lookup), "map<string,double>")[
            bins[name]
        ]
        for name, lookup in zip(bins, lookups)
    }


def _entity_surprisals(
    orders: DataFrame, entity_column: str, features: dict[str, Column]
) -> DataFrame:
    """Compute surprisals per entity and feature combination, hashed as ``habit``. Even hot entities have few."""
    combinations = orders.groupBy(
        entity_column, *(value.alias(name) for name, value in features.items())
    ).count()
    frequencies = {
        _surprisal_column_name(name): F.sum("count").over(
            Window.partitionBy(entity_column, name)
        )
        for name in features
    }
    surprisals = (
        _surprise(F.col(name), Window.partitionBy(entity_column)).alias(name)
        for name in frequencies
    )
    with_frequencies = combinations.repartition(entity_column).withColumns(frequencies)
    return with_frequencies.select(
        F.xxhash64(entity_column, *features).alias("habit"), "count", *surprisals
    )
