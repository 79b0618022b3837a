"""Tests for model quality on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.model import FACTS, PRODUCT, SILVER
from tallyhouse.models import anomalies, baskets, categories, demand, repeat_purchase
from tallyhouse.operators.merge import latest, update_where
from tallyhouse.sources.members import with_age
from tallyhouse.sources.warehouse import branch, read_tables
from tests.support import assert_same_rows, by_key, records, run_sql


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(rows if isinstance(rows, list) else records(rows))


def build_warehouse_without_last_days(spark, location: str, days: int) -> str:
    warehouse = branch(spark, location)
    with warehouse.transaction() as tx:
        tx.replace(
            FACTS, with_age(tx.table(FACTS), tx).where(F.col("age_days") >= days)
        )
    return warehouse.folder.uri


def load_purchases(location: str) -> pd.DataFrame:
    return to_pandas(run_sql(location, load_definition("products_bought")))


def test_mines_frequent_itemsets_larger_than_pairs(spark, large_sample):
    expected = run_sql(large_sample, load_definition("frequent_product_sets"))
    assert max(row["set_size"] for row in expected) > 2
    assert_same_rows(baskets.frequent_product_sets(spark, large_sample), expected)


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample", 0.7), ("large_sample", 0.9), ("awkward", 0.0)]
)
def test_categories_are_predicted_from_other_products(spark, request, tables, accuracy):
    products = to_pandas(
        categories.product_category_model(spark, request.getfixturevalue(tables))
    )
    labelled = products.dropna(subset="product_category")
    assert set(products.predicted_category) <= set(labelled.product_category)
    assert (
        products.filled_category
        == products.product_category.fillna(products.predicted_category)
    ).all()
    assert (labelled.predicted_category == labelled.product_category).mean() >= accuracy


def test_product_label_does_not_leak_into_its_prediction(spark, awkward):
    products = read_tables(spark, awkward).table(PRODUCT.table)
    predictions = set()
    for label in (None, "kitchen", "Unheard of"):
        relabelled = update_where(
            products, F.col("product_id") == "P-2", {"product_category": label}
        )
        predictions.add(
            by_key(
                categories.predict_categories(relabelled),
                "product_id",
                "predicted_category",
            )["P-2"]
        )
    assert len(predictions) == 1


@pytest.mark.parametrize(("tables", "ratio"), [("sample", 1.0), ("large_sample", 0.9)])
def test_forecast_beats_recent_mean_baseline(spark, request, tables, ratio):
    daily_forecast = to_pandas(
        demand.category_demand_forecast(spark, request.getfixturevalue(tables))
    )
    rmse = (
        daily_forecast[["forecast_orders", "baseline_orders"]].sub(
            daily_forecast.actual_orders, axis=0
        )
        ** 2
    ).mean() ** 0.5
    assert rmse.forecast_orders <= ratio * rmse.baseline_orders


def test_forecast_trains_on_full_history(spark):
    def get_mean_forecast(oldest_count: int) -> float:
        count = F.when(F.col("id") < -300, oldest_count).otherwise(50).alias("count")
        history = spark.range(-350, 0).select(
            F.lit("Mugs").alias("product_category"), F.col("id").alias("day"), count
        )
        return demand.forecast_orders(history).agg(F.avg("forecast_orders")).first()[0]

    assert (
        get_mean_forecast(oldest_count=0)
        > get_mean_forecast(oldest_count=50)
        == pytest.approx(50, rel=0.01)
    )


def test_forecast_covers_every_day_and_ignores_holdout_period(spark, awkward):
    forecast = demand.category_demand_forecast(spark, awkward)
    expected = run_sql(awkward, load_definition("demand_to_forecast"))
    assert_same_rows(
        forecast.where("forecast_orders >= 0").drop("forecast_orders"), expected
    )
    without_holdout = demand.category_demand_forecast(
        spark, build_warehouse_without_last_days(spark, awkward, 28)
    )
    assert_same_rows(
        without_holdout.drop("actual_orders"), forecast.drop("actual_orders")
    )


def test_repeat_purchase_probabilities_ignore_holdout_period(spark, sample):
    with_holdout, without_holdout = (
        by_key(
            repeat_purchase.repeat_purchase_model(spark, location),
            "customer_id",
            "probability",
        )
        for location in (sample, build_warehouse_without_last_days(spark, sample, 60))
    )
    assert without_holdout == pytest.approx(with_holdout, abs=1e-9)


def test_injected_anomalies_rank_near_top(spark, large_sample):
    orders = latest(
        read_tables(spark, large_sample).table(SILVER), ["order_id"], "silver_id"
    )
    best_seller = (
        orders.groupBy("product_id").count().orderBy(F.desc("count")).first().product_id
    )
    best_seller_orders = orders.where(orders.product_id == best_seller).orderBy(
        "order_id"
    )
    price_outlier_id, quantity_outlier_id = (
        row.order_id for row in best_seller_orders.take(2)
    )
    orders = update_where(
        orders, F.col("order_id") == price_outlier_id, {"price": F.col("price") * 1000}
    )
    orders = update_where(
        orders, F.col("order_id") == quantity_outlier_id, {"quantity": 5000}
    )

    scored = (
        to_pandas(anomalies.score_orders(orders))
        .set_index("order_id")
        .sort_values("rank_no")
    )
    assert (
        list(scored.rank_no) == list(range(1, orders.count() + 1))
        and scored.anomaly_score.is_monotonic_decreasing
    )
    assert (
        scored.rank_no[[price_outlier_id, quantity_outlier_id]].max()
        <= len(scored) / 200
    )


def test_100x_price_outliers_rank_in_top_percentile(spark, large_sample):
    scored = to_pandas(anomalies.order_anomaly_scores(spark, large_sample))
    factor = "price / median(price) OVER (PARTITION BY product_id)"
    outliers = to_pandas(
        run_sql(
            large_sample,
            f"SELECT silver_id FROM silver_orders QUALIFY {factor} BETWEEN 50 AND 200",
        )
    )
    ranks = scored.merge(outliers).rank_no
    assert len(ranks) >= 5 and ranks.max() <= len(scored) / 100


def test_customer_skew_handling_preserves_anomaly_scores(spark, awkward, request):
    expected = (
        to_pandas(anomalies.order_anomaly_scores(spark, awkward))
        .set_index("order_id")
        .anomaly_score
    )
    request.getfixturevalue("as_if_large")
    assert (
        by_key(
            anomalies.order_anomaly_scores(spark, awkward), "order_id", "anomaly_score"
        )
        == expected.to_dict()
    )


def test_all_edge_case_orders_get_finite_scores(spark, awkward):
    scored = to_pandas(anomalies.order_anomaly_scores(spark, awkward))
    assert len(scored) == len(
        run_sql(awkward, "SELECT DISTINCT order_id FROM silver_orders")
    )
    assert np.isfinite(scored.anomaly_score).all()
