"""Predict repeat purchases with a logistic regression on customer recency and frequency features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import FACTS
from tallyhouse.operators.scratch import materialize
from tallyhouse.sources.members import with_age, with_customer_id
from tallyhouse.sources.warehouse import read_tables


def repeat_purchase_model(
    spark: SparkSession, location: str, horizon_days: int = 60
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the calendar's last ``horizon_days``.

    The model is trained one horizon earlier, with labels from the preceding period, to prevent
    data leakage from the prediction period.
    """
    tables = read_tables(spark, location)
    daily_orders = (
        with_age(tables.table(FACTS), tables)
        .groupBy("customer_key", "age_days")
        .count()
    )
    visits = materialize(with_customer_id(daily_orders, tables))
    history = visits.filter(F.col("age_days") >= horizon_days)
    training_df = materialize(_customers_as_of(history, 2 * horizon_days, horizon_days))
    predictions = _with_probability(
        _customers_as_of(visits, horizon_days, horizon_days), training_df
    )
    return predictions.select(
        "customer_id", "past_orders", "bought_again", "probability"
    )


def _customers_as_of(
    visits: DataFrame, cutoff_age: int, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and repeat-purchase labels for customers known ``cutoff_age`` days ago."""
    days_before_cutoff = F.when(
        F.col("age_days") >= cutoff_age, F.col("age_days") - cutoff_age
    )
    past_orders = F.sum(F.when(days_before_cutoff.isNotNull(), F.col("count")))
    features = (
        F.min(days_before_cutoff),
        F.max(days_before_cutoff),
        F.count(days_before_cutoff),
        F.count_if(days_before_cutoff < horizon_days),
        F.count_if(days_before_cutoff < 3 * horizon_days),
        past_orders,
    )
    customers = visits.groupBy("customer_id").agg(
        past_orders.alias("past_orders"),
        F.some(days_before_cutoff.isNull()).alias("bought_again"),
        F.array(*map(F.log1p, features)).alias("features"),
        (
            F.count(days_before_cutoff)
            * horizon_days
            / (F.max(days_before_cutoff) + horizon_days)
        ).alias("expected_visits"),
    )
    return customers.filter("past_orders > 0")


def _with_probability(customers: DataFrame, training_df: DataFrame) -> DataFrame:
    total_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if positive_count in (0, total_count):
        # A single class cannot be fitted, so fall back to a Poisson model of each customer's visit rate.
        return customers.withColumn("probability", 1 - F.exp(-F.col("expected_visits")))
    training_columns = {
        "features": array_to_vector(F.col("features")),
        "label": F.col("bought_again").cast("double"),
    }
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        training_df.withColumns(training_columns)
    )
    # Round for reproducibility: the last digits depend on the order in which partitions were summed.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return customers.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
