"""Forecast daily demand per product category from a weekly trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero, total
from tallyhouse.functions.dates import floor_div
from tallyhouse.model import FACTS, PRODUCT
from tallyhouse.operators.scratch import materialize
from tallyhouse.sources.members import max_calendar_date, with_age, join_dimensions
from tallyhouse.sources.warehouse import read_tables

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 13.0
# A category's weekday shares shrink towards the pooled shares until it has about this many orders.
WEEKDAY_PRIOR_ORDERS = 1_000
# Ridge penalty on the slope, so that a short history gives a flat trend.
TREND_DAMPING = 100.0


def category_demand_forecast(
    spark: SparkSession, location: str, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Backtest the calendar's last four weeks using all earlier history, returning forecasts and actuals.

    Weekly weights decay exponentially with age, halving every ``half_life_weeks``.
    ``baseline_orders`` is the naive benchmark: the daily mean of the preceding four weeks.
    """
    tables = read_tables(spark, location)
    # Day 0 is the first forecast day; history has negative day and week offsets.
    day = (HORIZON_DAYS - 1 - F.col("age_days")).alias("day")
    sales = join_dimensions(with_age(tables.table(FACTS), tables), tables, PRODUCT)
    daily_orders = materialize(
        sales.filter("product_category IS NOT NULL")
        .groupBy("product_category", day)
        .count()
    )
    forecast = forecast_orders(daily_orders.filter("day < 0"), half_life_weeks)
    return forecast.join(daily_orders, ["product_category", "day"], "left").select(
        "product_category",
        F.date_add(max_calendar_date(tables), F.col("day") + 1 - HORIZON_DAYS).alias(
            "full_date"
        ),
        coalesce_zero("count").alias("actual_orders"),
        "baseline_orders",
        "forecast_orders",
    )


def forecast_orders(
    history: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast orders from day 0 onwards, given a ``count`` per ``product_category`` and negative ``day``."""
    day, count = F.col("day"), F.col("count")

    def decay_weight(week: Column) -> Column:
        return F.pow(2.0, (week + 1) / half_life_weeks)

    def weighted_moment(power: int) -> Column:
        weeks = F.sequence("first_week", F.lit(-1))
        return F.aggregate(
            weeks,
            F.lit(0.0),
            lambda acc, week: acc + decay_weight(week) * F.pow(week, power),
        )

    weighted_count = count * decay_weight(floor_div(day, 7))
    weekday_totals = F.array(
        *(
            total(F.when(F.pmod(day, F.lit(7)) == weekday, weighted_count))
            for weekday in range(7)
        )
    )
    pooled_counts = [orders + 1 for orders in history.agg(weekday_totals).first()[0]]
    pooled_shares = F.lit([orders / sum(pooled_counts) for orders in pooled_counts])

    category_stats = history.groupBy("product_category").agg(
        (total(F.when(day >= -HORIZON_DAYS, count)) / HORIZON_DAYS).alias(
            "baseline_orders"
        ),
        floor_div(F.min(day), 7).alias("first_week"),
        total(weighted_count).alias("orders"),
        total(weighted_count * floor_div(day, 7)).alias("orders_by_week"),
        weekday_totals.alias("by_weekday"),
    )
    # Closed-form weighted least squares, so weeks without sales need no zero-filled rows.
    total_weight = weighted_moment(0)
    orders = F.col("orders")
    mean_week = weighted_moment(1) / total_weight
    slope = (F.col("orders_by_week") - mean_week * orders) / (
        weighted_moment(2) - total_weight * mean_week * mean_week + TREND_DAMPING
    )
    weekly_forecast = F.greatest(
        orders / total_weight + slope * (floor_div(day, 7) - mean_week), F.lit(0.0)
    )
    prior = pooled_shares[day % 7] * WEEKDAY_PRIOR_ORDERS
    weekday_share = (F.col("by_weekday")[day % 7] + prior) / (
        orders + WEEKDAY_PRIOR_ORDERS
    )
    forecast_days = category_stats.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    )
    return forecast_days.select(
        "product_category",
        "day",
        "baseline_orders",
        (weekly_forecast * weekday_share).alias("forecast_orders"),
    )
