"""Tests for physical plan properties that affect performance at scale."""

import re

from pyspark.sql import functions as F

from tallyhouse.cleaning.strict import get_accepted_orders
from tallyhouse.model import SILVER, SOURCE
from tallyhouse.operators.scratch import materialize
from tallyhouse.plans.star import read_dimensions, with_surrogate_keys
from tallyhouse.quality import lineage
from tallyhouse.reports import products
from tallyhouse.sources.warehouse import read_tables
from tests.support import get_executed_plan

HUGE_METHOD_LIMIT = 8_000


def test_filters_do_not_reparse_payloads(spark, sample):
    orders = get_accepted_orders(read_tables(spark, sample).table(SOURCE))
    plan = get_executed_plan(
        orders.filter("quantity > 1 AND customer_id <> '' AND order_id LIKE 'ORD%'")
    )
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_validation_codegen_stays_below_huge_method_limit(spark, sample, capsys):
    get_accepted_orders(read_tables(spark, sample).table(SOURCE)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < HUGE_METHOD_LIMIT
    )


def test_order_lineage_pushes_down_id_filter(spark, sample):
    assert "EqualTo(bronze_id," in get_executed_plan(
        lineage.lineage_trace_order(spark, sample)
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(products.top_products_by_category(spark, sample)),
    )


def test_surrogate_key_lookup_uses_skew_join_for_hot_customer(
    spark, large_sample, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    tables = read_tables(spark, large_sample)
    skewed_customer_id = F.expr("if(silver_id % 3 = 0, 'CU-WALKIN', customer_id)")
    orders = materialize(
        tables.table(SILVER)
        .withColumn("customer_id", skewed_customer_id)
        .repartition(8)
    )
    plan = get_executed_plan(with_surrogate_keys(orders, read_dimensions(tables)))
    assert "SortMergeJoin(skew=true) [customer_id" in plan
