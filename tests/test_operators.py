"""Tests for the generic operators against Python reference results, with and without hot-key splitting."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import execution, joins, merge
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.execution import repartition_small_scan
from tallyhouse.operators.merge import get_earliest_rows, latest
from tallyhouse.operators.numbering import (
    assign_surrogate_keys,
    number_rows,
    running_totals,
)
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sequences import SkewAwareWindow
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tests.support import assert_same_rows, by_key, get_executed_plan, records

rng = random.Random(3)
EVENTS = [
    (rng.choice("aaaaaabcd"), position, rng.choice([1, 1, 1, 1, 2, None]))
    for position in range(-50, 250)
]
EVENTS_BY_KEY = {
    key: list(events)
    for key, events in groupby(sorted(EVENTS, key=lambda e: e[:2]), lambda e: e[0])
}


@pytest.fixture
def events(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.createDataFrame(EVENTS, "key string, place bigint, value bigint")


@pytest.fixture(params=[[], ["a", "b"]], ids=["plain", "split"])
def sequence(request, spark):
    return SkewAwareWindow("key", ["place"], F.floor(F.col("place") / 4), request.param)


def test_deduplication_takes_all_columns_from_selected_row(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None)], "key int, version int, name string"
    )
    assert by_key(latest(df, ["key"], "version"), "key", "name") == {1: None}
    assert by_key(get_earliest_rows(df, ["key"], "version"), "key", "name") == {
        1: "old"
    }


def test_with_previous_lags_rows_per_key(events, sequence):
    result = sequence.with_previous(events, "previous", ["place", "value"])
    expected = {}
    for rows in EVENTS_BY_KEY.values():
        previous_rows = [
            None,
            *({"place": position, "value": value} for _, position, value in rows),
        ]
        expected |= {
            position: previous_row
            for (_, position, _), previous_row in zip(rows, previous_rows)
        }
    assert by_key(result, "place", "previous") == expected


def test_running_and_overall_sums_per_key(events, sequence):
    result = sequence.with_sums(events.fillna(0), "value")
    expected = []
    for rows in EVENTS_BY_KEY.values():
        sums = list(accumulate(value or 0 for _, _, value in rows))
        expected += [
            {"place": row[1], "running": running_sum, "overall": sums[-1]}
            for row, running_sum in zip(rows, sums)
        ]
    assert_same_rows(result.select("place", "running", "overall"), expected)


def test_runs_group_consecutive_equal_values(events, sequence):
    result = sequence.runs(
        events, ["value"], {"first": (F.min, "place"), "rows": (F.sum, F.lit(1))}
    )
    expected = []
    for key, rows in EVENTS_BY_KEY.items():
        for version, (value, run) in enumerate(groupby(rows, lambda row: row[2]), 1):
            positions = [position for _, position, _ in run]
            expected.append(
                {
                    "key": key,
                    "version_no": version,
                    "value": value,
                    "first": positions[0],
                    "rows": len(positions),
                }
            )
    assert_same_rows(result, expected)


def test_global_row_numbers_and_running_totals(events):
    order_by = [F.desc("key"), "place"]
    positions = [
        position
        for key in sorted(EVENTS_BY_KEY, reverse=True)
        for _, position, _ in EVENTS_BY_KEY[key]
    ]
    numbered, count = number_rows(events, order_by, "number")
    summed, totals = running_totals(numbered, order_by, sum=F.col("place"))
    assert by_key(summed, "number", "sum") == dict(enumerate(accumulate(positions), 1))
    assert (count, totals) == (len(positions), {"sum": sum(positions)})
    assert get_executed_plan(summed).count("Exchange") == 1


def test_sparse_deduplication_processes_only_duplicate_keys(spark, monkeypatch):
    input_counts = []
    monkeypatch.setattr(
        merge,
        "latest",
        lambda df, *args: input_counts.append(df.count()) or latest(df, *args),
    )
    df = materialize(
        spark.range(1_010).selectExpr(
            "nullif(id % 1000, 3) AS key", "id", "nullif(id, 1005) AS value"
        )
    )
    assert_same_rows(
        merge.latest_of_few_repeats(df, ["key"], "id"), latest(df, ["key"], "id")
    )
    assert input_counts == [20]


def test_row_numbers_and_running_totals_handle_empty_input(events):
    numbered, count = number_rows(events.filter("false"), ["place"], "number")
    summed, totals = running_totals(numbered, ["number"], sum=F.col("place"))
    assert summed.isEmpty() and count == totals["sum"] == 0


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    members = spark.range(5_000).selectExpr(
        "string(id) AS name", "if(id < 100, id, NULL) AS key"
    )
    keys, repartitioned_keys = (
        by_key(
            assign_surrogate_keys(members.repartition(n), "key", ["name"], 99),
            "key",
            "name",
        )
        for n in (1, 7)
    )
    assert keys == repartitioned_keys and len(keys) == 5_000 and min(keys) == 0
    assert all(keys[key] == str(key) for key in range(100))


def test_surrogate_key_assignment_shuffles_only_null_key_rows(spark, as_if_large):
    members = materialize(
        spark.range(100).selectExpr("string(id) AS name", "nullif(id, 7) AS key")
    )
    plan = get_executed_plan(assign_surrogate_keys(members, "key", ["name"], 99))
    assert (
        plan.count("Exchange ") == 1 and "IsNull(key)" in plan.partition("Exchange ")[2]
    )


def test_salted_join_matches_regular_join_and_distributes_hot_key(events, as_if_large):
    key_counts = events.groupBy("key").count()
    assert find_hot_keys(events, "key")[0] == "a"
    joined = salted_join(events, key_counts, "key", "place", ["a"])
    assert_same_rows(joined, events.join(key_counts, "key"))
    partition_ids = [
        row["task"]
        for row in records(joined.withColumn("task", F.spark_partition_id()))
        if row["key"] == "a"
    ]
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 2


def test_repartitions_only_scans_of_few_small_files(spark, tmp_path, monkeypatch):
    def create_scan(num_files: int):
        spark.range(400, numPartitions=num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
        return spark.read.parquet(str(tmp_path / str(num_files)))

    cores = spark.sparkContext.defaultParallelism
    single_file_df = create_scan(1)
    multi_file_df = create_scan(cores)
    assert repartition_small_scan(multi_file_df) is multi_file_df
    assert (
        repartition_small_scan(single_file_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == cores
    )
    monkeypatch.setattr(execution, "SPREAD_BYTES_PER_CORE", 1)
    assert repartition_small_scan(single_file_df) is single_file_df


def test_connected_components_with_long_chain_hub_and_self_loop(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1200)),
        (2**62, -(2**62)),
        (500, 500),
    ]
    labels = by_key(
        connected_components(spark.createDataFrame(edges, "source long, target long")),
        "node",
        "leader",
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert components == {
        frozenset(chain),
        frozenset([-1, *range(1000, 1200)]),
        frozenset([2**62, -(2**62)]),
    }


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_semi_and_anti_joins_are_exact_even_with_saturated_filter(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(2_000).selectExpr("id", "nullif(id % 1000, 3) AS key")
    keys_df = spark.range(0, 1_000, 3).toDF("key")
    assert_same_rows(
        joins.semi_join(df, keys_df, ["key"]), df.join(keys_df, "key", "left_semi")
    )
    assert_same_rows(
        joins.anti_join(df, keys_df, ["key"]), df.join(keys_df, "key", "left_anti")
    )
