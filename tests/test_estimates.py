"""Tests that approximate results stay within their error bounds of the exact results."""

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.reports import estimates
from tests.support import assert_same_rows, records, run_sql


@pytest.fixture(params=["large_sample", "awkward"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[dict], exact: list[dict], column: str) -> None:
    """Assert that ``column`` is within 3% or 1 of the exact count and that all other columns are equal."""
    exact_counts = [(row.pop(column), row) for row in exact]
    approx_counts = [(row.pop(column), row) for row in estimated]
    assert_same_rows(estimated, exact)
    expected = {frozenset(row.items()): count for count, row in exact_counts}
    assert all(
        estimate == pytest.approx(expected[frozenset(row.items())], rel=0.03, abs=1)
        for estimate, row in approx_counts
    )


def test_distinct_customers(spark, location):
    exact_sql = load_definition("exact_distinct_customers")
    estimated = records(estimates.approx_distinct_customers(spark, location))
    assert_close_counts(estimated, run_sql(location, exact_sql), "customers")


def test_silver_profile(spark, location):
    exact_sql = load_definition("exact_silver_profile")
    estimated = records(estimates.approx_silver_profile(spark, location))
    assert_close_counts(estimated, run_sql(location, exact_sql), "distinct_values")


def test_hot_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, location):
    estimated = records(estimates.approx_hot_keys(spark, location))
    exact = run_sql(location, load_definition("source_key_counts"))
    for kind in ("customer", "product", "retailer"):
        counts = {
            row["key_value"]: row["row_count"]
            for row in exact
            if row["key_kind"] == kind
        }
        total = sum(counts.values())
        hot_keys = {
            row["key_value"]: row for row in estimated if row["key_kind"] == kind
        }
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            hot_keys
        )
        for key, row in hot_keys.items():
            assert row["total_rows"] == total and counts[key] >= 0.005 * total
            assert abs(row["estimated_rows"] - counts[key]) <= 0.005 * total
