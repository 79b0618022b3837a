"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.scratch import materialize

# Pickle the batch helper by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (bigints ``source``, ``target``) to its component representative, ``leader``.

    Each iteration maps every node to the lowest-ranked node reachable within a batch, then relabels the
    edges with those representatives. Ranks are rehashed per iteration, so even a long chain shrinks by a
    constant factor each time. No step builds an adjacency list. Nodes with only self-loops are excluded.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        representatives = _select_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "source", representatives),
                "target",
                representatives,
            )
        )
    if not mappings:
        return edges.select(
            F.col("source").alias("node"), F.col("target").alias("leader")
        )
    return reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "leader", acc), reversed(mappings)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return materialize(edges.filter("source <> target").select(*endpoints).distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("source", "target")
    ]
    candidates = edges.select("*", *ranks).mapInArrow(
        _find_batch_representatives, "node bigint, leader bigint, rank bigint"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run map-side union-find to get each node's lowest-ranked connected node within one Arrow batch."""
    for batch in batches:
        edges, parent = batch.to_pydict(), {}
        for endpoints in zip(
            zip(edges["source_rank"], edges["source"]),
            zip(edges["target_rank"], edges["target"]),
        ):
            low_root, high_root = sorted(
                _find_root(parent, endpoint) for endpoint in endpoints
            )
            parent[high_root] = low_root
        if parent:
            ranks, representatives = zip(
                *(_find_root(parent, ranked_node) for ranked_node in parent)
            )
            yield pa.record_batch(
                {
                    "node": [node for _, node in parent],
                    "leader": representatives,
                    "rank": ranks,
                }
            )


def _find_root(parent: dict, ranked_node: tuple[int, int]) -> tuple[int, int]:
    while parent.setdefault(ranked_node, ranked_node) != ranked_node:
        parent[ranked_node] = parent[parent[ranked_node]]
        ranked_node = parent[ranked_node]
    return ranked_node
