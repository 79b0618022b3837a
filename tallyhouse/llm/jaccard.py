"""Near-duplicate detection and grouping using an exact Jaccard self-join on word shingles.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"
(2008). With shingles ordered by ascending frequency, two similar sets must share a shingle in their
short prefixes. Sets are joined on prefix shingles, candidates are pruned by length, positional and
suffix filters, and each remaining pair is verified once.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width
forms a single shingle. Null or blank text has no shingles and matches nothing. Rows with a null
``doc_id`` are ignored. Rows are deduplicated by ``doc_id``, keeping the text with the smallest
hash. Other columns are not read.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import iter_releasing_memory
from tallyhouse.llm.shingles import estimate_frequency, build_ranked_shingle_sets
from tallyhouse.llm.words import to_list_array, list_offsets, owners
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import bloom_semi_join, anti_join
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join,
)
from tallyhouse.operators.tiling import join_tiles, plan_tiles

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate number of sets per block when joining sets that share a shingle.
BLOCK_SETS = 128
SUFFIX_PARTITIONS = 16
SKETCH_WORDS = 8
_PAIR_COLUMNS = ["left_id", "right_id"]


class SimilarPairs(NamedTuple):
    """Similarity join result, expressed over equivalence classes of identical shingle sets.

    ``pairs`` lists similar classes (``left_id`` < ``right_id``, ``overlap``, ``jaccard``).
    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    The output can grow quadratically with the size of a near-duplicate group. If only the groups are
    needed, use ``group_near_duplicates``.
    """
    min_similarity = _to_fraction(threshold)
    members_df, sets_df = build_ranked_shingle_sets(docs, width)
    sets_df = _with_prefixes(sets_df, min_similarity)
    candidates_df = _find_cross_group_candidates(
        _prefix_entries(sets_df.withColumn("group", F.col("set_id"))), min_similarity
    )
    return SimilarPairs(
        _verified(
            materialize(candidates_df.select(*_PAIR_COLUMNS)), sets_df, min_similarity
        ),
        members_df,
    )


def count_similar_documents(similar_pairs: SimilarPairs) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``, the number of other documents similar to it."""
    pairs_df = materialize(similar_pairs.pairs.select(*_PAIR_COLUMNS))
    members_df = similar_pairs.members
    class_sizes_df = materialize(members_df.groupBy("class_id").count())
    directed_edges_df = pairs_df.union(pairs_df.select(*reversed(_PAIR_COLUMNS))).toDF(
        "class_id", "partner"
    )
    neighbour_sizes_df = salted_join(
        directed_edges_df,
        class_sizes_df.toDF("partner", "count"),
        "partner",
        "class_id",
    ).select("class_id", "count")
    link_counts_df = materialize(
        neighbour_sizes_df.union(class_sizes_df)
        .groupBy("class_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return salted_join(members_df, link_counts_df, "class_id", "doc_id").select(
        "doc_id", "class_id", "n_links"
    )


def group_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The components match those implied by ``find_similar_pairs``, but pairs already known to be connected
    are skipped. Each set is first compared with one central set per prefix shingle, which connects
    large groups in linear time. The full join then compares only sets in different groups.
    """
    min_similarity = _to_fraction(threshold)
    members_df, sets_df = build_ranked_shingle_sets(docs, width)
    sets_df = _with_prefixes(sets_df, min_similarity)

    initial_pairs_df = materialize(
        _pair_with_central_sets(_prefix_entries(sets_df.drop("sketch")), min_similarity)
    )
    groups_df = _find_components(
        _verified(initial_pairs_df, sets_df, min_similarity), *_PAIR_COLUMNS
    ).toDF("set_id", "group")
    grouped_sets_df = sets_df.join(groups_df, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )

    remaining_pairs_df = materialize(
        _find_cross_group_candidates(
            _prefix_entries(grouped_sets_df), min_similarity
        ).join(initial_pairs_df, _PAIR_COLUMNS, "left_anti")
    )
    if not remaining_pairs_df.isEmpty():
        group_mapping_df = _find_components(
            _verified(remaining_pairs_df, sets_df, min_similarity),
            "left_group",
            "right_group",
        ).toDF("group", "merged")
        merged_df = salted_join(
            materialize(grouped_sets_df.select("set_id", "group")),
            group_mapping_df,
            "group",
            "set_id",
            how="left",
        )
        groups_df = materialize(
            merged_df.select("set_id", F.coalesce("merged", "group").alias("group"))
        )

    labelled_df = salted_join(
        members_df, _label_by_min_id(groups_df), "class_id", "doc_id", how="left"
    )
    return labelled_df.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "class_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep only rows whose ``doc_id`` is null or the minimum in its near-duplicate group, preserving all columns."""
    duplicates_df = group_near_duplicates(docs, threshold, width).filter(
        "doc_id <> component_id"
    )
    return anti_join(
        docs,
        materialize(
            duplicates_df.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        ),
        ["doc_id"],
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _meets_threshold(overlap, total_size, least: Fraction):
    """Check whether two sets with this overlap and total size reach Jaccard ``least``. Accepts numbers or columns."""
    return (
        overlap * (least.numerator + least.denominator) >= total_size * least.numerator
    )


def _with_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Materialize sets with enough shared shingles to match, adding their shared prefix shingles and a sketch."""
    min_overlap = F.expr(
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    eligible_df = sets.withColumn("shared", F.size("ranks").cast("bigint")).filter(
        F.col("shared") >= min_overlap
    )
    prefix = F.slice("ranks", 1, (F.col("shared") - min_overlap + 1).cast("int"))
    sketch = F.arrow_udf(_parity_sketch, "array<bigint>")("ranks")
    return materialize(eligible_df.withColumns({"prefix": prefix, "sketch": sketch}))


def _prefix_entries(sets: DataFrame) -> DataFrame:
    """Explode to one row per set and prefix shingle; ``remaining`` counts the shingles from that position onward."""
    entries_df = sets.select("*", F.posexplode("prefix").alias("place", "rank"))
    return entries_df.withColumn("remaining", F.col("shared") - F.col("place")).drop(
        "ranks", "prefix", "place"
    )


def _passes_candidate_filters(least: Fraction) -> Column:
    """Build the length and positional filters for entries ``a`` and ``b``. Similar pairs pass on their first shared shingle."""
    min_size = F.least("a.size", "b.size")
    max_size = F.greatest("a.size", "b.size")
    passes_length_filter = min_size * least.denominator >= max_size * least.numerator
    return passes_length_filter & _meets_threshold(
        F.least("a.remaining", "b.remaining"), min_size + max_size, least
    )


def _pair_ids() -> list[Column]:
    return [
        F.least("a.set_id", "b.set_id").alias("left_id"),
        F.greatest("a.set_id", "b.set_id").alias("right_id"),
    ]


def _join_by_shingle(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """Join entries ``a`` to one materialized row ``b`` per shingle, salting by the frequency estimated from its rank."""
    num_salts = F.ceil(estimate_frequency(F.col("rank")) / BLOCK_SETS)
    salted_df = entries.withColumn("salt", F.pmod(F.xxhash64("set_id"), num_salts))
    replicated_df = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.alias("a").join(replicated_df.alias("b"), ["rank", "salt"])


def _pair_with_central_sets(entries: DataFrame, least: Fraction) -> DataFrame:
    """Pair each entry with its shingle's central set: the one with the fewest rarer shingles (the least edited copy)."""
    sort_key = F.shiftleft(F.col("size") - F.col("remaining"), 32) + F.hash("set_id")
    central_set_aggs = [
        F.min_by(name, sort_key).alias(name) for name in ("set_id", "size", "remaining")
    ]
    central_sets_df = materialize(
        entries.groupBy("rank")
        .agg(*central_set_aggs, F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    is_different_set = F.col("a.set_id") != F.col("b.set_id")
    return (
        _join_by_shingle(entries, central_sets_df)
        .filter(is_different_set & _passes_candidate_filters(least))
        .select(*_pair_ids())
        .distinct()
    )


def _find_cross_group_candidates(entries: DataFrame, least: Fraction) -> DataFrame:
    """Return the distinct candidate pairs of sets in different groups.

    The smaller set in a pair needs only a shorter prefix, marked as ``active`` entries. Entries for
    frequent shingles are joined in tiles. A sketch prunes most dissimilar pairs before their sets are fetched.
    """
    entries = entries.withColumn(
        "active", _meets_threshold(F.col("remaining"), 2 * F.col("size"), least)
    )
    tile_plan_df = materialize(plan_tiles(entries, "rank", BLOCK_SETS))
    candidate_entries_df = materialize(
        _join_by_shingle(bloom_semi_join(entries, tile_plan_df, ["rank"]), tile_plan_df)
    )

    hamming_distance = sum(
        F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
        for i in range(SKETCH_WORDS)
    )
    max_overlap = F.shiftright(
        F.col("a.shared") + F.col("b.shared") - hamming_distance, 1
    )
    return (
        join_tiles(candidate_entries_df, "rank", "set_id")
        .filter("(a.size, a.set_id) < (b.size, b.set_id)")
        .filter(
            _passes_candidate_filters(least)
            & _meets_threshold(max_overlap, F.col("a.size") + F.col("b.size"), least)
        )
        .select(
            *_pair_ids(),
            F.col("a.group").alias("left_group"),
            F.col("b.group").alias("right_group"),
        )
        .distinct()
    )


def _verified(candidates: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Join materialized candidates to both sets and keep the similar pairs. Hot keys, such as central sets, are salted."""
    pairs_df = candidates
    hot_keys = find_hot_keys(
        candidates.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("set_id")), "set_id"
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        join_key = f"{side}_id"
        side_sets_df = sets.select("set_id", "size", "ranks").toDF(
            join_key, f"{side}_size", f"{side}_ranks"
        )
        pairs_df = salted_join(
            pairs_df,
            bloom_semi_join(side_sets_df, candidates, [join_key]),
            join_key,
            f"{other_side}_id",
            hot_keys,
        )
    total_size = (F.col("left_size") + F.col("right_size")).alias("sizes")
    pair_ranks_df = pairs_df.select(
        *candidates.columns, total_size, "left_ranks", "right_ranks"
    )
    schema = ", ".join(
        f"{name} bigint" for name in (*candidates.columns, "sizes", "overlap")
    )
    verified_df = pair_ranks_df.mapInArrow(
        partial(_verify_candidates, least=least), schema
    )
    return verified_df.withColumn(
        "jaccard", F.col("overlap") / (F.col("sizes") - F.col("overlap"))
    ).drop("sizes")


def _find_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    components_df = connected_components(
        edges.select(source, target).toDF("source", "target")
    )
    return materialize(components_df.select("node", "leader"))


def _label_by_min_id(groups: DataFrame) -> DataFrame:
    component_ids_df = materialize(
        groups.groupBy("group").agg(
            F.min("set_id").alias("component_id"), F.count("*").alias("sets")
        )
    )
    labelled_df = salted_join(
        groups,
        component_ids_df,
        "group",
        "set_id",
        find_hot_keys_from_counts(component_ids_df, "group", "sets"),
    )
    return labelled_df.select(F.col("set_id").alias("class_id"), "component_id")


def _parity_sketch(sets: pa.Array) -> pa.Array:
    """Sketch each set by flipping one bit per shingle, so Hamming distance is a lower bound on symmetric difference."""
    num_bits = 64 * SKETCH_WORDS
    flip_counts = np.zeros(len(sets) * num_bits, np.uint8)
    np.add.at(
        flip_counts,
        owners(list_offsets(sets)) * num_bits + sets.flatten().to_numpy() % num_bits,
        np.uint8(1),
    )
    return to_list_array(
        np.packbits(flip_counts & 1).view(np.int64),
        np.arange(len(sets) + 1) * SKETCH_WORDS,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in iter_releasing_memory(batches):
        total_sizes = batch["sizes"].to_numpy()
        overlaps = np.zeros(len(batch), np.int64)
        for row_index, pair in enumerate(
            zip(batch["left_ranks"], batch["right_ranks"])
        ):
            left, right = (ranks.values.to_numpy() for ranks in pair)
            if _meets_threshold(
                suffix_overlap_bound(left, right), total_sizes[row_index], least
            ):
                overlaps[row_index] = len(
                    np.intersect1d(left, right, assume_unique=True)
                )
        pairs = batch.drop_columns(["left_ranks", "right_ranks"]).append_column(
            "overlap", pa.array(overlaps)
        )
        yield pairs.filter(_meets_threshold(overlaps, total_sizes, least))


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted, non-empty sets using a few binary searches.

    The suffixes starting at the first possible match are partitioned on the same pivots. The overlap
    of two corresponding partitions is at most the size of the smaller one.
    """
    left, right = (
        left[np.searchsorted(left, right[0]) :],
        right[np.searchsorted(right, left[0]) :],
    )
    pivots = left[:: len(left) // SUFFIX_PARTITIONS + 1]
    partition_sizes = (
        np.diff(np.searchsorted(side, pivots), append=len(side))
        for side in (left, right)
    )
    return int(np.minimum(*partition_sizes).sum())
