"""Learn document quality scores from pairwise preferences.

In the model of Bradley and Terry, "Rank analysis of incomplete block designs" (1952), the probability
that one document is preferred to another is the logistic function of the difference in their
strengths. Here strength is linear in the log-scaled text statistics. Pairwise differences do not
determine an intercept, so the decision threshold is chosen afterwards, as a quantile of corpus strengths.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import deterministic_sample, clean_labels
from tallyhouse.llm.text_statistics import FEATURES
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.scratch import materialize

MAX_PAIRS = 200_000
PASS_SCORE = 0.3
# Quantiles are computed from an exact histogram of strengths, so they do not depend on the partitioning.
BINS_PER_UNIT = 64
MAX_STRENGTH = 512
QUANTILE_STEPS = 10_000


def build_preference_pairs(labels: DataFrame, rivals: int = 4) -> DataFrame:
    """Build pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0.

    Each document in the majority ``quality`` class is paired round-robin with up to ``rivals`` documents
    from the minority class, so the output size is linear in the number of labels.
    Null and conflicting labels are ignored. The result is empty unless both classes are present.
    """
    labels = clean_labels(labels)
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    classes = []
    for quality, role in ((1, "winner"), (0, "loser")):
        numbered_df, row_count = number_rows(
            labels.filter(F.col("quality") == quality), sort_keys, "turn"
        )
        classes.append(
            (row_count, numbered_df.select(F.col("doc_id").alias(role), "turn"))
        )
    (n_minority, minority_df), (_, majority_df) = sorted(
        classes, key=lambda entry: entry[0]
    )
    start = F.col("turn") * rivals
    exploded_df = majority_df.withColumn(
        "turn",
        F.explode(F.sequence(start, start + min(rivals, max(n_minority, 1)) - 1)),
    )
    return (
        exploded_df.withColumn("turn", F.col("turn") % max(n_minority, 1) + 1)
        .join(minority_df, "turn")
        .select("winner", "loser")
    )


def fit_ranking_weights(
    statistics: DataFrame,
    preferences: DataFrame,
    features: Sequence[str] = FEATURES,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-4,
) -> dict[str, float]:
    """Fit a weight for each non-negative feature by minimising logistic loss on pairwise differences.

    The fit uses at most ``max_pairs`` preferences, sampled by hash. Pairs with an unknown document or
    a null are ignored. If there are no pairs, all weights are 0.
    """
    features_df = statistics.select("doc_id", *features).dropna()
    features_df = features_df.select("doc_id", F.array(*map(_log_scale, features)))
    pairs_df = preferences.select("winner", "loser")
    for role in ("winner", "loser"):
        sampled_pairs_df = F.broadcast(deterministic_sample(pairs_df, max_pairs))
        pairs_df = materialize(
            features_df.toDF(role, f"{role}_features").join(sampled_pairs_df, role)
        )
    difference = F.zip_with(
        "winner_features", "loser_features", lambda winner, loser: winner - loser
    )
    sample = (
        deterministic_sample(pairs_df.select(difference.alias("by")), max_pairs)
        .toArrow()["by"]
        .combine_chunks()
    )
    return dict(
        zip(
            features,
            _minimise_loss(
                sample.flatten().to_numpy().reshape(-1, len(features)), l2_penalty
            ).tolist(),
        )
    )


def compute_strength(weights: Mapping[str, float]) -> Column:
    """Return a row's strength: the weighted sum of its log-scaled features, with nulls treated as 0."""
    return sum(
        F.coalesce(_log_scale(name), F.lit(0.0)) * weight
        for name, weight in weights.items()
    )


def compute_strength_quantiles(
    statistics: DataFrame, weights: Mapping[str, float], fractions: Sequence[float]
) -> np.ndarray:
    """For each fraction, return a strength threshold with at most that fraction of rows below it.

    A threshold never separates rows of equal strength: if a tie straddles the quantile, all tied rows pass.
    """
    histogram = (
        statistics.groupBy(_strength_bin(weights).alias("cell"))
        .count()
        .toArrow()
        .sort_by("cell")
    )
    bins = histogram["cell"].to_numpy()
    cum_counts = histogram["count"].to_numpy().cumsum()
    if not len(bins):
        return np.zeros(len(fractions))
    edges = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) // 2, bins[-1:] + 1]
    )
    return (
        edges[
            np.searchsorted(
                cum_counts, np.asarray(fractions) * cum_counts[-1] + 1e-9, side="right"
            )
        ]
        / BINS_PER_UNIT
    )


def find_best_threshold(
    statistics: DataFrame, weights: Mapping[str, float], labels: DataFrame
) -> float:
    """Return the corpus strength quantile that misclassifies the fewest labelled documents.

    Ties are broken by distance to the midpoint of the tied thresholds. If there are no negative labels
    or all weights are 0, every document passes.
    """
    thresholds = np.unique(
        compute_strength_quantiles(
            statistics, weights, np.linspace(0, 1, QUANTILE_STEPS + 1)
        )
    )
    labelled_df = statistics.select(
        "doc_id", _strength_bin(weights).alias("cell")
    ).join(clean_labels(labels), "doc_id")
    gains = (
        labelled_df.groupBy("cell")
        .agg(F.sum(1 - 2 * F.col("quality")).alias("gain"))
        .toArrow()
        .sort_by("cell")
    )
    n_rejected_bins = np.searchsorted(
        gains["cell"].to_numpy(), thresholds * BINS_PER_UNIT
    )
    cum_gains = np.append(0, gains["gain"].to_numpy().cumsum())[n_rejected_bins]
    best = (
        thresholds[cum_gains == cum_gains.max()]
        if cum_gains.max() > 0 and any(weights.values())
        else thresholds[:1]
    )
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])


def score_quality(
    statistics: DataFrame,
    weights: Mapping[str, float],
    threshold: float,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``pass_score``).

    A strength of ``threshold`` maps to ``pass_score``. Null or empty text is scored normally, from
    all-zero statistics. All rows are kept, and existing columns with these names are overwritten.
    """
    log_odds = (
        compute_strength(weights) - threshold + math.log(pass_score / (1 - pass_score))
    )
    scored_df = statistics.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))


def _log_scale(name: str) -> Column:
    return F.log1p(F.col(name))


def _strength_bin(weights: Mapping[str, float]) -> Column:
    clipped = F.least(
        F.greatest(compute_strength(weights), F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH)
    )
    return F.floor(clipped * BINS_PER_UNIT)


def _minimise_loss(
    differences: np.ndarray, l2_penalty: float, max_iter: int = 100
) -> np.ndarray:
    """Minimise mean log(1 + exp(-margin)) by Newton's method, with an L2 penalty on standardised weights."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    scale = np.sqrt((differences**2).mean(axis=0))
    scale[scale == 0] = 1
    scaled = differences / scale

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + l2_penalty * (candidate @ candidate) / 2
        )

    for _ in range(max_iter):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        hessian = (
            scaled.T * (error_prob * (1 - error_prob))
        ) @ scaled / n_pairs + l2_penalty * np.eye(n_features)
        step = np.linalg.solve(
            hessian, scaled.T @ error_prob / n_pairs - l2_penalty * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
    return weights / scale
