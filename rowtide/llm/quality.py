"""Ranks documents by quality with a Bradley-Terry model, thresholded at a quantile of the corpus.

A text's *strength* is linear in its features, and the odds that one text is preferred to another are the exponential
of the difference in strength. The weights are therefore fitted by minimising logistic loss on the feature differences
of preference pairs. The model only ranks texts; a quantile of the corpus's strengths sets the decision threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from rowtide.llm.text_features import FEATURES, text_features
from rowtide.store.scratch import materialize

# Maximum training sample sizes, for labelled rows and for supplied preference pairs.
MAX_LABELLED = 50_000
MAX_PAIRS = 200_000
# The score of a text whose strength equals the cutoff.
SCORE_THRESHOLD = 0.3

# Each labelled row is paired with this many rows of the opposite label.
_PAIRS_PER_ROW = 4
_RIDGE = 1e-4
_NEWTON_STEPS = 50
# Strengths are quantised to multiples of 1 / _STEPS_PER_UNIT. Features and weights are bounded, so strengths have
# low cardinality, and counting them gives exact quantiles for a corpus of any size.
_STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class QualityModel:
    """A linear model that rejects strengths below `cutoff`. `quantile` is the corpus fraction rejected at fit time."""

    weights: tuple[float, ...]
    cutoff: float = 0.0
    quantile: float = 0.0

    def strength(self, features: Column) -> Column:
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return floor(total * _STEPS_PER_UNIT) / _STEPS_PER_UNIT

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1 that increases with strength.

        Its odds are the odds of `SCORE_THRESHOLD` times the odds of being preferred to a text at the cutoff.
        """
        return SCORE_THRESHOLD / (
            SCORE_THRESHOLD
            + (1 - SCORE_THRESHOLD) * exp(self.cutoff - self.strength(features))
        )

    def keeps(self, features: Column) -> Column:
        return self.strength(features) >= self.cutoff


def build_feature_table(documents: DataFrame) -> DataFrame:
    """Compute and materialise (doc_id, features) for every row."""
    return materialize(
        documents.select("doc_id", text_features("text").alias("features"))
    )


def fit_to_labels(
    features: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Fit a model to (doc_id, quality) `labels`, with `features` from `build_feature_table`.

    Every document labelled 1 is treated as preferred to every one labelled 0. Strengths are then scaled to the log
    odds of label 1. `quantile` defaults to the fraction of the corpus whose probability of label 1 is below
    `SCORE_THRESHOLD`. Labels that are null, have another value or match no document are ignored. Duplicate labels
    count once, and conflicting labels both count. If the labels do not distinguish any texts, all have the same
    strength and none is rejected.
    """
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter("quality IN (0, 1)")
    )
    sample = broadcast(_sample(valid_labels, max_labelled))
    rows = (
        features.join(sample, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
    )
    rows = rows.toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    feature_matrix = _to_feature_matrix(rows["features"])
    is_positive = rows["quality"].to_numpy() == 1
    weights = _fit_weights(
        _pair_differences(feature_matrix[is_positive], feature_matrix[~is_positive])
    )
    slope, intercept = _fit_platt_scaling(feature_matrix @ weights, is_positive)
    weights *= slope
    strengths, fractions_below = _strength_distribution(features, weights)
    if quantile is None:
        quantile = fractions_below[
            np.searchsorted(
                strengths + intercept, math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
            )
        ]
    return _build_model_at_quantile(quantile, weights, strengths, fractions_below)


def fit_to_preferences(
    features: DataFrame,
    preferences: DataFrame,
    quantile: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model to (winner_id, loser_id) `preferences`, with `features` from `build_feature_table`.

    Duplicate pairs count once, and pairs with a null or unknown id are ignored.
    """
    sample = _sample(preferences.select("winner_id", "loser_id").dropna(), max_pairs)
    unpivoted = sample.selectExpr(
        "*", "stack(2, winner_id, true, loser_id, false) AS (doc_id, won)"
    )
    pairs = features.join(broadcast(unpivoted), "doc_id").groupBy(
        "winner_id", "loser_id"
    )
    pairs = pairs.agg(
        expr("max(IF(won, features, NULL)) AS winner"),
        expr("max(IF(won, NULL, features)) AS loser"),
    )
    pairs = (
        pairs.dropna()
        .toArrow()
        .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])
    )
    weights = _fit_weights(
        _to_feature_matrix(pairs["winner"]) - _to_feature_matrix(pairs["loser"])
    )
    return _build_model_at_quantile(
        quantile, weights, *_strength_distribution(features, weights)
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Drop rows below the model's cutoff, keeping all columns. Rows are scored on text alone, without a shuffle."""
    return documents.filter(model.keeps(text_features("text")))


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows by hash, pre-filtering to about twice that many before the global sort."""
    df, sample_key = df.distinct(), pmod(xxhash64(*df.columns), lit(2**62)) / 2**62
    return (
        df.filter(sample_key * df.count() <= 2 * size)
        .orderBy(sample_key, *df.columns)
        .limit(size)
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))


def _pair_differences(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Return positive minus negative features for a deterministic pairing that uses each label's rows evenly."""
    if not (len(positives) and len(negatives)):
        return positives[:0]
    rng = np.random.default_rng(0)
    size = max(len(positives), len(negatives))
    return np.concatenate(
        [
            positives[rng.permutation(size) % len(positives)]
            - negatives[rng.permutation(size) % len(negatives)]
            for _ in range(_PAIRS_PER_ROW)
        ]
    )


def _fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-weights . difference)) plus a ridge penalty, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + _RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS if len(differences) else 0):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE * weights - differences.T @ error_probs / len(differences)
        hessian = (
            differences.T
            * (error_probs * (1 - error_probs))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _strength_distribution(
    features: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct strengths in ascending order, and the fraction of rows below each, with a trailing 1."""
    strength = (
        QualityModel(tuple(weights.tolist()))
        .strength(col("features"))
        .alias("strength")
    )
    counts = features.groupBy(strength).count().toArrow().sort_by("strength")
    cumulative_counts = np.concatenate(([0], np.cumsum(counts["count"].to_numpy())))
    return counts["strength"].to_numpy(), cumulative_counts / max(
        cumulative_counts[-1], 1
    )


def _fit_platt_scaling(strengths: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map strengths to the log odds of a positive label (Platt, 1999)."""
    return _fit_weights(
        np.column_stack((strengths, np.ones(len(strengths))))
        * np.where(is_positive, 1, -1)[:, None]
    )


def _build_model_at_quantile(
    quantile: float,
    weights: np.ndarray,
    strengths: np.ndarray,
    fractions_below: np.ndarray,
) -> QualityModel:
    """Build a model that rejects at most the fraction `quantile` of rows.

    Rows tied at the cutoff and rows with the highest strength are always kept.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must be from 0 to 1")
    if not len(strengths):
        return QualityModel(tuple(weights.tolist()))
    first_kept_idx = min(
        np.searchsorted(fractions_below, quantile, "right") - 1, len(strengths) - 1
    )
    cutoff = (strengths[max(first_kept_idx - 1, 0)] + strengths[first_kept_idx]) / 2
    return QualityModel(
        tuple(weights.tolist()), float(cutoff), float(fractions_below[first_kept_idx])
    )
