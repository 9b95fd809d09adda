"""Document quality scoring with a Bradley-Terry ranking model.

A document's *strength* is linear in its features, and it is preferred to another with probability
``sigmoid(strength - other strength)``. The weights minimise the logistic loss over preference pairs, which is
a logistic regression on feature differences. Strengths are only defined up to an additive constant, so filtering
uses a quantile threshold, and a score between 0 and 1 requires calibration on labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.draws import shuffled
from chatlens.llm.arrays import build_binary_array, flatten_bytes, slice_by_text_size
from chatlens.llm.quality_features import NUM_FEATURES, extract_quality_features
from chatlens.workspace import cached, store

# Each example's feature vector uses 2 KB of driver memory.
MAX_EXAMPLES = 20_000
DROP_SHARE = 0.1
# Each labelled example is paired with about this many examples of the opposite class.
_PAIRS_PER_EXAMPLE = 2
_L2_PENALTY = 0.3
_NEWTON_STEPS = 25
_PAIR_BATCH_SIZE = 4096
# Strengths are clipped and rounded, so their histogram has at most 200,001 bins and gives exact quantiles.
_STRENGTH_LIMIT = 100
_STRENGTH_DECIMALS = 3


@dataclass(frozen=True, eq=False)
class QualityRanker:
    """Linear ranking model in which the probability of label 1 is ``sigmoid(slope * strength + intercept)``."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self, text: Column | str) -> Column:
        """Compute the Bradley-Terry strength from the full text alone. Null is treated as empty."""
        weights = self.weights

        @F.arrow_udf("double")
        def quality_strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                strength_chunks = [
                    extract_quality_features(texts[part]) @ weights
                    for part in slice_by_text_size(texts, row_bytes=512)
                ]
                yield pa.array(
                    np.concatenate(strength_chunks)
                    .clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT)
                    .round(_STRENGTH_DECIMALS)
                )

        return quality_strength(text)

    def score(self, strength: Column) -> Column:
        return (1 + F.tanh((strength * self.slope + self.intercept) / 2)) / 2


def fit_from_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES // 2
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` rows of ``winner_id`` and ``loser_id``, sampled by hash.

    Duplicate pairs count once per occurrence. Pairs with a null or unknown id are ignored.
    """
    pairs = preferences.select(
        F.col("winner_id").cast("bigint"), F.col("loser_id").cast("bigint")
    ).dropna()
    with cached(
        pairs.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs)
    ) as sample:
        doc_ids, features = _collect_sample_features(
            documents, sample.select(F.explode(F.array("*")).alias("doc_id"))
        )
        id_pairs = np.array(sample.collect(), np.int64).reshape(-1, 2)
    winners, losers = np.searchsorted(
        doc_ids, id_pairs[np.isin(id_pairs, doc_ids).all(axis=1)]
    ).T
    return QualityRanker(fit_bradley_terry(features, winners, losers))


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityRanker:
    """Fit a ranker on at most ``max_examples`` rows of ``doc_id`` and ``quality``, sampled by a hash of the id.

    Documents of quality 1 are preferred to random ones of quality 0, and the same labels calibrate the score.
    Other labels and null or unknown ids are ignored, and conflicting labels resolve to the lower one. If either
    class is missing, no pairs can be formed and all texts get the same score.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.min("quality").alias("quality"))
    with cached(
        valid_labels.orderBy(shuffled("doc_id", "quality")).limit(max_examples)
    ) as sample:
        doc_ids, features = _collect_sample_features(documents, sample)
        is_positive = np.isin(
            doc_ids, sample.filter("quality = 1").toArrow()["doc_id"].to_numpy()
        )
    rng = np.random.default_rng(0)
    num_pairs = (
        _PAIRS_PER_EXAMPLE
        * len(is_positive)
        * (is_positive.any() and not is_positive.all())
    )
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(class_mask), num_pairs))
        for class_mask in (is_positive, ~is_positive)
    )
    ranker = QualityRanker(fit_bradley_terry(features, winners, losers))
    slope, intercept = _calibrate(
        features @ ranker.weights.astype(np.float32), is_positive
    )
    return replace(ranker, slope=slope, intercept=intercept)


def score_documents(
    documents: DataFrame, ranker: QualityRanker, drop_share: float = DROP_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``selected`` for every row, including null or duplicate ids.

    ``selected`` is false for the bottom ``drop_share`` of rows by strength. Rows tied at the threshold are selected.
    """
    strengths = store(
        documents.select("doc_id", ranker.strength("text").alias("strength"))
    )
    is_selected = F.col("strength") >= strength_quantile(strengths, drop_share)
    return strengths.withColumns(
        {"score": ranker.score(F.col("strength")), "selected": is_selected}
    )


def filter_by_quality(
    documents: DataFrame, ranker: QualityRanker, drop_share: float = DROP_SHARE
) -> DataFrame:
    """Return the rows that ``score_documents`` selects, unchanged. Rows are scored twice to avoid shuffling them."""
    scored_df = documents.select(
        F.struct("*").alias("row"),
        with_pushdown_barrier(ranker.strength("text")).alias("strength"),
    )
    return scored_df.filter(
        F.col("strength") >= strength_quantile(scored_df, drop_share)
    ).select("row.*")


def strength_quantile(scored_df: DataFrame, share: float) -> float:
    """Return the largest ``strength`` that has at most ``share`` of all rows below it."""
    if not 0 <= share < 1:
        raise ValueError(
            f"The share must be from 0 up to but not including 1, not {share}."
        )
    histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
    if not len(histogram):
        return -math.inf
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    return histogram["strength"][
        np.searchsorted(cumulative_counts, share * cumulative_counts[-1], "right")
    ].as_py()


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights on ``features[winners] - features[losers]`` by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradient = _L2_PENALTY * weights
        hessian = _L2_PENALTY * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            differences = (
                features[winners[batch_slice]] - features[losers[batch_slice]]
            ).astype(np.float64)
            misrank_probs = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient -= misrank_probs @ differences
            differences *= np.sqrt(misrank_probs * (1 - misrank_probs))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if gradient @ step < 1e-6:
            break
    return weights


def _calibrate(strengths: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling as a ranking problem: positives rank above a zero baseline and negatives below it."""
    design_matrix = np.vstack(
        [np.column_stack([strengths, np.ones(len(is_positive))]), np.zeros(2)]
    )
    doc_idx = np.arange(len(is_positive))
    baseline_idx = len(is_positive)
    mean_strength = design_matrix[:-1, 0].mean() if len(is_positive) else 0.0
    design_matrix[:-1, 0] -= mean_strength
    slope, offset = fit_bradley_terry(
        design_matrix,
        np.where(is_positive, doc_idx, baseline_idx),
        np.where(is_positive, baseline_idx, doc_idx),
    )
    return float(slope), float(offset - slope * mean_strength)


def _collect_sample_features(
    documents: DataFrame, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and feature matrix of a bounded sample, skipping ids with no matching document."""

    @F.arrow_udf("binary")
    def extract_packed_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_text_size(texts, row_bytes=512):
                feature_matrix = extract_quality_features(texts[part])
                yield build_binary_array(
                    feature_matrix,
                    np.arange(len(feature_matrix) + 1) * feature_matrix.strides[0],
                ).cast(pa.binary())

    sampled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sample.select("doc_id")), "doc_id", "semi"
    )
    features_df = sampled_docs.select(
        "doc_id", extract_packed_features("text").alias("features")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        flatten_bytes(table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    return table["doc_id"].to_numpy(), features
