"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over the text statistics. Its covariance is shrunk towards the pooled covariance and its own
diagonal, by amounts chosen by cross-validation. The score is the high-quality class posterior, computed from the
difference of the two log-densities. Training uses all labelled rows; only fixed-size aggregates leave the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tickloom.llm.batches import map_slices
from tickloom.llm.columns import WORD_PATTERN, text_or_empty
from tickloom.llm.text_statistics import STATISTICS, text_statistics
from tickloom.sources.scratch import materialize

THRESHOLD = 0.7
_FOLDS = 5
_WIDTH = len(STATISTICS)
# Added to every variance to keep the covariance invertible when a feature is constant within a class.
_MIN_VARIANCE = 1e-3


class Shrinkage(NamedTuple):
    """Weights for shrinking a class covariance towards the pooled covariance, then towards its diagonal."""

    pooled: float
    diagonal: float


SHRINKAGES = tuple(
    Shrinkage(*amounts)
    for amounts in product((0.02, 0.1, 0.3, 0.6, 0.9), (0.02, 0.2, 0.6))
)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. The inverse Cholesky factor is precomputed so scoring takes one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        squared_distances = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    shrinkage: Shrinkage

    @property
    def informed(self) -> bool:
        """Whether the training data contained both classes. If not, all texts get the same score."""
        return bool(self.poor.mean.any())

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_joint(features) - self.good.log_joint(features)
            )
        )


def model_from_moments(moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
    """Build a model from moments. ``moments[label]`` sums the outer products of ``(1, *features)`` for that label."""
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(_WIDTH), np.eye(_WIDTH), prior)
                for prior in log_priors
            ),
            shrinkage,
        )
    means = sums / counts[:, None]
    scatters = products - sums[:, :, None] * means[:, None, :]
    pooled = scatters.sum(axis=0) / counts.sum()

    def fit_gaussian(label: int) -> Gaussian:
        blend = (1 - shrinkage.pooled) * scatters[label] / counts[
            label
        ] + shrinkage.pooled * pooled
        covariance = (1 - shrinkage.diagonal) * blend + np.diag(
            shrinkage.diagonal * np.diag(blend) + _MIN_VARIANCE
        )
        return Gaussian(
            means[label],
            np.linalg.inv(np.linalg.cholesky(covariance)),
            log_priors[label],
        )

    return QualityModel(fit_gaussian(0), fit_gaussian(1), shrinkage)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str
) -> DataFrame:
    """Return ``statistics``, ``label`` and ``fold``. Features are extracted before the join to avoid shuffling text."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), _WIDTH
        ).cast(pa.list_(pa.float64()))

    features_udf = arrow_udf(
        lambda texts: map_slices(extract_features, texts), "array<double>"
    )
    features_df = documents.select(
        col(doc_id).alias("doc_id"),
        features_udf(text_or_empty(text)).alias("statistics"),
        pmod(xxhash64(text), lit(_FOLDS)).alias("fold"),
    )
    labels_df = labels.select(
        col(doc_id).alias("doc_id"), col(label).try_cast("int").alias("label")
    )
    return features_df.join(
        labels_df.filter(col("label").isin(0, 1)).distinct(), "doc_id"
    ).drop("doc_id")


def _sum_over_batches(
    examples: DataFrame, shape: tuple[int, ...], batch_fn: Callable
) -> np.ndarray:
    """Sum ``batch_fn(features, labels, folds)``, an array of the given shape, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = batch["statistics"].flatten().to_numpy().reshape(-1, _WIDTH)
            total += batch_fn(
                features, batch["label"].to_numpy(), batch["fold"].to_numpy()
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums = np.zeros(shape)
    for cell, value in (
        examples.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        sums.flat[cell] = value
    return sums


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGES,
    *,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on documents labelled 0 or 1, choosing the shrinkage with the lowest cross-validated Brier score.

    Null ids and null labels are ignored, and label rows are deduplicated. Identical texts go in the same fold, and
    ties go to the first shrinkage. If either class has no examples, the score is the smoothed fraction of positive
    examples, or 0.5 if there are no examples at all.
    """
    examples = materialize(
        _build_training_examples(documents, labels, label, doc_id, text),
        "quality-examples",
    )

    def compute_moments(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        rows = np.column_stack([np.ones(len(labels)), features])
        groups = [
            [rows[(folds == fold) & (labels == label)] for label in (0, 1)]
            for fold in range(_FOLDS)
        ]
        return np.array([[group.T @ group for group in fold] for fold in groups])

    fold_moments = _sum_over_batches(
        examples, (_FOLDS, 2, _WIDTH + 1, _WIDTH + 1), compute_moments
    )
    total = fold_moments.sum(axis=0)
    cv_models = [
        [model_from_moments(total - fold, shrinkage) for fold in fold_moments]
        for shrinkage in shrinkages
    ]

    def sum_squared_errors(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> list[float]:
        holdouts = [
            (features[folds == fold], labels[folds == fold]) for fold in range(_FOLDS)
        ]
        return [
            sum(
                np.square(model.scores(rows) - y_true).sum()
                for model, (rows, y_true) in zip(models, holdouts)
            )
            for models in cv_models
        ]

    best_idx = (
        _sum_over_batches(examples, (len(cv_models),), sum_squared_errors)
        .round(6)
        .argmin()
    )
    return model_from_moments(total, shrinkages[best_idx])


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null texts and texts without words score 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.match_substring_regex(texts, WORD_PATTERN),
            model.scores(text_statistics(texts)),
            0.0,
        )

    return arrow_udf(lambda texts: map_slices(score_batch, texts), "double")(
        text_or_empty(text)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, preserving all other columns. Rows are scored independently, without a shuffle."""
    return documents.withColumn("score", quality_score(model, text))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return documents.filter(quality_score(model, text) >= threshold)
