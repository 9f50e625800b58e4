"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Each class is modelled as a Gaussian over language-independent statistics. Good prose clusters tightly while
low-quality text varies widely around it, so each class needs its own covariance matrix.
"""

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from reelmart.llm.batches import make_text_udf
from reelmart.llm.words import RollingHashes, Words

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "lone_symbols",
    "stuttered_words",
    "repeated_trigrams",
)
_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = bytes(
    byte for byte in string.punctuation.encode() if byte not in _PUNCTUATION + b"!"
)
# Smoothing added to each ratio's denominator, so a few odd characters or words cannot make a short text an outlier.
_PRIOR_BYTES, _PRIOR_WORDS = 50, 10


def document_statistics(text: Column | str) -> Column:
    """Return the full text's ``STATISTICS`` as an array: logarithms of the two sizes, then square roots of ratios."""
    return make_text_udf(_compute_statistics, "array<double>")(text)


def _compute_statistics(texts: list[bytes]) -> pa.Array:
    words = Words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    sizes = np.bincount(rows, words.ends - words.starts, len(texts))

    def byte_ratio(byte_values: bytes) -> np.ndarray:
        cumulative_counts = np.searchsorted(
            np.flatnonzero(words.marks(byte_values)), words.text_starts
        )
        return np.diff(cumulative_counts) / (sizes + _PRIOR_BYTES)

    def word_ratio(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts)) / (
            words.counts + _PRIOR_WORDS
        )

    hashes = words.hashes()
    is_symbol = words.marks(_SYMBOLS)
    trigrams = np.sort(
        (rows[2:] << 40 | RollingHashes(hashes).sliding(3) & (1 << 40) - 1)[
            rows[2:] == rows[:-2]
        ]
    )
    ratios = [
        *map(
            byte_ratio,
            (
                string.ascii_uppercase.encode(),
                string.digits.encode(),
                _PUNCTUATION,
                b"!",
                _SYMBOLS,
            ),
        ),
        word_ratio(rows[is_symbol[words.starts] & is_symbol[words.ends - 1]]),
        word_ratio(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]),
        word_ratio(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40),
    ]
    stats = np.stack(
        [
            np.log1p(words.counts),
            np.log1p(sizes / np.maximum(words.counts, 1)),
            *np.sqrt(ratios),
        ],
        axis=1,
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTICS), stats.ravel()
    )


@dataclass(frozen=True)
class Gaussian:
    """One class's prior, mean and lower Cholesky factor of the covariance, computed once at fit time."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis = (np.linalg.solve(self.factor, (features - self.mean).T) ** 2).sum(
            axis=0
        )
        return (
            np.log(self.prior) - np.log(self.factor.diagonal()).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier with one fitted Gaussian per class."""

    poor: Gaussian
    good: Gaussian

    def probability(self, statistics: Column | str) -> Column:
        """Return the probability that a text is good given its ``document_statistics``, or 0 if it has no words."""

        @arrow_udf("double")
        def posterior(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(
                np.exp(-np.logaddexp(0, -log_odds))
                * (features[:, STATISTICS.index("words")] > 0)
            )

        return posterior(statistics)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each row's probability of being good as ``score`` (0 for null or blank text), without a shuffle."""
        return docs.withColumn("score", self.probability(document_statistics("text")))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose score is at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self.probability(document_statistics("text")) >= threshold)


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all ``doc_stats`` rows (``doc_id``, ``statistics``) labelled 1 (good) or 0 in ``labels``.

    Spark aggregates the moments, so only two small matrices reach the driver; duplicate rows each count. Each
    covariance is shrunk by ``pooling`` towards that of all labelled rows, then by ``shrinkage`` towards its diagonal.
    A class with no rows falls back to the other's distribution, so with no labels every text with words scores 0.5.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    labelled = doc_stats.select("doc_id", "statistics").join(
        labels.select("doc_id", "label"), "doc_id"
    )
    terms = [lit(1.0), *(col("statistics")[index] for index in range(len(STATISTICS)))]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums = [F.sum(terms[i] * terms[j]) for i, j in index_pairs]
    sums_by_label = (
        labelled.filter(col("label").isin(0, 1)).groupBy("label").agg(*product_sums)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.transpose(index_pairs)
    for label, *values in sums_by_label.collect():
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return QualityModel(
        *(
            _fit_gaussian(matrix, moments.sum(axis=0), pooling, shrinkage)
            for matrix in moments
        )
    )


def _fit_gaussian(
    class_moments: np.ndarray,
    total_moments: np.ndarray,
    pooling: float,
    shrinkage: float,
) -> Gaussian:
    mean, class_cov = _mean_and_covariance(
        class_moments if class_moments[0, 0] else total_moments
    )
    _, total_cov = _mean_and_covariance(total_moments)
    pooled_cov = (1 - pooling) * class_cov + pooling * total_cov
    # The small constant prevents a feature with zero variance in training from dominating the prediction.
    shrunk_cov = (1 - shrinkage) * pooled_cov + shrinkage * np.diag(
        total_cov.diagonal() + 1e-3
    )
    return Gaussian(
        (class_moments[0, 0] + 1) / (total_moments[0, 0] + 2),
        mean,
        np.linalg.cholesky(shrunk_cov),
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )
