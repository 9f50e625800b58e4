"""Improved consistent weighted sampling (ICWS; Ioffe, 2010) for weighted MinHash.

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelmart.llm.words import mix64

_TABLE_ROWS = 1 << 12
# Process features in chunks of this size so that the working set fits in the CPU cache.
_CHUNK_SIZE = 256


class WeightedSampler:
    """Draws a fixed number of independent samples from a weighted set of 64-bit hashes.

    Each feature needs two Gamma(2, 1) variates and one uniform variate per sample. To avoid regenerating them, three
    separate bit ranges of the feature's hash index into precomputed lookup tables.
    """

    def __init__(self, num_samples: int, seed: int = 0):
        self._samples, self._seed = num_samples, seed

    @cached_property
    def _tables(self) -> np.ndarray:
        rng = np.random.RandomState(self._seed)
        shape = (_TABLE_ROWS, self._samples)
        tables = [
            rng.gamma(2, 1, shape),
            np.log(rng.gamma(2, 1, shape)),
            rng.random(shape),
        ]
        return np.array(tables, np.float32)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's selected feature and quantized weight. Weights must be positive."""
        columns = np.arange(self._samples)
        min_log_a = np.full(self._samples, np.inf, np.float32)
        signature = np.zeros(self._samples, np.int64)
        for start in range(0, len(features), _CHUNK_SIZE):
            chunk = features[start : start + _CHUNK_SIZE]
            r, log_c, beta = (
                table[(chunk >> 16 * n) % _TABLE_ROWS]
                for n, table in enumerate(self._tables)
            )
            levels = np.floor(
                np.log(weights[start : start + _CHUNK_SIZE, None]) / r + beta
            )
            log_a = log_c - r * (levels - beta + 1)
            min_rows = log_a.argmin(axis=0)
            is_new_min = log_a[min_rows, columns] < min_log_a
            min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
            signature[is_new_min] = (
                chunk[min_rows] + levels[min_rows, columns].astype(np.int64)
            )[is_new_min]
        return mix64(mix64(signature) + columns)


def band_keys(
    features: Column | str,
    weights: Column | str,
    num_bands: int,
    band_size: int,
    seed: int = 0,
) -> Column:
    """Return one LSH key per band. Sets with similarity s collide in each band with probability ``s ** band_size``."""
    sampler = WeightedSampler(num_bands * band_size, seed)

    @arrow_udf("array<bigint>")
    def keys(feature_batch: pa.Array, weight_batch: pa.Array) -> pa.Array:
        signatures = [
            sampler.sample(f.values.to_numpy(), w.values.to_numpy())
            for f, w in zip(feature_batch, weight_batch)
        ]
        band_hashes = np.array(signatures, np.int64).reshape(-1, band_size).sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(signatures) + 1) * num_bands, band_hashes
        )

    return keys(features, weights)
