"""Helpers for applying vectorised functions to a text column in size-limited slices of each Arrow batch."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Vectorised code allocates dozens of bytes per byte of text, so the slice size bounds a task's working memory.
SLICE_BYTES = 1 << 20


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices that exceed ``size`` bytes by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list of UTF-8 texts and one Arrow array per extra column."""

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays))
            for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays(results)

    udf = arrow_udf(process_batch, return_type)
    return lambda text, *extra_cols: udf(text_bytes(text), *extra_cols)


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which would require this package to be installed on the executors.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers reuse it, including any cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_struct_array(**fields: ArrayLike | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: ArrayLike | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists. ``row_indices`` maps each value to its list and must be non-decreasing."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def elements(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and values, skipping null lists. Inverse of ``to_list_array``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), column.flatten()
