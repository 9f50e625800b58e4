"""TF-IDF vectors of word shingles, with document frequencies computed over the whole corpus.

There are as many shingles as words and most are unique, so one row per shingle would be far larger than the corpus.
Instead, documents are hash-partitioned into *blocks* and shingles into the same number of *buckets*, both of a fixed
size. Each block pre-aggregates its shingle counts and shuffles them to their buckets as arrays. Each bucket sums the
counts and returns totals only for shingles that occur in multiple documents. A shingle therefore takes at most one
entry per block, regardless of its frequency.

Within a bucket, a shingle is identified by a 32-bit fingerprint of its hash. At any corpus size, about one in 6,000
therefore collides with another, which can only overestimate its frequency.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, octet_length, pmod, xxhash64

from reelmart.arguments import require_at_least
from reelmart.llm.batches import (
    sizes_to_offsets,
    elements,
    to_list_array,
    concat_ranges,
    text_bytes,
)
from reelmart.llm.words import RollingHashes, Words
from reelmart.operators.skew import get_shuffle_partitions

_BLOCK_BYTES = 4 << 20
# Per-row overhead in a block, in addition to the text.
_ROW_BYTES = 32
_COUNT_SCHEMA = (
    "block bigint, bucket bigint, fingerprints array<int>, counts array<int>"
)
_VECTOR_SCHEMA = """
    doc_id bigint, shingles array<bigint>, weights array<float>, weight double, shared_weight double, commonness double
"""


def shingle_vectors(
    docs: DataFrame, size: int = 5, rare_share: float = 0.01, least_shared: float = 0.0
) -> DataFrame:
    """Return, per ``doc_id``, the distinct ``shingles`` as sorted hashes, their ``weights`` and three statistics.

    A shingle is ``size`` consecutive lowercased words, split on ASCII whitespace. A shorter text, even a null or
    blank one, is a single shingle. Rows with a null id are dropped; distinct texts with the same id are combined.

    The weight is ``(1 + ln tf) * (1 + ln(N / df))`` for N rows, with ``df`` clamped to at least ``rare_share * N``.
    Pass 0 for standard TF-IDF, which works poorly for deduplication: the more often a text is copied, the lower the
    weight of its original words relative to each copy's edits. With the floor, only shingles that are common across
    the corpus are down-weighted.

    ``weight`` is the total weight, ``shared_weight`` the weight of shingles that also occur in other documents, and
    ``commonness`` the mean of ``ln df``. Only documents with ``shared_weight >= least_shared * weight`` are returned.
    """
    require_at_least(1, size=size)
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    n_rows, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    buckets = max(
        math.ceil(((n_bytes or 0) + n_rows * _ROW_BYTES) / _BLOCK_BYTES),
        min(n_rows, get_shuffle_partitions(docs)),
        1,
    )
    block = pmod(xxhash64("doc_id"), buckets).alias("block")
    blocks = texts.select(
        block, "doc_id", text_bytes(lower("text")).alias("text")
    ).groupBy("block")
    build_block = partial(_TermFrequencyBlock, size=size, buckets=buckets)

    def count_shingles(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return build_block(table).counts(key[0].as_py())

    def compute_vectors(table: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return build_block(table).vectors(
            shared_counts, n_rows, rare_share, least_shared
        )

    doc_freqs = (
        blocks.applyInArrow(count_shingles, _COUNT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_shared_shingle_counts, _COUNT_SCHEMA)
    )
    return blocks.cogroup(doc_freqs.groupBy("block")).applyInArrow(
        compute_vectors, _VECTOR_SCHEMA
    )


class _TermFrequencyBlock:
    """Term frequencies for a block of documents, with one entry per document and distinct shingle."""

    def __init__(self, table: pa.Table, size: int, buckets: int):
        ids, texts = zip(
            *sorted(set(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))
        )
        words = Words(texts)
        counts = np.maximum(words.counts - size + 1, 1)
        word_starts = concat_ranges(words.bounds[:-1], counts)
        hashes = RollingHashes(words.hashes()).between(
            word_starts, word_starts + np.repeat(np.minimum(words.counts, size), counts)
        )

        self.ids, first_text_idx = np.unique(ids, return_index=True)
        starts = sizes_to_offsets(counts)[first_text_idx]
        for doc_hashes in np.split(hashes, starts[1:]):
            doc_hashes.sort()
        is_new = np.diff(hashes, prepend=0) != 0
        is_new[starts] = True
        entries = np.flatnonzero(is_new)
        self.starts = np.searchsorted(entries, starts)
        self.shingles = hashes[entries]
        self.frequencies = np.diff(entries, append=len(hashes))
        self.keys = _keys((self.shingles >> 32) % buckets, self.shingles)

    def counts(self, block: int) -> pa.Table:
        """Return one row per bucket with the document frequency of each of its shingles within this block."""
        keys, counts = np.unique(self.keys, return_counts=True)
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        offsets = np.append(starts, len(keys))
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "bucket": keys[starts] >> 32,
                "fingerprints": pa.ListArray.from_arrays(
                    offsets, keys.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    def vectors(
        self,
        shared_counts: pa.Table,
        n_rows: int,
        rare_share: float,
        least_shared: float,
    ) -> pa.Table:
        """Compute the block's TF-IDF vectors from the corpus-wide document frequencies of its shared shingles."""
        row_idx, fingerprints = elements(shared_counts["fingerprints"])
        shared_keys = pd.Index(
            _keys(
                shared_counts["bucket"].to_numpy()[row_idx],
                fingerprints.to_numpy().astype(np.int64),
            )
        )
        doc_freqs = np.append(elements(shared_counts["counts"])[1].to_numpy(), 1)[
            shared_keys.get_indexer(self.keys)
        ]
        idf = 1 + np.log(n_rows / np.clip(doc_freqs, rare_share * n_rows, n_rows))
        weights = (1 + np.log(self.frequencies)) * idf
        sizes = np.diff(self.starts, append=len(weights))
        total, shared = (
            np.add.reduceat(values, self.starts)
            for values in (weights, weights * (doc_freqs > 1))
        )
        doc_mask = shared >= least_shared * total
        entry_mask = np.repeat(doc_mask, sizes)
        offsets = sizes_to_offsets(sizes[doc_mask])
        return pa.table(
            {
                "doc_id": self.ids[doc_mask],
                "shingles": pa.ListArray.from_arrays(
                    offsets, self.shingles[entry_mask]
                ),
                "weights": pa.ListArray.from_arrays(
                    offsets, weights[entry_mask].astype(np.float32)
                ),
                "weight": total[doc_mask],
                "shared_weight": shared[doc_mask],
                "commonness": (np.add.reduceat(np.log(doc_freqs), self.starts) / sizes)[
                    doc_mask
                ],
            }
        )


def _keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets << 32 | hashes & 0xFFFFFFFF


def _sum_shared_shingle_counts(bucket: pa.Table) -> pa.Table:
    """Return, per block, the corpus-wide document frequencies of its shingles, keeping only those above 1."""
    row_idx, fingerprints = elements(bucket["fingerprints"])
    codes, _ = pd.factorize(fingerprints.to_numpy())
    totals = np.bincount(codes, elements(bucket["counts"])[1].to_numpy())[codes]
    is_shared = totals > 1
    counts = np.minimum(totals[is_shared], np.iinfo(np.int32).max).astype(np.int32)
    result = bucket.select(["block", "bucket"])
    result = result.append_column(
        "fingerprints",
        to_list_array(fingerprints.filter(is_shared), row_idx[is_shared], len(bucket)),
    )
    return result.append_column(
        "counts", to_list_array(counts, row_idx[is_shared], len(bucket))
    ).take(pd.unique(row_idx[is_shared]))
