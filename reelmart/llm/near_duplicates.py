"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

Two documents *match* if they share an LSH *bucket* (one band of their signatures) and their exact weighted Jaccard
similarity meets the threshold. Clusters are the connected components of the match graph. Instead of enumerating every
pair in a bucket, two passes produce the same clusters as an all-pairs comparison:

1. Compare each document with one *pivot*, the most representative member of its buckets. This clusters a group of
   duplicates of any size with one comparison per member.
2. In buckets that still contain multiple clusters, compare documents outside the largest cluster with all members.

Comparisons run in tiles of bounded size, so large groups are distributed across tasks. The second pass is exact and
uncapped: if two large clusters fall just short of matching, its cost is the product of their sizes.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import sizes_to_offsets, elements, concat_ranges
from reelmart.llm.documents import document_key, select_documents_by_key
from reelmart.llm.tfidf import shingle_vectors
from reelmart.llm.weighted_minhash import band_keys
from reelmart.operators.graph import component_roots
from reelmart.operators.skew import skew_join
from reelmart.storage.scratch import Scratch, releasing_shuffles

# Weights are single precision, so rounding could otherwise reject a pair whose similarity equals the threshold.
_ROUNDING_TOLERANCE = 1e-6
_SUMMARY_COLUMNS = ("weight", "shared_weight", "commonness")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = 24,
    rows: int = 5,
    rare_share: float = 0.01,
    tile: int = 100_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum ID in its cluster) and ``kept`` flag.

    Shingles and weights come from ``shingle_vectors``, so null and blank texts form a single cluster. Rows with the
    same ID are treated as one document and get the same result. Rows with a null ID get a null cluster and are kept.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``: by default 7e-5 at 0.8 and
    5e-10 at 0.9. ``tile`` is the approximate number of shingles on each side of a comparison batch.
    """
    roots = _find_cluster_roots(docs, threshold, shingle, bands, rows, rare_share, tile)
    clusters = _with_class_id(docs.select(col("doc_id").cast("bigint")), roots)
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the original rows kept by ``cluster_near_duplicates`` with ``options``, deduplicating repeated rows."""
    duplicate_ids = (
        cluster_near_duplicates(docs, **options).where(~col("kept")).select("doc_id")
    )
    retained_keys = docs.select("doc_id", document_key().alias("identity")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return select_documents_by_key(docs, retained_keys.select("identity"))


def _find_cluster_roots(
    docs: DataFrame,
    threshold: float,
    shingle: int,
    bands: int,
    rows: int,
    rare_share: float,
    tile: int,
) -> DataFrame:
    require_at_least(1, bands=bands, rows=rows, tile=tile)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    threshold -= _ROUNDING_TOLERANCE
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        # The fraction of a document's weight shared with other documents is an upper bound on its similarity.
        vectors = shingle_vectors(docs, shingle, rare_share, least_shared=threshold)
        vectors = scratch.materialize(
            vectors.withColumns(
                {
                    "size": size("shingles") + bands,
                    "fingerprint": struct(
                        xxhash64("shingles", "weights"), F.hash("shingles")
                    ),
                }
            )
        )
        canonical_ids = vectors.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original")
        )
        exact_matches = skew_join(vectors, canonical_ids, "fingerprint").select(
            "doc_id", "original"
        )
        unique_vectors = vectors.join(
            canonical_ids.select(col("original").alias("doc_id")), "doc_id", "left_semi"
        )
        bucket = explode(band_keys("shingles", "weights", bands, rows)).alias("bucket")
        members = scratch.materialize(
            unique_vectors.select("doc_id", "size", *_SUMMARY_COLUMNS, bucket)
        )

        verify = partial(
            _verified_links,
            vectors=vectors,
            members=members,
            threshold=threshold,
            tile=tile,
        )
        roots = component_roots(
            verify(scratch.materialize(_pair_with_pivots(members, scratch)))
        )
        edges = verify(
            scratch.materialize(
                _pair_with_bucket_members(
                    _with_class_id(members, roots), threshold, scratch
                )
            )
        )
        return component_roots(exact_matches.union(roots).union(edges))


def _with_class_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    clusters = roots.select(
        col("item").alias("doc_id"), col("component").alias("class_id")
    )
    return rows.join(clusters, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _build_comparisons(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Union the probes and targets to compare within each ``group``, distinguished by an ``is_probe`` flag."""
    columns = ["group", "doc_id", "class_id", "size"]
    return probes.select(*columns, lit(True).alias("is_probe")).union(
        targets.select(*columns, lit(False))
    )


def _pair_with_pivots(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each document with the most frequent pivot across its buckets.

    A bucket's pivot is the member whose shingles are most common. In a group of edited copies, this is the original.
    """
    pivots = members.groupBy("bucket").agg(
        F.max(struct("commonness", "doc_id", "size")).alias("pivot")
    )
    non_pivots = skew_join(members, pivots, "bucket").where(
        col("doc_id") != col("pivot.doc_id")
    )
    pivot_counts = non_pivots.groupBy("doc_id", "size", "pivot").count()
    assignments = pivot_counts.groupBy("doc_id", "size").agg(
        F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    )
    assignments = scratch.materialize(
        assignments.withColumn("group", col("pivot.doc_id"))
    )
    probes = assignments.select("group", "pivot.doc_id", "pivot.size").distinct()
    return _build_comparisons(
        *(df.withColumn("class_id", col("doc_id")) for df in (probes, assignments))
    )


def _pair_with_bucket_members(
    members: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Pair each document outside a bucket's largest cluster with all members of that bucket.

    These probes are grouped by the largest cluster they share a bucket with, so its members are shuffled once per
    group. A member is pruned from a bucket if its shared weight is too low to meet the threshold even against the
    minimum-weight member. This avoids comparing pages that use the same template but have different content.
    """
    clusters = members.groupBy("bucket", "class_id").agg(
        count("*").alias("count"), F.min("weight").alias("weight")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("count", "class_id")).alias("largest"),
        count("*").alias("classes"),
        F.min("weight").alias("lightest"),
    )
    can_match = col("shared_weight") >= threshold * (
        col("weight") + col("lightest") - col("shared_weight")
    )
    candidates = scratch.materialize(
        skew_join(members, buckets.where(col("classes") > 1), "bucket").where(can_match)
    )
    probes = (
        candidates.where(col("class_id") != col("largest.class_id"))
        .groupBy("doc_id", "class_id", "size")
        .agg(
            F.max("largest")["class_id"].alias("group"),
            collect_list("bucket").alias("buckets"),
        )
    )
    probe_buckets = probes.select(
        "group", explode("buckets").alias("bucket")
    ).distinct()
    targets = (
        skew_join(candidates, probe_buckets, "bucket")
        .select("group", "doc_id", "class_id", "size")
        .distinct()
    )
    return _build_comparisons(probes, targets)


def _verified_links(
    wanted: DataFrame,
    vectors: DataFrame,
    members: DataFrame,
    threshold: float,
    tile: int,
) -> DataFrame:
    """Split each group from ``_build_comparisons`` into tiles, evaluate them and return matching cluster pairs."""
    is_probe = col("is_probe")
    partition_counts = wanted.groupBy("group").agg(
        ceil(F.sum(when(is_probe, col("size"))) / tile).alias("probe_parts"),
        ceil(F.sum(when(~is_probe, col("size"))) / tile).alias("target_parts"),
    )

    def assign_partitions(count_col: str, is_hashed_side: Column) -> Column:
        hash_partition = array(pmod(xxhash64("doc_id"), col(count_col)))
        return explode(
            when(is_hashed_side, hash_partition).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    signatures = members.groupBy("doc_id").agg(collect_list("bucket").alias("buckets"))
    return (
        skew_join(wanted, partition_counts, "group")
        .join(signatures, "doc_id")
        .join(vectors.select("doc_id", "shingles", "weights"), "doc_id")
        .withColumn("probe_part", assign_partitions("probe_parts", is_probe))
        .withColumn("target_part", assign_partitions("target_parts", ~is_probe))
        .groupBy("group", "probe_part", "target_part")
        .applyInArrow(
            lambda rows: _find_matches_in_tile(rows, threshold),
            "class_id bigint, other_class bigint",
        )
    )


def _find_matches_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with the targets that share a bucket with it and are not already in its cluster."""
    clusters = tile["class_id"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    buckets = pd.factorize(elements(tile["buckets"])[1].to_numpy())[0].reshape(
        len(tile), -1
    )
    row_indices, shingles = elements(tile["shingles"])
    columns = pd.factorize(shingles.to_numpy())[0]
    weights = elements(tile["weights"])[1].to_numpy().astype(float)
    sizes = np.bincount(row_indices)
    totals = np.bincount(row_indices, weights)
    offsets = sizes_to_offsets(sizes)

    edges = []
    probe_weights = np.zeros(len(columns))
    last_probe = np.full(buckets.size, -1)
    for probe in np.flatnonzero(is_probe):
        last_probe[buckets[probe]] = probe
        targets = np.flatnonzero(
            ~is_probe
            & (clusters != clusters[probe])
            & (last_probe[buckets] == probe).any(axis=1)
        )
        probe_idx = slice(offsets[probe], offsets[probe + 1])
        target_idx = concat_ranges(offsets[targets], sizes[targets])
        probe_weights[columns[probe_idx]] = weights[probe_idx]
        min_weights = np.minimum(
            probe_weights[columns[target_idx]], weights[target_idx]
        )
        probe_weights[columns[probe_idx]] = 0
        overlap = np.add.reduceat(min_weights, sizes_to_offsets(sizes[targets])[:-1])
        matches = np.unique(
            clusters[
                targets[
                    overlap >= threshold * (totals[probe] + totals[targets] - overlap)
                ]
            ]
        )
        edges += [(clusters[probe], other_cluster) for other_cluster in matches]
        clusters[np.isin(clusters, matches)] = clusters[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["class_id", "other_class"]
    )
