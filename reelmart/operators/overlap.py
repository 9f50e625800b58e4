"""Exact set overlap self-join: pair items by the number of groups they share.

The input is a table of *memberships*: distinct rows of ``item`` and ``group``, such as actor and film. It is
read several times, so it should be materialized. Two optimizations avoid emitting every pair within a group:

* Oversized groups are deferred (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Two items that share enough
  groups must also co-occur outside their largest ones, which are then probed only for those candidate pairs.
* The other groups are shuffled as lists (stripes; Lin and Dyer, 2010), many per row. Each item's partners are counted
  within a task, and a pair that cannot reach the threshold never becomes a Spark row.

Each pair is counted under its less frequent item, so only pairs of two very frequent items are split across tasks
and need a final aggregation.
"""

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.arguments import require_at_least
from reelmart.operators.combine import run_concurrently
from reelmart.operators.ordering import number_rows, top_per_group
from reelmart.operators.skew import skew_join
from reelmart.storage.scratch import materialize

PAIR_KEYS = ["item_a", "item_b"]
_MEMBER_FIELDS = ("item", "weight", "held_groups")
# Per-member fields, including the length of each partner list, followed by the concatenated partner lists.
_STRIPE_FIELDS = (
    *_MEMBER_FIELDS,
    "length",
    "spread",
    *(f"partner_{field}" for field in _MEMBER_FIELDS),
)


def count_shared_groups(
    memberships: DataFrame,
    least: int,
    crowd: int = 500,
    busy: int = 20_000,
    load: int = 4_000_000,
    **item_aggs: Column,
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that share at least ``least`` groups.

    ``shared`` counts those groups and ``product`` is the dot product of the two items' ``weight`` over them (weights
    default to 1 if the column is missing). Groups with more than ``crowd`` members are split into parts of about that
    size, items in more than ``busy`` groups are salted across tasks, and each task handles up to about ``load``
    co-occurrences. These three tuning parameters do not affect the result.

    ``item_aggs`` are named aggregates over all of an item's memberships. Each is added as ``<name>_a`` and
    ``<name>_b`` by the joins that restore the item IDs, which saves the caller two more shuffles of all pairs.
    """
    require_at_least(1, least=least, load=load)
    aggregates = [aggregate.alias(name) for name, aggregate in item_aggs.items()]
    item_stats = memberships.groupBy("item").agg(count("*").alias("count"), *aggregates)
    frequent_items = item_stats.filter(isnotnull("item") & (col("count") >= least))
    index_cols = (
        "item",
        col("place").cast("int").alias("number"),
        F.ceil(col("count") / busy).alias("lanes"),
    )
    group_sizes, items = run_concurrently(
        memberships.sparkSession,
        lambda: _group_sizes(memberships),
        lambda: materialize(
            number_rows(materialize(frequent_items), ["count", "item"]).select(
                *index_cols, *item_aggs
            )
        ),
    )
    indexed_memberships = skew_join(memberships, items, "item").select(
        col("number").alias("item"),
        "group",
        (col("weight") if "weight" in memberships.columns else lit(1))
        .cast("double")
        .alias("weight"),
        when(col("lanes") > 1, pmod(xxhash64("group"), col("lanes"))).alias("lane"),
        lit(0).alias("held_groups"),
    )
    pairs = _count_indexed_pairs(
        indexed_memberships, group_sizes, items.count(), least, crowd, load
    )
    for side in "ba":
        item_lookup = items.select(
            "number",
            *(col(name).alias(f"{name}_{side}") for name in ("item", *item_aggs)),
        )
        pairs = skew_join(
            pairs.withColumnRenamed(f"item_{side}", "number"), item_lookup, "number"
        ).drop("number")
    agg_cols = [column for name in item_aggs for column in _order_pair_columns(name)]
    return pairs.select(*_order_pair_columns("item"), "shared", "product", *agg_cols)


def _order_pair_columns(prefix: str) -> list[Column]:
    """Return the columns ``<prefix>_a`` and ``<prefix>_b``, swapped where ``item_a > item_b``."""
    is_ordered = col("item_a") < col("item_b")
    names = [f"{prefix}_a", f"{prefix}_b"]
    return [
        when(is_ordered, col(name)).otherwise(col(other)).alias(name)
        for name, other in (names, names[::-1])
    ]


def _group_sizes(memberships: DataFrame) -> DataFrame:
    return materialize(memberships.groupBy("group").agg(count("*").alias("size")))


def _count_indexed_pairs(
    memberships: DataFrame,
    group_sizes: DataFrame,
    item_count: int,
    least: int,
    crowd: int,
    load: int,
) -> DataFrame:
    """Implement ``count_shared_groups`` for items indexed by ascending frequency."""
    size = col("size")
    size_aggs = zeroifnull(F.max(size)), zeroifnull(
        F.sum(when(size <= crowd, size * size))
    )
    max_size, small_group_cooccurrences = group_sizes.agg(*size_aggs).first()
    # Deferring a group costs each member one lookup per partner, so only defer groups larger than the partner count.
    defer_threshold = max(crowd, small_group_cooccurrences / max(item_count, 1))
    if max_size <= defer_threshold:
        return _find_candidate_pairs(memberships, group_sizes, least, crowd, load)
    oversized_groups = materialize(group_sizes.filter(size > defer_threshold))
    memberships = materialize(
        _defer_largest_groups(
            skew_join(memberships, oversized_groups, "group", "left"), least - 1
        )
    )
    prefixes = memberships.filter(~col("held"))
    candidates = _find_candidate_pairs(
        prefixes, _group_sizes(prefixes), least, crowd, load
    )
    return (
        candidates.unionByName(
            _match_deferred_groups(candidates, memberships.filter(size.isNotNull()))
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("shared").alias("shared"), F.sum("product").alias("product"))
        .filter(col("shared") >= least)
    )


def explode_both_directions(src_col: str, dst_col: str) -> Column:
    """Explode an (``item_a``, ``item_b``) pair into one row per direction, using the given column names."""
    directions = [
        struct(col(src).alias(src_col), col(dst).alias(dst_col))
        for src, dst in (PAIR_KEYS, PAIR_KEYS[::-1])
    ]
    return inline(array(*directions))


def _defer_largest_groups(memberships: DataFrame, max_deferred: int) -> DataFrame:
    """Flag each item's largest groups with a non-null ``size`` as deferred (``held``), counted in ``held_groups``.

    All items rank groups in the same order, so a pair's number of deferred shared groups is at most the larger of
    its two ``held_groups`` values.
    """
    largest_groups = materialize(
        top_per_group(
            memberships.filter(isnotnull("size")),
            ["item"],
            [desc("size"), desc("group")],
            max_deferred,
        )
        .groupBy("item")
        .agg(collect_list("group").alias("largest"))
    )
    deferral_cols = {
        "held": array_contains("largest", col("group")).eqNullSafe(True),
        "held_groups": zeroifnull(array_size("largest")),
    }
    return (
        skew_join(memberships, largest_groups, "item", "left")
        .withColumns(deferral_cols)
        .drop("largest")
    )


def _find_candidate_pairs(
    memberships: DataFrame, group_sizes: DataFrame, least: int, crowd: int, load: int
) -> DataFrame:
    """Return the co-occurring pairs that could reach ``least`` shared groups once deferred groups are included.

    Large groups are salted into parts, and each pair of parts is processed in a single task.
    """
    size = col("size")
    part = col("part")
    other_part = col("facing")
    cooccurrence_count = group_sizes.agg(
        zeroifnull(F.sum(size * (size + 1) / 2))
    ).first()[0]
    task_count = max(
        memberships.sparkSession.sparkContext.defaultParallelism,
        ceil(cooccurrence_count / load),
    )
    large_groups = materialize(
        group_sizes.filter(size > crowd).select(
            "group", F.ceil(size / crowd).cast("int").alias("parts")
        )
    )
    task_id = pmod(
        xxhash64("group", F.least(part, other_part), greatest(part, other_part)),
        task_count,
    ).cast("int")
    stripe_schema = ", ".join(
        [
            "bucket int",
            *(f"{name} struct<data: binary, kind: string>" for name in _STRIPE_FIELDS),
        ]
    )
    counts_schema = "item_a int, item_b int, shared bigint, product double, unseen int, spread boolean"
    pair_counts = materialize(
        skew_join(memberships, large_groups, "group", "left")
        .fillna(1, "parts")
        .withColumn("part", pmod(F.hash("item"), col("parts")))
        .withColumn("facing", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            task_id.alias("task"),
            "group",
            "part",
            "facing",
            "item",
            "weight",
            "held_groups",
            "lane",
        )
        .repartitionById(task_count, "task")
        .groupBy("task")
        .applyInArrow(
            lambda members: _build_stripes(members, task_count), stripe_schema
        )
        .repartitionById(task_count, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _count_partners(bucket, least), counts_schema)
    )
    merged_counts = (
        pair_counts.filter("spread")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("shared").alias("shared"),
            F.sum("product").alias("product"),
            F.max("unseen").alias("unseen"),
        )
        .filter(col("shared") + col("unseen") >= least)
    )
    return (
        pair_counts.filter(~col("spread"))
        .drop("spread")
        .unionByName(merged_counts)
        .drop("unseen")
    )


def _build_stripes(members: pa.Table, buckets: int) -> pa.Table:
    """List each membership's higher-indexed partners in its ``facing`` part, packed as one row per item ``bucket``."""
    item, part, other_part = (
        members[name].to_numpy().astype(np.int64) for name in ("item", "part", "facing")
    )
    group = (
        members["group"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    part_count = max(part.max(), other_part.max()) + 1
    _, tile_id = np.unique_inverse(
        (group * part_count + np.minimum(part, other_part)) * part_count
        + np.maximum(part, other_part)
    )
    key_prefix = (2 * tile_id + (part > other_part)) << 32
    partner_prefix = (2 * tile_id + (other_part > part)) << 32
    order = np.argsort(key_prefix | item)
    members, keys, item, partner_prefix = (
        members.take(order),
        (key_prefix | item)[order],
        item[order],
        partner_prefix[order],
    )
    start = np.searchsorted(keys, partner_prefix | item, "right")
    length = np.searchsorted(keys, partner_prefix + (1 << 32)) - start

    bucket = (item + members["lane"].fill_null(0).to_numpy()) % buckets
    member_idx = np.flatnonzero(length)
    # A stable sort keeps a group's partner lists adjacent; they overlap, so they compress well.
    member_idx = member_idx[np.argsort(bucket[member_idx], stable=True)]
    offsets = np.append(0, np.cumsum(length[member_idx]))
    partner_idx = np.repeat(
        start[member_idx] - offsets[:-1], length[member_idx]
    ) + np.arange(offsets[-1])
    bucket_ids, bucket_starts = np.unique(bucket[member_idx], return_index=True)
    bucket_offsets = np.append(bucket_starts, len(member_idx))

    weight = members["weight"].to_numpy()
    deferred_counts = members["held_groups"].to_numpy()
    fields = [
        item.astype(np.int32),
        _downcast_if_lossless(weight, np.float16),
        _downcast_if_lossless(deferred_counts, np.uint8),
    ]
    member_fields = [
        values[member_idx]
        for values in (
            *fields,
            length.astype(np.int32),
            members["lane"].is_valid().to_numpy(),
        )
    ]
    partner_fields = [values[partner_idx] for values in fields]
    columns = [
        *(_pack(values, bucket_offsets) for values in member_fields),
        *(_pack(values, offsets[bucket_offsets]) for values in partner_fields),
    ]
    return pa.table(
        [bucket_ids.astype(np.int32), *columns], ["bucket", *_STRIPE_FIELDS]
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Serialize the slices between consecutive offsets as bytes, avoiding Spark's per-element array conversion."""
    data = pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [data, pa.repeat(values.dtype.str, len(data))], ["data", "kind"]
    )


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(row["data"], row["kind"]) for row in column.to_pylist()]
    )


def _downcast_if_lossless(values: np.ndarray, dtype: type) -> np.ndarray:
    """Cast the values to ``dtype`` if it represents all of them exactly; otherwise return them unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(dtype)
    return downcast if np.array_equal(downcast, values) else values


def _count_partners(bucket: pa.Table, least: int) -> pa.Table:
    """Aggregate a bucket's stripes into pair counts and prune the pairs that cannot reach ``least``.

    Items salted across buckets (``spread``) have only partial counts here, so their pairs are never pruned.
    """
    stripes = {name: _unpack(bucket[name]) for name in _STRIPE_FIELDS}
    length = stripes["length"]
    partner = stripes["partner_item"]
    is_salted = np.repeat(stripes["spread"], length)
    max_deferred = np.maximum(
        np.repeat(stripes["held_groups"], length), stripes["partner_held_groups"]
    )
    # Counting by pair hash can only overestimate, so it is a cheap and safe prefilter for most co-occurrences.
    item_hash = (
        stripes["item"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(32)
    ).astype(np.int64)
    slot = np.repeat(item_hash, length)
    slot += partner
    slot &= 2 ** len(partner).bit_length() - 1
    candidate_idx = np.flatnonzero(
        is_salted | (np.bincount(slot)[slot] + max_deferred >= least)
    )
    member_idx = np.searchsorted(np.cumsum(length), candidate_idx, "right")
    cooccurrences = {
        "item_a": stripes["item"][member_idx],
        "item_b": partner[candidate_idx],
        "product": stripes["weight"][member_idx].astype(np.float64)
        * stripes["partner_weight"][candidate_idx],
        "unseen": max_deferred[candidate_idx].astype(np.int32),
        "spread": is_salted[candidate_idx],
    }
    pair_counts = (
        pa.table(cooccurrences)
        .group_by(PAIR_KEYS, use_threads=False)
        .aggregate(
            [
                ([], "count_all"),
                ("product", "sum"),
                ("unseen", "max"),
                ("spread", "any"),
            ]
        )
        .rename_columns([*PAIR_KEYS, "shared", "product", "unseen", "spread"])
    )
    can_reach_threshold = pc.greater_equal(
        pc.add(pair_counts["shared"], pair_counts["unseen"]), least
    )
    return pair_counts.filter(pc.or_(can_reach_threshold, pair_counts["spread"]))


def _match_deferred_groups(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared group that either item deferred."""
    pair_items = candidates.select(*PAIR_KEYS, explode(array(*PAIR_KEYS)).alias("item"))
    is_item_a = col("item") == col("item_a")
    probes = skew_join(pair_items, memberships.filter("held"), "item").select(
        *PAIR_KEYS,
        "group",
        when(is_item_a, col("item_b")).otherwise(col("item_a")).alias("item"),
        is_item_a.alias("from_a"),
        col("weight").alias("own_weight"),
    )
    return (
        skew_join(probes, memberships, ["item", "group"])
        .filter(col("from_a") | ~col("held"))
        .select(
            *PAIR_KEYS,
            lit(1).alias("shared"),
            (col("own_weight") * col("weight")).alias("product"),
        )
    )
