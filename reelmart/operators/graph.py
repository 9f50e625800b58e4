"""Graph algorithms where two items are neighbours if they share a group.

The input is a materialized table of distinct ``item`` and ``group``, both ``bigint``. The algorithms pass
messages through the groups instead of building an edge list, which is quadratic in the group size. Only PageRank
builds some edges explicitly: those between non-equivalent items that share several distinct groups.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelmart.operators.combine import union_all
from reelmart.operators.overlap import explode_both_directions, count_shared_groups
from reelmart.operators.skew import skew_join
from reelmart.operators.tiles import Tile, tiled
from reelmart.storage.scratch import Scratch, materialize, new_temporary_path

_DISTANCE_SCHEMA = "item bigint, distance int, via bigint"
_STEPS_PER_CHECKPOINT = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``item`` with its connected ``component``, identified by the smallest item in it."""
    group_minimums = memberships.groupBy("group").agg(F.min("item").alias("least"))
    roots = component_roots(
        skew_join(memberships, group_minimums, "group").select("item", "least")
    )
    self_labels = memberships.select("item", col("item").alias("component"))
    return (
        self_labels.unionByName(roots)
        .groupBy("item")
        .agg(F.min("component").alias("component"))
    )


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``item`` of an edge list to its ``component`` root, the smallest item connected to it.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations grows
    with the logarithm of the longest path.
    """
    checkpoint = Scratch(pairs.sparkSession)
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = checkpoint.replace(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("item"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each item's larger neighbours to the minimum of the item and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        skew_join(edges, parents, "low", "left")
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each item and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return skew_join(edges, _min_neighbours(edges), "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every item that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "item"))
    degrees = endpoints.groupBy("item").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def distances_from(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``sources`` and return each reachable ``item``, its ``distance`` and ``via``.

    ``via`` is the smallest predecessor on a shortest path. Visited groups are pruned from the memberships every few
    levels, so the long tail of the search scans very little data.
    """
    spark = memberships.sparkSession
    output_dir = new_temporary_path(spark)
    checkpoint = Scratch(spark)
    reader = spark.read.schema(_DISTANCE_SCHEMA).option("recursiveFileLookup", True)

    def write_frontier(frontier: DataFrame, distance: int) -> DataFrame:
        frontier.write.parquet(f"{output_dir}/{distance}")
        return reader.parquet(f"{output_dir}/{distance}").select("item")

    distance = 0
    seeds = sources.select(
        "item", lit(distance).alias("distance"), lit(None).cast("bigint").alias("via")
    )
    # Only items reached since the last pruning can be revisited.
    frontiers = [write_frontier(seeds, distance)]
    while not frontiers[-1].isEmpty():
        distance += 1
        if len(frontiers) > _STEPS_PER_CHECKPOINT:
            visited_groups = _get_item_groups(memberships, union_all(frontiers[:-1]))
            frontiers = frontiers[-1:]
            memberships = checkpoint.replace(
                skew_join(memberships, visited_groups, "group", "left_anti")
            )
        reached = skew_join(
            memberships, _get_item_groups(memberships, frontiers[-1]), "group"
        )
        candidates = reached.groupBy("item").agg(
            lit(distance).alias("distance"), F.min("via").alias("via")
        )
        frontiers.append(
            write_frontier(
                candidates.join(union_all(frontiers[-2:]), "item", "left_anti"),
                distance,
            )
        )
    checkpoint.release()
    return reader.parquet(output_dir)


def _get_item_groups(memberships: DataFrame, items: DataFrame) -> DataFrame:
    return (
        skew_join(memberships, items, "item", "left_semi")
        .groupBy("group")
        .agg(F.min("item").alias("via"))
    )


def page_rank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``item`` with its number of distinct ``neighbours`` and its PageRank ``score``.

    The score of isolated items (dangling nodes) is redistributed uniformly. They all have the same score, so their
    total is derived from their count without another pass over the data.
    """
    representatives, merged = merge_equivalent_items(memberships)
    outgoing, incoming = factorize_adjacency(merged)
    edges = union_all(
        [
            outgoing.withColumn("receives", lit(False)),
            incoming.withColumn("receives", lit(True)),
        ]
    )
    edges = edges.groupBy("item", "is_group", col("relay").alias("group"))
    edges = materialize(
        edges.agg(
            F.sum("factor").alias("factor"), bool_or("receives").alias("receives")
        )
    )

    with tiled(edges) as tiles:

        def sum_over_neighbours(values: DataFrame) -> DataFrame:
            return tiles.sum_by_item(
                values, _propagate_values, "neighbours bigint, total double"
            )

        checkpoint = Scratch(memberships.sparkSession)
        degrees = checkpoint.replace(
            sum_over_neighbours(tiles.items.withColumn("value", lit(0.0))).drop("total")
        )
        item_count = representatives.count()
        isolated_count = degrees.filter(col("neighbours") == 0).count()

        uniform_score = base_score = 1 / max(item_count, 1)
        scores = degrees.withColumn("score", lit(uniform_score))
        contribution = coalesce(try_divide("score", "neighbours"), lit(0.0)).alias(
            "value"
        )
        for iteration in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * isolated_count * base_score
            ) * uniform_score
            sums = sum_over_neighbours(scores.select("item", contribution))
            scores = sums.select(
                "item",
                "neighbours",
                (base_score + damping * col("total")).alias("score"),
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint.replace(scores)
    return skew_join(
        representatives, scores.withColumnRenamed("item", "leader"), "leader"
    ).drop("leader")


def _propagate_values(tile: Tile) -> dict[str, np.ndarray]:
    """Compute a tile's contribution to each item's degree (``neighbours``) and sum of neighbour values (``total``)."""
    # Group relays and per-item relays can have the same ID, so encode the relay type in the index.
    relay_idx = 2 * tile.group_at + tile.column("is_group")
    factor = tile.column("factor")
    receives = tile.column("receives")

    def aggregate_messages(messages: np.ndarray) -> np.ndarray:
        return tile.item_sums(np.bincount(relay_idx, messages)[relay_idx] * receives)

    return {
        "neighbours": aggregate_messages(factor).astype(np.int64),
        "total": aggregate_messages(factor * tile.value("value")),
    }


def merge_equivalent_items(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate groups with identical members, then merge items that belong to the same non-singleton groups.

    Equivalent items have equal PageRank scores. Returns a mapping from each ``item`` to its representative
    (``leader``), and the representatives' memberships with the size of their equivalence class (``twins``).
    """
    groups = memberships.groupBy("group").agg(_set_fingerprint("item"))
    groups = groups.groupBy("fingerprint").agg(F.min("group").alias("group"))
    deduplicated = materialize(
        skew_join(memberships, groups.select("group", "fingerprint.size"), "group")
    )
    items = deduplicated.groupBy("item").agg(
        _set_fingerprint(when(col("size") > 1, col("group")))
    )
    classes = (
        items.filter(col("fingerprint.size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("item").alias("leader"))
    )
    representatives = skew_join(items, classes, "fingerprint", "left")
    representatives = materialize(
        representatives.select("item", coalesce("leader", "item").alias("leader"))
    )
    class_sizes = representatives.groupBy(col("leader").alias("item")).agg(
        count("*").alias("twins")
    )
    return representatives, materialize(
        skew_join(deduplicated.drop("size"), class_sizes, "item")
    )


def _set_fingerprint(member: Column | str) -> Column:
    """Aggregate a set into its ``size`` and a 128-bit hash. Partial aggregation avoids collecting the set."""
    hashes = [
        bit_xor(when(isnotnull(member), xxhash64(lit(seed), member)))
        for seed in range(2)
    ]
    return struct(count(member).alias("size"), *hashes).alias("fingerprint")


def factorize_adjacency(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factorize the adjacency matrix of ``merge_equivalent_items`` into sparse item-to-relay and relay-to-item matrices.

    Each group is an intermediate node (``relay``) that sends the sum of its members' values to every member. This
    counts an item's own value once per group and a neighbour's once per shared group, so each item also has its own
    relay that subtracts the overcount.
    """
    group_counts = merged.groupBy("item", "twins").agg(count("*").alias("groups"))
    multi_edges = skew_join(
        count_shared_groups(merged, least=2).select(
            explode_both_directions("item", "relay"), "shared"
        ),
        group_counts,
        "item",
    )

    def build_entries(
        df: DataFrame, is_group: bool, relay_col: str, factor_expr: str
    ) -> DataFrame:
        return df.select("item", lit(is_group), relay_col, expr(factor_expr)).toDF(
            "item", "is_group", "relay", "factor"
        )

    outgoing = materialize(
        build_entries(merged, True, "group", "twins")
        .union(build_entries(group_counts, False, "item", "(1 - groups) * twins - 1"))
        .union(build_entries(multi_edges, False, "relay", "(1 - shared) * twins"))
    )
    return outgoing, outgoing.filter(
        col("is_group") | (col("relay") == col("item"))
    ).drop("factor")
