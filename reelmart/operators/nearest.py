"""Approximate nearest neighbour search using a hierarchical inverted file (IVF) index with constant mean cell size.

A fixed fraction of the items is sampled by hash as cell centroids. Each item is assigned to its nearest centroid, and
each probe (query vector) searches the cells of its nearest few. Finding those centroids is the same search over far
fewer items, so the index is built recursively and none of it is broadcast. Cells are grouped into shards of bounded
size, so a probe is shuffled once per shard that it searches rather than once per cell.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelmart.arguments import require_at_least
from reelmart.operators.combine import run_concurrently
from reelmart.operators.ordering import top_per_group
from reelmart.operators.skew import skew_join
from reelmart.storage.scratch import Scratch, materialize

_PROBES_PER_BATCH = 50_000


def nearest_items(
    probes: DataFrame,
    items: DataFrame,
    k: int,
    searched_cells: int = 10,
    cell_size: int = 100,
    tile: int = 2_000,
    shard: int = 250_000,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each ``probe``.

    Each result has the ``item``, its exact Euclidean ``distance``, the dot ``product`` and its rank (``place``).
    Both inputs have one row per key, with a ``vector`` of doubles; other probe columns are passed through. A probe
    searches at least ``k`` cells, so it gets ``k`` items if that many exist. Oversized cells are scanned in full.
    A task handles up to about ``shard`` rows of each input and compares them in ``tile`` by ``tile`` blocks.
    """
    require_at_least(1, k=k, tile=tile, shard=shard)
    require_at_least(2, cell_size=cell_size)
    # Ties are broken by smallest item, so only the first k duplicates of a vector can appear in the results.
    fingerprinted = items.withColumn(
        "fingerprint", struct(xxhash64("vector"), F.hash("vector"))
    )
    items = materialize(
        top_per_group(fingerprinted, ["fingerprint"], ["item"], k).select(
            "item", "vector"
        )
    )
    index = _Index(max(k, searched_cells), cell_size, tile, shard)
    results = index.search(
        probes, index.build(items, level=0), k, Scratch(probes.sparkSession)
    )
    probe_cols = probes.drop("vector").columns
    exploded = results.select(*probe_cols, posexplode("found").alias("place", "near"))
    return exploded.select(
        *probe_cols,
        "near.item",
        "near.distance",
        "near.product",
        (col("place") + 1).alias("place"),
    )


@dataclass(frozen=True)
class _Index:
    searched_cells: int
    cell_size: int
    tile: int
    shard: int

    def build(self, items: DataFrame, level: int) -> list[DataFrame]:
        """Build the index levels: the items with their ``cell``, then those cells' centroids with theirs, and so on."""
        is_centroid = pmod(xxhash64("vector", lit(level)), self.cell_size) == 0
        centroids = materialize(
            items.filter(is_centroid)
            .select(xxhash64("vector").alias("item"), "vector")
            .distinct()
        )
        if centroids.count() <= self.searched_cells:
            # Every probe would search every cell, so this is the top level.
            return [items.withColumn("cell", lit(0).cast("bigint"))]
        upper_levels = self.build(centroids, level + 1)
        with Scratch(items.sparkSession) as scratch:
            assigned = self.search(
                items.withColumnRenamed("item", "probe"), upper_levels, 1, scratch
            )
            return [
                materialize(
                    assigned.selectExpr(
                        "probe AS item", "vector", "found[0].item AS cell"
                    )
                ),
                *upper_levels,
            ]

    def search(
        self, probes: DataFrame, levels: list[DataFrame], k: int, scratch: Scratch
    ) -> DataFrame:
        """Add ``found``, an array of each probe's nearest items in ``levels[0]``.

        The result is valid only until ``scratch`` is released.
        """
        items, *upper_levels = levels
        if not upper_levels:
            return self._compare(
                probes.withColumn("cells", array(lit(0).cast("bigint"))),
                items,
                k,
                scratch,
            )
        with Scratch(probes.sparkSession) as upper_scratch:
            centroids = self.search(
                probes, upper_levels, self.searched_cells, upper_scratch
            )
            probes = scratch.materialize(
                centroids.select(*probes.columns, col("found.item").alias("cells"))
            )
        probed_cells = probes.select(explode("cells").alias("cell")).distinct()
        items = scratch.materialize(skew_join(items, probed_cells, "cell", "left_semi"))
        return self._compare(probes, items, k, scratch)

    def _compare(
        self, probes: DataFrame, items: DataFrame, k: int, scratch: Scratch
    ) -> DataFrame:
        """Replace each probe's ``cells`` with ``found``, its ``k`` nearest items in those cells."""
        spark = probes.sparkSession
        probe_cols = probes.drop("cells").columns
        tile = self.tile
        probe_count, item_count = run_concurrently(spark, probes.count, items.count)
        shard_count = max(ceil(item_count / self.shard), 1)
        shard_ids = array_distinct(
            transform("cells", lambda cell: pmod(cell, shard_count))
        )
        sharded_probes = probes.withColumn(
            "shard", explode(shard_ids) if shard_count > 1 else lit(0).cast("bigint")
        )
        items = items.withColumn("shard", pmod("cell", shard_count))
        probes_per_task = min(
            max(ceil(probe_count / spark.sparkContext.defaultParallelism), tile),
            self.shard,
        )
        probe_parts = sharded_probes.groupBy("shard").agg(
            F.ceil(count("*") / probes_per_task).alias("probe_parts")
        )
        item_parts = items.groupBy("shard").agg(
            F.ceil(count("*") / self.shard).alias("item_parts")
        )
        # The grid has one row per shard. Each pair of a shard's probe and item partitions gets its own task.
        tasks_per_shard = col("probe_parts") * col("item_parts")
        first_task = (
            F.sum(tasks_per_shard).over(Window.orderBy("shard")) - tasks_per_shard
        )
        task_grid = scratch.materialize(
            probe_parts.join(item_parts, "shard").withColumn("first_task", first_task)
        )
        task_count = task_grid.agg(F.sum(tasks_per_shard)).first()[0] or 1

        def group_by_task(df: DataFrame, side: str, other_side: str) -> GroupedData:
            task_id = expr(
                "int(first_task + probe_part * item_parts + item_part)"
            ).alias("task")
            return (
                df.join(broadcast(task_grid), "shard")
                .withColumn(f"{side}_part", pmod(xxhash64(side), col(f"{side}_parts")))
                .withColumn(
                    f"{other_side}_part",
                    explode(sequence(lit(0), col(f"{other_side}_parts") - 1)),
                )
                .select(
                    task_id,
                    *(col(name).alias(name) for name in df.drop("shard").columns),
                )
                .repartitionById(task_count, "task")
                .groupBy("task")
            )

        neighbour_type = f"struct<distance: double, item: {items.schema['item'].dataType.simpleString()}, product: double>"
        schema = probes.select(
            *probe_cols, lit(None).cast(f"array<{neighbour_type}>").alias("found")
        ).schema.toNullable()
        cogrouped = group_by_task(sharded_probes, "probe", "item").cogroup(
            group_by_task(items, "item", "probe")
        )
        results = cogrouped.applyInArrow(
            lambda left, right: _nearest_in_shard(left, right, k, tile), schema
        )
        if shard_count == 1:
            return results
        top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias("found")
        return results.groupBy("probe").agg(
            *(first(name).alias(name) for name in probe_cols if name != "probe"), top_k
        )


def _nearest_in_shard(probes: pa.Table, items: pa.Table, k: int, tile: int) -> pa.Table:
    """Return the probes with ``found``, the ``k`` nearest items in their cells, sorted by distance and item."""
    if not len(probes) or not len(items):
        return pa.table({})
    items = items.sort_by("item")
    cells = items["cell"].combine_chunks().dictionary_encode()
    item_ids = items["item"].combine_chunks()
    members = _indices_by_value(cells.indices.to_numpy())
    item_vectors = _to_vector_matrix(items)
    results = []
    for batch_start in range(0, len(probes), _PROBES_PER_BATCH):
        batch = probes.slice(batch_start, _PROBES_PER_BATCH)
        probe_vectors = _to_vector_matrix(batch)
        cell_lists = batch["cells"].combine_chunks()
        parent_idx = pc.list_parent_indices(cell_lists).to_numpy()
        cell_idx = (
            pc.index_in(cell_lists.flatten(), cells.dictionary).fill_null(-1).to_numpy()
        )
        probe_idx, item_idx = _select_candidates(
            probe_vectors,
            item_vectors,
            parent_idx[cell_idx >= 0],
            cell_idx[cell_idx >= 0],
            members,
            k,
            tile,
        )
        distance, product = np.empty((2, len(probe_idx)))
        for start in range(0, len(probe_idx), tile):
            left = probe_vectors[probe_idx[start : start + tile]]
            right = item_vectors[item_idx[start : start + tile]]
            distance[start : start + tile] = np.sqrt(
                np.einsum("ij,ij->i", diff := left - right, diff)
            )
            product[start : start + tile] = sum((left * right).T)
        pairs = pa.record_batch(
            {"probe": probe_idx, "distance": distance, "item": item_idx}
        )
        order = pc.sort_indices(
            pairs, [(name, "ascending") for name in pairs.column_names]
        ).to_numpy()
        counts = np.bincount(probe_idx, minlength=len(batch))
        top_k = order[
            np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
        ]
        neighbours = pa.record_batch(
            {
                "distance": distance[top_k],
                "item": item_ids.take(item_idx[top_k]),
                "product": product[top_k],
            }
        )
        offsets = np.append(0, np.cumsum(counts.clip(max=k)))
        results.append(pa.ListArray.from_arrays(offsets, neighbours.to_struct_array()))
    return probes.drop_columns(["task", "cells"]).append_column(
        "found", pa.chunked_array(results)
    )


def _select_candidates(
    probe_vectors: np.ndarray,
    item_vectors: np.ndarray,
    probe_idx: np.ndarray,
    cell_idx: np.ndarray,
    members: dict,
    k: int,
    tile: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (probe, item) index pairs that include each probe's ``k`` nearest items in its cells.

    Each probe searches its nearest cell first, which sets a distance bound that prunes most items in its other cells.
    """
    bounds = np.full(len(probe_vectors), np.inf)
    is_first = np.diff(probe_idx, prepend=-1) > 0
    candidates = [(probe_idx[:0], probe_idx[:0], bounds[:0])]
    for pass_mask in (is_first, ~is_first):
        pass_probes = probe_idx[pass_mask]
        for cell, positions in _indices_by_value(cell_idx[pass_mask]).items():
            for columns in _split_into_chunks(members[cell], tile):
                squared_norms = (item_vectors[columns] ** 2).sum(axis=1)
                scaled_items = -2 * item_vectors[columns].T
                for rows in _split_into_chunks(pass_probes[positions], tile):
                    partial_dist = probe_vectors[rows] @ scaled_items
                    partial_dist += squared_norms
                    has_candidates = (partial_dist <= bounds[rows, None]).any(axis=1)
                    rows = rows[has_candidates]
                    partial_dist = partial_dist[has_candidates]
                    if len(columns) >= k:
                        bounds[rows] = np.minimum(
                            bounds[rows], np.partition(partial_dist, k - 1)[:, k - 1]
                        )
                    row, column = np.divmod(
                        np.flatnonzero(partial_dist <= bounds[rows, None]), len(columns)
                    )
                    candidates.append(
                        (rows[row], columns[column], partial_dist[row, column])
                    )
    rows, columns, partial_dist = map(np.concatenate, zip(*candidates))
    within_bound = partial_dist <= bounds[rows]
    return rows[within_bound], columns[within_bound]


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
