"""Iterative item-to-group-to-item aggregation without reshuffling the memberships.

Joining the memberships to the item values and then to the group totals would shuffle them twice per iteration.
Instead, they are partitioned by group once into cached *tiles*. Each iteration sends a tile the values of its own items
and gets one row per item back; the group totals stay local to the task.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, pmod, xxhash64


class Tile:
    """Task-local view of a tile. Sums take one weight per membership and are aligned with ``items`` or ``groups``."""

    def __init__(self, memberships: pa.Table, values: pa.Table):
        self._memberships = memberships
        self._values = values
        groups = memberships["group"].combine_chunks().dictionary_encode()
        self.items = values["item"].combine_chunks()
        self.groups = groups.dictionary
        self.item_at = (
            pc.index_in(memberships["item"], self.items).to_numpy().astype(np.intp)
        )
        self.group_at = groups.indices.to_numpy().astype(np.intp)

    def column(self, name: str) -> np.ndarray:
        """Return a membership column as a NumPy array."""
        return self._memberships[name].to_numpy()

    def value(self, name: str) -> np.ndarray:
        """Look up the named item value for each membership."""
        return self._values[name].to_numpy()[self.item_at]

    def group_sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the weights per group, or return the group sizes if no weights are given."""
        return np.bincount(self.group_at, weights, len(self.groups))

    def item_sums(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the weights per item within this tile, or count its memberships if no weights are given."""
        return np.bincount(self.item_at, weights, len(self.items))


TileFunction = Callable[[Tile], dict]


@dataclass(frozen=True)
class Tiles:
    """Memberships partitioned into ``count`` tiles, with ``routes`` mapping each item to its tiles."""

    memberships: DataFrame
    routes: DataFrame
    count: int

    @property
    def items(self) -> DataFrame:
        """The distinct ``item`` values."""
        return self.routes.select("item")

    def apply(self, values: DataFrame, func: TileFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each tile and return its output columns. ``values`` must have one row per ``item``."""

        def process_tile(memberships: pa.Table, tile_values: pa.Table) -> pa.Table:
            return pa.table(func(Tile(memberships, tile_values)))

        routed = self.routes.join(values.hint("shuffle_hash"), "item")
        tile_values = routed.select(
            explode("tiles").alias("tile"),
            *(col(name).alias(name) for name in values.columns),
        )
        tile_values = tile_values.repartitionById(self.count, "tile")
        return (
            self.memberships.groupBy("tile")
            .cogroup(tile_values.groupBy("tile"))
            .applyInArrow(process_tile, schema)
        )

    def sum_by_item(
        self, values: DataFrame, func: TileFunction, schema: str
    ) -> DataFrame:
        """Aggregate the partial ``Tile.item_sums`` columns that ``func`` returns for each tile by ``item``."""
        partial_sums = self.apply(
            values,
            lambda tile: {"item": tile.items} | func(tile),
            f"item bigint, {schema}",
        )
        sums = [F.sum(name).alias(name) for name in partial_sums.columns[1:]]
        return partial_sums.repartition(self.count, "item").groupBy("item").agg(*sums)


@contextmanager
def tiled(memberships: DataFrame, size: int = 3_000_000) -> Iterator[Tiles]:
    """Partition materialized memberships into cached tiles of about ``size`` rows.

    ``item`` and ``group`` must be non-null ``bigint`` columns. Groups are never split, so an oversized group
    enlarges its tile. Materialize results inside the ``with`` block, while the tiles are still cached.
    """
    cores = memberships.sparkSession.sparkContext.defaultParallelism
    num_tiles = cores * max(ceil(memberships.count() / size / cores), 1)
    with ExitStack() as stack:

        def cache_eagerly(df: DataFrame) -> DataFrame:
            stack.callback(df.persist().unpersist)
            # Downstream plans only see a cached table's partitioning once it has been materialized.
            df.count()
            return df

        partitioned = memberships.withColumn(
            "tile", pmod(xxhash64("group"), num_tiles).cast("int")
        )
        partitioned = cache_eagerly(
            partitioned.repartitionById(num_tiles, "tile").sortWithinPartitions("tile")
        )
        item_tiles = (
            partitioned.select("tile", "item").distinct().repartition(num_tiles, "item")
        )
        yield Tiles(
            partitioned,
            cache_eagerly(
                item_tiles.groupBy("item").agg(collect_list("tile").alias("tiles"))
            ),
            num_tiles,
        )
