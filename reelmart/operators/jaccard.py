"""Exact Jaccard similarity self-join on each item's set of groups.

The input is a materialized table of distinct ``item`` and ``group``. With each set sorted by ascending group size,
similar sets must have overlapping prefixes (prefix and positional filters; Xiao et al., 2008). Only those
candidate pairs are verified in full. Sets are never collected into arrays, so they can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

from reelmart.arguments import require_at_least
from reelmart.operators.ordering import number_rows
from reelmart.operators.overlap import PAIR_KEYS
from reelmart.operators.skew import salt_keys, get_shuffle_partitions, skew_join
from reelmart.storage.scratch import materialize

_MAX_POPULAR_GROUPS = 1_000


def similar_sets(
    memberships: DataFrame, min_similarity: float, least_shared: int, tile: int = 500
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that meet both thresholds, with their ``shared`` count and ``similarity``."""
    require_at_least(2, least_shared=least_shared)

    def compute_min_overlap(fraction: float, size_col: str) -> Column:
        return greatest(lit(least_shared), ceil(fraction * col(size_col) - 1e-9))

    signatures = materialize(
        _build_prefix_signatures(
            memberships, compute_min_overlap(min_similarity, "set_size"), tile
        )
    )
    candidates = (
        _join_on_signatures(signatures, tile)
        .filter(
            col("reach")
            >= compute_min_overlap(min_similarity / (1 + min_similarity), "both_sizes")
        )
        .drop("reach")
        .distinct()
    )
    probes = skew_join(
        candidates, memberships.withColumnRenamed("item", "item_a"), "item_a"
    )
    return (
        skew_join(
            probes,
            memberships.withColumnRenamed("item", "item_b"),
            ["item_b", "group"],
            "left_semi",
        )
        .groupBy(*PAIR_KEYS, "both_sizes")
        .agg(count("*").alias("shared"))
        .select(
            *PAIR_KEYS,
            "shared",
            (col("shared") / (col("both_sizes") - col("shared"))).alias("similarity"),
        )
        .filter((col("shared") >= least_shared) & (col("similarity") >= min_similarity))
    )


def _build_prefix_signatures(
    memberships: DataFrame, min_overlap: Column, tile: int
) -> DataFrame:
    """Build the blocking keys from each item's prefix, as arrays of groups in ``signature``.

    A signature is a possible first shared group of a similar pair, or the first two if the first is popular, since
    few items belong to two given popular groups. ``reach`` is an upper bound on an overlap that starts there.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    popular_groups = (
        group_sizes.filter(col("size") > tile)
        .orderBy(desc("size"), desc("group"))
        .limit(_MAX_POPULAR_GROUPS)
        .select("group", lit(True).alias("popular"))
    )
    prefixes = materialize(
        number_rows(
            skew_join(memberships, group_sizes, "group"),
            ["size", "group"],
            within=["item"],
        )
        .withColumns(
            {
                "set_size": col("group_size"),
                "reach": col("group_size") - col("place") + 1,
            }
        )
        .filter((col("size") > 1) & (col("reach") + 1 >= min_overlap))
        .select("item", "group", "set_size", "reach")
        .join(broadcast(popular_groups), "group", "left")
    )
    single_signatures = prefixes.filter(isnull("popular")).withColumn(
        "signature", array("group")
    )
    second_groups = prefixes.filter("popular").select(
        "item", col("group").alias("second"), col("reach").alias("rest")
    )
    pair_signatures = (
        prefixes.filter("popular")
        .join(second_groups, "item")
        .filter(col("rest") < col("reach"))
        .withColumns({"signature": array("group", "second"), "reach": col("rest") + 1})
    )
    columns = ["item", "signature", "set_size", "reach"]
    return (
        single_signatures.select(*columns)
        .union(pair_signatures.select(*columns))
        .filter(col("reach") >= min_overlap)
    )


def _join_on_signatures(signatures: DataFrame, tile: int) -> DataFrame:
    """Return item pairs that share a signature, with their summed set sizes (``both_sizes``) and minimum ``reach``.

    A signature with more than ``tile`` items is salted, and each pair of salts gets its own join key.
    """
    salted = salt_keys(signatures, "signature", by="item", size=tile)
    salt = col("part")

    def build_join_side(alias: str, low_salt: Column, high_salt: Column) -> DataFrame:
        payload = struct("item", "set_size", "reach").alias(alias)
        return salted.select(
            "signature", low_salt.alias("low"), high_salt.alias("high"), payload
        )

    join_keys = ["signature", "low", "high"]
    return (
        build_join_side("x", salt, explode(sequence(salt, col("parts") - 1)))
        .repartition(get_shuffle_partitions(signatures), *join_keys)
        .join(build_join_side("y", explode(sequence(lit(0), salt)), salt), join_keys)
        .filter((col("low") < col("high")) | (col("x.item") < col("y.item")))
        .select(
            least("x.item", "y.item").alias("item_a"),
            greatest("x.item", "y.item").alias("item_b"),
            (col("x.set_size") + col("y.set_size")).alias("both_sizes"),
            least("x.reach", "y.reach").alias("reach"),
        )
    )
