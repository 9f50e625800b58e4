"""Join, salting and row expansion helpers that keep work evenly distributed when keys are skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from reelmart.storage.scratch import materialize

_ROUTE_COLUMN = "_route"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by their size in bytes. Repartitioning to this number
    explicitly preserves parallelism for small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(df: DataFrame, rows_per_task: int = 500_000) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``rows_per_task``. Triggers a count."""
    return max(get_shuffle_partitions(df), ceil(df.count() / rows_per_task))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys in ``left`` can be split across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. The most common case, joining to an aggregate on the same key, does not qualify.
    Adding a hash of the keys as an extra join key gives the join its own shuffles. Spark still broadcasts a
    side that turns out to be small at runtime.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        left.schema[key].dataType != right.schema[key].dataType for key in join_keys
    ):
        raise TypeError(
            f"the join keys {join_keys} must have the same types on both sides"
        )
    key_hash = xxhash64(*join_keys)
    return (
        left.withColumn(_ROUTE_COLUMN, key_hash)
        .join(
            right.withColumn(_ROUTE_COLUMN, key_hash), [*join_keys, _ROUTE_COLUMN], how
        )
        .drop(_ROUTE_COLUMN)
    )


def salt_keys(df: DataFrame, key: str, by: str, size: int) -> DataFrame:
    """Salt each key into ``parts`` buckets of about ``size`` rows, hashing the column ``by`` to get the salt ``part``.

    Only hot keys, those with more than ``size`` rows, are materialized and joined back. There are usually few
    enough for Spark to broadcast, which avoids shuffling ``df``.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / size).alias("parts"))
        .filter(col("parts") > 1)
    )
    with_part_counts = skew_join(df, materialize(hot_keys), key, "left").fillna(
        1, "parts"
    )
    return with_part_counts.withColumn("part", pmod(xxhash64(by), col("parts")))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = 1_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``. Counts must be positive.

    Rows with a count up to ``block`` are exploded in place. Larger counts are first split into ranges and
    repartitioned. The range size grows with the square root of the count, so neither step builds a large array.
    """
    count = col(count_col)
    range_start = col("_first")
    range_size = greatest(lit(block), F.ceil(sqrt(count)))
    low_count_df = df.filter(count <= block).withColumn("_first", lit(1).cast("bigint"))
    high_count_df = df.filter(count > block).withColumn(
        "_first", explode(sequence(lit(1), count, range_size))
    )
    return (
        low_count_df.unionByName(high_count_df.repartition(get_shuffle_partitions(df)))
        .withColumn(
            index_col,
            explode(sequence(range_start, least(range_start + range_size - 1, count))),
        )
        .drop("_first")
    )
