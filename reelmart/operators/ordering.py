"""Row numbering, lag/lead and top-k for groups of any size.

A window function sorts each group in a single task. Here the rows are range-partitioned instead, so a large group
spans many partitions. Windows over a whole group only process one summary row per partition and group.
The grouping columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelmart.storage.scratch import materialize

POSITION_COLUMN = "_position"
PARTITION_COLUMN = "_slice"

Order = Sequence[Column | str]


def sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding ``PARTITION_COLUMN`` and ``POSITION_COLUMN``.

    Positions are unique and increase with the sort order, but are not consecutive. The result is materialized so
    that a retry cannot move a row to another partition. Rows that tie on ``order_by`` share a partition; add a
    tie-breaker if there can be many of them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_COLUMN: spark_partition_id(),
                POSITION_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def _with_partition_totals(sorted_df: DataFrame, within: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*within)
    totals = (
        sorted_df.groupBy(*within, PARTITION_COLUMN)
        .agg(F.min(POSITION_COLUMN).alias("_start"), count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy(PARTITION_COLUMN)) - col("_rows"),
        )
        .withColumn("_total", F.sum("_rows").over(group_window))
    )
    return sorted_df.join(totals, [*within, PARTITION_COLUMN])


def number_rows(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the consecutive 1-based row number within each group, and ``group_size``."""
    return _with_partition_totals(
        sort_into_partitions(df, [*within, *order_by]), within
    ).select(
        *df.columns,
        (col("_before") + col(POSITION_COLUMN) - col("_start") + 1).alias("place"),
        col("_total").alias("group_size"),
    )


def renumber(sorted_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the row number ``place`` to filtered ``sort_into_partitions`` output, without another global sort."""
    local_row_number = F.row_number().over(
        Window.partitionBy(*within, PARTITION_COLUMN).orderBy(POSITION_COLUMN)
    )
    return _with_partition_totals(sorted_df, within).select(
        *sorted_df.columns, (col("_before") + local_row_number).alias("place")
    )


def with_lag(
    sorted_df: DataFrame, within: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``lag(input_col)`` over each group to the output of ``sort_into_partitions``."""
    return _with_shifted_value(sorted_df, within, input_col, output_col, lag, max_by)


def with_lead(
    sorted_df: DataFrame, within: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``lead(input_col)`` over each group to the output of ``sort_into_partitions``."""
    return _with_shifted_value(sorted_df, within, input_col, output_col, lead, min_by)


def _with_shifted_value(
    sorted_df: DataFrame,
    within: Sequence[str],
    input_col: str,
    output_col: str,
    shift_fn,
    boundary_agg,
) -> DataFrame:
    boundaries = (
        sorted_df.groupBy(*within, PARTITION_COLUMN)
        .agg(boundary_agg(input_col, POSITION_COLUMN).alias("_across"))
        .withColumn(
            "_across",
            shift_fn("_across").over(
                Window.partitionBy(*within).orderBy(PARTITION_COLUMN)
            ),
        )
    )
    partition_window = Window.partitionBy(*within, PARTITION_COLUMN).orderBy(
        POSITION_COLUMN
    )
    is_boundary = shift_fn(POSITION_COLUMN).over(partition_window).isNull()
    shifted = when(is_boundary, col("_across")).otherwise(
        shift_fn(input_col).over(partition_window)
    )
    return sorted_df.join(boundaries, [*within, PARTITION_COLUMN]).select(
        *sorted_df.columns, shifted.alias(output_col)
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit before
    the shuffle, so each map task emits only ``k`` rows for a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
