"""Helpers for building and unioning DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Result = TypeVar("Result")


def single_row(spark: SparkSession, **values) -> DataFrame:
    """Build a one-row DataFrame for settings or markers. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to improve cluster utilization. Failures are raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
