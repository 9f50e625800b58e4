"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, safe from executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelmart.storage import filesystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder for results that outlive the application."""
    return filesystem.qualify_path(
        spark, f"{get_checkpoint_root(spark)}/reelmart/{prefix}-{uuid.uuid4().hex}"
    )


class Scratch:
    """Temporary tables that are deleted together: by ``release``, after a ``with`` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[filesystem.TemporaryFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def new_path(self) -> str:
        """Return a unique temporary path in the checkpoint folder."""
        self._folders.append(
            filesystem.TemporaryFolder(
                self._spark, f"{get_checkpoint_root(self._spark)}/reelmart/steps"
            )
        )
        return f"{self._folders[-1].path}/data"

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Compute the rows once by writing them to Parquet with the given writer options, then read them back.

        Like a checkpoint, this truncates lineage. Parquet also gives downstream plans column pruning and
        accurate size statistics, which Spark uses to decide whether to broadcast the result.
        """
        path = self.new_path()
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete all earlier temporary tables."""
        materialized_df = self.materialize(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return materialized_df

    def release(self) -> None:
        """Delete the temporary tables. DataFrames that read them must not be used again."""
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection.

    The config is session-wide, so this is meant for jobs whose steps run sequentially. A user-set value is preserved.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint folder. Data written there is deleted on application exit."""
    return Scratch(spark).new_path()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize the rows with ``Scratch.materialize``, keeping the files until the application exits."""
    return Scratch(rows.sparkSession).materialize(rows, **options)
