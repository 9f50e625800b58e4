"""List, read and write individual files on the executors, with one DataFrame row per file."""

import math
import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from reelmart.functions.paths import split_path, percent_decode, decode_path
from reelmart.operators.combine import single_row
from reelmart.operators.skew import get_shuffle_partitions
from reelmart.storage import filesystem

_PATHS_PER_BATCH, _FILES_PER_BATCH = 10_000, 128


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to a PyArrow filesystem and path, for use inside tasks."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to its ``path`` under the folder.

    Build the paths with ``escape_name``. Task retries are idempotent: they rewrite the same bytes to the same paths.
    """
    folder = filesystem.qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = resolve_filesystem(folder)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                arrow_fs.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                with arrow_fs.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    filesystem.make_folder(files.sparkSession, folder)
    files.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.save(format="noop", mode="append")


def _resolve_base_path(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the base folder for relative paths and the file name, which is empty unless ``folder`` is a file."""
    location = filesystem.qualify_path(spark, folder)
    return (
        (location, "")
        if filesystem.is_folder(spark, location)
        else posixpath.split(location)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every file, including empty files but skipping names starting with _ or a dot.

    Tasks list each folder once. The top two levels are expanded first so their subtrees can be walked in parallel.
    """
    base_path, file_name = _resolve_base_path(spark, folder)
    schema = "path string, is_folder boolean"

    def expand_folders(
        batches: Iterator[pd.DataFrame], max_depth: float
    ) -> Iterator[pd.DataFrame]:
        arrow_fs, root = resolve_filesystem(base_path)

        def walk(
            path: str, is_folder: bool, depth: float
        ) -> Iterator[tuple[str, bool]]:
            if not is_folder or depth == 0:
                yield path, is_folder
                return
            for entry in arrow_fs.get_file_info(fs.FileSelector(f"{root}/{path}")):
                if not entry.base_name.startswith(("_", ".")):
                    yield from walk(
                        posixpath.join(path, entry.base_name),
                        not entry.is_file,
                        depth - 1,
                    )

        listing = (
            entry
            for batch in batches
            for row in batch.itertuples(index=False)
            for entry in walk(*row, max_depth)
        )
        while entries := list(islice(listing, _PATHS_PER_BATCH)):
            yield pd.DataFrame(entries, columns=["path", "is_folder"])

    root_df = single_row(spark, path=file_name, is_folder=not file_name)
    subtrees = root_df.mapInPandas(
        partial(expand_folders, max_depth=2), schema
    ).repartition(get_shuffle_partitions(root_df), "path")
    return subtrees.mapInPandas(
        partial(expand_folders, max_depth=math.inf), schema
    ).select("path")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``content`` of each file from ``list_files``, with its escaped path segments as ``names``.

    Paths are repartitioned before reading, so the files of one large folder are distributed across all tasks.
    """
    base_path, _ = _resolve_base_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = resolve_filesystem(base_path)

        def read_bytes(path: str) -> bytes:
            with arrow_fs.open_input_stream(f"{root}/{path}", compression=None) as file:
                return file.read()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(start, _FILES_PER_BATCH)
                yield pa.record_batch(
                    {"path": paths, "content": list(map(read_bytes, paths.to_pylist()))}
                )

    paths = list_files(spark, folder)
    files = paths.repartition(get_shuffle_partitions(paths), "path").mapInArrow(
        read_partition, "path string, content binary"
    )
    return files.select(split_path(col("path")).alias("names"), "content")


def relative_path_segments(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the escaped segments of ``uri`` relative to ``folder``, or just the file name if ``folder`` is a file."""
    base_path, _ = _resolve_base_path(spark, folder)
    return split_path(substr(percent_decode(uri), lit(len(base_path) + 2)))


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the decoded path of ``uri`` relative to ``folder``."""
    return decode_path(relative_path_segments(spark, folder, uri))
