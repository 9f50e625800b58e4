"""Reading a raw table as a stream, and running a stream into the warehouse."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelmart.arguments import require_at_least
from reelmart.sources.exports import Exports
from reelmart.storage import filesystem
from reelmart.storage.warehouse import Warehouse

DEFAULT_BATCHES = 3
# Session config for the maximum input bytes per micro-batch, which also limits the work lost on failure.
BATCH_BYTES_SETTING = "spark.reelmart.stream.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 64 << 30


def create_file_stream_reader(
    spark: SparkSession, folder: str, batches: int
) -> DataStreamReader:
    """Create a reader that splits the folder's files into about ``batches`` micro-batches, or more if they are large.

    By default Spark ignores files over a week older than the newest one; this reader includes files of any age.
    """
    require_at_least(1, batches=batches)
    target_bytes = math.ceil(filesystem.get_total_bytes(spark, folder) / batches)
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    return spark.readStream.options(
        maxBytesPerTrigger=max(1, min(target_bytes, max_bytes)), maxFileAge="36500d"
    )


def read_table_stream(
    exports: Exports, table: str, warehouse: Warehouse, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read a raw table as a file stream.

    A Parquet folder is streamed in place, so later runs pick up new files. Any other table is split into
    files in the warehouse and replayed from there; later runs pick up newly added rows.
    """
    require_at_least(1, batches=batches)
    df = exports[table]
    folder = exports.parquet_path(table)
    if filesystem.is_folder(exports.spark, folder):
        return (
            create_file_stream_reader(exports.spark, folder, batches)
            .schema(df.schema)
            .parquet(folder)
        )
    folder = warehouse.path(f"streams/replay/{table}")
    version_marker = f"{folder}/_versions/{filesystem.get_path_version(exports.spark, exports.location(table))}"
    if not filesystem.exists(exports.spark, version_marker):
        _replay_new_rows(df, folder, batches)
        filesystem.write_text(exports.spark, version_marker, "")
    return (
        create_file_stream_reader(exports.spark, folder, batches)
        .schema(df.schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def _replay_new_rows(df: DataFrame, folder: str, num_files: int) -> None:
    """Write the rows not yet staged for replay to a new subfolder."""
    spark = df.sparkSession
    if committed_paths := [
        f"{folder}/{name}"
        for name in filesystem.list_committed_subfolders(spark, folder)
    ]:
        staged_df = spark.read.schema(df.schema).parquet(*committed_paths)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                "a table in one file may only grow; deliver other changes as new files in a folder"
            )
        df = df.exceptAll(staged_df)
    writer = filesystem.create_writer(df).option(
        "maxRecordsPerFile", math.ceil(df.count() / num_files)
    )
    writer.parquet(f"{folder}/{len(committed_paths)}", "overwrite")


def run_available_now(
    warehouse: Warehouse, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the streaming queries concurrently until they have processed all available input.

    Each query checkpoints under its name in the warehouse, so the checkpoint shares the lifecycle of its output tables.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = warehouse.path(f"streams/checkpoints/{name}")
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=checkpoint_path
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_append_writer(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    """Create a writer that appends the stream to a Parquet table with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", warehouse.path(name))


def append_stream(warehouse: Warehouse, name: str, stream_df: DataFrame) -> DataFrame:
    """Append all available input to the catalog table and return the table."""
    run_available_now(
        warehouse, {name: create_append_writer(warehouse, name, stream_df)}
    )
    return warehouse.attach(name, stream_df.schema)
