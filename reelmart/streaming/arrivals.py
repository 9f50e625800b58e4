"""Append-only streams for keyword landing files and poster uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull

from reelmart.models.poster_classifier import encode, saved_poster_classifier
from reelmart.plans.lists import KEYWORDS
from reelmart.sources.csv_files import read_records
from reelmart.sources.exports import Exports, unpack_landing_files
from reelmart.sources.schemas import FEED_FIELDS
from reelmart.storage import filesystem
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Output, Warehouse
from reelmart.streaming.runner import (
    DEFAULT_BATCHES,
    append_stream,
    create_file_stream_reader,
    read_table_stream,
)


def _unpack_new_landing_files(packed_files: DataFrame, warehouse: Warehouse) -> str:
    """Unpack the landing files not processed by an earlier run, and return the folder of all unpacked files."""
    folder = warehouse.path("streams/replay/keywords")
    tracking_table = "UnpackedKeywordFiles"
    filesystem.make_folder(warehouse.spark, folder)
    paths = packed_files.select("file_path")
    if warehouse.has_files(tracking_table):
        paths = paths.join(warehouse.read(tracking_table), "file_path", "left_anti")
    with Scratch(warehouse.spark) as scratch:
        new_paths = scratch.materialize(paths)
        if not new_paths.isEmpty():
            unpack_landing_files(
                packed_files.join(new_paths, "file_path", "left_semi"), folder
            )
            warehouse.append(tracking_table, new_paths)
    return folder


def stream_keyword_files(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append the keywords from each landing file to the ``LandedKeywords`` bridge table, exactly once per file."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    folder = exports.loose_deliveries("keywords") or _unpack_new_landing_files(
        exports.packed_deliveries("keywords"), warehouse
    )
    records = read_records(
        spark,
        folder,
        FEED_FIELDS["keywords"],
        create_file_stream_reader(spark, folder, batches),
    )
    bridge = records.select(
        "file_path",
        col("id").alias("movie_id"),
        explode(KEYWORDS.names()).alias("keyword"),
    )
    return append_stream(warehouse, "LandedKeywords", bridge)


def stream_poster_scoring(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    model: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append each uploaded poster's predicted genre to ``UploadScores``, using the classifier saved at ``model``."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    classifier = saved_poster_classifier(exports, warehouse, model)
    uploads = read_table_stream(exports, "poster_uploads", warehouse, batches).select(
        "upload_id", "image_bytes"
    )
    encoded_df = encode(uploads).select(
        "upload_id", isnull("problem").alias("readable"), "encoding"
    )
    return append_stream(warehouse, "UploadScores", classifier.predict(encoded_df))
