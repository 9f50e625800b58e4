"""Decode a folder of PNG and, optionally, JPEG files."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, startswith

from reelmart.imaging.frames import extract_image_features
from reelmart.imaging.png import DecodeError
from reelmart.sources.files import relative_path_segments, read_files
from reelmart.storage.scratch import materialize

_JPEG_SIGNATURE = b"\xff\xd8\xff"


def extract_folder_features(
    spark: SparkSession,
    folder: str,
    extractor: Callable[[np.ndarray], dict],
    fields_ddl: str,
    jpeg: bool = False,
) -> DataFrame:
    """Run ``extract_image_features`` on a file or folder tree, adding the escaped path segments as ``names``.

    Formats are detected by content, not extension. With ``jpeg``, a folder containing JPEGs is read again by Spark's
    image source, which decodes them in the JVM but, like all Spark file sources, holds the file listing on the driver.
    """
    is_jpeg = startswith("content", lit(_JPEG_SIGNATURE)) & lit(jpeg)
    files = read_files(spark, folder).select(
        "names", is_jpeg.alias("is_jpeg"), col("content").alias("image_bytes")
    )
    features = materialize(extract_image_features(files, extractor, fields_ddl))
    non_jpegs = features.filter("NOT is_jpeg").drop("is_jpeg")
    jpegs = features.filter("is_jpeg")
    if jpegs.isEmpty():
        return non_jpegs
    bitmaps = spark.read.load(folder, "image", recursiveFileLookup=True).select(
        relative_path_segments(spark, folder, col("_metadata.file_path")).alias(
            "names"
        ),
        col("image").alias("image_bytes"),
    )
    jpeg_features = extract_image_features(
        bitmaps, extractor, fields_ddl, decode=_decode_bitmaps
    ).join(jpegs, "names", "left_semi")
    return non_jpegs.union(materialize(jpeg_features))


def _decode_bitmaps(bitmaps: pa.Array) -> Iterator[np.ndarray | DecodeError]:
    """Convert greyscale, BGR or BGRA bitmaps from Spark's image source to RGB arrays."""
    for bitmap in (scalar.as_py() for scalar in bitmaps):
        if channels := max(bitmap["nChannels"], 0):
            pixels = np.frombuffer(bitmap["data"], np.uint8).reshape(
                bitmap["height"], bitmap["width"], channels
            )
            yield pixels[..., [0, 0, 0] if channels == 1 else [2, 1, 0]]
        else:
            yield DecodeError("damaged JPEG")
