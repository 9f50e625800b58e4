"""Decode a batch or streaming DataFrame of images in one pass, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.imaging import png
from reelmart.imaging.pixels import compute_colour_histogram

# Results can be far larger than the compressed input, so keep output batches small.
_ROWS_PER_BATCH = 128
# Write options for decoded pixel tables. Readers load up to a row group at once, so it must fit in memory.
IMAGE_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "128",
    "parquet.enable.dictionary": "false",
}


def _decode_pngs(files: pa.Array) -> Iterator[np.ndarray | png.DecodeError]:
    return png.decode_all(file.as_py() for file in files)


def extract_image_features(
    images: DataFrame,
    extractor: Callable[..., dict] | None = None,
    fields_ddl: str = "",
    using: Sequence[str] = (),
    decode: Callable[[pa.Array], Iterator[np.ndarray | png.DecodeError]] = _decode_pngs,
) -> DataFrame:
    """Replace ``image_bytes`` with ``problem``, ``width``, ``height`` and the columns declared in ``fields_ddl``.

    ``extractor`` takes the pixels and the values of the ``using`` columns and returns the features by name. Rows
    with unreadable images are retained: ``problem`` holds the error message and the other new columns are null.
    """
    passthrough_schema = images.drop("image_bytes").schema
    feature_schema = StructType.fromDDL(
        ", ".join(filter(None, ["problem string, width int, height int", fields_ddl]))
    )
    arrow_schema = to_arrow_schema(feature_schema)

    def build_feature_row(pixels, *args) -> dict:
        if isinstance(pixels, png.DecodeError):
            return {"problem": str(pixels)}
        height, width = pixels.shape[:2]
        return {
            "width": width,
            "height": height,
            **(extractor(pixels, *args) if extractor else {}),
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(
                build_feature_row,
                decode(batch["image_bytes"]),
                *(batch[name].to_pylist() for name in using)
            )
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                passthrough = batch.drop_columns("image_bytes").slice(
                    start, _ROWS_PER_BATCH
                )
                features = pa.RecordBatch.from_pylist(
                    list(islice(rows, _ROWS_PER_BATCH)), arrow_schema
                )
                yield pa.record_batch(
                    passthrough.columns + features.columns,
                    names=passthrough.column_names + features.column_names,
                )

    return images.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + feature_schema.fields)
    )


def filter_readable(features: DataFrame) -> DataFrame:
    """Return the rows from ``extract_image_features`` that decoded successfully."""
    return features.where(col("problem").isNull()).drop("problem")


def filter_unreadable(features: DataFrame, *keys: str) -> DataFrame:
    """Return the keys and ``problem`` of the rows that failed to decode."""
    return features.where(col("problem").isNotNull()).select(*keys, "problem")


def compute_colour_histograms(images: DataFrame, key: str) -> DataFrame:
    """Return the key and colour histogram (``profile``) of each readable image."""
    features = extract_image_features(
        images.select(key, "image_bytes"),
        lambda pixels: {"profile": compute_colour_histogram(pixels)},
        "profile array<double>",
    )
    return filter_readable(features).select(key, "profile")
