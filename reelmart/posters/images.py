"""Poster preprocessing for model input: resizing and random augmentation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.arguments import require_at_least
from reelmart.functions.keys import uniform_draw
from reelmart.imaging.frames import (
    IMAGE_TABLE_OPTIONS,
    extract_image_features,
    filter_readable,
    filter_unreadable,
)
from reelmart.imaging.pixels import block_means, resize, warp
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse

MODEL_IMAGE_SIZE = 224
_SUMMARY_BLOCKS = 7

# Angles are in degrees, zooms are scale factors, and shifts are fractions of the image width and height.
_AUGMENTATION_RANGES = {
    "angle": (-30.0, 30.0),
    "zoom_x": (0.8, 1.2),
    "zoom_y": (0.8, 1.2),
    "shift_x": (-0.1, 0.1),
    "shift_y": (-0.1, 0.1),
}


def poster_tensors(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    size: int = MODEL_IMAGE_SIZE
) -> DataFrame:
    """Write posters resized to ``size`` x ``size`` to ``PosterTensors``; return their 7x7 block means in [0, 1].

    ``pixels`` is stored as RGB bytes, a quarter of the size of floats; divide by 255 to normalize. Unreadable
    images have a ``problem`` instead of pixels and are also recorded in ``UnreadableImages``.
    """
    require_at_least(_SUMMARY_BLOCKS, size=size)

    def to_tensor(pixels: np.ndarray) -> dict:
        resized = resize(pixels, size)
        return {
            "block_means": block_means(resized, _SUMMARY_BLOCKS),
            "pixels": resized.tobytes(),
        }

    warehouse = Warehouse.at(spark, output)
    files = Exports(spark, data_dir).images("poster_files")
    tensors = extract_image_features(
        files, to_tensor, "block_means array<double>, pixels binary"
    )
    stored = warehouse.write("PosterTensors", tensors, **IMAGE_TABLE_OPTIONS)
    warehouse.write("UnreadableImages", filter_unreadable(stored, "url"))
    return filter_readable(stored).drop("pixels")


def poster_augment(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Randomly rotate, zoom, shift and flip each readable poster, returning the result and the sampled parameters.

    Parameters are derived by hashing the URL and seed, so results are deterministic across task retries and reruns.
    """
    params = {
        name: uniform_draw(*bounds, "url", lit(seed), lit(name))
        for name, bounds in _AUGMENTATION_RANGES.items()
    }
    params["flipped"] = uniform_draw(0, 1, "url", lit(seed), lit("flipped")) < 0.5
    augmented = extract_image_features(
        Exports(spark, data_dir).images("poster_files").withColumns(params),
        lambda pixels, *warp_args: {"pixels": warp(pixels, *warp_args).tobytes()},
        "pixels binary",
        using=list(params),
    )
    return filter_readable(augmented).select(
        "url", "width", "height", *params, "pixels"
    )
