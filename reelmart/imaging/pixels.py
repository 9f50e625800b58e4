"""Resampling and feature extraction for an RGB image stored as a ``height x width x 3`` byte array."""

import math

import numpy as np

COLOUR_BINS = 64


def _resample(image: np.ndarray, size: int, axis: int) -> np.ndarray:
    length = image.shape[axis]
    position = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
    index = position.astype(np.intp)
    fraction = (position - index).astype(np.float32).reshape(-1, *[1] * (2 - axis))
    lower = image.take(index, axis).astype(np.float32, copy=False)
    return lower + fraction * (
        image.take(np.minimum(index + 1, length - 1), axis) - lower
    )


def resize(image: np.ndarray, size: int) -> np.ndarray:
    """Resize the image to ``size x size`` with bilinear interpolation, sampling at pixel centres."""
    return np.rint(_resample(_resample(image, size, axis=1), size, axis=0)).astype(
        np.uint8
    )


def block_means(image: np.ndarray, grid_size: int) -> np.ndarray:
    """Average-pool a square image to ``grid_size x grid_size``, scaled to 0-1 and flattened by row, column, channel."""
    starts = np.arange(grid_size) * len(image) // grid_size
    block_sizes = np.diff(starts, append=len(image))
    sums = np.add.reduceat(
        np.add.reduceat(image, starts, axis=0, dtype=np.uint32), starts, axis=1
    )
    return (sums / (255 * np.outer(block_sizes, block_sizes)[..., None])).ravel()


def compute_colour_histogram(image: np.ndarray) -> np.ndarray:
    """Return the fraction of pixels in each colour bin, quantizing each RGB channel to four levels."""
    levels = image >> 6
    bin_indices = 16 * levels[..., 0] + 4 * levels[..., 1] + levels[..., 2]
    return np.bincount(bin_indices.ravel(), minlength=COLOUR_BINS) / bin_indices.size


def warp(
    image: np.ndarray,
    angle: float,
    zoom_x: float,
    zoom_y: float,
    shift_x: float,
    shift_y: float,
    flipped: bool,
) -> np.ndarray:
    """Flip, zoom, shift (by fractions of its size) and rotate (in degrees) the image, padding with edge pixels."""
    height, width = image.shape[:2]
    x = (np.arange(width) + 0.5 - width / 2) * (
        -zoom_x if flipped else zoom_x
    ) + shift_x * width
    y = ((np.arange(height) + 0.5 - height / 2) * zoom_y + shift_y * height)[:, None]
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))
    columns = np.clip(x * cos - y * sin + width / 2, 0, width - 1).astype(np.intp)
    rows = np.clip(x * sin + y * cos + height / 2, 0, height - 1).astype(np.intp)
    return image[rows, columns]
