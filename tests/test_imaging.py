import math
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.imaging import pixels, png
from tests import pictures
from tests.pictures import make_png_chunk

FORMATS = [(0, 1, depth) for depth in (1, 2, 4, 8, 16)] + [
    (3, 1, depth) for depth in (1, 2, 4, 8)
]
FORMATS += [
    (colour, channels, depth)
    for colour, channels in ((2, 3), (4, 2), (6, 4))
    for depth in (8, 16)
]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.sampled_from(FORMATS),
    st.integers(1, 12),
    st.integers(1, 12),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_decodes_all_png_formats(png_format, width, height, interlaced, seed):
    colour, channels, depth = png_format
    rng = np.random.default_rng(seed)
    files = []
    expected = []
    for _ in range(3):
        samples = rng.integers(0, 2**depth, (height, width, channels))
        palette = rng.integers(0, 256, (2 ** min(depth, 8), 3), np.uint8)
        extra_chunk = (
            make_png_chunk(b"PLTE", palette.tobytes())
            if colour == 3
            else make_png_chunk(b"tEXt", b"a\0b")
        )
        files.append(
            pictures.encode(
                samples,
                colour,
                depth,
                rng.integers(0, 5, height).tolist(),
                interlaced,
                extra_chunk,
            )
        )
        levels = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
        rgb = levels[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]
        expected.append(palette[samples[..., 0]] if colour == 3 else rgb)
    np.testing.assert_array_equal(list(png.decode_all(files)), expected)


def test_corrupt_files_report_errors_without_affecting_valid_files():
    # The corrupt files are synthetic.
    valid_png = pictures.make_solid_colour_png(1, 2, 3)

    def build_png(data: bytes, width: int = 1, colour: int = 0) -> bytes:
        header = make_png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, width, 8, colour, 0, 0, 0)
        )
        return (
            pictures.PNG_SIGNATURE
            + header
            + make_png_chunk(b"IDAT", data)
            + make_png_chunk(b"IEND", b"")
        )

    one_pixel = zlib.compress(b"\0\0")
    corrupt_cases = [
        (None, "no bytes"),
        (b"", "no bytes"),
        (b"<html>", "not a PNG"),
        *[(valid_png[:length], "cut off") for length in range(8, len(valid_png))],
        (valid_png[:42] + b"?" + valid_png[43:], "wrong checksum"),
        (
            pictures.encode([[[1, 2, 3]]], extra=make_png_chunk(b"WHAT", b"")),
            "unknown critical chunk",
        ),
        (build_png(one_pixel, width=0), "bad header"),
        (build_png(one_pixel, colour=5), "bad header"),
        (build_png(one_pixel, colour=3), "bad palette"),
        (build_png(one_pixel, width=2**31 - 1, colour=6), "bad pixel data"),
        *[
            (build_png(zlib.compress(scanlines)), "bad pixel data")
            for scanlines in (b"\0", b"\0\0\0", b"\5\0")
        ],
        *[
            (build_png(data), "bad pixel data")
            for data in (b"", b"junk", one_pixel[:-2])
        ],
    ]
    first, *errors, last = png.decode_all(
        [valid_png, *(data for data, _ in corrupt_cases), valid_png]
    )
    assert [str(error) for error in errors] == [reason for _, reason in corrupt_cases]
    assert first.tolist() == last.tolist() == [[[1, 2, 3]] * 4] * 6


@pytest.mark.parametrize(
    "height, width", [(1, 1), (1, 9), (36, 24), (224, 224), (444, 300)]
)
def test_resize_matches_bilinear_reference_within_rounding(height, width):
    image = np.random.default_rng(0).integers(0, 256, (height, width, 3), np.uint8)
    assert (
        abs(pixels.resize(image, 224) - pictures.resize_bilinear(image, 224)).max()
        < 0.501
    )


def test_block_means_handles_non_divisible_image_size():
    assert (
        pixels.block_means(np.full((30, 30, 3), 255, np.uint8), 7).tolist()
        == [1.0] * 147
    )


def test_warp_samples_nearest_source_pixel():
    image = np.random.default_rng(0).integers(0, 256, (9, 6, 3), np.uint8)
    assert (pixels.warp(image, 0, 1, 1, 0, 0, True) == image[:, ::-1]).all()
    warped = pixels.warp(image, 25, 1.1, 0.9, 0.07, -0.05, True)
    for row, column in np.ndindex(9, 6):
        offset = complex(
            -(column + 0.5 - 3) * 1.1 + 0.07 * 6, (row + 0.5 - 4.5) * 0.9 - 0.05 * 9
        )
        source = offset * np.exp(1j * math.radians(25)) + complex(3, 4.5)
        nearest = np.clip(math.floor(source.imag), 0, 8), np.clip(
            math.floor(source.real), 0, 5
        )
        assert (warped[row, column] == image[nearest]).all()
