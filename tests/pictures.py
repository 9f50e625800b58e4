"""Byte-by-byte reference PNG encoder and decoder, used to verify the vectorised implementation."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Adam7 interlacing pass number for each pixel of an 8x8 block.
_ADAM7_PATTERN = (
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
)


def make_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _filter_predictor(
    filter_type: int,
    scanline: Sequence[int],
    prev_scanline: Sequence[int],
    i: int,
    bpp: int,
) -> int:
    left, up, upper_left = (
        (scanline[i - bpp], prev_scanline[i], prev_scanline[i - bpp])
        if i >= bpp
        else (0, prev_scanline[i], 0)
    )
    return (
        0,
        left,
        up,
        (left + up) // 2,
        min((left, up, upper_left), key=lambda n: abs(left + up - upper_left - n)),
    )[filter_type]


def encode(
    samples,
    colour: int = 2,
    depth: int = 8,
    filters=(0, 1, 2, 3, 4),
    interlaced=False,
    extra=b"",
) -> bytes:
    """Encode ``height x width x channels`` samples as a PNG, inserting ``extra`` chunks before the pixel data."""
    samples = np.asarray(samples)
    height, width, channels = samples.shape
    bpp = max(1, channels * depth // 8)
    stream = bytearray()
    for interlace_pass in "1234567" if interlaced else [None]:
        prev_scanline = None
        for y in range(height):
            columns = [
                x
                for x in range(width)
                if interlace_pass in (None, _ADAM7_PATTERN[y % 8][x % 8])
            ]
            if bits := "".join(
                f"{value:0{depth}b}" for value in samples[y, columns].ravel()
            ):
                scanline = [
                    int(bits[start : start + 8].ljust(8, "0"), 2)
                    for start in range(0, len(bits), 8)
                ]
                filter_type, prev_scanline = filters[
                    y % len(filters)
                ], prev_scanline or [0] * len(scanline)
                stream += bytes(
                    [
                        filter_type,
                        *(
                            (
                                n
                                - _filter_predictor(
                                    filter_type, scanline, prev_scanline, i, bpp
                                )
                            )
                            % 256
                            for i, n in enumerate(scanline)
                        ),
                    ]
                )
                prev_scanline = scanline
    header = make_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)
    )
    compressed = zlib.compress(stream)
    return (
        PNG_SIGNATURE
        + header
        + extra
        + make_png_chunk(b"IDAT", compressed[:5])
        + make_png_chunk(b"IDAT", compressed[5:])
        + make_png_chunk(b"IEND", b"")
    )


def make_solid_colour_png(
    red: int, green: int, blue: int, width: int = 4, height: int = 6
) -> bytes:
    return encode(np.full((height, width, 3), (red, green, blue)))


def decode(data: bytes | None) -> np.ndarray | None:
    """Decode a non-interlaced 8-bit PNG to RGB pixels; return ``None`` if the signature or final IEND is missing."""
    if (
        not data
        or not data.startswith(PNG_SIGNATURE)
        or not data.endswith(make_png_chunk(b"IEND", b""))
    ):
        return None
    chunks, remaining = {}, data[8:]
    while remaining:
        length, chunk_type = struct.unpack(">I4s", remaining[:8])
        chunks[chunk_type], remaining = (
            chunks.get(chunk_type, b"") + remaining[8 : 8 + length],
            remaining[12 + length :],
        )
    width, height, _, colour = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    bpp = {0: 1, 2: 3, 3: 1, 6: 4}[colour]
    scanlines = [[0] * (width * bpp)]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        for i in range(len(scanline) if filter_type else 0):
            scanline[i] = (
                scanline[i]
                + _filter_predictor(filter_type, scanline, scanlines[-1], i, bpp)
            ) % 256
        scanlines.append(scanline)
    samples = np.array(scanlines[1:], np.uint8).reshape(height, width, bpp)
    if colour == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., :3] if bpp > 1 else samples.repeat(3, axis=2)


def colour_histogram(pixels: np.ndarray) -> np.ndarray:
    counts, _ = np.histogramdd(pixels.reshape(-1, 3), bins=4, range=[(0, 256)] * 3)
    return counts.ravel() / counts.sum()


def resize_bilinear(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize with bilinear interpolation, computed as two matrix products without rounding."""

    def compute_weights(length: int) -> np.ndarray:
        positions = np.clip(
            (np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1
        )
        return np.maximum(0, 1 - abs(positions[:, None] - np.arange(length)))

    return np.einsum(
        "yh,hwc,xw->yxc",
        compute_weights(pixels.shape[0]),
        pixels,
        compute_weights(pixels.shape[1]),
        optimize=True,
    )
