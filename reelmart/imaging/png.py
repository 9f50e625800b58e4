"""Decode PNG bytes to RGB arrays. Spark's image source only reads files and does not reject corrupt ones."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# From the PNG specification: the signature, channels and bit depths by colour type, and the
# interlace passes as (first row, first column, row step, column step).
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE_COLOUR_TYPE = 3
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
_INTERLACE_PASSES = {
    0: ((0, 0, 1, 1),),
    1: (
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ),
}

_BATCH_BYTES = 8 << 20


class DecodeError(ValueError):
    """The input is not a complete, valid PNG; the message gives the reason."""


class _Layout(NamedTuple):
    width: int
    height: int
    depth: int
    colour: int
    interlace: int

    def passes(self) -> Iterator[tuple[range, range, int]]:
        """Yield the rows, columns and bytes per scanline of each non-empty interlace pass."""
        for top, left, row_step, column_step in _INTERLACE_PASSES[self.interlace]:
            rows = range(top, self.height, row_step)
            columns = range(left, self.width, column_step)
            if rows and columns:
                yield rows, columns, 1 + (
                    len(columns) * _CHANNELS[self.colour] * self.depth + 7
                ) // 8


class _DecompressedPng(NamedTuple):
    layout: _Layout
    lines: list[np.ndarray]
    palette: bytes


def decode_all(files: Iterable[bytes | None]) -> Iterator[np.ndarray | DecodeError]:
    """Yield a ``height x width x 3`` pixel array or a ``DecodeError`` for each file, in input order."""
    batch, batch_bytes = [], 0
    for data in files:
        try:
            batch.append(_decompress_png(data))
            batch_bytes += 3 * batch[-1].layout.width * batch[-1].layout.height
        except DecodeError as error:
            batch.append(error.with_traceback(None))
        if batch_bytes >= _BATCH_BYTES:
            yield from _decode_batch(batch)
            batch, batch_bytes = [], 0
    yield from _decode_batch(batch)


def _read_chunks(data: bytes | None) -> dict[bytes, bytes]:
    if not data:
        raise DecodeError("no bytes")
    if not data.startswith(_SIGNATURE):
        raise DecodeError("not a PNG")
    chunks, start = defaultdict(list), len(_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if end + 4 > len(data):
            raise DecodeError("cut off")
        if zlib.crc32(data[start + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise DecodeError("wrong checksum")
        chunks[data[start + 4 : start + 8]].append(data[start + 8 : end])
        start = end + 4
    if any(
        chunk_type[:1].isupper()
        for chunk_type in chunks.keys() - {b"IHDR", b"PLTE", b"IDAT", b"IEND"}
    ):
        raise DecodeError("unknown critical chunk")
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _parse_layout(chunks: dict[bytes, bytes]) -> _Layout:
    if next(iter(chunks)) == b"IHDR" and len(chunks[b"IHDR"]) == 13:
        width, height, depth, colour, methods, interlace = struct.unpack(
            ">iiBBHB", chunks[b"IHDR"]
        )
        if (
            min(width, height) > 0
            and depth in _DEPTHS.get(colour, ())
            and not methods
            and interlace in _INTERLACE_PASSES
        ):
            return _Layout(width, height, depth, colour, interlace)
    raise DecodeError("bad header")


def _decompress_png(data: bytes | None) -> _DecompressedPng:
    chunks = _read_chunks(data)
    layout = _parse_layout(chunks)
    decompressor = zlib.decompressobj()
    pending = chunks.get(b"IDAT", b"")
    scanlines = []
    try:
        for rows, _, scanline_bytes in layout.passes():
            raw = decompressor.decompress(pending, len(rows) * scanline_bytes)
            scanlines.append(
                np.frombuffer(raw, np.uint8).reshape(len(rows), scanline_bytes)
            )
            pending = decompressor.unconsumed_tail
        is_complete = not decompressor.decompress(pending, 1) and decompressor.eof
    except (zlib.error, ValueError, OverflowError):
        is_complete = False
    if not is_complete or any(
        pass_scanlines[:, 0].max() > 4 for pass_scanlines in scanlines
    ):
        raise DecodeError("bad pixel data")
    return _DecompressedPng(layout, scanlines, chunks.get(b"PLTE", b""))


def _decode_batch(
    batch: list[_DecompressedPng | DecodeError],
) -> list[np.ndarray | DecodeError]:
    indices_by_layout = defaultdict(list)
    for index, item in enumerate(batch):
        if isinstance(item, _DecompressedPng):
            indices_by_layout[item.layout].append(index)
    decoded = list(batch)
    for layout, indices in indices_by_layout.items():
        for index, samples in zip(
            indices, _samples(layout, [batch[i].lines for i in indices])
        ):
            decoded[index] = _to_rgb(samples, layout, batch[index].palette)
    return decoded


def _samples(layout: _Layout, images: list[list[np.ndarray]]) -> np.ndarray:
    """Unpack images that share a layout to one byte per channel, keeping the high byte of 16-bit samples."""
    count = len(images)
    channels = _CHANNELS[layout.colour]
    depth = layout.depth
    samples = np.empty((count, layout.height, layout.width, channels), np.uint8)
    for (rows, columns, _), scanlines in zip(layout.passes(), zip(*images)):
        values = _unfilter(np.stack(scanlines), max(1, channels * depth // 8))
        if depth < 8:
            shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
            values = ((values[..., None] >> shifts) & (2**depth - 1)).reshape(
                count, len(rows), -1
            )
        target = samples[:, rows.start :: rows.step, columns.start :: columns.step]
        target[:] = values[..., :: max(1, depth // 8)][
            ..., : len(columns) * channels
        ].reshape(target.shape)
    return samples


def _unfilter(scanlines: np.ndarray, pixel_bytes: int) -> np.ndarray:
    """Reverse the PNG scanline filters for a stack of images.

    A pixel depends only on its left, upper and upper-left neighbours, so one anti-diagonal is reconstructed at
    a time across all images. In the flattened, zero-padded grid, each anti-diagonal is a strided slice.
    """
    count = len(scanlines)
    height = scanlines.shape[1]
    width = (scanlines.shape[2] - 1) // pixel_bytes
    filter_types = scanlines[:, :, 0].T[:, None, :]
    filter_masks = [
        (filter_types == filter_type).astype(np.int16) for filter_type in (1, 2, 3, 4)
    ]
    grid = np.zeros((height + 1, width + 1, pixel_bytes, count), np.int16)
    grid[1:, 1:] = (
        scanlines[:, :, 1:]
        .reshape(count, height, width, pixel_bytes)
        .transpose(1, 2, 3, 0)
    )
    flat = grid.reshape(-1, pixel_bytes, count)
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height - 1, diagonal)
        first, last = ((row + 1) * width + diagonal + 2 for row in (top, bottom))
        current, left, up, corner = (
            flat[first - d : last - d + 1 : width] for d in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - corner)
        dist_up = abs(left - corner)
        dist_corner = abs(left + up - 2 * corner)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_corner),
            left,
            np.where(dist_up <= dist_corner, up, corner),
        )
        for mask, predictor in zip(filter_masks, (left, up, (left + up) >> 1, paeth)):
            current += mask[top : bottom + 1] * predictor
        current &= 255
    return (
        grid[1:, 1:].transpose(3, 0, 1, 2).astype(np.uint8).reshape(count, height, -1)
    )


def _to_rgb(
    samples: np.ndarray, layout: _Layout, palette: bytes
) -> np.ndarray | DecodeError:
    if layout.colour == _PALETTE_COLOUR_TYPE:
        if len(palette) % 3 or int(samples.max()) >= len(palette) // 3:
            return DecodeError("bad palette")
        return np.frombuffer(palette, np.uint8).reshape(-1, 3)[samples[..., 0]]
    if samples.shape[2] >= 3:
        return samples[..., :3]
    return np.repeat(
        samples[..., :1] * (255 // (2 ** min(layout.depth, 8) - 1)), 3, axis=2
    )
