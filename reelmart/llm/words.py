"""Vectorized tokenization of text batches into flat arrays, with rolling hashes over word spans."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from reelmart.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
KEY_BYTES = 24

# Key padding masks, indexed by span length.
_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def marks(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def prefix_keys(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack the first ``KEY_BYTES`` bytes of each span into a row of integers, padded with 0xFF (unused in UTF-8)."""
    windows = np.ndarray(
        len(data) + 1, f"V{KEY_BYTES}", data + bytes(KEY_BYTES), strides=1
    )
    keys = windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    return keys | _PADDING.take(ends - starts, axis=0, mode="clip")


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each key produced by ``prefix_keys``."""
    return reduce(lambda acc, lane: mix64(acc ^ lane), keys.view(np.int64).T, 0)


class Words:
    """A batch of texts split into words on ``separators``, which must be ASCII and include the newline.

    Words are indexed across the whole batch. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte
    offset ``text_starts[t]`` and contains ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self._separators = separators
        self.data = b"\n".join([b"", *texts, b""])
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._between = self.marks(separators)
        boundaries = np.flatnonzero(self._between[1:] != self._between[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
        return marks(self.data, byte_values)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        buffers = [
            sizes_to_offsets(self.ends - self.starts),
            self.data.translate(None, self._separators),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = hash_keys(prefix_keys(self.data, self.starts, self.ends)).view(
            np.uint64
        )
        long_idx = np.flatnonzero(self.ends - self.starts > KEY_BYTES)
        spans = zip(self.starts[long_idx].tolist(), self.ends[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words, with a leading and a trailing space, and the offsets of all the spaces."""
        normalized = self.data.translate(
            bytes.maketrans(self._separators, b" " * len(self._separators))
        )
        keep_mask = np.concatenate([[True], ~(self._between[1:] & self._between[:-1])])
        return np.frombuffer(normalized, np.uint8)[
            keep_mask
        ].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def character_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans, each within a single text, to zero-based code point offsets in that text."""
        continuations = np.flatnonzero(self.marks(bytes(range(0x80, 0xC0))))
        offsets = np.stack(
            [
                self.text_starts[self.text_of(span_starts)],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            ]
        )
        text_offsets, char_starts, char_ends = offsets - np.searchsorted(
            continuations, offsets
        )
        return char_starts - text_offsets, char_ends - text_offsets

    def merge_runs(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort word spans and merge overlapping or adjacent spans within the same text."""
        order = np.argsort(span_starts)
        span_starts = span_starts[order]
        max_ends = np.maximum.accumulate(span_ends[order])
        is_new_span = np.diff(self.text_of(span_starts), prepend=-1) > 0
        is_new_span[1:] |= span_starts[1:] > max_ends[:-1]
        return span_starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


class RollingHashes:
    """Polynomial rolling hashes over 64-bit values, using prefix sums to hash any span in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _GOLDEN, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            len(values) + 1, pow(_GOLDEN, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the signed hash of each half-open span ``[start, end)``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window, indexed by start position."""
        return mix64(
            (self._sums[window_size:] - self._sums[:-window_size])
            * self._shifts[:-window_size]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers, returning signed values."""
    bits = values.view(np.uint64) + np.uint64(_GOLDEN)
    bits = (bits ^ (bits >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    bits = (bits ^ (bits >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return (bits ^ (bits >> 31)).view(np.int64)
