"""Encode text as token ids using a ``tokenizers`` file, appending an end-of-document id to each document."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmart.llm.batches import sizes_to_offsets, concat_ranges, broadcast_object
from reelmart.llm.words import KEY_BYTES, WHITE_SPACE, hash_keys, marks, prefix_keys

# Binary token id columns hold little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each worker caches this many words and ids (about 130 MB in total) before resetting its cache.
_MEMO_WORDS = 1_500_000
_MEMO_IDS = 10_000_000
_MEMO_SLOTS = 1 << 23
# UTF-8 leading bytes that never start a Unicode whitespace character.
_NON_SPACE_BYTES = bytes(
    byte for byte in range(0x21, 0x100) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)
)
# Byte-level vocabularies map bytes that are non-printable in Latin-1 to code points starting at 256.
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class _TokenCache:
    """Cache of token ids per text piece, with vectorised lookup by ``prefix_keys``.

    Each key hashes to one slot, which holds the index of the latest entry added to it. Entry 0 is the empty piece.
    """

    def __init__(self):
        self._entry_in = np.zeros(_MEMO_SLOTS, np.int32)
        self._keys = bytearray(b"\xff" * KEY_BYTES)
        self._bounds = array("q", [0, 0])
        self._ids = array("I")

    def is_full(self) -> bool:
        return len(self._bounds) > _MEMO_WORDS or len(self._ids) > _MEMO_IDS

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or 0 on a cache miss."""
        entries = self._entry_in.take(hash_keys(keys) & _MEMO_SLOTS - 1)
        cached_keys = (
            np.frombuffer(self._keys, np.uint64)
            .reshape(-1, keys.shape[1])
            .take(entries, axis=0)
        )
        return entries * (reduce(np.bitwise_or, (cached_keys ^ keys).T) == 0)

    def add(self, keys: np.ndarray, encoded: Iterable[list[int]]) -> np.ndarray:
        """Cache the token ids for each key and return the new entry indices."""
        entries = np.arange(len(keys)) + len(self._bounds) - 1
        self._entry_in[hash_keys(keys) & _MEMO_SLOTS - 1] = entries
        self._keys += keys.tobytes()
        for ids in encoded:
            self._ids.fromlist(ids)
            self._bounds.append(len(self._ids))
        return entries

    def spell(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given entries and the token count per entry."""
        offsets = np.frombuffer(self._bounds, np.int64)
        starts = offsets.take(entries)
        counts = offsets[1:].take(entries) - starts
        return (
            np.frombuffer(self._ids, np.uint32).take(concat_ranges(starts, counts)),
            counts,
        )


class Encoder:
    """Encodes full texts without adding special tokens; special token strings in the input are treated as plain text.

    A plain byte-level BPE never merges across word boundaries. For such tokenizers, each distinct word is encoded
    once and cached, which produces the same ids several times faster. Other tokenizers encode each text as a whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_words = _splits_before_words(json.loads(tokenizer_json))
        self._memo: _TokenCache | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending the end id to each. Return the concatenated ids and the count per text."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _find_safe_boundaries(data)
            # Trailing whitespace must not be treated as preceding the next text's first word.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, counts = self._encode_pieces(data, boundaries[:-1], boundaries[1:])
        token_offsets = sizes_to_offsets(counts)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return (
            np.insert(ids, token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_pieces(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None or self._memo.is_full():
            self._memo = _TokenCache()
        keys = prefix_keys(data, starts, ends)
        entries = self._memo.find(keys)
        # An unpadded key may be the prefix of a longer piece, so always treat it as a cache miss.
        misses = np.flatnonzero((entries == 0) | (ends - starts >= KEY_BYTES))
        pieces = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        codes, unique_pieces = pd.factorize(np.array(pieces, object))
        first_idx = misses[np.unique(codes, return_index=True)[1]]
        entries[misses] = self._memo.add(
            keys[first_idx], self._encode_each(unique_pieces)
        )[codes]
        return self._memo.spell(entries)

    def _encode_each(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        model = self._tokenizer.model
        for piece in pieces:
            text = piece.decode()
            if self._by_words and text.removeprefix(" ").isalpha():
                # Alphabetic pieces can skip the pre-tokenizer, which would cost more than the BPE merges.
                yield [
                    token.id
                    for token in model.tokenize(
                        piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer is guaranteed to split.

    It splits before the last whitespace character preceding a word, after that character unless it is a space (which
    attaches to the word), and between a letter or digit and a following punctuation mark.
    """
    is_last_whitespace = (
        marks(data, WHITE_SPACE)[:-1] & marks(data, _NON_SPACE_BYTES)[1:]
    )
    is_alnum, is_punct = (
        marks(data, chars.encode()) for chars in (ascii_letters + digits, punctuation)
    )
    is_boundary = (is_last_whitespace & ~marks(data, b" ")[:-1]) | (
        is_alnum[:-1] & is_punct[1:]
    )
    is_boundary[:-1] |= is_last_whitespace[1:]
    return is_boundary


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> Broadcast:
    """Broadcast an ``Encoder`` for a tokenizer file, so executors do not need a local copy.

    The broadcast size is determined by the vocabulary.
    """
    return broadcast_object(spark, Encoder(Path(tokenizer).read_text("utf-8"), end_id))


def to_id_blocks(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the token ids into a binary column of blocks with the given lengths."""
    buffers = [
        sizes_to_offsets(lengths) * ID_TYPE.itemsize,
        ids.astype(ID_TYPE, copy=False),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())
