"""Tests for vectorized batch processing of text columns. All texts are randomly generated."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import decontamination, language, quality, substrings
from reelmart.llm.batches import slice_by_bytes
from reelmart.llm.toxicity import ToxicityModel
from reelmart.llm.words import RollingHashes, Words

TEXTS = st.lists(
    st.sampled_from([*"ab \n\t.!é😀\0", "a" * 23, "b" * 24]), max_size=25
).map("".join)


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words([text.encode() for text in texts])
    matches = [m for text in texts for m in re.finditer(r"\S+", text)]
    indices = np.arange(len(words))
    expected_words = [match[0] for match in matches]
    assert list(zip(*words.character_spans(indices, indices + 1))) == [
        match.span() for match in matches
    ]
    assert words.spaced()[0].decode() == " ".join(["", *expected_words, ""])
    bigrams = list(zip(expected_words, expected_words[1:]))
    hashes = RollingHashes(words.hashes()).sliding(2).tolist()
    assert [hashes.index(value) for value in hashes] == [
        bigrams.index(bigram) for bigram in bigrams
    ]


@pytest.mark.parametrize(
    "function",
    [
        quality._compute_statistics,
        partial(ToxicityModel({"<ab>": 9.0}, -5.0)._findings, threshold=0.3),
        language._Compressors([b" ab ba ", b" aaaa "]).compare,
        decontamination._Matcher([("1", b"a b"), ("2", b"b")], window=13).scan,
        partial(substrings._find_super_kmers, window=3),
    ],
)
@settings(deadline=None, max_examples=30)
@given(texts=st.lists(TEXTS, max_size=4))
def test_batched_results_match_per_text_results(function, texts):
    batch = [b"", *(text.encode() for text in texts)]
    assert function(batch).equals(pa.concat_arrays(function([text]) for text in batch))


def test_slices_cover_batch_and_exceed_byte_limit_by_at_most_one_text():
    sizes = [3, 0, 4, 50, 1, 1, 9, 9, 0]
    chunks = [
        sizes[batch_slice]
        for batch_slice in slice_by_bytes(pa.array([b"x" * size for size in sizes]), 10)
    ]
    assert sum(chunks, []) == sizes and all(
        sum(chunk) - max(chunk) < 10 for chunk in chunks
    )
