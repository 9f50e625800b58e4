import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import tokens
from reelmart.llm.grammar import re_pair
from reelmart.llm.packing import (
    assemble_sequences,
    choose_packing_plan,
    minimum_slack_bins,
    pack_documents,
)
from reelmart.llm.token_store import TokenStore
from reelmart.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_prose,
)


def decode_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_memoized_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 2_000)
    monkeypatch.setattr(tokens, "_MEMO_SLOTS", 256)
    # Generate random text that exercises every kind of token boundary.
    fragments = [*"   \n\n\t\r\v\0\x1c\x7f\x85\xa0\u2003\u3000''sdta1.,!éíàß長😀"]
    fragments += ["'ll", "<|endoftext|>", "a" * 22, "the"]
    rng = random.Random(5)
    with open(get_tokenizer_path(name), encoding="utf-8") as file:
        encoder = Encoder(file.read(), end_id=2)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)
    ] + [""] * 100
    expected = reference_token_ids(texts, name)
    for start in range(0, len(texts), 100):
        ids, counts = encoder.encode(
            [text.encode() for text in texts[start : start + 100]]
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
        ] == expected[start : start + 100]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 70_000]), max_size=4), st.integers(1, 20)
        )
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_token_ids(repeats, data):
    ids = [2, *(token for phrase, count in repeats for token in phrase * count)]
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = re_pair(np.array(ids, np.uint32), least_uses=2)
    assert (
        grammar.expand(0, len(ids)).tolist() == ids
        and grammar.expand(start, stop).tolist() == ids[start:stop]
    )


def test_nested_rules_compress_repetitive_input():
    grammar = re_pair(np.array([7, 8, 9, 7, 8] * 1_000 + [5] * 3_000, np.uint32))
    assert (
        len(grammar.sequence) + 3 * len(grammar.left) < 120
        and grammar.lengths.max() > 300
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(1, 6)) for _ in range(150)),
        random_prose(rng, 1_000),
    ]
    return [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-2, " a" * 127),
        (-1, " a" * 128),
        *enumerate(texts),
    ]


def test_token_store_round_trips_documents_and_supports_range_reads(
    spark, tmp_path, many_partitions, rows
):
    store = TokenStore(spark, str(tmp_path / "the store"))
    expected = reference_token_ids(text for _, text in rows)
    store.write(
        documents(spark, rows[::-1]), get_tokenizer_path(), end_id=2, shard_bytes=3_000
    )
    stream = sum(expected, [])
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    stored_rows = [
        (*row[:3], decode_token_ids(row.ids))
        for row in sorted(store.documents().collect(), key=lambda row: row.start)
    ]
    assert stored_rows == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, expected)
    ]
    assert sorted(
        (row.doc_id, decode_token_ids(row.ids))
        for row in store.documents(40, 42).collect()
    ) == [
        (doc_id, ids)
        for (doc_id, _), ids in zip(rows, expected)
        if doc_id in (40, 41, 42)
    ]
    for start, stop in (
        (3_001, 12_345),
        (len(stream) - 1, len(stream) + 9),
        (len(stream), len(stream) + 9),
    ):
        assert (
            decode_token_ids(
                b"".join(
                    row.ids for row in sorted(store.between(start, stop).collect())
                )
            )
            == stream[start:stop]
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_minimizes_slack_over_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in minimum_slack_bins(dict(remaining), 30):
        for _ in range(repeats):
            pieces = list(remaining.elements())
            subset_sums = {
                sum(subset)
                for count in range(len(pieces))
                for subset in combinations(pieces, count + 1)
            }
            assert Counter(pattern) <= remaining
            assert sum(Counter(pattern).elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= Counter(pattern)
    assert not remaining


def test_packing_plan_beats_greedy_and_does_not_grow_with_corpus_size():
    assert choose_packing_plan({3: 2, 2: 4}, 7) == [({3: 1, 2: 2}, 2)]
    histogram = {length: 10**12 // (length + 40) for length in range(1, 256)}
    plan = choose_packing_plan(histogram, 256)
    assert len(plan) < 4 * 256
    assert sum(repeats for _, repeats in plan) == -(
        -sum(length * n for length, n in histogram.items()) // 256
    )


@pytest.mark.parametrize("shortest, longest", [(1, 1_023), (200, 520)])
def test_packing_plan_uses_no_more_bins_than_best_fit_decreasing(shortest, longest):
    lengths = random.Random(7).choices(range(shortest, longest), k=500)
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (
                free_capacities.pop(best_fit_index)
                if best_fit_index < len(free_capacities)
                else 1_024
            )
            - length,
        )
    bins = [
        Counter(pattern)
        for pattern, repeats in choose_packing_plan(Counter(lengths), 1_024)
        for _ in range(repeats)
    ]
    assert (
        sum(bins, Counter()) == Counter(lengths)
        and max(sum(bin_counts.elements()) for bin_counts in bins) <= 1_024
    )
    assert len(bins) <= len(free_capacities)


def test_packed_pieces_reconstruct_documents_and_fill_sequences_without_gaps(
    spark, many_partitions, rows
):
    expected = []
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(), end_id=2, capacity=128
    )
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        boundaries = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        expected += [
            (doc_id, n, a, b - a, tuple(ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    sequences = defaultdict(bytes)
    assert Counter(
        (*piece[:4], tuple(decode_token_ids(piece.ids))) for piece in pieces
    ) == Counter(expected)
    for piece in pieces:
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and piece.offset + piece.length <= 128
        )
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= 1.02 * sum(piece.length for piece in pieces) / 128
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
