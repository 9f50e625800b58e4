import random
import re

import pyarrow as pa
import pytest
import xxhash

from reelmart.llm import substrings
from reelmart.llm.substrings import remove_repeated_spans
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)
from tests.support import assert_rows_equal, to_row_tuples

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    expected = []
    for doc_id, words in tokenized_docs:
        starts = [] if doc_id is None else range(len(words) - window + 1)
        repeat_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return expected


def make_overlapping_documents(window: int) -> list[tuple]:
    """Splice documents from each other and from periodic text so their k-mer paths branch and merge in many ways."""
    rng = random.Random(window)
    texts = [
        random_words(rng, 8 * window),
        ["la"] * 3 * window,
        ["tic", "tac", "toe"] * window,
    ]
    for _ in range(120):
        spliced_words = []
        for source in rng.choices(texts, k=rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(len(source) + 1)])
            spliced_words += source[
                start : start + rng.choice([window - 1, window, window + 1, 4 * window])
            ]
            spliced_words += random_words(rng, rng.choice([0, 0, 1, window]))
        texts.append(spliced_words)
    texts += [*texts[:9], *texts[:3], random_words(rng, 40_000) + texts[0]]
    rng.shuffle(texts)
    joined_texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    return [
        *enumerate(joined_texts, -5),
        (3, joined_texts[8]),
        (3, joined_texts[40]),
        (None, joined_texts[0]),
        (2**62, joined_texts[1]),
    ]


@pytest.mark.parametrize("window", [2, 50])
def test_removed_words_match_brute_force(spark, many_partitions, window):
    rows = make_overlapping_documents(window)
    cleaned_rows = remove_repeated_spans(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, WORD_PATTERN.findall(row.text or ""))
        for row in cleaned_rows
    ]
    assert_rows_equal(actual, brute_force_repeated_spans(rows, window))
    assert all(
        row[name] == name for row in cleaned_rows for name in CONFLICTING_COLUMN_NAMES
    )


def test_repeated_passage_compacts_to_one_unitig_and_removal_preserves_layout(
    spark, monkeypatch
):
    passage = " ".join(f"w{i}" for i in range(300))
    original_compact = substrings._compact
    unitigs = []

    def spy_compact(repeated_df, window):
        unitigs.extend(
            to_row_tuples(
                original_compact(repeated_df, window).select(
                    "doc.doc_id", "start", "words"
                )
            )
        )
        return original_compact(repeated_df, window)

    monkeypatch.setattr(substrings, "_compact", spy_compact)
    rows = [
        (0, None),
        (1, f"a b {passage}"),
        *((n, f"é{n}\n{passage}\n\nend{n} ") for n in range(10, 60)),
    ]
    cleaned_df = remove_repeated_spans(documents(spark, rows)).select(
        "doc_id", "text", "removed"
    )
    expected_trimmed = [
        (n, f"é{n}\nend{n} ", [{"start": 4, "end": 4 + len(passage)}])
        for n in range(10, 60)
    ]
    assert_rows_equal(cleaned_df, [(0, None, []), (*rows[1], []), *expected_trimmed])
    assert unitigs == [(1, 2, 300)]


def test_span_is_not_removed_on_digest_mismatch():
    candidate_spans = [
        {"start": 1, "words": 2, "digest": xxhash.xxh3_128_digest(b" b c")}
    ]
    results = substrings._remove_verified_spans(
        [b"a b\nc d", b"a b x d"], pa.array([candidate_spans, candidate_spans])
    )
    assert [
        (result["text"], result["n_removed"]) for result in results.to_pylist()
    ] == [("a d", 2), (None, 0)]
