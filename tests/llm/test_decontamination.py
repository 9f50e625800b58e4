import random
import re

import pytest

from reelmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)
from tests.support import assert_rows_equal, capture_executed_plan

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    words, hit_positions, matched_ids = words_of(text), set(), set()
    for item_id, *fields in items:
        for field_words in filter(None, map(words_of, fields)):
            ngram_size = min(len(field_words), 13)
            ngrams = {
                field_words[i : i + ngram_size]
                for i in range(len(field_words) - ngram_size + 1)
            }
            for i in (
                i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
            ):
                hit_positions |= set(range(i, i + ngram_size))
                matched_ids |= {item_id} - {None}
    offsets = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    runs = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i for i in hit_positions if i + 1 not in hit_positions),
    )
    spans = [
        {
            "first_word": a,
            "end_word": b + 1,
            "start": offsets[a][0],
            "end": offsets[b][1],
        }
        for a, b in runs
    ]
    return (
        len(words),
        spans,
        sorted(map(str, matched_ids)),
        len(hit_positions),
        0 < 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 19, 700], ids=["one automaton", "in parts"]
)
def test_hits_and_offsets_match_brute_force(spark, automaton_bytes):
    rng = random.Random(8)
    questions = [random_words(rng, length) for length in (12, 13, 14, 30, 30, 40, 60)]
    items = [
        (item_id, " ".join(words), None) for item_id, words in enumerate(questions, 8)
    ]
    items += [
        (1, "?!", "Forty-two É"),
        (None, "no id", ""),
        (2, " ".join(questions[6][20:45]), None),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "FORTY, two_É!",
        "forty two é",
        "unforty two É",
        "no",
        "id",
        "no id " + "filler " * 20_000,
    ]
    for _ in range(60):
        excerpts = [
            words[rng.randrange(20) :][: rng.randint(10, 35)]
            for words in rng.choices(questions, k=3)
        ]
        words = [*random_words(rng, rng.choice([0, 5, 300])), *sum(excerpts, [])]
        texts.append(
            "".join(word.title() + rng.choice([" ", ", ", "\n-"]) for word in words)
        )
    benchmark_df = spark.createDataFrame(
        items, "item_id bigint, question string, answer string"
    )
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    fields = ["question", "answer"]
    actual_df = find_contamination(
        documents(spark, rows), benchmark_df, fields, automaton_bytes=automaton_bytes
    )
    assert_rows_equal(
        actual_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES, *brute_force_overlap(row[1], items))
            for row in rows
        ],
    )


def test_drops_documents_at_five_percent_overlap_in_one_scan_without_shuffle(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "Zanzibar")], "item_id bigint, text string"
    )
    rows = [
        (1, "zanzibar" + " filler" * 19),
        (2, "zanzibar" + " filler" * 20),
        (3, None),
        (3, None),
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark_df)
    assert_rows_equal(clean_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[1:]])
    assert re.findall("Exchange|ArrowEvalPython", capture_executed_plan(clean_df)) == [
        "ArrowEvalPython"
    ]
    assert drop_contaminated(documents(spark, rows), benchmark_df.limit(0)).count() == 4
