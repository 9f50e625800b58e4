import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, sha2, when

from reelmart.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents
from tests.support import assert_rows_equal, capture_executed_plan

LONG_TEXT = "word " * 50_000
# Each case is (input row, ID retained for its duplicate group, group size, whether this row is kept).
CASES = [
    ((5, "a b c"), 7, 3, False),
    ((7, "a\tb\r\nc"), 7, 3, True),
    ((6, "abc"), 7, 3, False),
    ((9, "é é"), 8, 2, False),
    ((8, "éé\v"), 8, 2, True),
    ((10, "é\xa0é"), 10, 1, True),
    ((11, None), 13, 3, False),
    ((12, ""), 13, 3, False),
    ((13, "\f"), 13, 3, True),
    ((14, LONG_TEXT + "x"), 14, 2, True),
    ((15, LONG_TEXT + "y"), 15, 1, True),
    ((2**40, LONG_TEXT + "x"), 14, 2, False),
    ((16, "twice"), 16, 3, True),
    ((16, "twice"), 16, 3, False),
    ((None, "twice"), 16, 3, False),
    ((16, "same id"), 16, 1, True),
    ((None, "no id at all"), None, 1, True),
    ((17, "ABC"), 17, 1, True),
]


def test_keeps_longest_text_then_lowest_id_without_python_udfs(spark, many_partitions):
    decisions_df = find_exact_duplicates(
        documents(spark, [case[0] for case in CASES])
    ).drop("identity")
    assert_rows_equal(
        decisions_df, [(doc_id, *decision) for (doc_id, _), *decision in CASES]
    )
    assert not re.search("Python|Pandas|Arrow", capture_executed_plan(decisions_df))


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, [case[0] for case in CASES])
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        deduplicated_df,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row, _, _, is_kept in CASES if is_kept],
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    original_sha2 = sha2

    def guarded_sha2(column, num_bits):
        return when(
            col(column).startswith("same"), original_sha2(column, num_bits)
        ).otherwise(raise_error("hashed"))

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    texts = [
        "same start A",
        "same start B",
        "same start A",
        "other start",
        "another length",
    ]
    decisions_df = find_exact_duplicates(documents(spark, enumerate(texts)), prefix=4)
    assert_rows_equal(
        decisions_df.select("doc_id", "keep_id"),
        [(0, 0), (1, 1), (2, 0), (3, 3), (4, 4)],
    )
