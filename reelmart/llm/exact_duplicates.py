"""Multi-stage exact deduplication using only built-in DataFrame functions.

Duplicate candidates are narrowed down by text length, then by prefix hash. Only the remaining candidates are reread
to compute a SHA-256 of their full content. Duplicates are identified without shuffling any text.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    sha2,
    shiftright,
    struct,
    xxhash64,
)

from reelmart.arguments import require_at_least
from reelmart.llm.documents import document_key, select_documents_by_key
from reelmart.llm.words import WHITE_SPACE
from reelmart.operators.skew import skew_join
from reelmart.storage.scratch import materialize

_BLOCKING_KEYS = ["length", "prefix_hash"]
# Maximum size of the broadcast bitmap filter, in 64-bit words.
_BITMAP_WORDS = 1 << 21


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE.decode(), text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefix: int = 64,
) -> DataFrame:
    """Group duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``identity`` for each row.

    Texts are duplicates if they are equal after ``normalise``, with null treated as empty. Each group retains the row
    whose original text has the most code points, breaking ties by lowest ``doc_id`` (nulls last). Identical rows are
    counted separately, and exactly one row per group is marked ``kept``. ``identity`` is the row's ``document_key``.
    ``prefix`` is the number of leading characters hashed in the second stage.
    """
    require_at_least(1, prefix=prefix)

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        """Build the keys for all three stages. Column pruning skips the keys that a stage does not select."""
        text = coalesce("text", lit(""))
        return df.select(
            document_key().alias("identity"),
            text.alias("text"),
            normalise(text).alias("content"),
        ).select(
            "identity",
            length("text").alias("code_points"),
            octet_length("content").alias("length"),
            xxhash64(left("content", lit(prefix))).alias("prefix_hash"),
            sha2("content", 256).alias("digest"),
        )

    fingerprints = materialize(
        compute_fingerprints(docs).select("identity", *_BLOCKING_KEYS)
    )
    same_length = skew_join(
        fingerprints,
        _find_duplicate_keys(fingerprints, ["length"]),
        "length",
        "left_semi",
    )
    duplicate_keys = materialize(_find_duplicate_keys(same_length, _BLOCKING_KEYS))
    unique_docs = skew_join(fingerprints, duplicate_keys, _BLOCKING_KEYS, "left_anti")

    doc_id = col("identity.doc_id")
    candidate_docs = _prefilter_by_bitmap(
        docs,
        skew_join(fingerprints, duplicate_keys, _BLOCKING_KEYS, "left_semi").select(
            doc_id
        ),
    )
    sort_keys = [
        -col("code_points"),
        doc_id.isNull(),
        doc_id,
        "identity.version",
        monotonically_increasing_id(),
    ]
    hashed = skew_join(
        compute_fingerprints(candidate_docs), duplicate_keys, _BLOCKING_KEYS
    )
    hashed = materialize(
        hashed.select("identity", "digest", struct(*sort_keys).alias("precedence"))
    )

    groups = hashed.groupBy("digest").agg(
        F.min("precedence").alias("winner"), count("*").alias("group_size")
    )
    candidate_results = skew_join(hashed, groups, "digest").select(
        doc_id,
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("precedence") == col("winner")).alias("kept"),
        "identity",
    )
    return candidate_results.union(
        unique_docs.select(doc_id, doc_id, lit(1).cast("bigint"), lit(True), "identity")
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate using ``find_exact_duplicates`` with the given options, leaving the retained rows unchanged."""
    return select_documents_by_key(
        docs, find_exact_duplicates(docs, **options).filter("kept").select("identity")
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)


def _prefilter_by_bitmap(docs: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Filter to documents whose ``doc_id`` may be in ``candidate_ids``, using a broadcast bitmap to avoid a shuffle.

    The false positive rate is about 1% for a million IDs and nearly 100% for a billion. Each false positive costs an
    extra hash, which is still cheaper than shuffling its text, and is later removed by an exact join.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_index = pmod(shiftright(id_hash, 6), _BITMAP_WORDS).alias("word")
    bit_index = pmod(id_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = candidate_ids.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    return (
        docs.select("doc_id", "text", word_index)
        .join(broadcast(bitmap), "word")
        .filter(getbit("bits", bit_index) == 1)
    )
