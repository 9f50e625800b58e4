"""Helpers for building document keys, joining results back to documents and drawing size-limited training samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    min_by,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from reelmart.arguments import require_at_least
from reelmart.storage.scratch import materialize

# Together with the per-label limits, this caps the size of a sample and of the tables broadcast during sampling.
_MAX_LABELS = 2_000


def document_key() -> Column:
    """Return a non-null join key that also distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("version")
    )


def _unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``derive_columns`` builds from each result.

    ``results`` has two columns: a unique ``document_key`` and the result. Unmatched documents get a null result.
    """
    key_col = _unique_column_name(docs, "_doc")
    result_col = _unique_column_name(docs, "_finding")
    joined = docs.withColumn(key_col, document_key()).join(
        results.toDF(key_col, result_col), key_col, "left"
    )
    return joined.withColumns(derive_columns(col(result_col))).drop(key_col, result_col)


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per ``document_key`` in the single-column ``keys``, breaking ties by lowest row hash."""
    key_col = _unique_column_name(docs, "_doc")
    matched = docs.select(document_key().alias(key_col), struct("*").alias("row")).join(
        keys.toDF(key_col), key_col, "left_semi"
    )
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    return (
        matched.groupBy(key_col)
        .agg(min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, size: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents and ``size`` bytes per label, returning ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; null labels and empty texts are excluded. Documents are selected
    in text hash order, so the sample is deterministic and deduplicated within each label. Documents that would use a
    large fraction of ``size`` are considered last and included only if they fit in the remaining byte budget.
    """
    require_at_least(1, rows=max_rows, size=size)
    text_hash = xxhash64("text").alias("draw")
    fingerprints = docs.select("doc_id", text_hash, octet_length("text").alias("size"))
    eligible = fingerprints.filter(col("size").between(1, size)).join(
        labels.select("doc_id", "label"), "doc_id"
    )
    deduplicated = materialize(
        eligible.dropna(subset="label").select("label", "draw", "size").distinct()
    )
    label_counts = materialize(deduplicated.groupBy("label").count())
    if label_counts.count() > _MAX_LABELS:
        raise ValueError(f"there are more than {_MAX_LABELS} different labels")

    # Hashes are uniform, so this prefilter leaves about 2 * max_rows rows to sort per label, regardless of skew.
    hash_fraction = col("draw") / 2.0**64 + 0.5
    candidates = deduplicated.join(broadcast(label_counts), "label").filter(
        hash_fraction * col("count") <= 2 * max_rows + 50
    )
    window = Window.partitionBy("label").orderBy(col("size") > size // 16, "draw")
    within_limits = (row_number().over(window) <= max_rows) & (
        F.sum("size").over(window) <= size
    )
    sampled = (
        candidates.withColumn("fits", within_limits)
        .filter("fits")
        .select("draw", "label")
    )
    return (
        docs.select(text_hash, "text")
        .join(broadcast(sampled), "draw")
        .select("label", "text")
        .distinct()
    )
