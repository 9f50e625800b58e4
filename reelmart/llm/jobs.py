"""Jobs that run each operator on a folder of tables and return one result row per document, page or piece.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<name>.parquet``. Long
outputs are reported as digests. One fold, marked ``held_out``, is excluded from the training labels so that it can be
used to measure classifier accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from reelmart.llm.archive_reader import (
    list_packages,
    read_indexes,
    read_records,
    resolve_revisits,
)
from reelmart.llm.archive_writer import write_archives
from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import document_key
from reelmart.llm.exact_duplicates import find_exact_duplicates, without_white_space
from reelmart.llm.language import UNDETERMINED, fit_languages
from reelmart.llm.near_duplicates import cluster_near_duplicates
from reelmart.llm.packing import pack_documents
from reelmart.llm.quality import QualityModel, document_statistics, fit_quality
from reelmart.llm.substrings import remove_repeated_spans
from reelmart.llm.token_store import TokenStore
from reelmart.llm.tokens import get_tokenizer_path
from reelmart.llm.toxicity import fit_toxicity
from reelmart.operators.skew import repartition_small_scan
from reelmart.storage.scratch import materialize, new_temporary_path

END_ID = 2
# (number of folds, index of the held-out fold)
_TOXICITY_FOLDS = (4, 2)
_QUALITY_FOLDS = (3, 1)
_LANGUAGE_FOLDS = (3, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def _training_labels(
    df: DataFrame, label_column: str, folds: tuple[int, int]
) -> DataFrame:
    return df.filter(~_is_held_out(*folds)).select(
        "doc_id", col(label_column).alias("label")
    )


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label (threshold 0.3) and ``offending`` sentences."""
    labels = _training_labels(table(spark, folder, "labels"), "toxic", _TOXICITY_FOLDS)
    scored = fit_toxicity(table(spark, folder, "documents"), labels).score(
        _read_documents(spark, folder)
    )
    return scored.select(
        "doc_id",
        _is_held_out(*_TOXICITY_FOLDS),
        "score",
        _predict_label(0.3),
        "offending",
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 50-word spans and return word counts and the SHA-256 of the remaining words joined by spaces."""
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    cleaned = remove_repeated_spans(_read_documents(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate ``class_id`` and ``kept`` flag at a weighted Jaccard threshold of 0.8."""
    return cluster_near_duplicates(table(spark, folder, "documents"))


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write a ``TokenStore`` and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids."""
    store = TokenStore(spark, output or new_temporary_path(spark))
    store.write(
        table(spark, folder, "documents"), tokenizer or get_tokenizer_path(), END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pack_with_checksums(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its ``ids`` and their CRC-32."""
    pieces = pack_documents(
        repartition_small_scan(docs), tokenizer or get_tokenizer_path(), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return pack_with_checksums(table(spark, folder, "documents"), tokenizer).drop("ids")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the pages and read back each one's payload size and digest, and the page that a revisit ``refers_to``."""
    output = output or new_temporary_path(spark)
    write_archives(repartition_small_scan(table(spark, folder, "pages")), output)
    page_id_or_error = when(col("error").isNull(), col("page_id")).otherwise(
        raise_error(col("error"))
    )
    records = read_records(read_indexes(list_packages(spark, output))).select(
        page_id_or_error.cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _read_document_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return _read_documents(spark, folder).select(
        "doc_id", document_statistics("text").alias("statistics")
    )


def train_quality_model(
    spark: SparkSession, folder: str, doc_stats: DataFrame | None = None
) -> QualityModel:
    """Train the quality classifier on the folder's labelled documents, using precomputed ``doc_stats`` if given."""
    labels = _training_labels(table(spark, folder, "labels"), "quality", _QUALITY_FOLDS)
    return fit_quality(doc_stats or _read_document_statistics(spark, folder), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label (threshold 0.5)."""
    doc_stats = materialize(_read_document_statistics(spark, folder))
    scored = doc_stats.withColumn(
        "score", train_quality_model(spark, folder, doc_stats).probability("statistics")
    )
    return scored.select(
        "doc_id", _is_held_out(*_QUALITY_FOLDS), "score", _predict_label(0.5)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    return find_contamination(
        _read_documents(spark, folder), table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents exact deduplication keeps, ignoring whitespace, with the SHA-256 of the compared text."""
    docs = table(spark, folder, "documents")
    digest = sha2(without_white_space(coalesce("text", lit(""))), 256)
    digests = docs.select(
        document_key().alias("identity"), digest.alias("text_sha256")
    ).distinct()
    return find_exact_duplicates(docs).join(digests, "identity").drop("identity")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's closest language (``lang_pred``), its ``score`` and whether the margin is ``decisive``."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs, _training_labels(docs, "lang", _LANGUAGE_FOLDS))
    return model.identify(_read_documents(spark, folder)).select(
        "doc_id",
        _is_held_out(*_LANGUAGE_FOLDS),
        col("closest").alias("lang_pred"),
        "score",
        (col("language") != UNDETERMINED).alias("decisive"),
    )
