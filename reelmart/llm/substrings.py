"""Substring deduplication on a compacted de Bruijn graph.

Each sequence of ``window`` words (a k-mer) is an edge from its first to its last ``window - 1`` words, so a document
is a walk. Edges shared by multiple documents are compacted into *unitigs*: paths that no walk enters or leaves midway.
A unitig's *source* is its first occurrence. Any later document that contains its first edge contains the whole
unitig, which is verified against a digest of the source words before anything is removed.

One row per k-mer would be several times the size of the corpus. As in BCALM 2 (Chikhi et al., 2016), consecutive
k-mers are grouped into *super-k-mers* (``stretch`` in the schemas) that share a minimizer, the smallest hash among
their shorter n-grams. A k-mer determines its minimizer, so:

* if a minimizer occurs in only one document, its k-mers are not repeated in any other;
* if all its super-k-mers are identical, each is already a non-branching path and remains a single *segment*;
* only the remaining super-k-mers are split into single-edge segments.

Keys are 64-bit hashes. A collision can leave a duplicate passage in place, but never removes an original one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    row_number,
    size,
    struct,
    transform,
    when,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import (
    elements,
    to_list_array,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from reelmart.llm.documents import document_key, join_document_results
from reelmart.llm.words import RollingHashes, Words
from reelmart.operators.skew import skew_join
from reelmart.storage.scratch import Scratch, materialize, releasing_shuffles

_SUPER_KMER_SCHEMA = (
    "array<struct<minimizer: bigint, stretch: bigint, start: int, edges: int>>"
)
_SEGMENT_SCHEMA = """array<struct<
    stretch: bigint, offset: int, last_id: bigint, segment: bigint, start: int, edges: int, entry: bigint, exit: bigint
>>"""
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; matching uses the original input. Adds ``n_words``,
    ``n_removed`` and the ``removed`` spans, with ``start`` and ``end`` as zero-based code point offsets into the
    original text. Whitespace following a removed span is also removed; everything else is unchanged.

    Every row is returned. A null text has no words and stays null. Duplicates within a document, or among rows with
    the same id, are kept. Rows with a null id are neither modified nor matched against.
    """
    require_at_least(1, window=window)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("doc"), "text"
    )
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        super_kmers = _find_shared_super_kmers(texts, window, scratch)
        sources = scratch.materialize(
            texts.join(_first_occurrences(super_kmers), "doc").distinct()
        )
        split_udf = make_text_udf(
            partial(_split_super_kmers, window=window), _SEGMENT_SCHEMA
        )
        segments = scratch.materialize(
            sources.select("doc", inline(split_udf("text", "stretches")))
        )
        unitigs = _with_digests(
            _compact(scratch.materialize(_find_repeated_segments(segments)), window),
            sources,
        )
        candidates = materialize(
            _find_removal_candidates(unitigs, segments, super_kmers)
        )

    def build_output_columns(candidate_spans: Column) -> dict[str, Column]:
        result = make_text_udf(_remove_verified_spans, _REMOVAL_SCHEMA)(
            "text", candidate_spans
        )
        stats = {name: result[name] for name in ("n_words", "n_removed", "removed")}
        return {"text": coalesce(result["text"], "text"), **stats}

    return join_document_results(docs, candidates, build_output_columns)


def _find_shared_super_kmers(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the super-k-mers whose minimizer occurs in multiple documents.

    ``varied`` is true if the minimizer has more than one distinct super-k-mer.
    """
    super_kmers_udf = make_text_udf(
        partial(_find_super_kmers, window=window), _SUPER_KMER_SCHEMA
    )
    with Scratch(texts.sparkSession) as temp_scratch:
        super_kmers = temp_scratch.materialize(
            texts.select("doc", inline(super_kmers_udf("text")))
        )
        minimizers = super_kmers.groupBy("minimizer").agg(
            (F.min("doc.doc_id") < F.max("doc.doc_id")).alias("shared"),
            (F.min("stretch") < F.max("stretch")).alias("varied"),
        )
        return scratch.materialize(
            skew_join(super_kmers, minimizers.filter("shared"), "minimizer").drop(
                "minimizer"
            )
        )


def _first_occurrences(stretches: DataFrame) -> DataFrame:
    """Group distinct super-k-mers by the ``doc`` they first occur in. Later copies only contribute to ``last_id``."""
    deduplicated = stretches.groupBy("stretch", "edges", "varied").agg(
        F.min(struct("doc", "start")).alias("first"),
        F.max("doc.doc_id").alias("last_id"),
    )
    super_kmer = struct("first.start", "edges", "stretch", "varied", "last_id")
    return deduplicated.groupBy("first.doc").agg(
        array_sort(collect_list(super_kmer)).alias("stretches")
    )


def _find_repeated_segments(segments: DataFrame) -> DataFrame:
    """Return the source of each segment found in multiple documents. ``entry`` or ``exit`` is null at a branch."""
    unique_links = [
        when(F.min(side) == F.max(side), F.min(side)).alias(side)
        for side in ("entry", "exit")
    ]
    graph = segments.groupBy("segment", "edges").agg(
        F.min(struct("doc", "start")).alias("source"),
        F.max("last_id").alias("last_id"),
        *unique_links
    )
    repeated = graph.filter(col("source.doc.doc_id") < col("last_id"))
    return repeated.select("segment", "edges", "source.*", "entry", "exit")


def _compact(repeated: DataFrame, window: int) -> DataFrame:
    """Merge segments into unitigs, each with its first ``segment`` and its ``start`` and ``words`` in the source.

    Two segments are merged if the only exit of one is the only entry of the other. Such segments always occur
    together, so they are also adjacent in their source ``doc``. There, the n-th segment without a predecessor and the
    n-th without a successor delimit the same path, which avoids the usual pointer-jumping passes.
    """

    def find_endpoints(side: str, opposite_side: str) -> DataFrame:
        neighbours = repeated.select("doc", col(opposite_side).alias(side))
        endpoints = repeated.join(neighbours, ["doc", side], "left_anti")
        return endpoints.withColumn(
            "path", row_number().over(Window.partitionBy("doc").orderBy("start"))
        )

    heads = find_endpoints("entry", "exit").select("doc", "path", "segment", "start")
    tails = find_endpoints("exit", "entry").select(
        "doc", "path", (col("start") + col("edges") + window - 1).alias("stop")
    )
    return heads.join(tails, ["doc", "path"]).withColumn(
        "words", col("stop") - col("start")
    )


def _with_digests(unitigs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``digest`` of each unitig's words, read from its source document."""
    unitigs_by_doc = unitigs.groupBy("doc").agg(
        collect_list(struct("segment", "start", "words")).alias("unitig")
    )
    digests = make_text_udf(_digest_spans, "array<binary>")("text", "unitig").alias(
        "digest"
    )
    exploded = sources.join(unitigs_by_doc, "doc").select(
        "doc", inline(arrays_zip("unitig", digests))
    )
    return exploded.select(
        "unitig.segment", "unitig.words", "digest", col("doc.doc_id").alias("source_id")
    )


def _find_removal_candidates(
    unitigs: DataFrame, segments: DataFrame, stretches: DataFrame
) -> DataFrame:
    """Return, per ``doc``, the ``start``, ``words`` and ``digest`` of unitigs first seen in an earlier document."""
    heads = skew_join(
        segments.select("stretch", "offset", "segment"), unitigs, "segment"
    )
    unitig = struct("offset", "words", "digest", "source_id")
    grouped_heads = heads.groupBy("stretch").agg(collect_list(unitig).alias("heads"))
    duplicates = transform(
        F.filter("heads", lambda head: head.source_id < col("doc.doc_id")),
        lambda head: struct(
            (col("start") + head.offset).alias("start"), head.words, head.digest
        ),
    )
    candidates = (
        skew_join(stretches, grouped_heads, "stretch")
        .select("doc", duplicates.alias("claims"))
        .filter(size("claims") > 0)
    )
    return candidates.groupBy("doc").agg(flatten(collect_set("claims")))


class _KmerHashes:
    """Rolling word hashes over the concatenated texts, with a sentinel before, between and after them."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        self.hashes = RollingHashes(np.insert(words.hashes(), words.bounds, 1))
        self.origins = words.bounds[:-1] + np.arange(len(texts)) + 1
        self.counts = words.counts


def _find_super_kmers(texts: list[bytes], window: int) -> pa.Array:
    """Group each text's k-mers into super-k-mers, each hashed with one extra word of context on either side."""
    kmers = _KmerHashes(texts)
    minimizer_length = (window + 2) // 3
    starts = concat_ranges(kmers.origins, np.maximum(kmers.counts - window + 1, 0))
    minimizers = _sliding_minimum(
        kmers.hashes.sliding(minimizer_length), window - minimizer_length + 1
    )[starts]
    is_start = np.diff(starts, prepend=-1) > 1
    is_start[1:] |= minimizers[1:] != minimizers[:-1]
    edges = np.diff(np.flatnonzero(is_start), append=len(starts))
    starts = starts[is_start]
    text_idx = np.searchsorted(kmers.origins, starts, "right") - 1
    super_kmers = to_struct_array(
        minimizer=minimizers[is_start],
        stretch=kmers.hashes.between(starts - 1, starts + edges + window),
        start=starts - kmers.origins[text_idx],
        edges=edges,
    )
    return to_list_array(super_kmers, text_idx, len(texts))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_super_kmers(
    texts: list[bytes], stretches: pa.Array, window: int
) -> pa.Array:
    """Split super-k-mers into segments. ``entry`` and ``exit`` hash each end node with its two adjacent edges."""
    kmers = _KmerHashes(texts)
    text_idx, stretches = elements(stretches)
    first_word, edges, hashes, varied, last_id = (
        field.to_numpy(zero_copy_only=False) for field in stretches.flatten()
    )
    counts = np.where(varied, edges, 1)
    parent_idx = np.repeat(np.arange(len(text_idx)), counts)
    offset = concat_ranges(np.zeros_like(text_idx), counts)
    text_idx = text_idx[parent_idx]
    start = first_word[parent_idx] + offset
    edges = (edges // counts)[parent_idx]
    abs_start = kmers.origins[text_idx] + start
    abs_end = abs_start + edges + window - 1
    segments = to_struct_array(
        stretch=hashes[parent_idx],
        offset=offset,
        last_id=last_id[parent_idx],
        segment=kmers.hashes.between(abs_start, abs_end),
        start=start,
        edges=edges,
        entry=kmers.hashes.between(abs_start - 1, abs_start + window),
        exit=kmers.hashes.between(abs_end - window, abs_end + 1),
    )
    return to_list_array(segments, text_idx, len(texts))


def _compute_digests(
    words: Words, text: np.ndarray, spans: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each span's start and stop word indices and a 128-bit digest of its exact words."""
    word_starts = words.bounds[text] + spans.field("start").to_numpy()
    word_stops = np.minimum(
        word_starts + spans.field("words").to_numpy(), words.bounds[text + 1]
    )
    buffer, offsets = words.spaced()
    digests = [
        xxhash.xxh3_128_digest(buffer[a:b])
        for a, b in zip(offsets[word_starts].tolist(), offsets[word_stops].tolist())
    ]
    return word_starts, word_stops, pa.array(digests, pa.binary())


def _digest_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    text_idx, spans = elements(spans)
    return to_list_array(
        _compute_digests(Words(texts), text_idx, spans)[2], text_idx, len(texts)
    )


def _remove_verified_spans(texts: list[bytes], claims: pa.Array) -> pa.Array:
    """Remove candidate spans whose digest matches their source. The returned ``text`` is null if unchanged."""
    words = Words(texts)
    text_idx, claims = elements(claims)
    word_starts, word_stops, digests = _compute_digests(words, text_idx, claims)
    verified = pc.equal(digests, claims.field("digest")).to_numpy(zero_copy_only=False)
    word_starts, word_stops = words.merge_runs(
        word_starts[verified], word_stops[verified]
    )
    text_idx = words.text_of(word_starts)

    keep_mask = np.ones(len(words.data), bool)
    byte_stops = np.minimum(
        np.append(words.starts, len(keep_mask))[word_stops],
        words.text_starts[text_idx + 1] - 1,
    )
    for start, stop in zip(words.starts[word_starts].tolist(), byte_stops.tolist()):
        keep_mask[start:stop] = False
    cleaned_texts = [None] * len(texts)
    data = np.frombuffer(words.data, np.uint8)
    for row in set(text_idx.tolist()):
        text_slice = slice(words.text_starts[row], words.text_starts[row + 1] - 1)
        cleaned_texts[row] = data[text_slice][keep_mask[text_slice]].tobytes()

    starts, ends = words.character_spans(word_starts, word_stops)
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, word_stops - word_starts, len(texts)).astype(
            np.int64
        ),
        removed=to_list_array(
            to_struct_array(start=starts, end=ends), text_idx, len(texts)
        ),
    )
