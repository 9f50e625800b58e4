"""Benchmark decontamination using an Aho-Corasick automaton to match all benchmark n-grams in a single scan.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Benchmark items and
documents are normalised to words separated by single spaces, so matching ignores ASCII case and punctuation.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import (
    to_list_array,
    broadcast_object,
    to_struct_array,
    text_bytes,
    make_text_udf,
)
from reelmart.llm.documents import document_key, join_document_results
from reelmart.llm.words import ASCII_SEPARATORS, Words
from reelmart.operators.combine import union_all
from reelmart.storage.scratch import materialize

_MATCH_SCHEMA = "n_words bigint, spans array<struct<first_word: int, end_word: int, start: int, end: int>>, items array<string>"


class _Matcher:
    """N-gram matcher for benchmark items. The automaton is far larger than the items, so each worker builds its own."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self._items, self._window = items, window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each n-gram (its bytes decoded as Latin-1) to its word count and source item IDs."""
        words = Words([text.lower() for _, text in self._items], ASCII_SEPARATORS)
        normalised, space_offsets = words.spaced()
        ids_by_ngram = defaultdict(set)
        for (item_id, _), first_word, word_count in zip(
            self._items, words.bounds.tolist(), words.counts.tolist()
        ):
            if length := min(word_count, self._window):
                for start in range(first_word, first_word + word_count - length + 1):
                    ids_by_ngram[
                        normalised[
                            space_offsets[start] : space_offsets[start + length] + 1
                        ],
                        length,
                    ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, length), item_ids in ids_by_ngram.items():
            automaton.add_word(
                pattern.decode("latin-1"), (length, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return the word count, matched spans and matched item IDs for each text."""
        words = Words([text.lower() for text in texts], ASCII_SEPARATORS)
        normalised, space_offsets = words.spaced()
        text_offsets = space_offsets[words.bounds].tolist()
        ends, lengths, matched_ids = [], [], []
        for start, stop in zip(text_offsets, text_offsets[1:]):
            item_id_sets = set()
            if self._automaton:
                for end, (length, item_ids) in self._automaton.iter(
                    normalised[start : stop + 1].decode("latin-1")
                ):
                    ends.append(start + end)
                    lengths.append(length)
                    item_id_sets.add(item_ids)
            matched_ids.append(sorted(set().union(*item_id_sets)))
        end_words = np.searchsorted(space_offsets, ends)
        first_words, end_words = words.merge_runs(
            end_words - np.array(lengths, int), end_words
        )
        text_indices, (starts, ends) = words.text_of(
            first_words
        ), words.character_spans(first_words, end_words)
        word_offsets = words.bounds[text_indices]
        spans = to_struct_array(
            first_word=first_words - word_offsets,
            end_word=end_words - word_offsets,
            start=starts,
            end=ends,
        )
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(spans, text_indices, len(texts)),
            items=pa.array(matched_ids, pa.list_(pa.string())),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    automaton_bytes: int = 1 << 19,
) -> DataFrame:
    """Detect benchmark overlap, adding ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` columns.

    ``benchmark`` has an ``item_id`` and the text columns named in ``fields``, such as a question and an answer. Each
    field is split into n-grams of ``window`` words. Shorter fields are matched whole, and fields that are null or have
    no words are skipped.

    ``spans`` holds the merged matches, both as word offsets (``first_word``, ``end_word``) and as code point offsets
    into the original text (``start``, ``end``), all zero-based and end-exclusive. ``n_hit`` is the number of matched
    words. A row is ``contaminated`` if ``n_hit`` is positive and at least ``percent`` percent of its word count.
    ``item_ids`` lists the matched items as sorted, distinct strings; items with a null ID are matched but not listed.
    Null text has no words.

    The automaton uses up to about 600 bytes of memory per byte of benchmark text. No shuffle is needed if the
    benchmark fits in ``automaton_bytes``. Larger benchmarks are matched in chunks of that size, with the same result.
    """
    require_at_least(1, window=window, automaton_bytes=automaton_bytes)

    def match_items(items: list[tuple[str | None, bytes]]) -> Column:
        matcher = broadcast_object(docs.sparkSession, _Matcher(items, window))
        return make_text_udf(lambda texts: matcher.value.scan(texts), _MATCH_SCHEMA)(
            "text"
        )

    def build_output_columns(
        n_words: Column, spans: Column, items: Column
    ) -> dict[str, Column]:
        n_hit = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end_word - span.first_word,
        )
        contaminated = (n_hit > 0) & (100 * n_hit >= percent * n_words)
        return {
            "n_words": n_words,
            "spans": spans,
            "item_ids": items,
            "n_hit": n_hit,
            "contaminated": contaminated,
        }

    chunk_matches = map(
        match_items, _chunk_benchmark(benchmark, fields, automaton_bytes)
    )
    partial_results = []
    matches = next(chunk_matches)
    for next_matches in chunk_matches:
        non_empty_matches = inline(
            F.filter(array(matches), lambda row: F.size(row.spans) > 0)
        )
        partial_results.append(
            materialize(docs.select(document_key().alias("doc"), non_empty_matches))
        )
        matches = next_matches
    if not partial_results:
        return docs.withColumns(
            build_output_columns(matches["n_words"], matches["spans"], matches["items"])
        )

    def merge_matches(previous_matches: Column) -> dict[str, Column]:
        all_matches = array_append(coalesce(previous_matches, array()), matches)
        items = array_sort(array_distinct(flatten(all_matches["items"])))
        return build_output_columns(
            matches["n_words"], _merge_spans(flatten(all_matches["spans"])), items
        )

    matches_by_doc = (
        union_all(partial_results)
        .groupBy("doc")
        .agg(collect_set(struct("n_words", "spans", "items")))
    )
    return join_document_results(docs, matches_by_doc, merge_matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` with the given options, leaving the others unchanged."""
    annotated = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], size: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in one or more chunks, each with at most ``size`` bytes of text or a single oversized field."""
    text_col = explode(array(*map(text_bytes, fields))).alias("text")
    texts = benchmark.select(col("item_id").cast("string"), text_col)
    chunk, chunk_bytes = [], 0
    for item_id, text in texts.filter(F.length("text") > 0).toLocalIterator():
        if chunk and chunk_bytes + len(text) > size:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge any that are overlapping or adjacent."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        with_last_extended = array_append(
            F.slice(merged, 1, F.size(merged) - 1), extended
        )
        return when(span.first_word <= last.end_word, with_last_extended).otherwise(
            array_append(merged, span)
        )

    return aggregate(array_sort(spans), F.slice(spans, 1, 0), merge_span)
