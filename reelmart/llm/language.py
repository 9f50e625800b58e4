"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from reelmart.llm.batches import (
    broadcast_object,
    to_struct_array,
    text_bytes,
    make_text_udf,
)
from reelmart.llm.documents import sample_per_label
from reelmart.llm.words import ASCII_SEPARATORS, Words

UNDETERMINED = "und"
# Compress in chunks of this size: in a long text, back-references to the text itself would outweigh any dictionary.
_CHUNK_BYTES = 1_024
# Softmax temperature: this many extra compressed bytes make a language less likely by a factor of e.
_BYTES_PER_NAT = 2.0
_COMPARISON_SCHEMA = "best int, score double, margin double"


def _normalise(texts: list[bytes]) -> list[bytes]:
    """Lowercase each text, drop ASCII digits and punctuation, and surround each word with single spaces."""
    lowercased = pc.utf8_lower(pa.array(texts, pa.large_string())).cast(
        pa.large_binary()
    )
    words = Words(lowercased.to_pylist(), ASCII_SEPARATORS + string.digits.encode())
    joined_words, space_offsets = words.spaced()
    text_offsets = space_offsets[words.bounds].tolist()
    return [
        joined_words[start : stop + 1]
        for start, stop in zip(text_offsets, text_offsets[1:])
    ]


class _Compressors:
    """One compressor per dictionary, built lazily on each worker because compressors cannot be pickled."""

    def __init__(self, dictionaries: Iterable[bytes]):
        self._dictionaries = list(dictionaries)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=18,
            hash_log=16,
            chain_log=16,
            search_log=3,
            min_match=4,
        )
        compressors = []
        for content in self._dictionaries:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        return compressors

    def compare(self, texts: list[bytes]) -> pa.Array:
        """Return the ``best`` dictionary's index, ``score`` and ``margin`` over the runner-up for each text."""
        chunks = [
            (row_index, text[start : start + _CHUNK_BYTES])
            for row_index, text in enumerate(_normalise(texts))
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        row_indices = [row_index for row_index, _ in chunks]
        chunk_sizes = (
            [len(compressor.compress(chunk)) for _, chunk in chunks]
            for compressor in self._compressors
        )
        compressed_sizes = np.stack(
            [np.bincount(row_indices, sizes) for sizes in chunk_sizes]
        )
        sorted_sizes = np.sort(compressed_sizes, axis=0)
        return to_struct_array(
            best=compressed_sizes.argmin(axis=0),
            score=1
            / np.exp((sorted_sizes[0] - sorted_sizes) / _BYTES_PER_NAT).sum(axis=0),
            margin=1
            - sorted_sizes[0] / (sorted_sizes[1] if len(sorted_sizes) > 1 else np.inf),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A zstandard raw-content dictionary for each language. Ties in compressed size go to the language listed first."""

    dictionaries: dict[str, bytes]

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Compress each row's full text with every dictionary and add four prediction columns, without a shuffle.

        ``closest`` is the language with the smallest compressed size and ``score`` is its softmax probability.
        ``margin`` is its relative size reduction over the runner-up. ``language`` is ``closest``, or ``und`` if the
        margin is below ``min_margin``. If the text is null or has no letters, or the model has no languages,
        ``language`` and ``closest`` are ``und``, and ``score`` and ``margin`` are 0.
        """
        languages = lit(list(self.dictionaries) or [UNDETERMINED])
        compressors = broadcast_object(
            docs.sparkSession, _Compressors(self.dictionaries.values() or [b" "])
        )
        result = make_text_udf(
            lambda texts: compressors.value.compare(texts), _COMPARISON_SCHEMA
        )("text")
        can_identify = col("text").rlike(r"\p{L}") & lit(bool(self.dictionaries))
        closest = languages[result["best"]]
        return docs.withColumns(
            {
                "language": when(
                    can_identify & (result["margin"] >= min_margin), closest
                ).otherwise(UNDETERMINED),
                "closest": when(can_identify, closest).otherwise(UNDETERMINED),
                "score": when(can_identify, result["score"]).otherwise(0.0),
                "margin": when(can_identify, result["margin"]).otherwise(0.0),
            }
        )


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1_000,
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 64 << 10,
) -> LanguageModel:
    """Build a dictionary for each non-null ``label`` in ``labels`` that has at least one document with text.

    Each dictionary is built from a sample of whole documents, capped at ``sample_rows`` and ``sample_bytes``, and holds
    the most frequent words that fit in ``dictionary_bytes``. This bounds the model size, since more than 2,000
    languages are rejected. Languages are ordered by descending number of labelled documents.
    """

    def build_for_label(sample: pa.Table) -> pa.Table:
        content = _build_dictionary(sample["text"].to_pylist(), dictionary_bytes)
        return pa.table({"label": sample["label"][:1], "content": [content]})

    labels = labels.select("doc_id", col("label").cast("string"))
    sample = sample_per_label(docs, labels, sample_rows, sample_bytes).withColumn(
        "text", text_bytes("text")
    )
    dictionaries = sample.groupBy("label").applyInArrow(
        build_for_label, "label string, content binary"
    )
    rows = dictionaries.join(
        labels.groupBy("label").agg(count("*").alias("documents")), "label"
    ).collect()
    return LanguageModel(
        {
            row.label: bytes(row.content)
            for row in sorted(rows, key=lambda r: (-r.documents, r.label))
        }
    )


def _build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Join the top words by document frequency. The most frequent go last, where matches are cheapest to encode."""
    doc_freq = Counter(word for text in _normalise(texts) for word in set(text.split()))
    return b" ".join(
        [b"", *sorted(doc_freq, key=lambda word: (doc_freq[word], word)), b""]
    )[-size:]
