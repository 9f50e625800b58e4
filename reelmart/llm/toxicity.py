"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their prefixes and suffixes. Sentence scores are combined by
noisy-or, ``1 - prod(1 - p)``, and only the combined score is fitted to the document labels. The fitted model can
therefore identify toxic sentences without sentence-level labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.llm.batches import (
    to_list_array,
    to_struct_array,
    text_bytes,
    make_text_udf,
)
from reelmart.llm.documents import sample_per_label
from reelmart.llm.words import ASCII_SEPARATORS, Words

_SENTENCE_ENDS = b".!?\n"
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚–—…¡¿"
# Prefix and suffix lengths, including the word boundary marker.
_BEGINNINGS, _ENDINGS = range(4, 11), range(5, 8)
_STEPS = 300
_LEARNING_RATE = 0.3
_HIDDEN_SHARE = 0.1
_INITIAL_WEIGHT, _INITIAL_BIAS = 2.5, -8.0
# Assumed probability that a text is labelled toxic even though none of its sentences is.
_LABEL_NOISE = 0.03
_RESULT_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


class _Sentences:
    """Sentence word ranges for a batch of texts, with the value of each feature type for each distinct word."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = Words(texts, ASCII_SEPARATORS)
        boundaries = np.unique(
            np.searchsorted(
                self.words.starts, np.flatnonzero(self.words.marks(_SENTENCE_ENDS))
            )
        )
        self.firsts = boundaries[:-1]
        self.stops = boundaries[1:]
        self.text = self.words.text_of(self.firsts)
        vocabulary, self.word_types = self.words.vocabulary()
        normalised = pc.utf8_trim(
            pc.utf8_lower(vocabulary.cast(pa.string())), _TYPOGRAPHIC_MARKS
        )
        delimited = pc.binary_join_element_wise("<", normalised, ">", "")
        word_lengths = pc.utf8_length(normalised)

        def mask_short_words(min_length: int) -> pa.Array:
            """Null out short words, so a word is never its own affix and a harmless one can be the stem of insults."""
            return pc.if_else(
                pc.greater_equal(word_lengths, min_length), delimited, None
            )

        self.features = [
            delimited,
            *(
                pc.utf8_slice_codeunits(mask_short_words(length), 0, length)
                for length in _BEGINNINGS
            ),
            *(
                pc.utf8_slice_codeunits(mask_short_words(length), -length)
                for length in _ENDINGS
            ),
        ]

    def occurrences(
        self, feature_names: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of the given features."""
        feature_names = pa.array(feature_names, pa.string())
        lookup = np.stack(
            [
                pc.index_in(values, feature_names).fill_null(-1).to_numpy()
                for values in self.features
            ],
            axis=1,
        )
        word_idx = np.flatnonzero((lookup >= 0).any(axis=1)[self.word_types])
        matches = lookup[self.word_types[word_idx]]
        rows, cols = np.nonzero(matches >= 0)
        return np.searchsorted(self.stops, word_idx, "right")[rows], matches[rows, cols]


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds are ``bias`` plus the weights of its features, such as ``<word>`` and ``<wor``."""

    weights: dict[str, float]
    bias: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Add each row's noisy-or ``score`` and the ``offending`` sentences that score at or above the threshold.

        Each has ``start`` and ``end`` as zero-based code point offsets, and its own ``score``. Sentences end at ``.``,
        ``!``, ``?`` or a line feed. Null texts and texts without words score 0. No shuffle is required.

        The bias gives even a harmless sentence a small probability of being toxic. These probabilities form the
        noisy-or *leak* term, which is capped below 3% so that length alone never makes a text toxic.
        """
        predictions = make_text_udf(
            partial(self._findings, threshold=sentence_threshold), _RESULT_SCHEMA
        )("text")
        return docs.withColumns(
            {"score": predictions["score"], "offending": predictions["offending"]}
        )

    def _findings(self, texts: list[bytes], threshold: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(list(self.weights))
        weights = np.fromiter(self.weights.values(), float)
        logits = self.bias + np.bincount(
            sentence_idx, weights[feature_idx], len(sentences.text)
        )
        baseline_hazard = np.logaddexp(0, self.bias)
        leaks = np.minimum(
            baseline_hazard * np.bincount(sentences.text, minlength=len(texts)),
            _LABEL_NOISE,
        )
        hazards = np.logaddexp(0, logits) - baseline_hazard
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= threshold)
        starts, ends = sentences.words.character_spans(
            sentences.firsts[flagged], sentences.stops[flagged]
        )
        return to_struct_array(
            score=1 - np.exp(-leaks - np.bincount(sentences.text, hazards, len(texts))),
            offending=to_list_array(
                to_struct_array(start=starts, end=ends, score=scores[flagged]),
                sentences.text[flagged],
                len(texts),
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 6 << 20,
    max_features: int = 2_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit the sentence model to the documents whose ``label`` in ``labels`` is 1 (toxic) or 0.

    Trains on at most ``sample_rows`` whole documents and ``sample_bytes`` per class, using the ``max_features``
    features most associated with toxic documents. Weights are non-negative, and an L1 ``penalty`` keeps only those
    needed to explain the labels. If either class is missing, the model has no features and scores every text 0.
    """
    sample = sample_per_label(
        docs, labels.filter(col("label").isin(0, 1)), sample_rows, sample_bytes
    )
    table = (
        sample.select("label", text_bytes("text").alias("text"))
        .toArrow()
        .sort_by("text")
    )
    return _fit(
        table["text"].to_pylist(), table["label"].to_numpy() == 1, max_features, penalty
    )


def _fit(
    texts: list[bytes], is_toxic: np.ndarray, max_features: int, penalty: float
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel({}, -np.inf)
    sentences = _Sentences(texts)
    feature_names = _select_features(sentences, is_toxic, max_features)
    *weights, bias = _maximise_likelihood(
        sentences, feature_names, is_toxic, penalty
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(feature_names, weights) if weight > 0},
        bias,
    )


def _select_features(
    sentences: _Sentences, is_toxic: np.ndarray, max_features: int
) -> list[str]:
    """Select the features most over-represented in toxic documents, ranked by a likelihood-ratio test."""
    text_idx = np.repeat(np.arange(len(is_toxic)), sentences.words.counts)
    prior = (is_toxic[text_idx].sum() + 1) / (len(text_idx) + 2)
    vocab_idx, text_idx = np.divmod(
        _distinct(sentences.word_types.astype(np.int64) * len(is_toxic) + text_idx),
        len(is_toxic),
    )
    ranked = []
    for values in sentences.features:
        encoded = values.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[vocab_idx]
        feature_idx, doc_idx = np.divmod(
            _distinct((codes * len(is_toxic) + text_idx)[codes >= 0]), len(is_toxic)
        )
        doc_freqs = np.bincount(feature_idx)
        toxic_rate = (np.bincount(feature_idx, is_toxic[doc_idx]) + prior) / (
            doc_freqs + 1
        )
        llr = doc_freqs * (
            toxic_rate * np.log(toxic_rate / prior)
            + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - prior))
        )
        llr[(toxic_rate < (1 + prior) / 2) | (doc_freqs < 2)] = 0
        top_idx = np.argsort(-llr, kind="stable")[
            : min(max_features, np.count_nonzero(llr))
        ]
        ranked += zip(-llr[top_idx], encoded.dictionary.take(top_idx).to_pylist())
    return [name for _, name in sorted(ranked)[:max_features]]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is many times faster here than the hash table used by ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _maximise_likelihood(
    sentences: _Sentences,
    feature_names: list[str],
    is_toxic: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit the model with projected Adam and return the weights followed by the bias.

    The penalty is warmed up, so features first grow and then compete for the documents they explain. One insult is
    enough to explain a label, so each step applies dropout to the sentences of toxic texts to learn the others too.
    """
    sentence_idx, feature_idx = sentences.occurrences(feature_names)
    matched, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    # All featureless sentences in a text have the same score, so collapse them into one weighted instance.
    featureless_counts = np.bincount(
        np.delete(sentences.text, matched), minlength=len(is_toxic)
    )
    text_idx = np.append(sentences.text[matched], np.arange(len(is_toxic)))
    in_clean_text = ~is_toxic[sentences.text[matched]]

    parameters = np.append(np.full(len(feature_names), _INITIAL_WEIGHT), _INITIAL_BIAS)
    rng = np.random.RandomState(0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for progress in np.arange(_STEPS) / _STEPS:
        instance_weights = np.append(
            in_clean_text | (rng.random(len(matched)) >= _HIDDEN_SHARE),
            featureless_counts,
        )
        logits = parameters[-1] + np.bincount(
            sentence_idx, parameters[feature_idx], len(text_idx)
        )
        hazards = np.logaddexp(0, logits)
        scores = 1 - (1 - _LABEL_NOISE) * np.exp(
            -np.bincount(text_idx, instance_weights * hazards)
        )
        logit_grads = (
            instance_weights
            * np.exp(logits - hazards)
            * (1 - is_toxic / scores)[text_idx]
        )
        weight_grads = np.bincount(
            feature_idx, logit_grads[sentence_idx], len(feature_names)
        ) + penalty * min(1, 3 * progress)
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - progress)
            * first_moment
            / (np.sqrt(second_moment) + 0.3)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters
