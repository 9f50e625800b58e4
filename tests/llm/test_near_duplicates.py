import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmart.llm import near_duplicates
from reelmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from reelmart.llm.tfidf import shingle_vectors
from reelmart.llm.weighted_minhash import WeightedSampler
from reelmart.llm.words import mix64
from tests import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)
from tests.support import assert_rows_equal


def vectors(texts: list[str | None], rare_share: float = 0.01) -> list[dict]:
    tokenized = [(text or "").lower().encode().split() for text in texts]
    term_freqs = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        s: 1 + math.log(len(texts) / max(count, rare_share * len(texts)))
        for s, count in doc_freqs.items()
    }
    return [
        {
            shingle: (1 + math.log(count)) * idf[shingle]
            for shingle, count in counts.items()
        }
        for counts in term_freqs
    ]


def weighted_jaccard(left: dict, right: dict) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def families():
    """Return chains of edited copies above and below the similarity threshold, plus edge cases and unrelated texts."""
    rng = random.Random(3)
    footer = random_words(rng, 15)
    texts = [random_words(rng, 120) * (1 + i % 2) + footer for i in range(6)]
    for _ in range(150):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(4)))
    long_doc = random_words(rng, 20_000)
    texts = [
        " ".join(words)
        for words in [*texts, long_doc, replace_random_words(rng, long_doc, 30)]
    ]
    texts += [texts[0].upper(), "X", *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def test_tfidf_weights_use_corpus_wide_frequencies(spark, families):
    rows = [*enumerate(families), (None, "has no id")]
    actual = {
        row.doc_id: sorted(row.weights)
        for row in shingle_vectors(documents(spark, rows), rare_share=0).collect()
    }
    expected = [sorted(vector.values()) for vector in vectors(families, rare_share=0)]
    assert actual.keys() == set(range(len(families)))
    assert all(
        np.allclose(actual[doc_id], weights) for doc_id, weights in enumerate(expected)
    )


def test_clusters_match_all_pairs_comparison(spark, families, many_partitions):
    graph = {doc_id: set() for doc_id in range(len(families))}
    for (a, left), (b, right) in combinations(enumerate(vectors(families)), 2):
        if weighted_jaccard(left, right) >= 0.8:
            graph[a].add(b)
            graph[b].add(a)
    expected = brute_force.connected_components(graph)
    assert 15 < len(set(expected.values())) < 100
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(families)), tile=1_000
    )
    assert_rows_equal(
        clusters_df,
        [(doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected.items()],
    )


def test_large_near_duplicate_and_template_groups_need_one_comparison_per_document(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_verified_links = near_duplicates._verified_links
    candidate_counts = []
    original = random_words(rng, 400)
    copies = [
        (n, " ".join(replace_random_words(rng, original, n % 3 > 0)))
        for n in range(10, 910)
    ]
    template = random_words(rng, 104)
    templated_rows = [
        (n, " ".join([*template, *(f"field{n}.{field}" for field in range(20))]))
        for n in range(1_000, 1_200)
    ]
    edge_case_rows = [
        (1, "on its own"),
        (1, "on its own"),
        (None, copies[0][1]),
        (2, None),
        (3, " "),
    ]

    def spy_verified_links(candidates_df, **options):
        candidate_counts.append(
            dict(candidates_df.groupBy("is_probe").count().collect())
        )
        return original_verified_links(candidates_df, **options)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    deduplicated_df = drop_near_duplicates(
        documents(spark, copies + templated_rows + edge_case_rows), rare_share=0.2
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in (copies[0], *templated_rows, *edge_case_rows[1:4])
        ],
    )
    assert 600 < candidate_counts[0][False] < 800 and candidate_counts[1] == {}


@pytest.mark.parametrize("size, spread", [(3, 1.0), (40, 0.2), (700, 0.6)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(1_000)
    features = mix64(np.arange(size))
    left, right = (
        rng.lognormal(1, 1, size) * rng.lognormal(0, spread, (2, size))
    ).astype(np.float32)
    collision_rate = np.mean(
        sampler.sample(features, left) == sampler.sample(features[:0:-1], right[:0:-1])
    )
    right[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.045
    )
