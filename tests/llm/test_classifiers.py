"""Tests for the toxicity, quality and language classifiers. All prose, insults, junk and languages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.documents import sample_per_label
from reelmart.llm.language import fit_languages
from reelmart.llm.quality import document_statistics, fit_quality
from reelmart.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    random_prose,
)
from tests.support import assert_rows_equal, capture_executed_plan


def test_sample_per_label_respects_limits_and_returns_distinct_untruncated_texts(spark):
    texts = [f"text {i:03}" for i in range(100)] + ["copy"] * 50 + ["x" * 999, None]
    labels_df = make_labels_df(
        spark, [(i, [0, 1, None][i % 3] if i < 100 else 2) for i in range(len(texts))]
    )
    for max_rows, max_size, expected_count in ((5, 900, 5), (50, 25, 3)):
        sample = sample_per_label(
            documents(spark, enumerate(texts)), labels_df, max_rows, max_size
        ).collect()
        assert sorted(row.label for row in sample) == [0] * expected_count + [
            1
        ] * expected_count + [2]
        assert {row.text for row in sample} < set(texts)


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = random.Random(1)
    suffixes = ["er", "ing", "ish", "ed", "s", "y"]
    insults = [
        f"Ka zorbfl{rng.choice(suffixes)} lo." if i % 4 == 0 else "" for i in range(200)
    ]
    train_texts = [
        f"{random_prose(rng, 4)} {insult} {random_prose(rng, 4)}" for insult in insults
    ]
    labels_df = make_labels_df(
        spark, [*enumerate(int(bool(insult)) for insult in insults), (900, None)]
    )
    model = fit_toxicity(documents(spark, enumerate(train_texts)), labels_df)

    benign_text = random_prose(rng, 3_000)
    texts = [
        f"{benign_text} Vé ZORBFLEST tu! Mi sa.\nZorbfler",
        random_prose(rng, 30),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(documents(spark, [(None, text) for text in texts]))
    toxic_row, *benign_rows = scored_df.collect()
    assert [toxic_row.text[span.start : span.end] for span in toxic_row.offending] == [
        "Vé ZORBFLEST tu",
        "Zorbfler",
    ]
    assert (
        toxic_row.score
        >= 1 - np.prod([1 - span.score for span in toxic_row.offending])
        > 0.9
    )
    assert all(row.score < 0.1 and not row.offending for row in benign_rows)
    assert [row.score for row in benign_rows[1:4]] == [
        0,
        0,
        0,
    ] and "Exchange" not in capture_executed_plan(scored_df)


def test_long_text_causes_no_toxicity_false_positives_or_negatives(spark):
    long_text = "Ka lo mi. " * 100_000
    model = ToxicityModel({"<zorbfl": 12.0}, bias=-8.0)
    short_row, long_row, toxic_row = model.score(
        documents(spark, enumerate(["Ka lo mi.", long_text, f"{long_text}Zorbfler!"]))
    ).collect()
    assert short_row.score == pytest.approx(1 / (1 + np.exp(8)))
    assert short_row.score < long_row.score < 0.03 and not long_row.offending
    assert toxic_row.score > 0.98 and [span.start for span in toxic_row.offending] == [
        len(long_text)
    ]


def random_junk_text(rng: random.Random) -> str:
    words = random_prose(rng, 8).split()
    return rng.choice(
        [
            " | ".join(words),
            "!!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} " * 80,
        ]
    )


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = random.Random(2)
    texts = [
        random_prose(rng, rng.randint(1, 40)) if i % 3 else random_junk_text(rng)
        for i in range(180)
    ]
    docs_df = documents(
        spark, enumerate([*texts, random_prose(rng, 3_000), *EDGE_CASE_TEXTS])
    )
    features_df = docs_df.withColumn("statistics", document_statistics("text"))
    is_good = np.arange(180) % 3 > 0
    model = fit_quality(
        features_df,
        make_labels_df(spark, [*enumerate(is_good[:120].astype(int)), (150, None)]),
        0.2,
        0.1,
    )

    features = np.array([row.statistics for row in features_df.collect()])
    total_covariance = np.cov(features[:120].T, bias=True)
    log_joint = []
    for class_features in (
        features[:120][~is_good[:120]],
        features[:120][is_good[:120]],
    ):
        covariance = 0.9 * (
            0.8 * np.cov(class_features.T, bias=True) + 0.2 * total_covariance
        ) + 0.1 * np.diag(total_covariance.diagonal() + 1e-3)
        centred = features - class_features.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_joint.append(
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
    scores = np.array([row.score for row in model.score(docs_df).collect()])
    assert scores == pytest.approx(
        np.exp(log_joint[1] - np.logaddexp(*log_joint)) * (features[:, 0] > 0), abs=1e-6
    )
    assert (scores[120:184] >= 0.5).tolist() == [
        *is_good[120:],
        True,
        False,
        False,
        False,
    ]
    rows = [(1, texts[1]), (1, texts[1]), (None, texts[2]), (3, texts[3]), (4, None)]
    assert_rows_equal(
        model.keep_good(documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:3]],
    )


def test_identifies_language_by_best_dictionary_unless_margin_is_small(spark):
    rng = random.Random(3)
    syllables_by_lang = {
        "aa": "ka lo mi ren tu",
        "bb": "sch ü berg heit zw",
        "cc": "до на ско при жи",
    }
    labels = ["aa", "bb", "cc", "aa"] * 20
    train_df = documents(
        spark,
        enumerate(
            random_prose(rng, 20, syllables=syllables_by_lang[lang]) for lang in labels
        ),
    )
    model = fit_languages(
        train_df, make_labels_df(spark, [*enumerate(labels), (0, None)], pa.string())
    )
    assert list(model.dictionaries) == ["aa", "bb", "cc"]

    def generate_text(lang: str, num_sentences: int) -> str:
        return random_prose(rng, num_sentences, syllables=syllables_by_lang[lang])

    clear_cases = [
        (generate_text(lang, 3).upper(), lang, lang) for lang in syllables_by_lang
    ]
    clear_cases += [(generate_text("aa", 40) + generate_text("cc", 2_000), "cc", "cc")]
    undetermined_cases = [
        ("qqq xyzzy", "und", "aa"),
        (None, "und", "und"),
        ("", "und", "und"),
        ("12 + ٣ = 😀", "und", "und"),
    ]
    predictions = model.identify(
        documents(spark, [(None, case[0]) for case in clear_cases + undetermined_cases])
    ).collect()
    assert [
        (row.text, row.language, row.closest) for row in predictions
    ] == clear_cases + undetermined_cases
    assert [round(row.score, 1) for row in predictions] == [1, 1, 1, 1, 0.3, 0, 0, 0]


def test_models_fit_without_labels_return_neutral_predictions(spark):
    docs_df = documents(spark, [(1, "Some words.")])
    empty_labels_df = make_labels_df(spark, [])
    assert fit_toxicity(docs_df, empty_labels_df).score(docs_df).first().score == 0
    features_df = docs_df.withColumn("statistics", document_statistics("text"))
    assert fit_quality(features_df, empty_labels_df).score(docs_df).first().score == 0.5
    assert (
        fit_languages(docs_df, empty_labels_df).identify(docs_df).first().closest
        == "und"
    )
