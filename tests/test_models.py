"""Tests for the rating and metadata models, evaluated on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import Vectors

from reelmart import jobs
from reelmart.models import genre_model
from reelmart.models.genre_model import GenreModel
from tests.odd_rows import cell, film, vote
from tests.support import assert_rows_equal, to_row_tuples, stated, write_tables


def split_ratings(data_dir: str) -> tuple[dict, dict]:
    """Return training and held-out ratings by user, holding out the latest for users with at least five ratings."""
    by_user = defaultdict(list)
    for user, movie, rating, rated_at, _ in to_row_tuples(
        stated("standing_ratings", data_dir)
    ):
        by_user[user].append((rated_at, movie, rating))
    held_out = {
        user: max(ratings)[1:] for user, ratings in by_user.items() if len(ratings) >= 5
    }
    training = {
        user: dict(r[1:] for r in ratings if r[1:] != held_out.get(user))
        for user, ratings in by_user.items()
    }
    return training, held_out


def test_rating_prediction_beats_mean_baseline(spark, medium, warehouse):
    training, held_out = split_ratings(medium)
    predictions = to_row_tuples(jobs.rating_prediction(spark, medium, warehouse))
    assert_rows_equal(
        [row[:3] for row in predictions],
        [(user, *latest) for user, latest in held_out.items()],
    )
    actual, predicted = np.array([row[2:] for row in predictions]).T
    mean = np.mean(
        [rating for ratings in training.values() for rating in ratings.values()]
    )
    rmse, baseline_rmse = (
        float(np.sqrt(np.mean((actual - estimate) ** 2)))
        for estimate in (predicted, mean)
    )
    assert (
        rmse <= 0.92 * baseline_rmse and 0.5 <= predicted.min() and predicted.max() <= 5
    )
    assert_rows_equal(
        warehouse.read("RatingErrors"), [(len(held_out), rmse, baseline_rmse)]
    )


def test_held_out_rating_does_not_leak_into_cold_start_prediction(spark, tmp_path):
    training = [vote(1, movie, 4.0, movie) for movie in range(1, 5)] + [vote(2, 1, 1.0)]
    data_dirs = [
        write_tables(tmp_path / str(rating), ratings=[*training, vote(1, 9, rating)])
        for rating in (0.5, 5.0)
    ]
    low, high = (
        jobs.rating_prediction(spark, data_dir).first() for data_dir in data_dirs
    )
    assert low.movie_id == 9 and low.predicted_rating == high.predicted_rating > 3.4


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_recommendations_are_complete_unrated_and_personalized(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ranked = defaultdict(list)
    training, held_out = split_ratings(data_dir)
    counts = Counter(movie for rated in training.values() for movie in rated)
    for user, _, movie, score in sorted(
        to_row_tuples(jobs.user_recommendations(spark, data_dir))
    ):
        ranked[user].append((-score, movie))
    recs = {user: [movie for _, movie in ranked[user]] for user in training}
    for user, rated in training.items():
        assert ranked[user] == sorted(ranked[user])
        assert (
            len(recs[user])
            == len(counts.keys() & recs[user] - rated.keys())
            == min(10, len(counts) - len(rated))
        )
    popular = sorted(counts, key=lambda movie: (-counts[movie], movie))
    baseline = {
        user: [movie for movie in popular if movie not in rated][:10]
        for user, rated in training.items()
    }
    hits, baseline_hits = (
        sum(movie in top_k[user] for user, (movie, _) in held_out.items())
        for top_k in (recs, baseline)
    )
    assert hits >= 0.9 * baseline_hits
    assert np.mean([recs[user] != baseline[user] for user in training]) > 0.8


def test_recommends_all_candidates_when_few_unrated_movies_remain(spark, tmp_path):
    ratings = [
        *(vote(1, movie, 3.0, 100 + movie) for movie in range(30)),
        vote(2, 29, 3.0),
        vote(2, 50, 3.0),
    ]
    recs_df = jobs.user_recommendations(
        spark, write_tables(tmp_path, ratings=ratings)
    ).where("user_id = 1")
    assert_rows_equal(recs_df.select("place", "movie_id"), [(1, 29), (2, 50)])


def test_overview_genre_model_beats_majority_class_baseline(spark, medium, warehouse):
    genres = defaultdict(set)
    for movie, genre in to_row_tuples(stated("movie_genres", medium)):
        genres[movie].add(genre)
    rows = jobs.overview_genre_model(spark, medium, warehouse).collect()
    movies = stated("movie_records", medium).to_pylist()
    assert sorted(row.movie_id for row in rows) == sorted(
        m["movie_id"] for m in movies if m["overview"] is not None
    )
    for row in rows:
        labels = genres[row.movie_id]
        split = "training" if row.movie_id % 5 else "test"
        assert (row.split, row.hit) == (
            (split, row.predicted_genre in labels) if labels else ("unlabelled", None)
        )
    training_counts = Counter(
        genre
        for row in rows
        if row.split == "training"
        for genre in genres[row.movie_id]
    )
    majority_genre = training_counts.most_common(1)[0][0]
    assert (
        np.mean(
            [
                row.hit - (majority_genre in genres[row.movie_id])
                for row in rows
                if row.split == "test"
            ]
        )
        >= 0.1
    )
    saved_model = GenreModel.load(
        spark, warehouse.path("OverviewGenreModel"), NaiveBayesModel
    )
    assert_rows_equal(saved_model.examples_per_genre(), training_counts.items())


def test_revenue_model_beats_mean_baseline(spark, medium, warehouse):
    revenues = {
        row["movie_id"]: row["revenue"]
        for row in stated("movie_catalog", medium).to_pylist()
    }
    scored = jobs.revenue_model(spark, medium, warehouse)
    expected = [
        (
            (movie, "training" if movie % 5 else "test", float(np.log(revenue)))
            if revenue
            else (movie, "unknown", None)
        )
        for movie, revenue in revenues.items()
    ]
    assert_rows_equal(scored.drop("predicted_log_revenue"), expected)
    scored = scored.toPandas()
    test = scored[scored.split == "test"]
    mean = scored[scored.split == "training"].log_revenue.mean()
    assert (
        abs(test.log_revenue - test.predicted_log_revenue).mean()
        <= 0.85 * abs(test.log_revenue - mean).mean()
    )
    assert PipelineModel.load(warehouse.path("RevenueModel")).stages


def test_revenue_predictions_are_finite_for_edge_cases(spark, odd):
    assert np.isfinite(
        jobs.revenue_model(spark, odd).toPandas().predicted_log_revenue
    ).all()


@pytest.mark.parametrize(
    "known, genre, revenue",
    [(1, "War", 0.0), (5, None, None)],
    ids=["one example", "none"],
)
def test_models_handle_zero_or_one_training_example(
    spark, tmp_path, known, genre, revenue
):
    movies = [film(known, "War", overview="", revenue="1"), film(2, overview="?")]
    data_dir = write_tables(tmp_path, movies_metadata=movies)
    assert [
        row.predicted_genre
        for row in jobs.overview_genre_model(spark, data_dir).collect()
    ] == [genre] * 2
    assert [
        row.predicted_log_revenue
        for row in jobs.revenue_model(spark, data_dir).collect()
    ] == [revenue] * 2


def test_genre_model_assigns_one_class_per_genre_up_to_limit(
    spark, tmp_path, monkeypatch
):
    rows = [(f"Genre {index}", Vectors.sparse(130, {index: 9})) for index in range(130)]
    examples_df = spark.createDataFrame(rows, ["genre", "features"])
    GenreModel.fit(examples_df, NaiveBayes()).save(str(tmp_path))
    predictions_df = GenreModel.load(spark, str(tmp_path), NaiveBayesModel).predict(
        examples_df
    )
    assert_rows_equal(
        predictions_df.drop("probability"), [(genre, genre) for genre, _ in rows]
    )
    monkeypatch.setattr(genre_model, "MOST_GENRES", 129)
    with pytest.raises(ValueError, match="more than 129 genres"):
        GenreModel.fit(examples_df, NaiveBayes())


def test_single_movie_company_affects_revenue_prediction(spark, tmp_path):
    movies = [
        film(
            n, revenue=str(10 ** (4 + n % 4)), production_companies=cell(f"Studio {n}")
        )
        for n in range(400)
    ]
    movies += [
        film(1_000 + n, production_companies=cell(f"Studio {n}")) for n in (3, 4, 999)
    ]
    unknown_df = jobs.revenue_model(
        spark, write_tables(tmp_path, movies_metadata=movies)
    ).where("split = 'unknown'")
    assert [
        row.movie_id for row in unknown_df.orderBy("predicted_log_revenue").collect()
    ] == [1_004, 1_999, 1_003]
