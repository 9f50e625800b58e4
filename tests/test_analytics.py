"""Tests for reports with no SQL equivalent: iterative jobs against brute force, estimates against error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest

from reelmart import jobs
from reelmart.analytics.sketches import estimate_audience_between
from reelmart.operators.combine import run_concurrently
from tests import brute_force
from tests.odd_rows import cell
from tests.support import assert_rows_equal, to_row_tuples, stated, write_rows


@pytest.fixture(scope="module")
def costars(odd):
    return brute_force.build_adjacency(
        (actor, movie) for movie, actor in to_row_tuples(stated("movie_actors", odd))
    )


@pytest.fixture(scope="module")
def iterated(spark, odd):
    """Return each iterative job's result. The jobs run concurrently because each is a long series of small steps."""
    iterative_jobs = (
        jobs.costar_components,
        jobs.actor_rank,
        jobs.actor_separation,
        jobs.bias_adjusted_ratings,
    )
    return dict(
        zip(
            iterative_jobs,
            run_concurrently(
                spark, *(partial(job, spark, odd) for job in iterative_jobs)
            ),
        )
    )


def test_costar_components(iterated, costars):
    components = brute_force.connected_components(costars)
    sizes = Counter(components.values())
    assert_rows_equal(
        iterated[jobs.costar_components],
        [(actor, root, sizes[root]) for actor, root in components.items()],
    )


def test_actor_rank(iterated, costars):
    scores = brute_force.page_rank(costars, 20)
    assert sum(scores.values()) == pytest.approx(1)
    assert_rows_equal(
        iterated[jobs.actor_rank],
        [(actor, len(costars[actor]), score) for actor, score in scores.items()],
    )


def test_actor_separation(iterated, odd, costars):
    movie_counts = Counter(stated("movie_actors", odd)["actor_name"].to_pylist())
    source_actor = min(movie_counts, key=lambda actor: (-movie_counts[actor], actor))
    distances = brute_force.shortest_distances(costars, source_actor)
    assert_rows_equal(
        iterated[jobs.actor_separation],
        [
            (actor, source_actor, *distances.get(actor, (None, None)))
            for actor in movie_counts
        ],
    )


def test_bias_adjusted_ratings(iterated, odd):
    ratings = stated("standing_ratings", odd).to_pandas()
    global_mean, user_bias = ratings.rating.mean(), 0
    for _ in range(10):
        residuals_by_movie = (ratings.rating - global_mean - user_bias).groupby(
            ratings.movie_id
        )
        movie_bias = residuals_by_movie.sum() / (residuals_by_movie.size() + 10)
        residuals_by_user = (
            ratings.rating - global_mean - ratings.movie_id.map(movie_bias)
        ).groupby(ratings.user_id)
        user_bias = ratings.user_id.map(
            residuals_by_user.sum() / (residuals_by_user.size() + 5)
        )
    expected = (
        ratings.groupby("movie_id")
        .rating.agg(["size", "mean"])
        .assign(adjusted=global_mean + movie_bias)
    )
    assert_rows_equal(
        iterated[jobs.bias_adjusted_ratings], expected.itertuples(name=None)
    )


def test_audience_estimates_and_date_range_rollups_are_within_tolerance(
    spark, medium, warehouse
):
    ratings = (
        stated("valid_ratings", medium)
        .to_pandas()
        .merge(stated("movie_genres", medium).to_pandas())
    )
    user_ids = defaultdict(list)
    for genre, vote_day, user_id in zip(
        ratings.genre, ratings.vote_day, ratings.user_id
    ):
        for period in (
            "all",
            f"{vote_day:%Y-%m}",
            *(["2020"] if vote_day.year == 2020 else []),
        ):
            user_ids[genre, period].append(user_id)
    estimates = to_row_tuples(jobs.approx_genre_audience(spark, medium, warehouse))
    annual_df = estimate_audience_between(
        warehouse.read("GenreAudience"), date(2020, 1, 1), date(2020, 12, 1)
    )
    estimates += [
        (genre, "2020", *metrics) for genre, *metrics in to_row_tuples(annual_df)
    ]
    assert sorted(row[:2] for row in estimates) == sorted(user_ids)
    for genre, period, count, audience in estimates:
        assert count == len(user_ids[genre, period])
        assert audience == pytest.approx(
            len(set(user_ids[genre, period])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_approx_quantiles_are_input_values_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values = defaultdict(list)
    movies_by_id = {
        movie["movie_id"]: movie
        for movie in stated("movie_catalog", folder).to_pylist()
    }
    for movie_id, genre in to_row_tuples(stated("movie_genres", folder)):
        for measure in ("revenue", "runtime", "popularity"):
            if (movies_by_id[movie_id][measure] or 0) > 0:
                values[genre, measure].append(float(movies_by_id[movie_id][measure]))
    estimates = to_row_tuples(jobs.approx_genre_quantiles(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, p) for key in values for p in (10, 25, 50, 75, 90, 99)
    )
    for genre, measure, percentile, count, estimate in estimates:
        observed = np.array(values[genre, measure])
        assert count == len(observed) and estimate in observed
        assert (observed < estimate).sum() <= (percentile + 1) / 100 * count + 1
        assert (observed <= estimate).sum() >= (percentile - 1) / 100 * count - 1


def test_finds_frequent_keywords_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    keywords = [f"rare {n}" for n in range(80_000)] + [""] * 4400
    keywords += [f"common {n}" for n in range(40) for _ in range(20 * n)]
    random.Random(7).shuffle(keywords)
    rows = [
        (None, cell(*keywords[start : start + 100]))
        for start in range(0, len(keywords), 100)
    ]
    for part in range(3):
        write_rows(
            tmp_path / "movie_keywords.parquet" / f"{part}.parquet",
            "movie_keywords",
            rows[part::3],
        )
    counts = Counter(keywords)
    estimates = to_row_tuples(jobs.approx_frequent_keywords(spark, str(tmp_path)))
    assert {
        name for name, count in counts.items() if count >= 0.002 * len(keywords)
    } <= {row[0] for row in estimates}
    for name, estimate, total in estimates:
        assert total == len(keywords) and counts[name] >= 0.001 * total
        assert estimate == pytest.approx(counts[name], abs=0.0005 * total)
