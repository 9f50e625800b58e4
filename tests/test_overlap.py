"""Tests for the shuffle cost of counting shared groups, and its correctness when split across tasks."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from reelmart import jobs
from reelmart.analytics.similarity import find_most_similar_movies
from reelmart.operators.overlap import count_shared_groups
from reelmart.storage.scratch import materialize
from tests.odd_rows import NOON, vote
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_shuffled_rows_per_task,
    write_tables,
)


def test_pairs_below_min_overlap_are_not_shuffled(spark, settings):
    """Each point of a cube is in three planes (groups). Pairs co-occur 148,500 times, but none shares all three."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    planes = "explode(array(id % 10, 10 + id div 10 % 10, 20 + id div 100)) AS group"
    points = materialize(spark.range(1_000).selectExpr("id AS item", planes))
    assert (
        sum(
            count_shuffled_rows_per_task(
                spark,
                lambda: assert_rows_equal(count_shared_groups(points, least=3), []),
            )
        )
        < 15_000
    )


def test_many_small_tasks_preserve_string_ids_and_weight_precision(spark):
    rng = random.Random(4)
    sets = {
        f"item {n:02}": {g: rng.randint(1, 10) / 2 for g in rng.sample(range(12), 5)}
        for n in range(30)
    }
    sets["item 00"][0], sets["item 01"][1] = 3.3, 1e9 + 0.1
    rows = [(item, *entry) for item, groups in sets.items() for entry in groups.items()]
    expected = [
        (a, b, len(common), sum(left[group] * right[group] for group in common))
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if len(common := left.keys() & right.keys()) >= 2
    ]
    memberships = materialize(
        spark.createDataFrame(rows, "item string, group bigint, weight double")
    )
    assert_rows_equal(count_shared_groups(memberships, least=2, load=100), expected)


def test_attaching_movie_vector_norms_does_not_reshuffle_pairs(spark, settings):
    """Two users rate the same 200 movies, producing 19,900 pairs."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    ratings = materialize(
        spark.range(400).selectExpr(
            "id div 2 AS movie_id", "id % 2 AS user_id", "3d AS rating"
        )
    )
    pairing_shuffle_counts = count_shuffled_rows_per_task(
        spark,
        lambda: count_shared_groups(
            ratings.toDF("item", "group", "weight"), least=2
        ).collect(),
    )
    ranking_shuffle_counts = count_shuffled_rows_per_task(
        spark,
        lambda: find_most_similar_movies(ratings, places=1, least_users=2).collect(),
    )
    assert sum(ranking_shuffle_counts) - sum(pairing_shuffle_counts) < 19_900


def test_norms_include_single_rating_users_and_exclude_null_duplicate_and_superseded_ratings(
    spark, tmp_path
):
    ratings = [
        vote(user, movie, 1 + (user + movie) % 7 / 2)
        for user in range(5)
        for movie in (-3, 7, 2**40)
    ] * 2
    ratings += [
        vote(8, -3, 4.5),
        vote(9, -3, 0.7),
        vote(10, 7, 2.0),
        vote(1, 7, 5.0, NOON + 1),
        vote(1, 99, 3.0),
    ]
    ratings += [vote(None, 7, 3.0), vote(1, None, 3.0), vote(11, 7, None)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    actual = jobs.similar_by_ratings(spark, data_dir).toArrow()
    assert len(actual) == 6
    assert_matches_sql(actual, "similar_by_ratings", data_dir)


def test_pairs_aggregated_in_one_task_are_shuffled_only_for_id_lookup(spark, settings):
    """Two groups have the same 200 members, producing 19,900 pairs."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    memberships = materialize(
        spark.range(400).selectExpr("id div 2 AS item", "id % 2 AS group")
    )
    assert (
        sum(
            count_shuffled_rows_per_task(
                spark, lambda: count_shared_groups(memberships, least=2).collect()
            )
        )
        < 2.5 * 19_900
    )


def test_aggregates_align_with_items_regardless_of_frequency_order(spark):
    groups_by_item = {
        "a": range(9),
        "b": range(2),
        "c": range(6),
        "d": [0],
        None: range(9),
    }
    rows = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    memberships = materialize(spark.createDataFrame(rows, "item string, group bigint"))
    expected = [
        ("a", "b", 2, 2.0, 8, 1),
        ("a", "c", 6, 6.0, 8, 5),
        ("b", "c", 2, 2.0, 1, 5),
    ]
    assert_rows_equal(
        count_shared_groups(memberships, least=2, busy=3, last=F.max("group")), expected
    )
