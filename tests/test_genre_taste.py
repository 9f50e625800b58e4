"""Tests for user genre preferences when ratings are skewed towards one movie."""

from reelmart import jobs
from tests.odd_rows import film, vote
from tests.support import assert_rows_equal, count_shuffled_rows_per_task, write_tables


def test_skewed_movie_aggregation_is_distributed_across_tasks(
    spark, tmp_path, settings, many_partitions
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    user_ids = range(2_000)
    genres = ["Action", "Comedy", "Drama", "War"]
    folder = write_tables(
        tmp_path,
        movies_metadata=[film(1, *genres)],
        ratings=[vote(user_id, 1, 4.0) for user_id in user_ids],
    )
    expected = [
        (user_id, genre, 1, 4.0, 4.0, 1.0, genre == "Action")
        for user_id in user_ids
        for genre in genres
    ]
    assert max(
        count_shuffled_rows_per_task(
            spark,
            lambda: assert_rows_equal(jobs.user_genre_taste(spark, folder), expected),
        )
    ) <= len(user_ids)
