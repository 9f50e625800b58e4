"""Tests for the per-iteration shuffle cost of the bias model."""

from reelmart.models.biases import BiasModel
from reelmart.storage.scratch import materialize
from tests.support import count_shuffled_rows_per_task


def test_extra_iteration_does_not_shuffle_ratings_or_users(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    num_users = 5_000
    columns = (
        "id div 4 AS user_id",
        "id % 23 AS movie_id",
        "double(1 + id % 5) AS rating",
    )
    ratings_df = materialize(spark.range(4 * num_users).selectExpr(*columns))

    def count_shuffled_rows(iterations: int) -> int:
        return sum(
            count_shuffled_rows_per_task(
                spark, lambda: BiasModel.fit(ratings_df, iterations)
            )
        )

    assert count_shuffled_rows(3) - count_shuffled_rows(2) < num_users / 10
