"""Tests for the shuffle cost of a PageRank iteration."""

import random

from reelmart.operators.graph import page_rank
from reelmart.storage.scratch import materialize
from tests.support import to_row_tuples, count_shuffled_rows_per_task


def test_additional_iteration_does_not_reshuffle_memberships(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(5)
    rows = [
        (item, group) for group in range(2_000) for item in rng.sample(range(100), 3)
    ]
    memberships = materialize(spark.createDataFrame(rows, "item bigint, group bigint"))

    def count_shuffled_rows(iterations: int) -> int:
        return sum(
            count_shuffled_rows_per_task(
                spark, lambda: to_row_tuples(page_rank(memberships, iterations))
            )
        )

    assert count_shuffled_rows(2) - count_shuffled_rows(1) < len(rows) / 2
