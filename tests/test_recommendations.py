"""Test the shuffle cost and shard invariance of the nearest-neighbour search used for recommendations."""

import numpy as np
import pytest
from reelmart.operators.nearest import nearest_items
from reelmart.storage.scratch import materialize
from tests.support import assert_rows_equal, to_row_tuples, count_shuffled_rows_per_task


def make_vectors_df(spark, id_col: str, num_rows: int):
    vectors = np.random.default_rng(num_rows).random((num_rows, 3))
    return materialize(
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), f"{id_col} bigint, vector array<double>"
        )
    )


def test_probes_are_not_shuffled_once_per_searched_cell(spark):
    probes_df = make_vectors_df(spark, "probe", 10_000)
    items_df = make_vectors_df(spark, "item", 3_000)
    assert (
        sum(
            count_shuffled_rows_per_task(
                spark, lambda: to_row_tuples(nearest_items(probes_df, items_df, k=10))
            )
        )
        < 6 * 10_000
    )


def test_sharded_search_matches_unsharded_search(spark):
    probes_df = make_vectors_df(spark, "probe", 300)
    items_df = make_vectors_df(spark, "item", 600)
    unsharded_rows = nearest_items(probes_df, items_df, k=4, cell_size=20).collect()
    assert_rows_equal(
        nearest_items(probes_df, items_df, k=4, cell_size=20, shard=150),
        map(tuple, unsharded_rows),
    )
    probe_vectors = dict(to_row_tuples(probes_df))
    item_vectors = dict(to_row_tuples(items_df))
    assert [row.product for row in unsharded_rows] == pytest.approx(
        [
            np.dot(probe_vectors[row.probe], item_vectors[row.item])
            for row in unsharded_rows
        ]
    )
    assert len(unsharded_rows) == 4 * 300
