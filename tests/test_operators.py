import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from reelmart.operators import graph, ordering, overlap
from reelmart.operators.combine import run_concurrently
from reelmart.operators.jaccard import similar_sets
from reelmart.operators.nearest import nearest_items
from reelmart.operators.skew import repeat_rows, skew_join
from reelmart.storage.scratch import materialize
from tests import brute_force
from tests.support import assert_rows_equal, capture_executed_plan, to_row_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with about half of its rows in group 0."""
    return spark.range(400, numPartitions=4).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 31).alias("group"),
        (col("id") * 7919 % 401).alias("rank"),
        when(col("id") % 3 > 0, col("id")).alias("value"),
    )


def test_number_rows_matches_window_row_number(skewed, many_partitions):
    window = Window.partitionBy("group")
    expected = skewed.select(
        "*", row_number().over(window.orderBy(desc("rank"))), F.count("*").over(window)
    )
    assert_rows_equal(
        ordering.number_rows(skewed, [desc("rank")], ["group"]), to_row_tuples(expected)
    )


def test_lag_lead_and_renumber_span_partitions_of_skewed_group(skewed, many_partitions):
    sorted_df = ordering.sort_into_partitions(skewed, ["group", "rank"]).filter(
        ~col("rank").between(100, 150)
    )
    assert (
        sorted_df.filter("group = 0")
        .select(ordering.PARTITION_COLUMN)
        .distinct()
        .count()
        > 1
    )
    window = Window.partitionBy("group").orderBy("rank")
    for actual, window_function in (
        (ordering.with_lag(sorted_df, ["group"], "value", "other"), lag("value")),
        (ordering.with_lead(sorted_df, ["group"], "value", "other"), lead("value")),
        (ordering.renumber(sorted_df, ["group"]), row_number()),
    ):
        assert_rows_equal(
            actual, to_row_tuples(sorted_df.select("*", window_function.over(window)))
        )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = capture_executed_plan(ordering.top_per_group(skewed, ["group"], ["rank"], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    df = spark.range(30_000, numPartitions=4).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    counts = df.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined.groupBy("key").sum()
        for joined in (df.join(counts, "key", how), skew_join(df, counts, "key", how))
    )
    assert "skew=true" not in capture_executed_plan(plain_join_df)
    assert "skew=true" in capture_executed_plan(skew_join_df)
    assert_rows_equal(skew_join_df, to_row_tuples(plain_join_df))


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = {"a": 1, "b": 10, "c": 11, "d": 95}
    df = spark.createDataFrame(list(counts.items()), "key string, copies bigint")
    actual = to_row_tuples(
        repeat_rows(df, "copies", "n", block=10).select(
            "key", "n", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in actual) == [
        (key, n + 1) for key, count in counts.items() for n in range(count)
    ]
    assert len({partition_id for key, _, partition_id in actual if key == "d"}) > 1


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda: spark.range(3).count(), lambda: "second"
    ) == [3, "second"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.fixture(scope="module")
def weighted_sets():
    """Return group weights for 60 items. Every item is in group 0, and membership is skewed towards low group IDs."""
    rng = random.Random(1)
    sets = [
        {0, *(int(rng.random() ** 2 * 25) for _ in range(rng.randrange(12)))}
        for _ in range(57)
    ]
    return {
        item: {group: rng.randint(1, 5) for group in groups}
        for item, groups in enumerate(sets + sets[:3])
    }


@pytest.fixture(scope="module")
def memberships(spark, weighted_sets):
    rows = [
        (item, *entry)
        for item, groups in weighted_sets.items()
        for entry in groups.items()
    ]
    return materialize(
        spark.createDataFrame(rows, "item bigint, group bigint, weight bigint")
    )


@pytest.mark.parametrize("least, crowd", [(1, 7), (2, 1), (3, 15), (5, 7), (3, 100)])
def test_shared_groups_match_brute_force(
    memberships, weighted_sets, settings, least, crowd
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    expected = [
        (a, b, len(common), float(sum(left[group] * right[group] for group in common)))
        for (a, left), (b, right) in combinations(weighted_sets.items(), 2)
        if len(common := left.keys() & right.keys()) >= least
    ]
    assert_rows_equal(
        overlap.count_shared_groups(memberships, least, crowd, busy=6), expected
    )


def test_moderately_large_groups_are_counted_in_chunks(spark):
    rows = [
        (item, group) for group in range(12) for item in range(12 if group == 0 else 8)
    ]
    actual = overlap.count_shared_groups(
        spark.createDataFrame(rows, "item bigint, group bigint"), least=12, crowd=8
    )
    assert_rows_equal(actual, [(*pair, 12, 12.0) for pair in combinations(range(8), 2)])


@pytest.mark.parametrize(
    "similarity, shared, tile", [(0.5, 3, 500), (0.5, 3, 12), (0.3, 2, 2), (1.0, 2, 12)]
)
def test_similar_sets_match_brute_force(
    memberships, weighted_sets, similarity, shared, tile
):
    pairs = [
        (
            a,
            b,
            len(left.keys() & right.keys()),
            len(left.keys() & right.keys()) / len(left.keys() | right.keys()),
        )
        for (a, left), (b, right) in combinations(weighted_sets.items(), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= shared and pair[3] >= similarity]
    assert_rows_equal(
        similar_sets(memberships.drop("weight"), similarity, shared, tile), expected
    )


def test_hot_group_is_not_expanded_into_pairs(spark):
    """Self-joining the hot group's 200,000 members would produce 20 billion pairs."""
    hot_group = spark.range(200_000).select(
        col("id").alias("item"), lit(-1).cast("bigint").alias("group")
    )
    small_groups = spark.range(200_000).selectExpr("id AS item", "id div 2 AS group")
    assert (
        overlap.count_shared_groups(
            materialize(hot_group.union(small_groups)), least=2
        ).count()
        == 100_000
    )


@pytest.fixture(scope="module")
def network():
    """Return the (item, group) memberships of a test graph.

    The graph has a dense core with three equivalent nodes, a long chain with shuffled IDs attached to the core,
    two small disconnected components and two isolated nodes.
    """
    rng = random.Random(2)
    core = {(rng.randrange(100, 130), group) for group in range(25) for _ in range(4)}
    chain = [min(core)[0], *rng.sample(range(200, 300), 9), 1]
    links = {
        (item, 1000 + step)
        for step in range(len(chain) - 1)
        for item in chain[step : step + 2]
    }
    links |= {(item, group) for item in (400, 401, 402) for group in (0, 1)} | {
        (400, 3000),
        (6, 3001),
    }
    return sorted(
        core
        | links
        | {
            (2**40, 2000),
            (7, 2000),
            (8, 2001),
            (9, 2001),
            (8, 2002),
            (9, 2002),
            (5, 2003),
        }
    )


@pytest.fixture(scope="module")
def network_rows(spark, network):
    return materialize(spark.createDataFrame(network, "item bigint, group bigint"))


def test_connected_components_match_brute_force(network, network_rows):
    expected = brute_force.connected_components(brute_force.build_adjacency(network))
    assert_rows_equal(graph.connected_components(network_rows), expected.items())


def test_long_chain_forms_single_component(spark):
    chain = spark.range(500).select(
        explode(array("id", col("id") + 1)).alias("item"), col("id").alias("group")
    )
    assert Counter(
        row.component for row in graph.connected_components(chain).collect()
    ) == {0: 501}


def test_shortest_distances_match_brute_force(spark, network, network_rows):
    start = 129
    expected = [
        (item, *path_info)
        for item, path_info in brute_force.shortest_distances(
            brute_force.build_adjacency(network), start
        ).items()
    ]
    assert max(distance for _, distance, _ in expected) > 10
    assert_rows_equal(
        graph.distances_from(network_rows, spark.range(start, start + 1).toDF("item")),
        expected,
    )


def test_page_rank_matches_brute_force(network, network_rows):
    adjacency = brute_force.build_adjacency(network)
    expected = [
        (item, len(adjacency[item]), score)
        for item, score in brute_force.page_rank(adjacency, 5).items()
    ]
    assert_rows_equal(graph.page_rank(network_rows, 5), expected)


def test_factorize_adjacency_avoids_pair_explosion_for_large_overlapping_groups(spark):
    """Two groups share 20,000 members, each also in a two-item group. A self-join would produce 400 million pairs."""
    memberships_df = spark.range(20_000).selectExpr(
        "id AS item", "explode(array(-1, -2, id div 2)) AS group"
    )
    _, merged = graph.merge_equivalent_items(materialize(memberships_df))
    assert graph.factorize_adjacency(merged)[0].count() == 30_000


def test_multilevel_nearest_neighbour_index_has_high_recall(spark):
    rng = np.random.default_rng(7)
    vectors = rng.random((4_000, 3))
    queries = rng.random((80, 3))
    actual = nearest_items(
        spark.createDataFrame(
            list(enumerate(queries.tolist())), "probe bigint, vector array<double>"
        ),
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), "item bigint, vector array<double>"
        ),
        k=5,
        cell_size=12,
    ).collect()
    true_neighbours = np.argsort(np.linalg.norm(queries[:, None] - vectors, axis=2))[
        :, :5
    ]
    assert (
        len(actual) == 400
        and np.mean([row.item in true_neighbours[row.probe] for row in actual]) >= 0.95
    )


@pytest.mark.parametrize("count", [1, 3, 300])
def test_nearest_items_are_exact_when_all_cells_are_searched(spark, count):
    rng = np.random.default_rng(3)
    vectors = rng.random((count, 4))
    queries = rng.random((20, 4))
    vectors[: count // 3] = queries[0]
    actual = defaultdict(list)
    for row in (
        nearest_items(
            spark.createDataFrame(
                list(enumerate(queries.tolist())), "probe bigint, vector array<double>"
            ),
            spark.createDataFrame(
                list(enumerate(vectors.tolist())), "item bigint, vector array<double>"
            ),
            k=5,
            searched_cells=100,
            tile=8,
        )
        .orderBy("place")
        .collect()
    ):
        assert row.distance == pytest.approx(
            np.linalg.norm(queries[row.probe] - vectors[row.item])
        )
        actual[row.probe].append(row.item)
    distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    assert actual == dict(
        enumerate(np.argsort(distances, kind="stable")[:, :5].tolist())
    )
