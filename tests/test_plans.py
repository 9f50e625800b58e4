"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from reelmart import jobs
from reelmart.plans.movies import deduplicate_movies
from reelmart.plans.votes import standing_ratings
from reelmart.sources.exports import Exports
from reelmart.star.bridges import CAST_BRIDGE
from reelmart.star.facts import build_movie_facts
from tests.support import capture_executed_plan


@pytest.fixture(autouse=True)
def generated_code(settings):
    settings({"spark.sql.codegen.wholeStage": True})


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan)
    ]


def test_movie_facts_push_down_exclusion_filter_and_prune_rating_columns(spark, odd):
    exports = Exports(spark, odd)
    plan = capture_executed_plan(
        build_movie_facts(exports["movies_metadata"], exports["ratings"])
    )
    assert re.search(r"PushedFilters: .*Not\(In\(imdb_id", plan)
    assert {"movie_id", "rating"} in columns_read(plan)
    assert re.search(r"\*\(\d+\) HashAggregate.*partial_count", plan)


def test_bridge_avoids_shuffles_python_udfs_and_json_parsing_in_filters(spark, odd):
    plan = capture_executed_plan(CAST_BRIDGE.rows(Exports(spark, odd)))
    assert not re.search(r"Exchange|Python|Filter .*from_json", plan)
    assert columns_read(plan) == [{"id", "cast_list"}]


def test_deduplicate_movies_prunes_unused_columns(spark, odd):
    plan = capture_executed_plan(
        deduplicate_movies(Exports(spark, odd)["movies_metadata"], "title")
    )
    assert columns_read(plan)[0] == {"id", "title", "imdb_id"}


def test_get_latest_ratings_avoids_sort_and_pushes_down_filters(spark, odd):
    plan = capture_executed_plan(standing_ratings(Exports(spark, odd)["ratings"]))
    assert "Sort" not in plan and "PushedFilters: [IsNotNull" in plan


def test_poster_trial_batch_applies_semi_join_before_aggregation(spark, odd):
    plan = capture_executed_plan(jobs.poster_trial_batch(spark, odd))
    assert plan.index("partial_max_by") < plan.index("LeftSemi")
