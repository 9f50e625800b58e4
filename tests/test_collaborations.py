"""Tests for director-actor collaborations, using synthetic movies and people."""

import pytest

from reelmart import jobs
from reelmart.analytics import collaborations
from reelmart.storage.scratch import materialize
from tests.support import assert_matches_sql, assert_rows_equal, write_tables


def make_credits_row(
    movie_id: str | None, directors: list, actors: list, editors: tuple = ()
) -> tuple:
    crew = [{"id": person_id, "job": "Director"} for person_id in directors]
    crew += [{"id": person_id, "job": "Editor"} for person_id in editors]
    return (
        movie_id,
        repr([{"id": person_id, "name": "Jo"} for person_id in actors]),
        repr(crew),
    )


@pytest.mark.parametrize("least", [1, 2, 3])
def test_counts_distinct_movies_per_pair(spark, tmp_path, least):
    rows = [
        *[make_credits_row("7", [1, 1], [1, 5, 5, 6, None], editors=(9,))] * 2,
        make_credits_row("007", [2], [5]),
        make_credits_row("8", [1], [1, 5, 6], editors=(9,)),
        make_credits_row("9", [1], [5]),
        make_credits_row("10", [1], []),
        make_credits_row(None, [2], [5]),
    ]
    pairs = [(1, 5, 3, 0.75, 1.0), (1, 6, 2, 0.5, 1.0)]
    pairs += [(2, 1, 1, 1.0, 0.5), (2, 5, 1, 1.0, 1 / 3), (2, 6, 1, 1.0, 0.5)]
    result_df = jobs.crew_collaborations(
        spark, write_tables(tmp_path, movie_credits=rows), least_movies=least
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] >= least])


def test_skewed_movie_does_not_cause_join_explosion(spark, tmp_path, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(collaborations, "materialize", materialize_and_count)
    rows = [
        make_credits_row("1", [*range(2_000)], [*range(2_000, 4_000)]),
        make_credits_row("2", [0], [2_000, 5_000]),
    ]
    result_df = jobs.crew_collaborations(
        spark, write_tables(tmp_path, movie_credits=rows)
    )
    assert_rows_equal(result_df, [(0, 2_000, 2, 1.0, 1.0)])
    assert max(row_counts) == 2_002


def test_collaborations_match_reference_sql_on_supplied_data(spark, medium):
    assert_matches_sql(
        jobs.crew_collaborations(spark, medium), "crew_collaborations", medium
    )
