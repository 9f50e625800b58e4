import random

import pytest
from pyspark.errors import StreamingQueryException

from reelmart import jobs
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import KeyedTable
from reelmart.streaming.runner import (
    BATCH_BYTES_SETTING,
    run_available_now,
    read_table_stream,
)
from tests.odd_rows import NOON, cell, csv_text, film, vote
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    local_path,
    read_rows,
    count_scanned_rows,
    stated,
    write_rows,
    write_tables,
)


def write_ratings_file(folder, name: str, ratings: list) -> None:
    write_rows(folder / "ratings.parquet" / f"{name}.parquet", "ratings", ratings)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_vote_totals,
        jobs.stream_standing_ratings,
        jobs.stream_genre_activity,
        jobs.stream_trending_movies,
        jobs.stream_rating_sessions,
    ],
)
def test_a_crash_between_write_and_commit_loses_and_doubles_nothing(
    spark, odd, warehouse, tmp_path, monkeypatch, job
):
    ratings = read_rows(odd, "ratings")
    random.Random(9).shuffle(ratings)
    write_rows(
        tmp_path / "movies_metadata.parquet",
        "movies_metadata",
        read_rows(odd, "movies_metadata"),
    )
    write_ratings_file(tmp_path, "first", ratings[0::3])
    write_ratings_file(tmp_path, "second", ratings[1::3])
    upsert = KeyedTable.upsert

    def crashing(table, batch, rows):
        upsert(table, batch, rows)
        if batch == 1:
            raise ConnectionError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(KeyedTable, "upsert", crashing)
        job(spark, str(tmp_path), warehouse)
    write_ratings_file(tmp_path, "third", ratings[2::3])
    assert_matches_sql(job(spark, str(tmp_path), warehouse), job.__name__, odd)


def test_a_single_file_is_replayed_in_batches_once_and_invalid_rows_are_set_aside(
    spark, odd, warehouse
):
    for _ in range(2):
        jobs.stream_standing_ratings(spark, odd, warehouse)
    assert (
        len(list(local_path(warehouse.path("StandingRatings/changes")).iterdir())) == 3
    )
    assert not any(local_path(warehouse.path("streams/checkpoints")).glob("*/state"))
    assert_matches_sql(
        spark.table(warehouse.table_name("StandingRatings")),
        "stream_standing_ratings",
        odd,
    )
    invalid = spark.table(warehouse.table_name("InvalidArrivals")).count()
    assert invalid == len(read_rows(odd, "ratings")) - len(stated("valid_ratings", odd))


def test_new_ratings_are_taken_in_without_reading_the_standing_ones(
    spark, warehouse, tmp_path
):
    write_ratings_file(
        tmp_path, "history", [vote(user, 7, 2.0) for user in range(1_000)]
    )
    jobs.stream_standing_ratings(spark, str(tmp_path), warehouse)
    write_ratings_file(
        tmp_path, "today", [vote(user, 7, 4.0, NOON + 1) for user in range(10)]
    )
    assert (
        count_scanned_rows(
            spark, lambda: jobs.stream_standing_ratings(spark, str(tmp_path), warehouse)
        )
        <= 20
    )
    assert_rows_equal(
        warehouse.read("StandingRatings").groupBy("rating").count(),
        [(2.0, 990), (4.0, 10)],
    )


def test_late_tied_repeated_and_null_votes_in_later_batches_leave_the_right_standing(
    spark, warehouse, tmp_path
):
    invalid = [
        vote(None, 7, 5.0),
        vote(1, None, 5.0),
        vote(1, 7, None, NOON + 9),
        vote(1, 7, 5.0, None),
    ]
    first = [vote(user, 7, 3.3) for user in range(1, 6)]
    second = [
        vote(1, 7, 5.0, NOON - 1),
        vote(2, 7, 0.5, NOON + 1),
        vote(3, 7, 3.2),
        vote(4, 7, 3.4),
        vote(5, 7, 3.3),
    ]
    for number, ratings in enumerate([first, second * 2, [], invalid * 2]):
        write_ratings_file(tmp_path, str(number), ratings)
        standing = jobs.stream_standing_ratings(spark, str(tmp_path), warehouse)
    expected = [(1, 7, 3.3, NOON, NOON - 1), (2, 7, 0.5, NOON + 1, NOON)]
    expected += [
        (3, 7, 3.3, NOON, NOON),
        (4, 7, 3.4, NOON, NOON),
        (5, 7, 3.3, NOON, NOON),
    ]
    assert_rows_equal(standing, expected)
    assert_rows_equal(warehouse.read("StandingRatings"), expected)
    assert warehouse.read("InvalidArrivals").count() == 8


def test_a_single_file_that_has_grown_adds_its_new_rows_and_one_that_has_shrunk_is_refused(
    spark, warehouse, tmp_path
):
    def run(copies: int) -> int:
        folder = write_tables(
            tmp_path, movies_metadata=[film(7)], ratings=[vote(1, 7, 2.0)] * copies
        )
        return (
            jobs.stream_vote_totals(spark, folder, warehouse, batches=1)
            .first()
            .vote_count
        )

    assert [run(3), run(9)] == [3, 9]
    with pytest.raises(ValueError, match="may only grow"):
        run(2)


def test_no_micro_batch_takes_more_bytes_than_allowed(
    spark, warehouse, tmp_path, settings
):
    for user in range(4):
        write_ratings_file(tmp_path, str(user), [vote(user, 7, 2.0)])
    settings(
        {
            BATCH_BYTES_SETTING: int(
                2.5 * (tmp_path / "ratings.parquet" / "0.parquet").stat().st_size
            )
        }
    )
    sizes = []
    stream = read_table_stream(
        Exports(spark, str(tmp_path)), "ratings", warehouse, batches=1
    )
    run_available_now(
        warehouse,
        {
            "Sizes": stream.writeStream.foreachBatch(
                lambda rows, _: sizes.append(rows.count())
            )
        },
    )
    assert sizes == [2, 2]


def test_a_late_vote_unites_two_sessions(spark, warehouse, tmp_path):
    write_ratings_file(
        tmp_path,
        "early",
        [vote(1, 7, 1.0), vote(1, 8, 2.0, NOON + 3600), vote(1, 9, 5.0, NOON + 5401)],
    )
    assert jobs.stream_rating_sessions(spark, str(tmp_path), warehouse).count() == 3
    write_ratings_file(tmp_path, "late", [vote(1, 10, 3.0, NOON + 1800)])
    sessions = jobs.stream_rating_sessions(spark, str(tmp_path), warehouse)
    assert_rows_equal(
        sessions,
        [(1, NOON, NOON + 3600, 3, 2.0), (1, NOON + 5401, NOON + 5401, 1, 5.0)],
    )


def test_a_restart_takes_in_only_the_new_keyword_files(spark, warehouse, tmp_path):
    text = csv_text(["id", "keywords"], [7, cell("heist")])
    written = set()
    for names in (["a.csv"], ["a.csv", "again/a.csv"]):
        folder = write_tables(
            tmp_path, landing_files=[(name, "keywords", None, text) for name in names]
        )
        assert_rows_equal(
            jobs.stream_keyword_files(spark, folder, warehouse),
            [(name, "7", "heist") for name in names],
        )
        written.add(
            local_path(warehouse.path("streams/replay/keywords/a%2Ecsv"))
            .stat()
            .st_mtime_ns
        )
    assert len(written) == 1
