import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from reelmart import jobs
from reelmart.changes.catalog import merge_updates, movie_table, build_initial_movies
from reelmart.changes.serving import CurrentCatalog
from reelmart.changes.votes import totals_table
from reelmart.sources.exports import Exports
from reelmart.storage.load_log import LoadLog
from reelmart.storage.warehouse import Warehouse
from tests.odd_rows import day, film, make_delete_event, update, vote
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_row_tuples,
    stated,
    write_tables,
)


def test_merge_updates_is_order_independent_and_idempotent(spark, odd, warehouse):
    exports = Exports(spark, odd)
    table = movie_table(warehouse)
    table.start(build_initial_movies(exports["movies_metadata"]))
    for remainder in (1, 0, 1):
        merge_updates(
            table, exports["metadata_updates"].filter(col("update_id") % 2 == remainder)
        )
    assert table.changes(3).count() == 0
    assert_matches_sql(
        jobs.catalog_upsert(spark, odd, warehouse, batches=1), "catalog_upsert", odd
    )
    assert table.changes(4).count() == 0
    assert {1012, 1013} <= {
        row.update_id for row in warehouse.read("UnusableUpdates").collect()
    }


def test_genre_bridge_refresh_is_idempotent(spark, odd, warehouse):
    jobs.genre_bridge_refresh(spark, odd, warehouse)
    first_refresh = to_row_tuples(stated("genre_bridge_refresh", odd))
    expected = [
        (movie_id, genre, "kept")
        for movie_id, genre, change in first_refresh
        if change != "deleted"
    ]
    assert_rows_equal(jobs.genre_bridge_refresh(spark, odd, warehouse), expected)


def test_movie_history_handles_updates_spanning_partitions(
    spark, tmp_path, many_partitions
):
    rng = random.Random(6)
    updates = []
    for update_id in range(400):
        changed_at = day(rng.randint(1, 9), rng.randrange(24))
        movie_id = rng.choice([1, 1, 1, 2, 3])
        update_event = update(
            update_id, changed_at, movie_id, title=rng.choice(["A", "A", "A", None])
        )
        updates.append(
            make_delete_event(update_id, changed_at, movie_id)
            if rng.random() < 0.15
            else update_event
        )
    folder = write_tables(
        tmp_path,
        movies_metadata=[film(1), film(2, title="A"), film(4)],
        metadata_updates=updates,
    )
    assert_matches_sql(jobs.movie_history(spark, folder), "movie_history", folder)


def test_incremental_load_is_idempotent_and_needs_no_historical_ratings(
    spark, warehouse, tmp_path
):
    def load_and_read_totals(*ratings, **options) -> list[tuple]:
        jobs.incremental_votes(
            spark, write_tables(tmp_path / "new", ratings=ratings), warehouse, **options
        )
        return sorted(to_row_tuples(totals_table(warehouse).read()))

    first_batch = [vote(1, 7, 2.0), vote(1, 8, None)]
    initial_folder = write_tables(tmp_path / "old", ratings=first_batch)
    for _ in range(2):
        assert_matches_sql(
            jobs.incremental_votes(spark, initial_folder, warehouse),
            "incremental_votes",
            initial_folder,
        )
    second_batch = [
        vote(2, 7, 2.5, exported=date(2021, 8, 1)),
        vote(2, 8, 1.0, exported=None),
    ]
    assert load_and_read_totals(*second_batch) == [(7, 2, 2, 4.5), (8, 2, 1, 1.0)]
    late_rating = vote(3, 7, 1.0, exported=date(2019, 1, 1))
    assert load_and_read_totals(
        *first_batch, *second_batch, late_rating, cutoffs=[date(2021, 9, 1)]
    ) == [(7, 3, 3, 5.5), (8, 2, 1, 1.0)]
    with pytest.raises(ValueError, match="2020-09-14"):
        load_and_read_totals(*first_batch, vote(4, 7, 1.0))


def test_current_catalog_supports_resume_late_data_and_reattachment(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError("stopped")

    tables = {
        "movies_metadata": [film(1, "War"), film(2, "War")],
        "ratings": [vote(1, 1, 2.0)],
        "metadata_updates": [update(1, day(20), 1, "Drama", title="New")],
        "poster_lookups": [(1, "1", day(20), 200, "new")],
    }
    jobs.serve_current_catalog(
        spark,
        write_tables(tmp_path, **tables),
        warehouse,
        cutoffs=[],
        until=date(2022, 1, 10),
    )
    tables["ratings"] += [vote(2, 1, 2.5, exported=date(2022, 2, 1))]
    tables["metadata_updates"] += [
        make_delete_event(2, day(3), 2),
        update(3, day(4), 1, "Outdated"),
    ]
    tables["poster_lookups"] += [(2, "1", day(3), 200, "outdated")]
    folder = write_tables(tmp_path, **tables)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LoadLog, "write", raise_connection_error)
        jobs.serve_current_catalog(spark, folder, warehouse)
    initial_rows = [
        (1, "Film 1", "1", ["War"], 1, Decimal("2.0"), None),
        (2, "Film 2", "2", ["War"], None, None, None),
    ]
    assert_rows_equal(
        CurrentCatalog(Warehouse(spark, warehouse.location, "attached")).profiles(),
        initial_rows,
    )

    updated_row = (2, 1, "New", "1", ["Drama"], 2, Decimal("2.3"), "new")
    for _ in range(2):
        assert_rows_equal(
            jobs.serve_current_catalog(spark, folder, warehouse),
            [*[(1, *row) for row in initial_rows], updated_row],
        )
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {warehouse.database}.CatalogGenres"), [(1, "Drama")]
    )


def test_data_vault_load_is_idempotent_and_preserves_referential_integrity(
    spark, odd, warehouse
):
    tables = ("hub_movie", "hub_genre", "link_movie_genre", "sat_movie")
    jobs.data_vault_load(spark, odd, warehouse)
    initial_rows = {table: to_row_tuples(warehouse.read(table)) for table in tables}
    jobs.data_vault_load(spark, odd, warehouse)
    for table in tables:
        assert_rows_equal(warehouse.read(table), initial_rows[table])
    for key, hub in (("movie_key", "hub_movie"), ("genre_key", "hub_genre")):
        foreign_keys = set(
            to_row_tuples(warehouse.read("link_movie_genre").select(key))
        )
        assert foreign_keys <= set(
            to_row_tuples(warehouse.read(hub).select("hash_key"))
        )
