"""Serving layer for the current catalog: four incrementally loaded tables that analysts can query by name in SQL."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from reelmart.changes.catalog import (
    genre_table,
    movie_table,
    get_newer_updates,
    sync_genre_links,
    build_initial_movies,
)
from reelmart.changes.votes import (
    get_pending_exports,
    count_rows_by_export,
    merge_vote_totals,
    totals_table,
)
from reelmart.operators.combine import run_concurrently, union_all
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import GENRES
from reelmart.plans.posters import filter_successful_lookups
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import KeyedTable
from reelmart.storage.load_log import LoadLog
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Output, Warehouse

# Per event table: the event-time column compared with the cutoff, and the id column that increases in arrival order.
_EVENT_ORDER_COLUMNS = {
    "metadata_updates": ("changed_at", "update_id"),
    "poster_lookups": ("asked_at", "lookup_id"),
}


class CurrentCatalog:
    """``CatalogFilms``, ``CatalogGenres``, ``CatalogVotes`` and ``CatalogCovers`` in the warehouse's database.

    Opening it attaches the four names as of the last finished load, so a new session needs no input to query them.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._log = LoadLog(warehouse, "CatalogLoads")
        covers_schema = (
            "imdb_id string, poster_url string, asked_at timestamp, lookup_id bigint"
        )
        self._tables = self._films, self._genres, self._votes, self._covers = (
            movie_table(warehouse, "CatalogFilms"),
            genre_table(warehouse, "CatalogGenres"),
            totals_table(warehouse, "CatalogVotes"),
            KeyedTable(warehouse, "CatalogCovers", covers_schema, ["imdb_id"]),
        )
        uncommitted_load_id = self.last_load() + 1
        for table in self._tables:
            if uncommitted_load_id in table.batches():
                table.publish(before=uncommitted_load_id)

    def last_load(self) -> int:
        """Return the id of the last completed load, or 0 if there is none."""
        return self._log.last()

    def reached(self) -> date:
        """Return the cutoff date of the last completed load."""
        return date.fromisoformat(
            self._log.read(self.last_load()).get("cutoff", date.min.isoformat())
        )

    def load(self, exports: Exports, cutoff: date | None = None) -> int:
        """Ingest new data from before ``cutoff``, or all new data if it is None, and return the latest load id.

        Repeating the last load is a no-op. An interrupted load is rerun from the table state that preceded it.
        """
        load_id = self.last_load() + 1
        previous_state = self._log.read(self.last_load())
        row_counts, *max_ids = run_concurrently(
            self._spark,
            lambda: count_rows_by_export(exports["ratings"]),
            *(
                exports[table_name].agg(F.max(id_column)).first
                for table_name, (_, id_column) in _EVENT_ORDER_COLUMNS.items()
            ),
        )
        pending_exports = get_pending_exports(
            row_counts, previous_state.get("ratings", {}), cutoff
        )
        new_state = {
            "cutoff": (cutoff or date.max).isoformat(),
            "ratings": previous_state.get("ratings", {}) | pending_exports,
        }
        new_state |= {
            table_name: max_id
            for table_name, (max_id,) in zip(_EVENT_ORDER_COLUMNS, max_ids)
        }
        if new_state == previous_state:
            return load_id - 1
        updates, lookups = (
            exports[table_name].filter(self._is_due(table_name, previous_state, cutoff))
            for table_name in _EVENT_ORDER_COLUMNS
        )
        run_concurrently(
            self._spark,
            lambda: self._load_films(load_id, exports, updates),
            lambda: merge_vote_totals(
                self._votes, load_id, exports["ratings"], pending_exports
            ),
            lambda: self._load_covers(load_id, lookups),
        )
        self._log.write(load_id, new_state)
        return load_id

    def profiles(self, load_id: int | None = None) -> DataFrame:
        """Return one row per movie with its genres, votes and poster, as currently published or as of ``load_id``."""
        if load_id is None:
            movies, genres, votes, covers = (
                self._spark.table(table.catalog_name) for table in self._tables
            )
        else:
            movies, genres, votes, covers = (
                self._spark.sql(table.query(before=load_id + 1))
                for table in self._tables
            )
        genres_by_movie = genres.groupBy("movie_id").agg(
            sort_array(collect_list("genre")).alias("genres")
        )
        joined = skew_join(movies, covers, "imdb_id", "left").join(
            genres_by_movie, "movie_id", "left"
        )
        joined = joined.join(votes, "movie_id", "left").withColumn(
            "genres", coalesce("genres", array())
        )
        return joined.select(
            "movie_id",
            "title",
            "imdb_id",
            "genres",
            "vote_count",
            "vote_average",
            "poster_url",
        )

    def _is_due(
        self, table_name: str, previous_state: dict, cutoff: date | None
    ) -> Column:
        """Build a filter for events before ``cutoff`` that were too recent for the last load or arrived after it."""
        event_time, event_id = map(col, _EVENT_ORDER_COLUMNS[table_name])

        def is_before(day: date) -> Column:
            return (
                lit(True)
                if day == date.max
                else event_time < lit(datetime.combine(day, time(), UTC))
            )

        if previous_state.get(table_name) is None:
            return is_before(cutoff or date.max)
        return is_before(cutoff or date.max) & (
            ~is_before(self.reached()) | (event_id > previous_state[table_name])
        )

    def _load_films(self, load_id: int, exports: Exports, updates: DataFrame) -> None:
        if load_id == 1:
            self._films.start(build_initial_movies(exports["movies_metadata"]))
            self._genres.start(GENRES.links(exports))
        with Scratch(self._spark) as scratch:
            changed_movies = scratch.materialize(
                get_newer_updates(self._films, load_id, updates)
            )
            run_concurrently(
                self._spark,
                lambda: self._films.upsert(load_id, changed_movies),
                lambda: sync_genre_links(self._genres, load_id, changed_movies),
            )

    def _load_covers(self, load_id: int, lookups: DataFrame) -> None:
        order_columns = ["asked_at", "lookup_id"]
        latest_aggs = {
            name: F.max(struct(*order_columns, "poster_url"))[name]
            for name in ("poster_url", *order_columns)
        }
        latest_lookups = (
            filter_successful_lookups(lookups)
            .groupBy("imdb_id")
            .agg(*(latest_aggs[name].alias(name) for name in latest_aggs))
        )
        self._covers.merge(load_id, latest_lookups, **latest_aggs)


def serve_current_catalog(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    cutoffs: Sequence[date] = (date(2021, 7, 1), date(2022, 1, 10)),
    until: date | None = None,
) -> DataFrame:
    """Incrementally load ``CurrentCatalog`` up to ``until`` (all data if None), resuming from its last load.

    Runs an intermediate load for each of the ``cutoffs`` between the last load and ``until``. Returns a snapshot of
    every movie with its genres, votes and poster for each of the most recent loads, up to ``len(cutoffs) + 1``.
    """
    exports = Exports(spark, data_dir)
    catalog = CurrentCatalog(Warehouse.at(spark, output))
    pending_cutoffs = sorted(
        {
            cutoff
            for cutoff in cutoffs
            if catalog.reached() < cutoff < (until or date.max)
        }
    )
    snapshots = {
        catalog.load(exports, cutoff): catalog.profiles()
        for cutoff in [*pending_cutoffs, until]
    }
    return union_all(
        (snapshots.get(load_id) or catalog.profiles(load_id)).select(
            lit(load_id).alias("load_number"), "*"
        )
        for load_id in range(
            max(catalog.last_load() - len(cutoffs), 1), catalog.last_load() + 1
        )
    )
