"""Upsert metadata updates into the movie table and the movie-genre bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from reelmart.arguments import require_at_least
from reelmart.operators.combine import run_concurrently
from reelmart.plans.lists import GENRES
from reelmart.plans.movies import (
    is_valid_update,
    get_latest_updates,
    deduplicate_movies,
    short_imdb_id,
    filter_valid_updates,
)
from reelmart.sources.exports import Exports
from reelmart.sources.schemas import text_schema
from reelmart.storage.keyed_table import DELETED_COLUMN, KeyedTable
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Output, Warehouse

_TRACKED_COLUMNS = ("title", "imdb_id", "status", "popularity", "revenue")
_LINK_KEYS = ["movie_id", "genre"]


def movie_table(warehouse: Warehouse, name: str = "CurrentMovies") -> KeyedTable:
    """Return the movie table. Deleted movies keep a ``removed`` tombstone so late updates cannot restore them."""
    schema = f"movie_id bigint, {text_schema(_TRACKED_COLUMNS)}, changed_at timestamp, update_id bigint, removed boolean"
    view_sql = "SELECT * EXCEPT (removed) FROM stored WHERE NOT removed"
    return KeyedTable(warehouse, name, schema, ["movie_id"], view=view_sql)


def build_initial_movies(metadata: DataFrame) -> DataFrame:
    """Build the initial snapshot for a ``movie_table`` from the metadata export."""
    initial_columns = {
        "imdb_id": short_imdb_id(),
        "changed_at": lit(None),
        "update_id": lit(None),
        "removed": lit(False),
    }
    return deduplicate_movies(metadata, *_TRACKED_COLUMNS).withColumns(initial_columns)


def get_newer_updates(
    table: KeyedTable, batch_id: int, updates: DataFrame
) -> DataFrame:
    """Return each movie's latest update, with its raw genre column, if newer than the row stored before the batch."""
    incoming = get_latest_updates(updates, *_TRACKED_COLUMNS, GENRES.cell).withColumn(
        "imdb_id", short_imdb_id()
    )
    version = struct("changed_at", "update_id")
    stored_versions = table.read(
        batch_id, filter_valid_updates(updates).select("movie_id")
    ).select("movie_id", version.alias("stored"))
    is_newer = col("stored").isNull() | (version > col("stored"))
    return (
        incoming.join(stored_versions, "movie_id", "left")
        .filter(is_newer)
        .drop("stored")
    )


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert updates that are newer than the stored rows. Idempotent and safe for out-of-order batches."""
    batch_id = table.next_batch()
    table.upsert(batch_id, get_newer_updates(table, batch_id, updates))


def _split_into_batches(updates: DataFrame, batches: int) -> list[DataFrame]:
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    stride = (max_id - min_id) // batches + 1
    start_ids = range(min_id, max_id + 1, stride)
    return [
        updates.filter(col("update_id").between(start, min(start + stride - 1, max_id)))
        for start in start_ids
    ]


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: Output = None, *, batches: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into ``CurrentMovies`` in batches and return the active movies.

    Only changed movies are written. Updates with a missing or rejected movie id go to ``UnusableUpdates``.
    """
    require_at_least(1, batches=batches)
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    table = movie_table(warehouse)
    updates = exports["metadata_updates"]
    update_batches, *_ = run_concurrently(
        spark,
        lambda: _split_into_batches(updates, batches),
        lambda: table.start(build_initial_movies(exports["movies_metadata"])),
        lambda: warehouse.write("UnusableUpdates", updates.filter(~is_valid_update())),
    )
    for update_batch in update_batches:
        merge_updates(table, update_batch)
    active_movies = table.read().filter(~col("removed"))
    return active_movies.select(
        "movie_id", *_TRACKED_COLUMNS, col("update_id").alias("last_update_id")
    )


def genre_table(warehouse: Warehouse, name: str = "GenreLinks") -> KeyedTable:
    """Return the movie-genre bridge table."""
    return KeyedTable(warehouse, name, "movie_id bigint, genre string", _LINK_KEYS)


def sync_genre_links(
    table: KeyedTable, batch_id: int, changed_movies: DataFrame
) -> None:
    """Sync each changed movie's links with its genre column, or delete them if ``removed``. Writes only the delta."""
    desired = GENRES.mentions(
        changed_movies.filter(~col("removed")), "movie_id"
    ).distinct()
    existing = table.read(before=batch_id, matching=changed_movies.select("movie_id"))
    links = existing.withColumn("stored", lit(True)).join(
        desired.withColumn("wanted", lit(True)), _LINK_KEYS, "full"
    )
    table.upsert(
        batch_id,
        links.filter(isnull("stored") | isnull("wanted")).withColumn(
            DELETED_COLUMN, isnull("wanted")
        ),
    )


def genre_bridge_refresh(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Incrementally refresh ``GenreLinks`` for changed movies and report each link as added, deleted or kept."""
    exports = Exports(spark, data_dir)
    table = genre_table(Warehouse.at(spark, output))
    table.start(GENRES.links(exports))
    batch_id = table.next_batch()
    with Scratch(spark) as scratch:
        sync_genre_links(
            table,
            batch_id,
            scratch.materialize(
                get_latest_updates(exports["metadata_updates"], GENRES.cell)
            ),
        )
    changes = table.changes(batch_id).select(
        *_LINK_KEYS,
        when(col(DELETED_COLUMN), "deleted").otherwise("added").alias("change"),
    )
    unchanged_links = table.read(before=batch_id).join(changes, _LINK_KEYS, "left_anti")
    return unchanged_links.withColumn("change", lit("kept")).unionByName(changes)
