"""An insert-only data vault of movies and genres."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from reelmart.functions.keys import stable_key
from reelmart.operators.combine import run_concurrently, union_all
from reelmart.plans.lists import GENRES
from reelmart.plans.movies import filter_accepted, filter_valid_updates, with_movie_id
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse

# The columns that uniquely identify a row in each table.
_VAULT_TABLES = {
    "hub_movie": ("movie_id",),
    "hub_genre": ("genre",),
    "link_movie_genre": ("movie_id", "genre"),
    "sat_movie": ("movie_id", "title", "status"),
}
_HUB_KEYS = {"movie_id": "movie_key", "genre": "genre_key"}


def _keys(key_columns: tuple[str, ...]) -> dict[str, Column]:
    """Build the row's ``hash_key`` and, for a link or satellite, the foreign keys to its hubs."""
    hub_columns = (
        [column for column in key_columns if column in _HUB_KEYS]
        if len(key_columns) > 1
        else []
    )
    return {"hash_key": stable_key(*key_columns)} | {
        _HUB_KEYS[column]: stable_key(column) for column in hub_columns
    }


def load_vault(
    warehouse: Warehouse, movies: DataFrame, record_source: str
) -> dict[str, DataFrame]:
    """Insert new records from metadata rows with a ``movie_id`` and return the vault tables by name.

    Keys are hashes of the business values, so the tables load concurrently and the load is idempotent.
    """

    def load_table(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        source = (
            GENRES.mentions(movies, "movie_id") if "genre" in key_columns else movies
        )
        df = source.select(*key_columns).distinct().withColumns(_keys(key_columns))
        if warehouse.has_files(table):
            df = df.join(warehouse.read(table), "hash_key", "left_anti").select(
                *df.columns
            )
        audit_columns = {
            "record_source": lit(record_source),
            "loaded_at": current_timestamp(),
        }
        return warehouse.append(table, df.withColumns(audit_columns))

    tables = run_concurrently(
        warehouse.spark, *(partial(load_table, *spec) for spec in _VAULT_TABLES.items())
    )
    return dict(zip(_VAULT_TABLES, tables))


def data_vault_load(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the export and then its updates into the vault; return all vault rows, tagged by ``structure``.

    The vault is insert-only, so deletes are neither applied nor recorded.
    """
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    load_vault(
        warehouse, with_movie_id(filter_accepted(exports["movies_metadata"])), "export"
    )
    tables = load_vault(
        warehouse,
        filter_valid_updates(exports["metadata_updates"]).filter(~col("removed")),
        "update",
    )
    tagged = union_all(
        df.withColumn("structure", lit(table)) for table, df in tables.items()
    )
    return tagged.select(
        "structure", "movie_id", "genre", "title", "status", "record_source"
    )
