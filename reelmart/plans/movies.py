"""Movie records derived from the metadata export and its incremental updates.

A row is *accepted* unless its ``imdb_id`` is null or on the reject list. Its ``movie_id`` is its ``id`` parsed as
an integer. A *movie* is a distinct ``movie_id`` among accepted rows, and its *record* is the row that sorts last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, substring, year

from reelmart.functions.values import (
    calendar_date,
    number,
    positive_or_null,
    whole_number,
)
from reelmart.sources.schemas import METADATA_COLUMNS

# IMDb ids of records that are known to be corrupt in the export.
REJECTED_IMDB_IDS = ("0", "tt0113002", "tt2423504", "tt2622826")


def is_accepted() -> Column:
    """Whether a metadata row belongs in the warehouse; never null."""
    return col("imdb_id").isNotNull() & ~col("imdb_id").isin(*REJECTED_IMDB_IDS)


def filter_accepted(metadata: DataFrame) -> DataFrame:
    """Return the accepted rows, including duplicates."""
    return metadata.filter(is_accepted())


def short_imdb_id() -> Column:
    """Strip the two-letter prefix from ``imdb_id``, as required by the cover site."""
    return substring("imdb_id", 3, 100).alias("imdb_id")


def with_movie_id(df: DataFrame) -> DataFrame:
    """Parse ``id`` into an integer ``movie_id``, dropping rows where it cannot be parsed."""
    return df.withColumn("movie_id", whole_number("id")).filter(
        col("movie_id").isNotNull()
    )


def distinct_movie_ids(metadata: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values of the accepted rows."""
    return with_movie_id(filter_accepted(metadata)).select("movie_id").distinct()


def deduplicate_movies(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return one record per ``movie_id``, with the requested string columns and a ``source_rows`` count.

    Keeps the maximum row, compared column by column in schema order, so columns after those requested can be pruned.
    """
    sort_columns = METADATA_COLUMNS[: 1 + max(map(METADATA_COLUMNS.index, columns))]
    return (
        with_movie_id(filter_accepted(metadata))
        .groupBy("movie_id")
        .agg(
            F.max(struct(*sort_columns)).alias("record"),
            count("*").alias("source_rows"),
        )
        .select("movie_id", *[f"record.{column}" for column in columns], "source_rows")
    )


def typed_movies(metadata: DataFrame) -> DataFrame:
    """Return one record per movie with typed columns. Unknown or unparseable values become null."""
    return deduplicate_movies(
        metadata,
        "title",
        "imdb_id",
        "status",
        "release_date",
        "popularity",
        "revenue",
        "runtime",
    ).select(
        "movie_id",
        "title",
        short_imdb_id(),
        "status",
        calendar_date("release_date").alias("release_date"),
        number("popularity").alias("popularity"),
        positive_or_null(whole_number("revenue")).alias("revenue"),
        positive_or_null(number("runtime")).alias("runtime"),
        "source_rows",
    )


def released_movies(metadata: DataFrame) -> DataFrame:
    """Return the ``typed_movies`` that have a release date, adding ``release_year``."""
    return (
        typed_movies(metadata)
        .filter(isnotnull("release_date"))
        .withColumn("release_year", year("release_date"))
    )


def total_revenue() -> Column:
    """Sum ``revenue`` as a wide decimal to avoid overflow."""
    return F.sum(col("revenue").cast("decimal(38,0)"))


def is_valid_update() -> Column:
    """Return whether an update has an integer ``id`` and is either a delete or an accepted row; never null."""
    return whole_number("id").isNotNull() & (col("removed") | is_accepted())


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates, adding ``movie_id``."""
    return updates.filter(is_valid_update()).withColumn("movie_id", whole_number("id"))


def get_latest_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid update per ``movie_id``: its timestamp, id, ``removed`` flag and requested columns."""
    latest = F.max(struct("changed_at", "update_id", "removed", *columns))
    return (
        filter_valid_updates(updates)
        .groupBy("movie_id")
        .agg(latest.alias("last"))
        .select("movie_id", "last.*")
    )
