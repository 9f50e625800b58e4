"""Fact tables for movies and individual ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from reelmart.functions.values import whole_number
from reelmart.operators.skew import skew_join
from reelmart.plans import votes
from reelmart.plans.movies import (
    filter_accepted,
    distinct_movie_ids,
    short_imdb_id,
    typed_movies,
)
from reelmart.sources import csv_files
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse

FACT_MOVIES = "FactMovies"
_DESCRIPTIVE_COLUMNS = (
    "original_title",
    "overview",
    "homepage",
    "popularity",
    "release_date",
    "revenue",
    "runtime",
    "status",
)


def build_movie_facts(metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per accepted metadata row, with vote statistics recomputed from ratings (null if unrated).

    Ratings are aggregated to one row per movie before the join, so heavily rated movies do not cause skew.
    """
    movies = filter_accepted(metadata).select(
        "id",
        "title",
        short_imdb_id(),
        *_DESCRIPTIVE_COLUMNS,
        whole_number("id").alias("movie_id"),
    )
    return skew_join(
        movies,
        votes.compute_vote_summary(votes.compute_vote_totals(ratings)),
        "movie_id",
        "left",
    ).drop("movie_id")


def fact_movies(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``FactMovies``, replacing the export's stale vote statistics with ones recomputed from ratings."""
    exports = Exports(spark, data_dir)
    return Warehouse.at(spark, output).write(
        FACT_MOVIES, build_movie_facts(exports["movies_metadata"], exports["ratings"])
    )


def fact_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write the movie facts to ``FactMovies.csv`` with a header, then read them back and return them.

    The writer and reader share a dialect that preserves line breaks, quotes and surrounding whitespace.
    Empty strings become null.
    """
    exports = Exports(spark, data_dir)
    facts = build_movie_facts(exports["movies_metadata"], exports["ratings"])
    folder = Warehouse.at(spark, output).path(f"{FACT_MOVIES}.csv")
    csv_files.write_csv(facts, folder, "overwrite")
    return csv_files.read_csv(spark, folder, facts.schema)


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and average per movie id over all delivered ratings, including unknown movies."""
    return votes.compute_vote_summary(
        votes.compute_vote_totals(Exports(spark, data_dir)["ratings"])
    )


def fact_ratings(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``FactRatings`` with valid votes deduplicated across deliveries.

    Votes for unknown movies are kept and flagged. Invalid rows go to ``InvalidRatings`` with a reason, so the
    two tables account for every input row.
    """
    exports = Exports(spark, data_dir)
    known_movies = distinct_movie_ids(exports["movies_metadata"]).withColumn(
        "known", lit(True)
    )
    facts = skew_join(
        votes.deduplicate_votes(exports["ratings"]), known_movies, "movie_id", "left"
    ).select(
        "user_id",
        "movie_id",
        timestamp_seconds("rated_at").alias("rated_time"),
        "rating",
        "first_export",
        "deliveries",
        col("known").isNotNull().alias("known_movie"),
    )
    tables = {
        "FactRatings": facts,
        "InvalidRatings": votes.filter_invalid_ratings(exports["ratings"]),
    }
    return Warehouse.at(spark, output).write_all(tables)["FactRatings"]


def movie_catalog(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``MovieCatalog`` for analysts: exactly one row per movie, with typed date and numeric columns."""
    return Warehouse.at(spark, output).write(
        "MovieCatalog", typed_movies(Exports(spark, data_dir)["movies_metadata"])
    )
