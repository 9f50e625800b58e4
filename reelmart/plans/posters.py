"""Transformations from movies to labelled posters. Movies are keyed here by their short IMDb id, in ``imdb_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from reelmart.functions.values import integer_divide
from reelmart.operators.ordering import number_rows
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import GENRES
from reelmart.plans.movies import filter_accepted, short_imdb_id
from reelmart.sources.exports import Exports

TRAINING, TEST = "training", "test"
# One example in this many is held out for testing.
TEST_SPLIT_MODULUS = 5


def filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the cover lookups with HTTP status 200 and a non-null URL, renamed to ``poster_url``."""
    successful = lookups.filter(
        (col("http_status") == 200) & col("cover_url").isNotNull()
    )
    return successful.withColumnRenamed("cover_url", "poster_url")


def current_covers(lookups: DataFrame) -> DataFrame:
    """Return the ``poster_url`` from the latest successful lookup for each ``imdb_id``."""
    latest_url = max_by("poster_url", struct("asked_at", "lookup_id"))
    return (
        filter_successful_lookups(lookups)
        .groupBy("imdb_id")
        .agg(latest_url.alias("poster_url"))
    )


def get_genre_labels(metadata: DataFrame) -> DataFrame:
    """Return the distinct (``imdb_id``, ``genre``) pairs. A movie gets one label for each of its genres."""
    return GENRES.mentions(filter_accepted(metadata), short_imdb_id()).distinct()


def build_genre_index(examples: DataFrame) -> DataFrame:
    """Return each ``genre`` with its ``film_count`` and a zero-based ``class_num`` assigned in name order."""
    genre_counts = examples.groupBy("genre").agg(count("*").alias("film_count"))
    class_num = (col("place") - 1).cast("int").alias("class_num")
    return number_rows(genre_counts, ["genre"]).select("genre", class_num, "film_count")


def split_labels(metadata: DataFrame) -> DataFrame:
    """Assign each genre label a ``split``, holding out the first fifth of each genre by short IMDb id for testing."""
    is_test = col("place") <= integer_divide("group_size", TEST_SPLIT_MODULUS)
    return number_rows(
        get_genre_labels(metadata), ["imdb_id"], within=["genre"]
    ).select(
        "genre",
        "imdb_id",
        "place",
        col("group_size").alias("genre_size"),
        when(is_test, TEST).otherwise(TRAINING).alias("split"),
    )


def get_files_with_content(files: DataFrame) -> DataFrame:
    """Return the ``poster_files`` rows with non-null bytes, decodable or not, keyed by ``poster_url``."""
    return files.filter(col("image_bytes").isNotNull()).withColumnRenamed(
        "url", "poster_url"
    )


def join_labels_to_poster_urls(exports: Exports, how: str = "inner") -> DataFrame:
    """Join each label (``genre``, ``imdb_id``, ``split``) to its movie's latest ``poster_url``."""
    labels = split_labels(exports["movies_metadata"]).select(
        "genre", "imdb_id", "split"
    )
    return labels.join(current_covers(exports["poster_lookups"]), "imdb_id", how)


def join_labels_to_posters(
    exports: Exports, posters: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the labels on ``poster_url`` to ``posters``, any DataFrame derived from ``get_files_with_content``.

    Decode images before this join so that a shared poster is decoded only once.
    """
    return skew_join(
        join_labels_to_poster_urls(exports, how), posters, "poster_url", how
    )
