"""Genre labels for classification: movie-genre pairs, class indices and train/test splits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from reelmart.imaging.frames import extract_image_features
from reelmart.operators.skew import repeat_rows
from reelmart.plans.lists import GENRES
from reelmart.plans.movies import filter_accepted, short_imdb_id
from reelmart.plans.posters import (
    build_genre_index,
    join_labels_to_posters,
    get_genre_labels,
    get_files_with_content,
    split_labels,
)
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact rows to the genre bridge on the raw ``id`` string, returning short IMDb id, title and genre.

    Duplicate join keys fan out as in a regular join. Duplicates are counted before the join and expanded
    afterwards, so the output for a skewed key is spread across many tasks.
    """
    accepted = filter_accepted(Exports(spark, data_dir)["movies_metadata"])
    movie_counts = accepted.groupBy("id", short_imdb_id(), "title").agg(
        count("*").alias("film_copies")
    )
    genre_counts = (
        GENRES.mentions(accepted, "id")
        .groupBy("id", "genre")
        .agg(count("*").alias("genre_copies"))
    )
    pairs = movie_counts.join(genre_counts, "id").withColumn(
        "copies", col("film_copies") * col("genre_copies")
    )
    return repeat_rows(pairs, "copies", "copy").select("imdb_id", "title", "genre")


def write_label_index(labels: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create or replace ``LabelIndex`` from the full catalogue's ``get_genre_labels`` and return the stored table."""
    return warehouse.write("LabelIndex", build_genre_index(labels))


def label_index(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``LabelIndex``: each genre's zero-based class index, assigned in name order, and its movie count.

    The poster classifier is trained on these indices, so the table also decodes its predictions.
    """
    return write_label_index(
        get_genre_labels(Exports(spark, data_dir)["movies_metadata"]),
        Warehouse.at(spark, output),
    )


def genre_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the movies in each genre."""
    return split_labels(Exports(spark, data_dir)["movies_metadata"])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels with a URL, a file and a readable image per genre and split, plus each genre's share of examples."""
    exports = Exports(spark, data_dir)
    posters = extract_image_features(
        get_files_with_content(exports.images("poster_files"))
    ).withColumn("has_poster", lit(True))
    return (
        join_labels_to_posters(exports, posters, "left")
        .groupBy("genre", "split")
        .agg(
            count("*").alias("pairs"),
            count("poster_url").alias("with_cover"),
            count("has_poster").alias("with_poster"),
            count("width").alias("examples"),
        )
        .withColumn(
            "example_share",
            try_divide("examples", F.sum("examples").over(Window.partitionBy("split"))),
        )
    )
