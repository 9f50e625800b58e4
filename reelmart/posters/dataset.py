"""The labelled poster dataset, as a partitioned table or as the folder tree that image tools expect."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from reelmart.functions.paths import escape_name, unescape_name
from reelmart.imaging.folders import extract_folder_features
from reelmart.imaging.frames import filter_readable, filter_unreadable
from reelmart.operators.skew import get_shuffle_partitions
from reelmart.plans.posters import join_labels_to_posters, get_files_with_content
from reelmart.sources.exports import Exports
from reelmart.sources.files import write_files
from reelmart.storage.warehouse import Output, Warehouse

_MEAN_COLUMNS = ("mean_red", "mean_green", "mean_blue")


def _example_path(genre: Column | str, imdb_id: Column | str) -> Column:
    return concat(concat_ws("/", "split", genre, imdb_id), lit(".jpg")).alias("path")


def _genre_folder() -> Column:
    """Build a short, case-insensitively unique folder name: the genre if it is one plain word, else a slug and hash."""
    slug = regexp_replace(substring("genre", 1, 40), "[^A-Za-z0-9]", "-")
    is_safe_name = col("genre").rlike(r"\A[A-Z][a-z]{1,39}\z")
    return when(is_safe_name, col("genre")).otherwise(
        concat_ws("-", slug, sha2("genre", 256))
    )


def poster_dataset(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``PosterDataset``: one row of poster bytes per movie and genre, partitioned by split and genre.

    Partition folders use a sanitized genre name; the original is kept in the rows. Each partition is written
    by as few tasks as its size allows. Returns the stored examples without their bytes.
    """
    exports = Exports(spark, data_dir)
    examples = join_labels_to_posters(
        exports, get_files_with_content(exports["poster_files"])
    ).select(
        "genre",
        "imdb_id",
        _example_path("genre", "imdb_id"),
        length("image_bytes").cast("bigint").alias("byte_count"),
        "image_bytes",
        "split",
        _genre_folder().alias("genre_folder"),
    )
    partition_columns = ["split", "genre_folder"]
    stored = Warehouse.at(spark, output).write(
        "PosterDataset",
        examples.hint("rebalance", *partition_columns),
        partition_columns,
    )
    return stored.select("genre", "imdb_id", "split", "path", "byte_count")


def export_poster_folder(exports: Exports, warehouse: Warehouse) -> str:
    """Write every labelled poster as ``split/genre/imdb_id.jpg``, with the names escaped reversibly.

    Returns the path of the output folder, newly created under ``PosterFolders``.
    """
    folder = warehouse.path(f"PosterFolders/{uuid.uuid4().hex}")
    path = _example_path(escape_name("genre"), escape_name("imdb_id"))
    files = join_labels_to_posters(
        exports, get_files_with_content(exports["poster_files"])
    ).select(path, col("image_bytes").alias("content"))
    write_files(files.repartition(get_shuffle_partitions(files), "path"), folder)
    return folder


def with_labels_from_path(features: DataFrame) -> DataFrame:
    """Replace ``names`` from ``extract_folder_features`` with ``genre``, ``imdb_id``, ``split`` and ``path``.

    A file that is not at depth ``split/genre/file`` gets a null genre and is flagged in ``problem``.
    """
    has_expected_depth = array_size("names") == 3
    return features.select(
        when(has_expected_depth, unescape_name(get("names", 1))).alias("genre"),
        unescape_name(regexp_replace(get("names", 2), r"\.[^.]*\z", "")).alias(
            "imdb_id"
        ),
        unescape_name(get("names", 0)).alias("split"),
        array_join("names", "/").alias("path"),
        when(has_expected_depth, col("problem"))
        .otherwise("not in a genre folder")
        .alias("problem"),
        *features.drop("names", "problem").columns,
    )


def poster_folder_scan(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    folder: str | None = None,
    jpeg: bool = False,
) -> DataFrame:
    """Return the size and mean colour of each PNG image in a labelled folder. Set ``jpeg`` to also read JPEGs.

    Skipped files are recorded in ``SkippedPosterFiles`` with the reason. If ``folder`` is omitted, the
    catalogue's posters are first exported to a new one.
    """
    warehouse = Warehouse.at(spark, output)
    features = extract_folder_features(
        spark,
        folder or export_poster_folder(Exports(spark, data_dir), warehouse),
        lambda pixels: dict(zip(_MEAN_COLUMNS, pixels.mean(axis=(0, 1)))),
        ", ".join(f"{column} double" for column in _MEAN_COLUMNS),
        jpeg,
    )
    labelled = with_labels_from_path(features)
    warehouse.write("SkippedPosterFiles", filter_unreadable(labelled, "path"))
    return filter_readable(labelled).drop("path")
