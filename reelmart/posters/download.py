"""Incremental download of poster images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    timestamp_seconds,
    when,
)

from reelmart.operators.skew import skew_join
from reelmart.plans.movies import filter_accepted, short_imdb_id
from reelmart.posters.urls import (
    DEFAULT_WORKERS,
    validate_workers,
    keep_previous_url_on_error,
    build_work_list,
)
from reelmart.sources.covers import CoverSource, RecordedCoverSource
from reelmart.sources.exports import Exports
from reelmart.storage.keyed_table import KeyedTable
from reelmart.storage.warehouse import Output, Warehouse

POSTER_IMAGES = "PosterImages"
POSTER_DOWNLOADS = "PosterDownloads"


def poster_download(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    workers: int = DEFAULT_WORKERS,
    source: CoverSource | None = None,
) -> DataFrame:
    """Download one poster per movie to ``PosterImages`` and record its outcome and location in ``PosterDownloads``.

    A URL shared by several movies is fetched once. Failures are recorded in ``PosterCovers`` or ``PosterImages``
    and retried on the next run, which skips posters that are already stored. ``location`` is the path of the
    Parquet file that holds the bytes, followed by ``#`` and the row index.
    """
    validate_workers(workers)
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    source = source or RecordedCoverSource(exports)
    movies = (
        filter_accepted(exports["movies_metadata"]).select(short_imdb_id()).distinct()
    )
    covers = KeyedTable(
        warehouse,
        "PosterCovers",
        "imdb_id string, poster_url string, error string",
        ["imdb_id"],
    )
    stored = _read_stored_image_metadata(warehouse)

    completed = skew_join(covers.read(), stored, "poster_url", "left_semi")
    pending = build_work_list(
        movies.join(completed, "imdb_id", "left_anti"), "imdb_id", workers
    )
    previous_urls = covers.read().select(
        "imdb_id", col("poster_url").alias("earlier_url")
    )
    for batch in source.instalments(
        pending.join(previous_urls, "imdb_id", "left"), "imdb_id"
    ):
        covers.upsert(
            covers.next_batch(),
            keep_previous_url_on_error(source.covers(batch, workers), batch),
        )

    movie_urls = movies.join(covers.read(), "imdb_id", "left")
    distinct_urls = build_work_list(
        movie_urls.filter(col("poster_url").isNotNull()), "poster_url", workers
    )
    for batch in source.instalments(
        distinct_urls.join(stored, "poster_url", "left_anti"), "poster_url"
    ):
        metadata_columns = {
            "byte_count": length("image_bytes").cast("bigint"),
            "sha256": sha2("image_bytes", 256),
        }
        warehouse.append(
            POSTER_IMAGES, source.images(batch, workers).withColumns(metadata_columns)
        )

    outcome = (
        when(isnull("poster_url"), "no_cover")
        .when(isnull("location"), "no_file")
        .otherwise("stored")
    )
    downloads = skew_join(
        movie_urls, _read_stored_image_metadata(warehouse), "poster_url", "left"
    ).select(
        "imdb_id",
        "poster_url",
        outcome.alias("outcome"),
        "byte_count",
        "sha256",
        "location",
    )
    return warehouse.write(POSTER_DOWNLOADS, downloads)


def with_downloaded_posters(data_dir: str, warehouse: Warehouse) -> Exports:
    """Return the raw tables, overriding the recorded lookups and files with the output of ``poster_download``."""
    lookups = warehouse.read(POSTER_DOWNLOADS).select(
        lit(0).alias("lookup_id"),
        "imdb_id",
        timestamp_seconds(lit(0)).alias("asked_at"),
        lit(200).alias("http_status"),
        col("poster_url").alias("cover_url"),
    )
    images = warehouse.read(POSTER_IMAGES).filter(isnotnull("sha256"))
    files = images.select(col("poster_url").alias("url"), "image_bytes")
    return Exports(
        warehouse.spark, data_dir, poster_lookups=lookups, poster_files=files
    )


def _read_stored_image_metadata(warehouse: Warehouse) -> DataFrame:
    """Read the metadata of successfully downloaded images, without their bytes."""
    if not warehouse.has_files(POSTER_IMAGES):
        schema = "poster_url string, byte_count bigint, sha256 string, location string"
        return warehouse.spark.createDataFrame([], schema).limit(0)
    location = concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias(
        "location"
    )
    images = warehouse.read(POSTER_IMAGES).filter(col("sha256").isNotNull())
    return images.select("poster_url", "byte_count", "sha256", location)
