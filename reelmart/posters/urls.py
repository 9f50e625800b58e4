"""Poster URL lookups, sharded across a configurable number of workers."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.arguments import require_at_least
from reelmart.functions.keys import hash_shard
from reelmart.functions.values import integer_divide
from reelmart.operators.combine import run_concurrently
from reelmart.operators.ordering import number_rows
from reelmart.operators.skew import skew_join
from reelmart.plans.movies import filter_accepted, short_imdb_id
from reelmart.sources.covers import CoverSource, RecordedCoverSource
from reelmart.sources.exports import Exports
from reelmart.star.facts import FACT_MOVIES, fact_movies
from reelmart.storage.keyed_table import KeyedTable
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse

POSTER_URLS = "DimPosterUrl"
DEFAULT_WORKERS = 5
_FIRST_RUN = datetime(2022, 1, 10, tzinfo=timezone.utc)


def validate_workers(workers: int, shard: int | None = None) -> None:
    """Raise an error if ``workers`` is less than 1 or ``shard`` is out of range."""
    require_at_least(1, workers=workers)
    if shard is not None and not 0 <= shard < workers:
        raise ValueError(f"shard must lie in 0 to {workers - 1}, not {shard}")


def build_work_list(df: DataFrame, key: str, workers: int) -> DataFrame:
    """Return the distinct keys with a hash-based ``shard``, as input for a ``CoverSource``."""
    return df.select(key).distinct().withColumn("shard", hash_shard(key, workers))


def assign_range_shards(movies: DataFrame, workers: int) -> DataFrame:
    """Add a zero-based ``row_index`` ordered by ``id`` and ``imdb_id``, and a ``shard`` splitting it into even ranges.

    ``movies`` must come from a scan without a shuffle. Ties are broken by content hash so that shard assignment is
    deterministic; the scan position only serves to keep exact duplicates from skewing a single task.
    """
    tiebreakers = {
        "_content": xxhash64(to_json(struct("*"))),
        "_copy": monotonically_increasing_id(),
    }
    row_index = col("place") - 1
    return number_rows(
        movies.withColumns(tiebreakers), ["id", "imdb_id", *tiebreakers]
    ).select(
        *movies.columns,
        row_index.alias("row_index"),
        integer_divide(row_index * workers, col("group_size"))
        .cast("int")
        .alias("shard"),
    )


def keep_previous_url_on_error(
    covers: DataFrame, previous_urls: DataFrame
) -> DataFrame:
    """Fall back to the movie's ``earlier_url`` for failed lookups, so that an outage does not erase known URLs."""
    poster_url = (
        when(isnull("error"), col("poster_url"))
        .otherwise(col("earlier_url"))
        .alias("poster_url")
    )
    return covers.join(previous_urls, "imdb_id", "left").select(
        "imdb_id", poster_url, "error"
    )


def write_poster_urls(
    warehouse: Warehouse,
    sharded: DataFrame,
    source: CoverSource,
    workers: int,
    shard: int | None = None,
) -> DataFrame:
    """Add ``poster_url`` to the output of ``assign_range_shards`` and write all shards, or overwrite just one.

    Each short IMDb id is looked up once. If the lookup fails, the id keeps its stored URL and is recorded in
    ``PosterUrlErrors``. Returns the full stored table.
    """
    if shard is not None:
        _validate_shard_ranges(warehouse, sharded, shard)
        sharded = sharded.filter(col("shard") == shard)
    lookup_keys = sharded.groupBy("imdb_id").agg(F.min("shard").alias("shard"))
    covers = source.covers(lookup_keys, workers)
    failed = covers.filter(isnotnull("error")).select("imdb_id", "error")
    if warehouse.has_files(POSTER_URLS):
        stored = (
            warehouse.read(POSTER_URLS)
            .join(failed, "imdb_id", "left_semi")
            .groupBy("imdb_id")
        )
        covers = keep_previous_url_on_error(
            covers, materialize(stored.agg(F.max("poster_url").alias("earlier_url")))
        )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        if shard is None:
            return warehouse.write(name, df, partition_by=["shard"])
        return warehouse.replace_partition(name, df, "shard", shard)

    movie_urls = skew_join(sharded, covers, "imdb_id", "left").select(
        *sharded.columns, "poster_url"
    )
    tables = {
        POSTER_URLS: movie_urls,
        "PosterUrlErrors": failed.join(lookup_keys, "imdb_id"),
    }
    return run_concurrently(
        warehouse.spark, *(partial(write_table, *table) for table in tables.items())
    )[0]


def _validate_shard_ranges(
    warehouse: Warehouse, sharded: DataFrame, shard: int
) -> None:
    """Raise if the other stored shards have different boundaries, as overwriting one would lose or duplicate rows."""

    def get_other_shard_ranges(df: DataFrame) -> DataFrame:
        return (
            df.filter(col("shard") != shard)
            .groupBy("shard")
            .agg(F.min("row_index"), F.max("row_index"))
        )

    if not warehouse.has_files(POSTER_URLS):
        return
    if (
        not get_other_shard_ranges(warehouse.read(POSTER_URLS))
        .subtract(get_other_shard_ranges(sharded))
        .isEmpty()
    ):
        raise ValueError(
            "the stored shards come from another number of workers or films; run all shards again"
        )


def _read_sharded_facts(data_dir: str, warehouse: Warehouse, workers: int) -> DataFrame:
    if not warehouse.has(FACT_MOVIES):
        fact_movies(warehouse.spark, data_dir, warehouse)
    return assign_range_shards(warehouse.read(FACT_MOVIES), workers)


def _select_url_columns(df: DataFrame) -> DataFrame:
    return df.select("row_index", "shard", "id", "imdb_id", "poster_url")


def poster_urls(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    workers: int = DEFAULT_WORKERS,
    shard: int | None = None,
    source: CoverSource | None = None,
) -> DataFrame:
    """Write ``DimPosterUrl``: the stored fact rows with their poster URL, partitioned into evenly sized shards.

    ``FactMovies`` is built first if it does not exist. If ``shard`` is given, only that shard is looked up and
    overwritten; ``workers`` must then match the value used for the other shards.
    """
    validate_workers(workers, shard)
    warehouse = Warehouse.at(spark, output)
    sharded = _read_sharded_facts(data_dir, warehouse, workers)
    source = source or RecordedCoverSource(Exports(spark, data_dir))
    return _select_url_columns(
        write_poster_urls(warehouse, sharded, source, workers, shard)
    )


def poster_shard_rerun(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    workers: int = DEFAULT_WORKERS,
    shard: int = 2,
    first_run: datetime = _FIRST_RUN,
) -> DataFrame:
    """Refresh a single shard of ``DimPosterUrl`` without rewriting the other shards' files, and return all shards.

    If the table does not exist, all shards are first written from the lookups recorded before ``first_run``.
    """
    validate_workers(workers, shard)
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    sharded = _read_sharded_facts(data_dir, warehouse, workers)
    if not warehouse.has_files(POSTER_URLS):
        write_poster_urls(
            warehouse, sharded, RecordedCoverSource(exports, before=first_run), workers
        )
    return _select_url_columns(
        write_poster_urls(
            warehouse, sharded, RecordedCoverSource(exports), workers, shard
        )
    )


def poster_trial_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    source: CoverSource | None = None,
) -> DataFrame:
    """Look up poster URLs for the first ``size`` movies, in deterministic order, as a smoke test before a full run."""
    exports = Exports(spark, data_dir)
    sort_columns = ["id", "imdb_id", "title"]
    first_movies = (
        filter_accepted(exports["movies_metadata"])
        .select("id", short_imdb_id(), "title")
        .orderBy(*sort_columns)
        .limit(size)
    )
    batch = materialize(
        first_movies.withColumn(
            "row_index",
            row_number().over(Window.orderBy(*sort_columns)).cast("bigint") - 1,
        )
    )
    covers = (source or RecordedCoverSource(exports)).covers(
        build_work_list(batch, "imdb_id", workers=1), workers=1
    )
    return batch.join(covers, "imdb_id", "left").select(
        "row_index", *sort_columns, "poster_url"
    )


def hash_shards(
    spark: SparkSession, data_dir: str, *, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Assign each short IMDb id to a shard by MD5 hash. Unlike range shards, these are stable when movies are added."""
    validate_workers(workers)
    movie_counts = (
        filter_accepted(Exports(spark, data_dir)["movies_metadata"])
        .groupBy(short_imdb_id())
        .count()
    )
    return movie_counts.select(
        "imdb_id",
        hash_shard("imdb_id", workers).alias("shard"),
        col("count").alias("fact_rows"),
    )


def run_cover_lookups(
    table: KeyedTable, movies: DataFrame, source: CoverSource, workers: int
) -> None:
    """Look up new movies and stored rows with no poster URL, then upsert the results as the table's next batch."""
    run_id = max(table.next_batch(), 1)
    pending = (
        table.read()
        .join(movies, "imdb_id", "full")
        .filter(isnull("poster_url"))
        .select("imdb_id", "times_asked")
    )
    results = pending.join(
        source.covers(build_work_list(pending, "imdb_id", workers), workers),
        "imdb_id",
        "left",
    )
    audit_columns = {
        "found_in_run": when(isnotnull("poster_url"), run_id),
        "times_asked": zeroifnull("times_asked") + 1,
    }
    table.upsert(run_id, results.withColumns(audit_columns))


def poster_backfill(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    workers: int = DEFAULT_WORKERS,
    first_run: datetime = _FIRST_RUN,
    source: CoverSource | None = None,
) -> DataFrame:
    """Backfill missing poster URLs in ``KnownCovers``, including those of new movies.

    A new table is first seeded from the lookups recorded before ``first_run``. Once found, a URL is never looked up
    again, even if the cover site has since changed it.
    """
    validate_workers(workers)
    exports = Exports(spark, data_dir)
    schema = "imdb_id string, poster_url string, found_in_run int, times_asked int"
    table = KeyedTable(Warehouse.at(spark, output), "KnownCovers", schema, ["imdb_id"])
    movies = (
        filter_accepted(exports["movies_metadata"]).select(short_imdb_id()).distinct()
    )
    if not table.batches():
        run_cover_lookups(
            table, movies, RecordedCoverSource(exports, before=first_run), workers
        )
    run_cover_lookups(table, movies, source or RecordedCoverSource(exports), workers)
    return table.read()
