"""Movie history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from reelmart.operators.combine import union_all
from reelmart.operators.ordering import (
    renumber,
    sort_into_partitions,
    with_lead,
    with_lag,
)
from reelmart.plans.movies import deduplicate_movies, filter_valid_updates
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse

_TRACKED_COLUMNS = ("title", "status", "revenue")
_MOVIE_KEY = ["movie_id"]


def build_version_history(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per interval in which a movie was active with the same title, status and revenue.

    ``valid_from`` is null for the initial snapshot and ``valid_to`` is null for the current version. The timeline
    is range-partitioned, so a movie with a very large number of updates is not sorted by a single task.
    """
    state = struct(*_TRACKED_COLUMNS)
    initial_states = deduplicate_movies(metadata, *_TRACKED_COLUMNS).select(
        "movie_id", state.alias("state")
    )
    updated_states = (
        filter_valid_updates(updates)
        .groupBy("movie_id", col("changed_at").alias("valid_from"))
        .agg(max_by(when(~col("removed"), state), "update_id").alias("state"))
    )
    timeline = sort_into_partitions(
        union_all([initial_states, updated_states]), ["movie_id", "valid_from"]
    )
    changes = with_lag(timeline, _MOVIE_KEY, "state", "earlier").filter(
        ~col("state").eqNullSafe(col("earlier"))
    )
    intervals = with_lead(
        materialize(changes.drop("earlier")), _MOVIE_KEY, "valid_from", "valid_to"
    )
    return renumber(intervals.filter(col("state").isNotNull()), _MOVIE_KEY).select(
        "movie_id",
        col("place").cast("int").alias("version"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def movie_history(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``MovieHistory``: numbered versions of each movie's title, status and revenue with validity intervals."""
    exports = Exports(spark, data_dir)
    history = build_version_history(
        exports["movies_metadata"], exports["metadata_updates"]
    )
    return Warehouse.at(spark, output).write("MovieHistory", history)
