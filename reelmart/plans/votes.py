"""Validation, deduplication and aggregation of raw ratings.

The published vote count and average include every raw row. Analyses use only *valid* rows, and most use
only each user's *latest* valid rating for a movie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    shiftleft,
    try_divide,
    when,
)

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
# The last second of 2099. Larger values are millisecond timestamps sent by mistake.
_MAX_EPOCH_SECONDS = 4_102_444_799

# Deduplication key: rows that match on these columns are the same vote.
VOTE_KEY = ["user_id", "movie_id", "rated_at", "rating"]
TOTALS_SCHEMA = (
    "movie_id bigint, vote_count bigint, rating_count bigint, rating_sum double"
)
# Analyst-facing SQL view of the totals; equivalent to ``compute_vote_summary``.
TOTALS_VIEW = """
    SELECT movie_id, vote_count, try_cast(try_divide(rating_sum, rating_count) AS decimal(10, 1)) AS vote_average
    FROM stored
"""
# SQL aggregations that merge ``standing_ratings`` results across batches.
LATEST_RATING_AGGREGATIONS = {
    "rating": f"max_by(rating, shiftleft(rated_at, 31) + bigint(rating * {2**28}))",
    "rated_at": "max(rated_at)",
    "first_rated_at": "min(first_rated_at)",
}


def _validation_rules() -> dict[str, Column]:
    return {
        "no_user": col("user_id").isNotNull(),
        "no_movie": col("movie_id").isNotNull(),
        "bad_rating": col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "bad_time": col("rated_at").between(1, _MAX_EPOCH_SECONDS),
    }


def invalid_reason() -> Column:
    """Return the first validation rule that a ratings row fails, or null if the row is valid."""
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in _validation_rules().items()
        ]
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null user and movie ids and an in-range rating and timestamp."""
    for condition in _validation_rules().values():
        ratings = ratings.filter(condition)
    return ratings


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the ``reason``."""
    return ratings.withColumn("reason", invalid_reason()).filter(
        col("reason").isNotNull()
    )


def deduplicate_votes(ratings: DataFrame) -> DataFrame:
    """Deduplicate valid votes, adding each vote's ``first_export`` date and its row count as ``deliveries``."""
    grouped = filter_valid_ratings(ratings).groupBy(*VOTE_KEY)
    return grouped.agg(
        F.min("export_date").alias("first_export"), count("*").alias("deliveries")
    )


def latest_rating() -> Column:
    """Aggregate valid rows to the ``rating`` with the latest ``rated_at``, breaking ties by the higher rating."""
    # Packing timestamp and rating into one number keeps this a hash aggregation; comparing structs would need a sort.
    return max_by(
        "rating", shiftleft("rated_at", 31) + (col("rating") * 2**28).cast("bigint")
    )


def standing_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, with ``rated_at`` and ``first_rated_at``."""
    timestamp_aggs = F.max("rated_at").alias("rated_at"), F.min("rated_at").alias(
        "first_rated_at"
    )
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(latest_rating().alias("rating"), *timestamp_aggs)
    )


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate already validated rows into ``votes`` and ``rating_sum`` per key. Unlike means, these are additive."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("votes"), F.sum("rating").alias("rating_sum")
    )


def mean_rating() -> Column:
    """Compute the mean rating from an ``aggregate_ratings`` row."""
    return try_divide("rating_sum", "votes").alias("mean_rating")


def compute_vote_totals(ratings: DataFrame) -> DataFrame:
    """Compute additive totals per ``movie_id`` over all rows, valid or not, in ``TOTALS_SCHEMA``."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("vote_count"),
        count("rating").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )


def vote_mean() -> Column:
    """Compute the unrounded mean rating from a ``compute_vote_totals`` row."""
    return try_divide("rating_sum", "rating_count").alias("vote_mean")


def compute_vote_summary(totals: DataFrame) -> DataFrame:
    """Return ``vote_count`` and ``vote_average``: the mean rounded half up to one decimal, or null on overflow."""
    return totals.select(
        "movie_id",
        "vote_count",
        vote_mean().try_cast("decimal(10,1)").alias("vote_average"),
    )
