"""Data quality audits for ratings deliveries and the vote statistics in the metadata export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from reelmart.functions.values import number, utc_day, whole_number
from reelmart.plans import votes
from reelmart.plans.movies import deduplicate_movies
from reelmart.sources.exports import Exports


def rating_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, new and duplicate rows per daily ratings export, and report how late new votes arrived.

    A vote is on time if its first export is dated at most one day after it was cast. Rows without an
    ``export_date`` are grouped under null and have no delay.
    """
    ratings = Exports(spark, data_dir)["ratings"]
    delivery_counts = ratings.groupBy("export_date").agg(
        count("*").alias("delivered"), count(votes.invalid_reason()).alias("invalid")
    )
    delay_days = datediff("first_export", utc_day("rated_at"))
    new_vote_stats = (
        votes.deduplicate_votes(ratings)
        .groupBy("first_export")
        .agg(
            count("*").alias("new_votes"),
            count_if(delay_days > 1).alias("late_votes"),
            F.max(delay_days).alias("max_delay"),
        )
    )
    duplicate_count = col("delivered") - col("invalid") - col("new_votes")
    return (
        delivery_counts.join(
            new_vote_stats, col("export_date").eqNullSafe(col("first_export")), "left"
        )
        .fillna(0, ["new_votes", "late_votes"])
        .select(
            "export_date",
            "delivered",
            "invalid",
            "new_votes",
            duplicate_count.alias("repeats"),
            "late_votes",
            "max_delay",
        )
    )


def vote_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's exported vote statistics, rescaled to five stars, with those recomputed from ratings."""
    exports = Exports(spark, data_dir)
    export_stats = deduplicate_movies(
        exports["movies_metadata"], "vote_count", "vote_average"
    ).select(
        "movie_id",
        whole_number("vote_count").alias("export_count"),
        (number("vote_average") / 2).alias("export_average"),
    )
    vote_count = col("vote_count")
    export_count = col("export_count")
    count_change = (
        when(export_count.isNull(), "unknown")
        .when(vote_count > export_count, "more")
        .when(vote_count < export_count, "fewer")
        .otherwise("same")
    )
    return (
        export_stats.join(
            votes.compute_vote_totals(exports["ratings"]), "movie_id", "left"
        )
        .fillna(0, "vote_count")
        .select(
            *export_stats.columns,
            "vote_count",
            votes.vote_mean(),
            count_change.alias("count_change")
        )
    )
