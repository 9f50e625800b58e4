"""Reports on movie ratings and user rating activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    trunc,
    year,
)

from reelmart.functions.values import utc_day
from reelmart.models.biases import BiasModel
from reelmart.plans.votes import (
    deduplicate_votes,
    mean_rating,
    standing_ratings,
    aggregate_ratings,
    filter_valid_ratings,
)
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly vote count and mean rating, with cumulative values and a three-month rolling mean.

    The windows run over monthly aggregates, so popular movies do not skew the window partitions.
    """
    votes = deduplicate_votes(Exports(spark, data_dir)["ratings"])
    monthly_totals = aggregate_ratings(
        votes, "movie_id", trunc(utc_day("rated_at"), "month").alias("month_start")
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("month_number")
    rolling_window = cumulative_window.rangeBetween(-2, 0)
    return monthly_totals.withColumn(
        "month_number", 12 * year("month_start") + F.month("month_start")
    ).select(
        "movie_id",
        "month_start",
        "votes",
        mean_rating(),
        F.sum("votes").over(cumulative_window).alias("running_votes"),
        (
            F.sum("rating_sum").over(cumulative_window)
            / F.sum("votes").over(cumulative_window)
        ).alias("running_mean"),
        (
            F.sum("rating_sum").over(rolling_window)
            / F.sum("votes").over(rolling_window)
        ).alias("recent_mean"),
    )


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the UTC month of their first rating.

    Each user's ratings are reduced to a set of months before the shuffle, bounding row size even for heavy users.
    """
    month = trunc(utc_day("rated_at"), "month")
    user_months = (
        filter_valid_ratings(Exports(spark, data_dir)["ratings"])
        .groupBy("user_id")
        .agg(collect_set(month).alias("months"))
    )
    cohort_activity = (
        user_months.withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    retention = (col("active_users") / col("cohort_users")).alias("retention")
    return cohort_activity.select(
        "cohort_month",
        months_since.alias("months_since"),
        "cohort_users",
        "active_users",
        retention,
    )


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Return each movie's mean rating, adjusted for user bias and shrunk towards the global mean when votes are few."""
    ratings = standing_ratings(Exports(spark, data_dir)["ratings"]).select(
        "user_id", "movie_id", "rating"
    )
    model = BiasModel.fit(materialize(ratings), iterations)
    adjusted_mean = (model.mean + col("film_bias")).alias("adjusted_mean")
    return model.films.select("movie_id", "votes", "plain_mean", adjusted_mean)
