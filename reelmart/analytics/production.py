"""Reports on production companies and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelmart.operators.ordering import number_rows
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import COMPANIES, COUNTRIES, LANGUAGES
from reelmart.plans.movies import released_movies, total_revenue
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize


def company_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by revenue within each release year, with market share and prior-year revenue.

    A movie's full revenue is attributed to each of its companies, so market shares can sum to more than 1.
    """
    exports = Exports(spark, data_dir)
    movie_revenue = released_movies(exports["movies_metadata"]).filter(
        isnotnull("revenue")
    )
    movie_revenue = materialize(
        movie_revenue.select("movie_id", "release_year", "revenue")
    )
    company_revenue = (
        skew_join(COMPANIES.links(exports), movie_revenue, "movie_id")
        .groupBy("release_year", "company")
        .agg(count("*").alias("movies"), total_revenue().alias("revenue"))
    )
    company_revenue = materialize(company_revenue)
    rank_keys = ["release_year", "revenue"]
    ordered = number_rows(
        company_revenue, [desc("revenue"), "company"], within=["release_year"]
    )
    ranks = ordered.groupBy(*rank_keys).agg(
        F.min("place").cast("int").alias("revenue_rank")
    )
    market_totals = movie_revenue.groupBy("release_year").agg(
        total_revenue().cast("double").alias("market")
    )
    prior_year_revenue = company_revenue.select(
        (col("release_year") + 1).alias("release_year"),
        "company",
        col("revenue").alias("previous_revenue"),
    )
    market_share = (col("revenue").cast("double") / col("market")).alias("market_share")
    return (
        skew_join(
            skew_join(company_revenue, ranks, rank_keys), market_totals, "release_year"
        )
        .join(prior_year_revenue, ["release_year", "company"], "left")
        .select(
            *company_revenue.columns, market_share, "revenue_rank", "previous_revenue"
        )
    )


def country_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spoken language's share of movies by production country and decade."""
    exports = Exports(spark, data_dir)
    decade = col("release_year") - col("release_year") % 10
    # Add a null-language row per movie to get each country's total movie count.
    counts = (
        released_movies(exports["movies_metadata"])
        .join(COUNTRIES.per_movie(exports), "movie_id")
        .join(LANGUAGES.per_movie(exports), "movie_id", "left")
        .select(
            explode("countries").alias("country"), decade.alias("decade"), "languages"
        )
        .withColumn("language", explode_outer(array_append("languages", lit(None))))
        .groupBy("country", "decade", "language")
        .agg(count("*").alias("movies"))
    )
    country_movies = F.max(when(isnull("language"), col("movies"))).over(
        Window.partitionBy("country", "decade")
    )
    return (
        counts.withColumn("country_movies", country_movies)
        .filter(isnotnull("language"))
        .withColumn("movie_share", col("movies") / col("country_movies"))
    )
