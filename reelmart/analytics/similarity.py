"""Movie similarity by ratings and by keywords. Both measures are exact and use all users and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from reelmart.operators.jaccard import similar_sets
from reelmart.operators.ordering import top_per_group
from reelmart.operators.overlap import explode_both_directions, count_shared_groups
from reelmart.plans.lists import KEYWORDS
from reelmart.plans.votes import standing_ratings
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize


def find_most_similar_movies(
    ratings: DataFrame, places: int, least_users: int
) -> DataFrame:
    """Return the top matches per ``movie_id`` by cosine ``similarity``. Expects materialized latest ratings."""
    memberships = ratings.select("movie_id", "user_id", "rating").toDF(
        "item", "group", "weight"
    )
    pairs = count_shared_groups(
        memberships, least_users, length=sqrt(F.sum(col("weight") * col("weight")))
    )
    candidates = pairs.select(
        explode_both_directions("movie_id", "similar_id"),
        col("shared").alias("common_users"),
        (col("product") / (col("length_a") * col("length_b"))).alias("similarity"),
    )
    # Round so that floating-point error does not break ties between equally similar movies.
    top_matches = top_per_group(
        candidates,
        ["movie_id"],
        [F.round("similarity", 9).desc(), "similar_id"],
        places,
    )
    return top_matches.select(
        "movie_id", "place", "similar_id", "common_users", "similarity"
    )


def similar_by_ratings(
    spark: SparkSession, data_dir: str, *, places: int = 10, least_users: int = 5
) -> DataFrame:
    """Return each movie's nearest neighbours by latest ratings, requiring at least ``least_users`` common raters."""
    ratings = standing_ratings(Exports(spark, data_dir)["ratings"]).select(
        "user_id", "movie_id", "rating"
    )
    return find_most_similar_movies(materialize(ratings), places, least_users)


def similar_by_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    least_similarity: float = 0.5,
    least_keywords: int = 3
) -> DataFrame:
    """Return movie pairs whose keyword sets have a Jaccard similarity of at least ``least_similarity``."""
    movie_keywords = materialize(
        KEYWORDS.links(Exports(spark, data_dir)).toDF("item", "group")
    )
    pairs = similar_sets(movie_keywords, least_similarity, least_keywords)
    return pairs.withColumnsRenamed(
        {"item_a": "movie_a", "item_b": "movie_b", "shared": "shared_keywords"}
    )
