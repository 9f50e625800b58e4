"""Reports by genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from reelmart.operators.ordering import top_per_group
from reelmart.operators.skew import compute_partition_count, skew_join
from reelmart.plans.lists import GENRES, KEYWORDS
from reelmart.plans.movies import deduplicate_movies, released_movies, total_revenue
from reelmart.plans.votes import mean_rating, standing_ratings, aggregate_ratings
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts, revenue, runtime and ratings by genre and release year, with subtotals per ``level``.

    A plain cube would count a movie with three genres three times in the totals. Instead, each movie is exploded
    into one row per genre plus a null-genre row, and only the null-genre row contributes to cross-genre totals.
    """
    exports = Exports(spark, data_dir)
    movies = (
        released_movies(exports["movies_metadata"])
        .join(GENRES.per_movie(exports), "movie_id")
        .join(
            aggregate_ratings(standing_ratings(exports["ratings"]), "movie_id"),
            "movie_id",
            "left",
        )
        .withColumn("genre", explode(array_append("genres", lit(None))))
    )
    level = concat_ws(
        "_", when(isnotnull("genre"), "genre"), when(isnotnull("release_year"), "year")
    )
    return (
        movies.groupingSets(
            [["genre", "release_year"], ["genre"]], "genre", "release_year"
        )
        .agg(
            count("*").alias("movies"),
            total_revenue().alias("total_revenue"),
            avg("runtime").alias("mean_runtime"),
            zeroifnull(F.sum("votes")).alias("votes"),
            (F.sum("rating_sum") / F.sum("votes")).alias("mean_rating"),
        )
        .select(when(level == "", "all").otherwise(level).alias("level"), "*")
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, places: int = 10, least_votes: int = 20
) -> DataFrame:
    """Return each genre's top-rated movies with at least ``least_votes`` latest ratings; ties go to more votes."""
    exports = Exports(spark, data_dir)
    candidates = (
        aggregate_ratings(standing_ratings(exports["ratings"]), "movie_id")
        .filter(col("votes") >= least_votes)
        .join(deduplicate_movies(exports["movies_metadata"], "title"), "movie_id")
        .join(GENRES.per_movie(exports), "movie_id")
        .select(
            explode("genres").alias("genre"),
            "movie_id",
            "title",
            "votes",
            mean_rating(),
        )
    )
    top_movies = top_per_group(
        candidates, ["genre"], [desc("mean_rating"), desc("votes"), "movie_id"], places
    )
    return top_movies.select(
        "genre", "place", "movie_id", "title", "votes", "mean_rating"
    )


def keyword_genre_lift(
    spark: SparkSession, data_dir: str, *, least_movies: int = 3
) -> DataFrame:
    """Compute the lift of each keyword-genre pair over movies that have both keywords and genres."""
    exports = Exports(spark, data_dir)
    movie_keywords = materialize(
        skew_join(KEYWORDS.links(exports), GENRES.per_movie(exports), "movie_id")
    )
    movies = movie_keywords.select("movie_id", "genres").distinct()

    def group_by_genre(df: DataFrame, *keys: str):
        return df.select(explode("genres").alias("genre"), *keys).groupBy(
            "genre", *keys
        )

    pair_counts = (
        group_by_genre(movie_keywords, "keyword")
        .agg(count("*").alias("movies"))
        .filter(col("movies") >= least_movies)
    )
    total_movies = movies.select(count("*")).scalar()
    lift = col("movies") / col("genre_movies") * total_movies / col("keyword_movies")
    with_keyword_counts = pair_counts.join(
        movie_keywords.groupBy("keyword").agg(count("*").alias("keyword_movies")),
        "keyword",
    )
    return skew_join(
        with_keyword_counts,
        group_by_genre(movies).agg(count("*").alias("genre_movies")),
        "genre",
    ).select(
        "genre",
        "keyword",
        "movies",
        "genre_movies",
        "keyword_movies",
        lift.alias("lift"),
    )


def user_genre_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote count and mean rating per user and genre, with the user's overall mean and one favourite genre.

    A rating counts towards the user's totals only through its movie's first genre, so a single aggregation covers
    both levels and leaves at most one row per user and genre. Ratings are repartitioned by user first; otherwise
    the task joining a very popular movie would hold partial aggregates for nearly every user.
    """
    exports = Exports(spark, data_dir)
    num_partitions = compute_partition_count(exports["ratings"])
    latest_ratings = standing_ratings(
        exports["ratings"].repartition(num_partitions, "user_id", "movie_id")
    )
    # A shuffled hash join streams the ratings for a hot movie key, whereas a sort-merge join would sort them.
    ratings_with_genres = skew_join(
        latest_ratings, GENRES.per_movie(exports).hint("shuffle_hash"), "movie_id"
    )
    first_genre_rating = when(col("position") == 0, col("rating"))
    user_genre_stats = (
        ratings_with_genres.repartition(num_partitions, "user_id")
        .select("user_id", "rating", posexplode("genres").alias("position", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("votes"),
            avg("rating").alias("mean_rating"),
            count(first_genre_rating).alias("own_votes"),
            F.sum(first_genre_rating).alias("own_sum"),
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        desc("votes"), desc("mean_rating"), "genre"
    )
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    user_votes = F.sum("own_votes").over(user_window)
    return user_genre_stats.select(
        "user_id",
        "genre",
        "votes",
        "mean_rating",
        (F.sum("own_sum").over(user_window) / user_votes).alias("user_mean"),
        (col("votes") / user_votes).alias("vote_share"),
        (row_number().over(rank_window) == 1).alias("favourite"),
    )
