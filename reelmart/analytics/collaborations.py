"""Recurring director-actor collaborations. People are keyed by id, so those who share a name are not merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from reelmart.arguments import require_at_least
from reelmart.operators.ordering import top_per_group
from reelmart.operators.skew import skew_join
from reelmart.sources.exports import Exports
from reelmart.star.people import explode_credits
from reelmart.storage.scratch import materialize

_PAIR_KEYS = ["director_id", "actor_id"]


def crew_collaborations(
    spark: SparkSession, data_dir: str, *, least_movies: int = 2
) -> DataFrame:
    """Return director-actor pairs with at least ``least_movies`` shared movies and their share of each filmography.

    Duplicate credits count once, and movies without metadata are included. Self-pairs are excluded.
    """
    require_at_least(1, least_movies=least_movies)
    credits = Exports(spark, data_dir)["movie_credits"]
    credits_by_role = {
        "director": explode_credits(credits, "crew", "job").filter(
            col("job") == "Director"
        ),
        "actor": explode_credits(credits, "cast"),
    }
    movies_by_role = {
        role: materialize(
            df.select(col("person_id").alias(f"{role}_id"), "movie_id").distinct()
        )
        for role, df in credits_by_role.items()
    }
    pairs = _count_shared_movies(
        movies_by_role["director"], movies_by_role["actor"], least_movies
    )
    for role, role_movies in movies_by_role.items():
        movie_counts = role_movies.groupBy(f"{role}_id").agg(
            count("*").alias(f"{role}_movies")
        )
        pairs = skew_join(pairs, movie_counts, f"{role}_id")
    shares = [
        (col("shared_movies") / col(f"{role}_movies")).alias(f"{role}_share")
        for role in movies_by_role
    ]
    return pairs.select(*_PAIR_KEYS, "shared_movies", *shares)


def _count_shared_movies(
    director_movies: DataFrame, actor_movies: DataFrame, least: int
) -> DataFrame:
    """Return pairs with at least ``least`` movies in common, with the exact count as ``shared_movies``.

    A qualifying pair must share a movie outside the director's top ``least - 1`` by cast size. Those top movies
    are only probed for candidates found elsewhere, which avoids a director-actor cross product on very large casts.
    """
    cast_sizes = actor_movies.groupBy("movie_id").agg(count("*").alias("cast_size"))
    with_cast_size = skew_join(director_movies, cast_sizes, "movie_id")
    ranked = top_per_group(
        with_cast_size, ["director_id"], [desc("cast_size"), "movie_id"], least
    )
    largest_movies = materialize(
        ranked.filter(col("place") < least).select(*director_movies.columns)
    )
    cooccurrences = skew_join(
        director_movies.join(largest_movies, director_movies.columns, "left_anti"),
        actor_movies,
        "movie_id",
    )
    candidates = materialize(
        cooccurrences.filter(col("director_id") != col("actor_id"))
        .groupBy(*_PAIR_KEYS)
        .count()
    )
    probe_matches = skew_join(
        skew_join(candidates, largest_movies, "director_id"),
        actor_movies,
        actor_movies.columns,
        "left_semi",
    )
    return (
        candidates.union(probe_matches.select(*_PAIR_KEYS, lit(1)))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("shared_movies"))
        .filter(col("shared_movies") >= least)
    )
