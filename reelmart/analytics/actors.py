"""Reports on actors and the co-star graph, where an edge connects two actors who appear in the same movie.

Actors are identified by name only. The graph includes every movie in the credits, even those without metadata.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode_outer,
    isnull,
    lit,
    min_by,
    struct,
    when,
    year,
)

from reelmart.operators import graph
from reelmart.operators.ordering import POSITION_COLUMN, sort_into_partitions
from reelmart.operators.overlap import count_shared_groups
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import ACTORS, GENRES
from reelmart.plans.movies import total_revenue, typed_movies
from reelmart.plans.votes import standing_ratings, aggregate_ratings
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's movie count, active years, total revenue, mean rating and most frequent genre."""
    exports = Exports(spark, data_dir)
    movies = (
        typed_movies(exports["movies_metadata"])
        .join(
            aggregate_ratings(standing_ratings(exports["ratings"]), "movie_id"),
            "movie_id",
            "left",
        )
        .join(GENRES.per_movie(exports), "movie_id", "left")
    )
    # Explode each role into one row per genre, plus a null-genre row used for the career totals.
    by_genre = (
        skew_join(ACTORS.links(exports), movies, "movie_id")
        .withColumn("genre", explode_outer(array_append("genres", lit(None))))
        .groupBy(col("actor").alias("actor_name"), "genre")
        .agg(
            count("*").alias("movies"),
            year(F.min("release_date")).alias("first_year"),
            year(F.max("release_date")).alias("last_year"),
            total_revenue().alias("total_revenue"),
            (F.sum("rating_sum") / F.sum("votes")).alias("mean_rating"),
        )
    )
    career_totals = [
        F.max(when(isnull("genre"), col(name))).alias(name)
        for name in by_genre.columns[2:]
    ]
    main_genre = min_by("genre", struct(isnull("genre"), -col("movies"), "genre"))
    return by_genre.groupBy("actor_name").agg(
        *career_totals, main_genre.alias("main_genre")
    )


def _actor_memberships(exports: Exports) -> DataFrame:
    return materialize(
        ACTORS.links(exports).select(
            col("actor").alias("item"), col("movie_id").alias("group")
        )
    )


def _build_actor_graph(exports: Exports) -> tuple[DataFrame, DataFrame]:
    """Return actors with vertex ids (``item``) assigned in name order, and their movie memberships keyed by that id."""
    roles = _actor_memberships(exports).withColumnRenamed("item", "actor_name")
    actors = sort_into_partitions(
        roles.groupBy("actor_name").agg(count("*").alias("movies")), ["actor_name"]
    )
    actors = actors.select("actor_name", "movies", col(POSITION_COLUMN).alias("item"))
    return actors, materialize(
        skew_join(roles, actors, "actor_name").select("item", "group")
    )


def costar_pairs(
    spark: SparkSession, data_dir: str, *, least_movies: int = 2
) -> DataFrame:
    """Return actor pairs sharing at least ``least_movies`` movies, with their Jaccard similarity as ``overlap``."""
    roles = _actor_memberships(Exports(spark, data_dir))
    movie_counts = roles.groupBy("item").count()
    pairs = count_shared_groups(roles, least_movies)
    for side in "ab":
        pairs = skew_join(
            pairs, movie_counts.toDF(f"item_{side}", f"movies_{side}"), f"item_{side}"
        )
    return pairs.select(
        col("item_a").alias("actor_a"),
        col("item_b").alias("actor_b"),
        col("shared").alias("shared_movies"),
        (col("shared") / (col("movies_a") + col("movies_b") - col("shared"))).alias(
            "overlap"
        ),
    )


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's connected component, labelled by the actor name that sorts first, and its size."""
    actors, memberships = _build_actor_graph(Exports(spark, data_dir))
    members = (
        graph.connected_components(memberships)
        .withColumnRenamed("component", "root")
        .join(actors, "item")
    )
    components = members.groupBy("root").agg(
        F.min("actor_name").alias("component"), count("*").alias("component_size")
    )
    return skew_join(members, components, "root").select(
        "actor_name", "component", "component_size"
    )


def actor_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute each actor's degree and PageRank in the unweighted co-star graph."""
    actors, memberships = _build_actor_graph(Exports(spark, data_dir))
    return (
        graph.page_rank(memberships, iterations)
        .join(actors, "item")
        .select("actor_name", "neighbours", "score")
    )


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's distance and predecessor on a shortest path from the actor with the most movies."""
    actors, memberships = _build_actor_graph(Exports(spark, data_dir))
    source_actor = actors.orderBy(desc("movies"), "actor_name").limit(1)
    predecessors = actors.select(
        col("item").alias("via"), col("actor_name").alias("guide")
    )
    distances = skew_join(
        graph.distances_from(memberships, source_actor), predecessors, "via", "left"
    )
    return actors.join(distances, "item", "left").select(
        "actor_name",
        source_actor.select("actor_name").scalar().alias("centre"),
        "distance",
        col("guide").alias("via"),
    )
