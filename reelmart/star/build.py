"""Build the full model as a star schema, a snowflake schema, or one denormalized row per movie."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
)

from reelmart.operators.combine import run_concurrently, union_all
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import ALL_LISTS, FilmList
from reelmart.plans.movies import distinct_movie_ids, deduplicate_movies, short_imdb_id
from reelmart.plans.posters import current_covers
from reelmart.plans.votes import compute_vote_totals
from reelmart.sources.exports import Exports
from reelmart.star.bridges import (
    COMPANY_BRIDGE,
    COUNTRY_BRIDGE,
    GENRE_BRIDGE,
    KEYWORD_BRIDGE,
    LANGUAGE_BRIDGE,
)
from reelmart.star.facts import FACT_MOVIES, build_movie_facts
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse

STAR_BRIDGES = (
    KEYWORD_BRIDGE,
    GENRE_BRIDGE,
    LANGUAGE_BRIDGE,
    COMPANY_BRIDGE,
    COUNTRY_BRIDGE,
)


def build_star_tables(exports: Exports) -> dict[str, DataFrame]:
    """Return the fact table and its five bridges, keyed by table name, without writing them."""
    facts = build_movie_facts(exports["movies_metadata"], exports["ratings"])
    return {FACT_MOVIES: facts} | {
        bridge.table: bridge.rows(exports) for bridge in STAR_BRIDGES
    }


def movie_star_build(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Create or replace ``FactMovies`` and its five bridges as catalog tables.

    Returns every stored row, tagged with its ``table_name``; ``name`` is a movie's title or a bridge's value.
    """
    tables = Warehouse.at(spark, output).write_all(
        build_star_tables(Exports(spark, data_dir))
    )

    def tag_rows(table: str, id_col: str, name_col: str, *measures: str) -> DataFrame:
        return tables[table].select(
            lit(table).alias("table_name"),
            col(id_col).alias("movie_id"),
            col(name_col).alias("name"),
            *measures,
        )

    facts = tag_rows(FACT_MOVIES, "id", "title", "vote_count", "vote_average")
    return union_all(
        [
            facts,
            *(
                tag_rows(bridge.table, "movie_id", bridge.value)
                for bridge in STAR_BRIDGES
            ),
        ]
    )


def snowflake_dimensions(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write each list as a dimension of distinct names (e.g. ``Genres``) and a link table (``MovieGenres``).

    Returns the members of all six dimensions with their movie counts.
    """
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    movie_ids = distinct_movie_ids(exports["movies_metadata"])

    def write_dimension(film_list: FilmList) -> DataFrame:
        links = film_list.links(exports).withColumnRenamed(film_list.kind, "name")
        if film_list.table != "movies_metadata":
            links = skew_join(links, movie_ids, "movie_id", "left_semi")
        links = materialize(links)
        movie_counts = links.groupBy("name").agg(count("*").alias("movie_count"))
        table = film_list.plural.title()
        # Take the link table's foreign keys from the stored dimension to guarantee referential integrity.
        members = warehouse.write(
            table,
            movie_counts.select(
                "name", monotonically_increasing_id().alias("member_key"), "movie_count"
            ),
        )
        warehouse.write(
            f"Movie{table}",
            skew_join(links, members, "name").select("movie_id", "member_key"),
        )
        return members.select(lit(film_list.kind).alias("dimension"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(write_dimension, film_list) for film_list in ALL_LISTS)
        )
    )


def movie_profiles(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``MovieProfiles``: one row per movie with its six sorted lists, vote count and poster URL.

    Each input is first aggregated to one row per movie, so the joins avoid fan-out and reuse the same partitioning.
    """
    exports = Exports(spark, data_dir)
    movies = deduplicate_movies(exports["movies_metadata"], "title", "imdb_id").select(
        "movie_id", "title", short_imdb_id()
    )
    profiles = skew_join(
        movies, current_covers(exports["poster_lookups"]), "imdb_id", "left"
    )
    for agg_df in (
        compute_vote_totals(exports["ratings"]),
        *(film_list.per_movie(exports) for film_list in ALL_LISTS),
    ):
        profiles = profiles.join(agg_df, "movie_id", "left")
    list_columns = [
        coalesce(film_list.plural, array()).alias(film_list.plural)
        for film_list in ALL_LISTS
    ]
    profiles = profiles.select(
        "movie_id", "title", *list_columns, "vote_count", "poster_url"
    )
    return Warehouse.at(spark, output).write("MovieProfiles", profiles)
