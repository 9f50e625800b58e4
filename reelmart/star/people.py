"""The crew bridge table and a person dimension shared by cast and crew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from reelmart.functions import cells
from reelmart.operators.combine import union_all
from reelmart.operators.skew import skew_join
from reelmart.plans.movies import with_movie_id
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Output, Warehouse

_CREDIT_COLUMNS = {"cast": "cast_list", "crew": "crew"}


def dim_crew(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``DimCrew``: one row per repaired crew entry with department and job, including unknown movies.

    As in the other bridges, duplicates and malformed ids are preserved, and the key is unique within a build.
    """
    entries = cells.elements(
        cells.repair_json("crew"), name="string", department="string", job="string"
    )
    crew = Exports(spark, data_dir)["movie_credits"].select("id", inline(entries))
    bridge = crew.toDF("movie_id", "crew_name", "department", "job")
    surrogate_key = monotonically_increasing_id().alias("crew_business_key")
    return Warehouse.at(spark, output).write(
        "DimCrew", bridge.select(surrogate_key, "*")
    )


def explode_credits(credits: DataFrame, credit_type: str, *fields: str) -> DataFrame:
    """Explode "cast" or "crew" entries into ``movie_id``, ``credit``, ``person_id`` and the string ``fields``.

    Entries missing either id are dropped.
    """
    entries = cells.elements(
        cells.repair_json(_CREDIT_COLUMNS[credit_type]),
        id="bigint",
        **dict.fromkeys(fields, "string"),
    )
    exploded = with_movie_id(credits).select(
        "movie_id", lit(credit_type).alias("credit"), inline(entries)
    )
    return exploded.withColumnRenamed("id", "person_id").filter(isnotnull("person_id"))


def dim_person(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``DimPerson``, with one row per cast or crew person id, and the ``MoviePersons`` link table of credits.

    Keying by id separates people who share a name and merges spelling variants. Each person gets the name used in
    the most movies, with ties broken by ascending name. Entries without an integer person id or movie id are dropped.
    """
    credits = Exports(spark, data_dir)["movie_credits"]
    warehouse = Warehouse.at(spark, output)
    credit_dfs = [
        explode_credits(credits, credit_type, "name") for credit_type in _CREDIT_COLUMNS
    ]
    with Scratch(spark) as scratch:
        person_credits = scratch.materialize(union_all(credit_dfs))
        links = warehouse.write(
            "MoviePersons",
            person_credits.select("person_id", "movie_id", "credit").distinct(),
        )
        movie_counts = [
            count_if(col("credit") == credit_type).alias(f"{credit_type}_movies")
            for credit_type in _CREDIT_COLUMNS
        ]
        names = scratch.materialize(_get_most_common_names(person_credits))
        namesake_counts = names.groupBy("person_name").agg(
            (count("*") - 1).alias("namesakes")
        )
        names_with_counts = skew_join(names, namesake_counts, "person_name")
        persons = names_with_counts.join(
            links.groupBy("person_id").agg(*movie_counts), "person_id", "right"
        )
        return warehouse.write(
            "DimPerson", persons.fillna(0, ["spellings", "namesakes"])
        )


def _get_most_common_names(person_credits: DataFrame) -> DataFrame:
    name_counts = (
        person_credits.select("person_id", "movie_id", "name")
        .dropna()
        .distinct()
        .groupBy("person_id", "name")
        .count()
    )
    most_common_name = min_by("name", struct(-col("count"), "name"))
    return name_counts.groupBy("person_id").agg(
        most_common_name.alias("person_name"), count("*").alias("spellings")
    )
