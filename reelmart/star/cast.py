"""Parse cast lists in more detail than the cast bridge provides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from reelmart.functions import cells
from reelmart.sources.exports import Exports


def parse_cast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credits row's repaired cast JSON and typed ``actors`` array, which is null if parsing fails."""
    repaired = Exports(spark, data_dir)["movie_credits"].select(
        "id", cells.repair_json("cast_list").alias("repaired_text")
    )
    return repaired.withColumn(
        "actors", cells.elements("repaired_text", id="bigint", name="string")
    )


def cast_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cast entry with the exact exported name and role, avoiding repair artifacts like ``OBrien``."""
    entries = cells.elements(
        cells.python_literal_to_json("cast_list"),
        id="bigint",
        name="string",
        character="string",
    )
    return (
        Exports(spark, data_dir)["movie_credits"]
        .select(
            col("id").alias("movie_id"),
            posexplode(entries).alias("list_position", "entry"),
        )
        .select(
            "movie_id",
            "list_position",
            col("entry.id").alias("person_id"),
            col("entry.name").alias("actor_name"),
            col("entry.character").alias("character_name"),
        )
    )
