"""Data quality audits for movie metadata and its list columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from reelmart.functions import cells
from reelmart.functions.values import calendar_date, number, whole_number
from reelmart.operators.combine import single_row, union_all
from reelmart.operators.skew import skew_join
from reelmart.plans.lists import ALL_LISTS
from reelmart.plans.movies import filter_accepted, is_accepted, with_movie_id
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse


def metadata_validation(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Return one row per metadata rule violation and write rejected rows in full to ``RejectedMetadata``.

    Accepted rows are checked for issues that would mislead analysts: ids that are malformed, duplicated or shared
    between movies, and dates or numbers that cannot be parsed.
    """
    metadata = Exports(spark, data_dir)["movies_metadata"]
    rejected = Warehouse.at(spark, output).write(
        "RejectedMetadata", metadata.filter(~is_accepted())
    )

    def is_unparseable(column: str, parse) -> Column:
        return col(column).isNotNull() & parse(column).isNull()

    row_rules = {
        "bad_id": whole_number("id").isNull(),
        "bad_imdb_id": ~col("imdb_id").rlike(r"\Att[0-9]+\z"),
        "bad_date": is_unparseable("release_date", calendar_date),
        "bad_number": (
            is_unparseable("popularity", number)
            | is_unparseable("runtime", number)
            | is_unparseable("revenue", whole_number)
        ),
    }
    violations = array_compact(
        array(*[when(is_violated, rule) for rule, is_violated in row_rules.items()])
    )

    movie_ids = with_movie_id(filter_accepted(metadata)).select(
        "id", "imdb_id", "movie_id"
    )
    duplicate_ids = movie_ids.groupBy("movie_id").count().filter(col("count") > 1)
    shared_imdb_ids = (
        movie_ids.groupBy("imdb_id")
        .agg((F.min("movie_id") < F.max("movie_id")).alias("shared"))
        .filter("shared")
    )
    findings = [
        (rejected, lit("rejected")),
        (filter_accepted(metadata), explode(violations)),
        (
            skew_join(movie_ids, duplicate_ids, "movie_id", "left_semi"),
            lit("repeated_id"),
        ),
        (
            skew_join(metadata, shared_imdb_ids, "imdb_id", "left_semi"),
            lit("shared_imdb_id"),
        ),
    ]
    return union_all(
        df.select("id", "imdb_id", rule.alias("rule")) for df, rule in findings
    )


def cell_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed cells and elements per list column, with and without JSON repair, and the cells repair alters.

    This quantifies the trade-off: repair recovers cells that contain ``None`` but corrupts some names.
    """
    exports = Exports(spark, data_dir)
    raw_cells = union_all(
        film_list.source_rows(exports)
        .select(lit(film_list.cell), film_list.cell)
        .toDF("cell_column", "cell")
        for film_list in ALL_LISTS
    )
    # Repair leaves most cells unchanged, so skip the second parse for those.
    parsed = raw_cells.withColumns(
        {"plain": cells.names("cell"), "repaired_cell": cells.repair_json("cell")}
    ).withColumn(
        "repaired",
        when(col("repaired_cell") == col("cell"), col("plain")).otherwise(
            cells.names("repaired_cell")
        ),
    )
    counts = parsed.groupBy("cell_column").agg(
        count("*").alias("cells"),
        count_if(col("cell").isNull() | (col("cell") == "")).alias("blank_cells"),
        count("plain").alias("parsed_unrepaired"),
        count("repaired").alias("parsed_repaired"),
        F.sum(array_size("plain")).alias("elements_unrepaired"),
        F.sum(array_size("repaired")).alias("elements_repaired"),
        count_if(col("plain") != col("repaired")).alias("altered_cells"),
    )
    list_columns = single_row(
        spark, cell_column=explode(lit([film_list.cell for film_list in ALL_LISTS]))
    )
    return list_columns.join(counts, "cell_column", "left").fillna(0)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned ratings, credits and keyword rows, with the reason each referenced movie is missing."""
    exports = Exports(spark, data_dir)
    foreign_keys = {
        "ratings": col("movie_id"),
        "movie_credits": whole_number("id"),
        "movie_keywords": whole_number("id"),
    }
    counts = (
        union_all(
            exports[table].select(
                lit(table).alias("source_table"), foreign_key.alias("movie_id")
            )
            for table, foreign_key in foreign_keys.items()
        )
        .groupBy("source_table", "movie_id")
        .agg(count("*").alias("row_count"))
    )
    metadata = with_movie_id(exports["movies_metadata"])
    movie_status = metadata.groupBy("movie_id").agg(
        bool_or(is_accepted()).alias("accepted")
    )
    reason = (
        when(isnull("movie_id"), "no_id")
        .when(isnull("accepted"), "unknown")
        .otherwise("rejected")
    )
    return (
        counts.join(movie_status, "movie_id", "left")
        .filter(~col("accepted").eqNullSafe(True))
        .select("source_table", "movie_id", reason.alias("reason"), "row_count")
    )
