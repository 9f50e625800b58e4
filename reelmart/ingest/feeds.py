"""One ingestion job per CSV feed. Malformed records are quarantined with their source file path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelmart.functions.values import number, whole_number
from reelmart.operators.combine import run_concurrently, union_all
from reelmart.sources import csv_files
from reelmart.sources.exports import Exports
from reelmart.sources.schemas import FEED_FIELDS, FIELD_COLUMNS, METADATA_COLUMNS
from reelmart.star.facts import FACT_MOVIES, build_movie_facts
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse

# The parser for each field of the ratings feed.
RATING_PARSERS = {
    "userId": whole_number,
    "movieId": whole_number,
    "rating": number,
    "timestamp": whole_number,
}


def _read_metadata_records(exports: Exports) -> DataFrame:
    folder = exports.delivery_folder("movies_metadata")
    return materialize(
        csv_files.read_records(exports.spark, folder, FEED_FIELDS["movies_metadata"])
    )


def _split_valid_invalid(
    lines: DataFrame, values: dict[str, Column], is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed values of valid lines and the raw text of invalid ones, parsing only once."""
    columns = [
        value.alias(FIELD_COLUMNS.get(field, field)) for field, value in values.items()
    ]
    parsed = materialize(
        lines.select(
            "file_path", *columns, when(~is_valid, col("line")).alias("bad_line")
        )
    )
    is_invalid = col("bad_line").isNotNull()
    return parsed.filter(~is_invalid).drop("bad_line"), parsed.filter(
        is_invalid
    ).select("file_path", "bad_line")


def _with_fields(lines: DataFrame, feed: str) -> DataFrame:
    """Add each line's parsed ``fields`` and a ``well_formed`` flag."""
    fields, line = FEED_FIELDS[feed], col("line")
    return lines.withColumns(
        {
            "fields": csv_files.parse_line_fields(line, fields),
            "well_formed": csv_files.is_well_formed(line, len(fields)),
        }
    )


def _parse_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    values = {
        field: parse(col("fields")[field]) for field, parse in RATING_PARSERS.items()
    }
    is_valid = col("well_formed")
    for field, value in values.items():
        is_valid &= col("fields")[field].isNull() | value.isNotNull()
    return _split_valid_invalid(_with_fields(lines, "ratings"), values, is_valid)


def read_metadata_csv(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Read the multi-line metadata deliveries as strings, one row per record, without filtering.

    Records with too few or too many fields, such as the fragments of a split record, are also written to
    ``MisshapenMetadata``.
    """
    records = _read_metadata_records(Exports(spark, data_dir))
    Warehouse.at(spark, output).write(
        "MisshapenMetadata", records.filter(col("field_count") != len(METADATA_COLUMNS))
    )
    return records.select("file_path", *METADATA_COLUMNS)


def read_credits_csv(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Read the credits deliveries line by line into ``LandedCredits`` and ``BadCreditLines``; return their union."""
    values = {field: col("fields")[field] for field in ("id", "cast")}
    lines = csv_files.read_lines(
        spark, Exports(spark, data_dir).delivery_folder("credits")
    )
    valid, invalid = _split_valid_invalid(
        _with_fields(lines, "credits"), values, col("well_formed")
    )
    return union_all(
        Warehouse.at(spark, output)
        .write_all({"LandedCredits": valid, "BadCreditLines": invalid})
        .values()
    )


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Read the ratings deliveries into the typed ``LandedRatings`` and ``BadRatingLines``; return their union.

    A line is valid if each of its four fields is empty or has the expected type. Ranges are validated downstream.
    """
    folder = Exports(spark, data_dir).delivery_folder("ratings")
    valid, invalid = _parse_ratings(
        csv_files.read_lines(spark, folder, skip_repeated_headers=True)
    )
    return union_all(
        Warehouse.at(spark, output)
        .write_all({"LandedRatings": valid, "BadRatingLines": invalid})
        .values()
    )


def landed_csv_to_fact(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``FactMovies`` directly from metadata and ratings deliveries; invalid ratings go to ``BadRatingLines``."""
    exports = Exports(spark, data_dir)
    metadata, (ratings, invalid) = run_concurrently(
        spark,
        lambda: _read_metadata_records(exports),
        lambda: _parse_ratings(exports.delivery_lines("ratings")),
    )
    tables = {
        FACT_MOVIES: build_movie_facts(metadata, ratings),
        "BadRatingLines": invalid,
    }
    return Warehouse.at(spark, output).write_all(tables)[FACT_MOVIES]
