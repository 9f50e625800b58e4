"""Read and write the exports' CSV dialect: header row, commas, doubled quotes, literal backslashes, LF or CRLF."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelmart.operators.skew import skew_join
from reelmart.sources.files import relative_path
from reelmart.sources.schemas import text_schema

# With the default charToEscapeQuoteEscaping, the parser drops NUL characters before a quote.
DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Set lineSep explicitly; with auto-detection, Spark normalizes CRLF inside quoted fields to LF.
_MULTI_LINE_OPTIONS = {**DIALECT, "header": True, "multiLine": True, "lineSep": "\n"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RAW_TEXT_COLUMN = "_raw_text"


def _strip_trailing_carriage_return(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def read_records(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str],
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read multi-line CSV files into rows of ``file_path``, ``field_count`` and the given fields.

    Fields are read by position as strings; empty and missing fields are null and extra fields are ignored. The
    files are not splittable, so each is read by one task. Pass a ``readStream`` reader to get a streaming DataFrame.
    """
    # The raw text is needed to tell whether a trailing CR is data or part of the line ending. Spark exposes it as
    # the corrupt record when the field count does not match, so declare one extra field to force a mismatch.
    records = (
        (reader or spark.read)
        .schema(text_schema([*fields, "_spare", _RAW_TEXT_COLUMN]))
        .options(
            **_MULTI_LINE_OPTIONS,
            recursiveFileLookup=True,
            columnNameOfCorruptRecord=_RAW_TEXT_COLUMN,
        )
        .csv(folder)
    )
    delimiter_count = regexp_count(
        regexp_replace(_RAW_TEXT_COLUMN, '"[^"]*+"', ""), lit(",")
    )
    records = records.select(
        relative_path(spark, folder, col("_metadata.file_path")).alias("file_path"),
        (coalesce(delimiter_count, lit(len(fields))) + 1).alias("field_count"),
        "*",
    )

    def clean_field(position: int, name: str) -> Column:
        ends_line = (col("field_count") == position) & ~col(_RAW_TEXT_COLUMN).endswith(
            '"'
        )
        return when(
            ends_line, nullif(_strip_trailing_carriage_return(name), lit(""))
        ).otherwise(col(name))

    is_empty_line = col(_RAW_TEXT_COLUMN).eqNullSafe("") & col(fields[0]).eqNullSafe(
        "\r"
    )
    return records.filter(~is_empty_line).select(
        "file_path",
        "field_count",
        *[
            clean_field(position, name).alias(name)
            for position, name in enumerate(fields, 1)
        ],
    )


def read_lines(
    spark: SparkSession, folder: str, skip_repeated_headers: bool = False
) -> DataFrame:
    """Read single-line CSV files into ``file_path`` and ``line`` rows, skipping the header and empty lines.

    Reading as text keeps large files splittable and prevents an unclosed quote from consuming the next line.
    """
    lines = (
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("uri"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            # The id is assigned directly on the scan, so it is deterministic across reads and retries.
            monotonically_increasing_id().alias("position"),
            _strip_trailing_carriage_return("value").alias("line"),
        )
        .filter(col("line") != "")
    )
    headers = (
        lines.filter("in_first_split")
        .groupBy("uri")
        .agg(F.min(struct("position", "line")).alias("header"))
        .withColumn("file_path", relative_path(spark, folder, col("uri")))
    )
    match_column = "line" if skip_repeated_headers else "position"
    data_lines = skew_join(lines, headers, "uri", "left").filter(
        ~col(match_column).eqNullSafe(col("header")[match_column])
    )
    return data_lines.select("file_path", "line")


def split_lines(df: DataFrame, skip_repeated_headers: bool = False) -> DataFrame:
    """Split rows of ``file_path`` and ``csv_text`` into the same output as ``read_lines``, without a shuffle."""
    lines = array_remove(split("csv_text", r"\r?\n|\r\z"), "").alias("lines")
    data_lines = (
        array_remove("lines", get("lines", 0))
        if skip_repeated_headers
        else F.slice("lines", 2, size("lines"))
    )
    return df.select("file_path", lines).select(
        "file_path", explode(data_lines).alias("line")
    )


def parse_line_fields(line: Column | str, fields: Sequence[str]) -> Column:
    """Parse a CSV line by position into a struct of strings; empty and missing fields are null."""
    return from_csv(line, text_schema(fields), DIALECT)


def is_well_formed(line: Column, field_count: int) -> Column:
    """Check that the line has exactly ``field_count`` fields, each properly quoted or free of quotes."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )


def write_csv(
    df: DataFrame, folder: str, mode: str = "error", records_per_file: int = 250_000
) -> None:
    """Write CSV files with headers, kept small because they are not splittable. ``mode`` is Spark's save mode."""
    df.write.options(
        **_MULTI_LINE_OPTIONS,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=records_per_file,
    ).csv(folder, mode)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``. Values round-trip unchanged, except that empty strings become null."""
    return (
        spark.read.schema(schema)
        .options(**_MULTI_LINE_OPTIONS, mode="FAILFAST")
        .csv(folder)
    )
