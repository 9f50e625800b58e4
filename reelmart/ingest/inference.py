"""Per-file schema inference for ratings deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    when,
)

from reelmart.functions.values import number, whole_number
from reelmart.operators.combine import union_all
from reelmart.sources.csv_files import parse_line_fields
from reelmart.sources.exports import Exports
from reelmart.sources.schemas import FEED_FIELDS

# Ordered from narrowest to widest.
_TYPES = ["int", "bigint", "double", "string"]
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def infer_rating_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type per ratings file and field, and count values that do not fit the declared type.

    A single non-numeric value widens an inferred column to string; this report identifies the affected files.
    """
    exports = Exports(spark, data_dir)
    fields = FEED_FIELDS["ratings"]
    # Add a null line per file so that files with no records still appear in the report.
    values = (
        union_all(
            [
                exports.delivery_lines("ratings", skip_repeated_headers=True),
                exports.delivery_paths("ratings"),
            ]
        )
        .select("file_path", inline(array(parse_line_fields("line", fields))))
        .unpivot("file_path", list(fields), "field", "value")
    )
    integer_value = whole_number("value")
    narrowest_type = (
        when(integer_value.between(-(2**31), 2**31 - 1), _INT)
        .when(integer_value.isNotNull(), _BIGINT)
        .when(number("value").isNotNull(), _DOUBLE)
        .when(col("value").isNotNull(), _STRING)
    )
    declared_type = when(col("field") == "rating", _DOUBLE).otherwise(_BIGINT)
    return (
        values.withColumn("narrowest", narrowest_type)
        .groupBy("file_path", "field")
        .agg(
            count("narrowest").alias("filled"),
            get(lit(_TYPES), coalesce(F.max("narrowest"), lit(_STRING))).alias(
                "inferred_type"
            ),
            count_if(col("narrowest") > declared_type).alias("misfits"),
        )
    )
