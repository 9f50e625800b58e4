"""Approximate aggregations using mergeable sketches, avoiding the full shuffle that exact results would need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from reelmart.functions.values import utc_day
from reelmart.operators.skew import repartition_small_scan, skew_join
from reelmart.plans.lists import GENRES, KEYWORDS
from reelmart.plans.movies import typed_movies
from reelmart.plans.votes import filter_valid_ratings
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse

# 2**13 HyperLogLog registers: a standard error of about 1.2%.
_AUDIENCE_PRECISION = 13
_MEASURES = ("revenue", "runtime", "popularity")
_PERCENTILES = [10, 25, 50, 75, 90, 99]
# This many counters bounds the count error at 0.022% of all keyword occurrences.
_KEYWORD_COUNTERS = 10_000
_HEAVY_HITTER_THRESHOLD = 0.0015
_MERGE_PARTITIONS = 256


def estimate_audience_between(
    sketches: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Return vote counts and estimated distinct users per genre for a month range, using only ``GenreAudience``."""
    return (
        sketches.filter(
            col("month_start").between(first_month.isoformat(), last_month.isoformat())
        )
        .groupBy("genre")
        .agg(
            F.sum("votes").alias("votes"),
            hll_sketch_estimate(hll_union_agg("users")).alias("audience"),
        )
    )


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Estimate distinct raters per genre, by month and overall, and write the monthly sketches to ``GenreAudience``."""
    exports = Exports(spark, data_dir)
    sketches = (
        skew_join(
            filter_valid_ratings(repartition_small_scan(exports["ratings"])),
            GENRES.links(exports),
            "movie_id",
        )
        .groupBy("genre", trunc(utc_day("rated_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("votes"),
            hll_sketch_agg("user_id", _AUDIENCE_PRECISION).alias("users"),
        )
    )
    sketches = Warehouse.at(spark, output).write("GenreAudience", sketches)
    monthly = sketches.select(
        "genre",
        date_format("month_start", "yyyy-MM").alias("period"),
        "votes",
        hll_sketch_estimate("users").alias("audience"),
    )
    return monthly.unionByName(
        estimate_audience_between(sketches).withColumn("period", lit("all"))
    )


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of positive revenue, runtime and popularity values per genre, within 0.1% rank error."""
    exports = Exports(spark, data_dir)
    return (
        typed_movies(exports["movies_metadata"])
        .join(GENRES.per_movie(exports), "movie_id")
        .select(
            explode("genres").alias("genre"),
            *[col(measure).cast("double") for measure in _MEASURES],
        )
        .unpivot("genre", list(_MEASURES), "measure", "value")
        .filter(col("value") > 0)
        .groupBy("genre", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                "value", [percent / 100 for percent in _PERCENTILES], accuracy=1_000
            ).alias("estimates"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(_PERCENTILES), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("genre", "measure", "percent", "value_count", "estimate")
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keywords (about 0.15% or more of all occurrences) using a fixed-size top-k sketch.

    Per-task sketches are merged in two stages, so no single task has to read them all.
    """
    occurrences = KEYWORDS.mentions(KEYWORDS.source_rows(Exports(spark, data_dir)))
    num_counters = lit(_KEYWORD_COUNTERS)
    sketch = call_function("approx_top_k_accumulate", col("keyword"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    # At most 1 / threshold keywords can reach the threshold, so this k includes all of them.
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / _HEAVY_HITTER_THRESHOLD))
    )
    return (
        occurrences.groupBy(spark_partition_id() % _MERGE_PARTITIONS)
        .agg(count("*").alias("uses"), sketch.alias("sketch"))
        # Group by a constant so empty input produces no rows; combining zero sketches would fail.
        .groupBy(lit("all"))
        .agg(F.sum("uses").alias("total_uses"), top_k.alias("top"))
        .select(inline("top").alias("keyword", "estimated_uses"), "total_uses")
        .filter(col("estimated_uses") >= _HEAVY_HITTER_THRESHOLD * col("total_uses"))
    )
