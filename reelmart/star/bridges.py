"""Bridge tables: one row per element of a list column, with the raw movie id from the export.

Duplicates, null names and malformed ids are preserved, and unparseable cells produce no rows. Building a bridge
requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, monotonically_increasing_id, posexplode

from reelmart.functions.keys import stable_key
from reelmart.operators.skew import repeat_rows
from reelmart.plans.lists import (
    ACTORS,
    COMPANIES,
    COUNTRIES,
    GENRES,
    KEYWORDS,
    LANGUAGES,
    FilmList,
)
from reelmart.sources.exports import Exports
from reelmart.storage.warehouse import Output, Warehouse


@dataclass(frozen=True)
class Bridge:
    """Definition of a list's bridge ``table``, including its surrogate ``key`` and ``value`` column names."""

    table: str
    source: FilmList
    key: str
    value: str
    film_first: bool = False

    def rows(self, exports: Exports) -> DataFrame:
        """Return the bridge rows. The surrogate key is unique within a build but not stable across builds."""
        elements = self.source.source_rows(exports).select(
            col("id").alias("movie_id"), explode(self.source.names()).alias(self.value)
        )
        columns = (
            ["movie_id", self.value] if self.film_first else [self.value, "movie_id"]
        )
        return elements.select(monotonically_increasing_id().alias(self.key), *columns)

    def build(self, spark: SparkSession, data_dir: str, output: Output) -> DataFrame:
        """Create or replace the table and return its contents."""
        return Warehouse.at(spark, output).write(
            self.table, self.rows(Exports(spark, data_dir))
        )


KEYWORD_BRIDGE = Bridge("DimKeywords", KEYWORDS, "keyword_business_key", "keyword")
GENRE_BRIDGE = Bridge("DimGenre", GENRES, "genre_business_key", "genre")
LANGUAGE_BRIDGE = Bridge("DimLanguage", LANGUAGES, "language_business_key", "language")
COMPANY_BRIDGE = Bridge(
    "DimProdCompanies", COMPANIES, "prod_company_business_key", "company"
)
COUNTRY_BRIDGE = Bridge(
    "DimProdCountries", COUNTRIES, "prod_country_business_key", "country"
)
CAST_BRIDGE = Bridge(
    "DimCast", ACTORS, "actor_business_key", "actor_name", film_first=True
)


def dim_keywords(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``DimKeywords`` from the unrepaired cells of all keyword rows, including those for unknown movies."""
    return KEYWORD_BRIDGE.build(spark, data_dir, output)


def dim_genre(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``DimGenre`` from the repaired genre cells of the accepted metadata rows."""
    return GENRE_BRIDGE.build(spark, data_dir, output)


def dim_language(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``DimLanguage`` from the repaired spoken-language cells of the accepted metadata rows."""
    return LANGUAGE_BRIDGE.build(spark, data_dir, output)


def dim_prod_companies(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``DimProdCompanies`` from the unrepaired company cells of the accepted metadata rows."""
    return COMPANY_BRIDGE.build(spark, data_dir, output)


def dim_prod_countries(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write ``DimProdCountries`` from the unrepaired country cells of the accepted metadata rows."""
    return COUNTRY_BRIDGE.build(spark, data_dir, output)


def dim_cast(spark: SparkSession, data_dir: str, output: Output = None) -> DataFrame:
    """Write ``DimCast`` from the repaired cast cells of all credits rows, including those for unknown movies."""
    return CAST_BRIDGE.build(spark, data_dir, output)


def stable_bridge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword bridge with deterministic keys that downstream systems can reference across runs.

    Each key is a hash of the movie id, list position, keyword and ``occurrence``, which distinguishes duplicates.
    Duplicates are counted and re-expanded, so no task has to sort a large group of identical rows.
    """
    key_columns = ["movie_id", "list_position", "keyword"]
    elements = KEYWORDS.source_rows(Exports(spark, data_dir)).select(
        "id", posexplode(KEYWORDS.names())
    )
    occurrences = repeat_rows(
        elements.toDF(*key_columns).groupBy(*key_columns).count(), "count", "occurrence"
    )
    return occurrences.select(
        *key_columns,
        "occurrence",
        stable_key(*key_columns, "occurrence").alias("bridge_key")
    )
