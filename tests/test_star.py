from decimal import Decimal

import pytest

from reelmart import jobs
from reelmart.plans.lists import ALL_LISTS
from reelmart.sources.schemas import METADATA_COLUMNS
from tests.odd_rows import film, vote
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    to_row_tuples,
    stated,
    write_tables,
)


@pytest.mark.parametrize(
    "job, table, columns",
    [
        (
            jobs.dim_keywords,
            "DimKeywords",
            ["keyword_business_key", "keyword", "movie_id"],
        ),
        (jobs.dim_genre, "DimGenre", ["genre_business_key", "genre", "movie_id"]),
        (
            jobs.dim_language,
            "DimLanguage",
            ["language_business_key", "language", "movie_id"],
        ),
        (
            jobs.dim_prod_companies,
            "DimProdCompanies",
            ["prod_company_business_key", "company", "movie_id"],
        ),
        (
            jobs.dim_prod_countries,
            "DimProdCountries",
            ["prod_country_business_key", "country", "movie_id"],
        ),
        (jobs.dim_cast, "DimCast", ["actor_business_key", "movie_id", "actor_name"]),
    ],
)
def test_bridge_table_contains_all_elements_with_unique_keys(
    spark, odd, warehouse, job, table, columns
):
    assert job(spark, odd, warehouse).columns == columns
    key_col, value_col = (column for column in columns if column != "movie_id")
    rows = to_row_tuples(
        spark.table(warehouse.table_name(table)).select(key_col, "movie_id", value_col)
    )
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert_rows_equal(
        [row[1:] for row in rows],
        [
            row[1:]
            for row in to_row_tuples(stated("bridge_rows", odd))
            if row[0] == table
        ],
    )


def test_rerun_overwrites_all_star_schema_tables(spark, odd, warehouse, tmp_path):
    jobs.movie_star_build(spark, odd, warehouse)
    ratings = [vote(1, 7, 2.0), vote(2, 7, 2.5), vote(None, 7, None)]
    input_dir = write_tables(
        tmp_path, movies_metadata=[film(7, "Drama", id="007")], ratings=ratings
    )
    rebuilt_df = jobs.movie_star_build(spark, input_dir, warehouse)
    assert_rows_equal(
        rebuilt_df,
        [
            ("FactMovies", "007", "Film 7", 3, Decimal("2.3")),
            ("DimGenre", "007", "Drama", None, None),
        ],
    )
    assert len(spark.catalog.listTables(warehouse.database)) == 6


def test_bridge_keys_are_stable_when_input_is_reordered_and_filtered(
    spark, odd, tmp_path
):
    bridge_df = jobs.stable_bridge_keys(spark, odd)
    assert_matches_sql(bridge_df.drop("bridge_key"), "keyword_occurrences", odd)
    original_rows = to_row_tuples(bridge_df)
    assert len({row[-1] for row in original_rows}) == len(original_rows)
    subset_dir = write_tables(
        tmp_path, movie_keywords=read_rows(odd, "movie_keywords")[::-2]
    )
    assert set(to_row_tuples(jobs.stable_bridge_keys(spark, subset_dir))) < set(
        original_rows
    )


def test_snowflake_bridge_tables_join_to_expected_dimension_names(
    spark, odd, warehouse
):
    assert_matches_sql(
        jobs.snowflake_dimensions(spark, odd, warehouse).drop("member_key"),
        "snowflake_members",
        odd,
    )
    movie_ids = set(stated("movie_catalog", odd)["movie_id"].to_pylist())
    links = to_row_tuples(stated("list_links", odd))
    for film_list in ALL_LISTS:
        table = film_list.plural.title()
        joined_df = warehouse.read(f"Movie{table}").join(
            warehouse.read(table), "member_key", "left"
        )
        expected = [
            (movie_id, name)
            for column, movie_id, name in links
            if column == film_list.cell and movie_id in movie_ids
        ]
        assert_rows_equal(joined_df.select("movie_id", "name"), expected)


def test_fact_and_quarantine_counts_reconcile_with_source_ratings(
    spark, odd, warehouse
):
    valid_count = (
        jobs.fact_ratings(spark, odd, warehouse).groupBy().sum("deliveries").first()[0]
    )
    rejection_reasons = [
        row.reason for row in warehouse.read("InvalidRatings").collect()
    ]
    assert valid_count + len(rejection_reasons) == len(read_rows(odd, "ratings"))
    assert set(rejection_reasons) == {"no_user", "no_movie", "bad_rating", "bad_time"}


def test_rejected_metadata_preserves_all_columns(spark, warehouse, tmp_path):
    invalid_row = film(2, "Drama", imdb_id="tt0113002", overview="Kept")
    jobs.metadata_validation(
        spark, write_tables(tmp_path, movies_metadata=[film(1), invalid_row]), warehouse
    )
    assert_rows_equal(
        warehouse.read("RejectedMetadata"),
        [tuple(map(invalid_row.get, METADATA_COLUMNS))],
    )


def test_crew_bridge_contains_all_entries_with_unique_keys(spark, odd, warehouse):
    crew_df = jobs.dim_crew(spark, odd, warehouse)
    assert_matches_sql(crew_df.drop("crew_business_key"), "crew_entries", odd)
    assert crew_df.select("crew_business_key").dropna().distinct().count() == len(
        stated("crew_entries", odd)
    )


def test_dim_person_deduplicates_credits_and_rerun_overwrites_both_tables(
    spark, warehouse, tmp_path
):
    for person_id in (5, 6):
        entries = repr(
            [{"id": person_id, "name": "Jo"}, {"id": person_id, "name": "J0"}]
        )
        jobs.dim_person(
            spark,
            write_tables(tmp_path, movie_credits=[("7", entries, entries)] * 2),
            warehouse,
        )
    assert_rows_equal(
        spark.table(warehouse.table_name("MoviePersons")),
        [(6, 7, "cast"), (6, 7, "crew")],
    )
    assert_rows_equal(
        spark.table(warehouse.table_name("DimPerson")), [(6, "J0", 2, 0, 1, 1)]
    )
