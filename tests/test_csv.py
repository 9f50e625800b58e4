"""Tests for CSV reading and writing. All malformed and random text is synthetic."""

import random

import pytest

from reelmart import jobs
from reelmart.sources import csv_files
from reelmart.sources.schemas import FEED_FIELDS, FIELD_COLUMNS, TABLE_FEEDS
from tests.odd_rows import csv_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    to_row_tuples,
    stated,
    get_supplied_data_dir,
)


def random_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices('ab ,""\n\r\\#\0\té\ufeff😀', k=rng.randrange(5)))


def test_read_records_parses_python_csv_output(spark, tmp_path):
    rng, expected = random.Random(4), []
    for file_index in range(40):
        # The first two files are several times larger than the parser's buffer.
        num_records, repeats = (4000, 100) if file_index < 2 else (100, 1)
        field_counts = rng.choices([0, 1, 2, 3, 3, 3, 4, 5], k=num_records)
        records = [
            [random_edge_case_text(rng) * repeats for _ in range(field_count)]
            for field_count in field_counts
        ]
        ending = "\r\n" if file_index % 2 else "\n"
        text = csv_text("abc", *records, ending=ending).removesuffix(
            rng.choice(["", ending])
        )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += [
            (
                f"{file_index}.csv",
                len(record),
                *[field or None for field in [*record, "", ""][:3]],
            )
            for record in records
            if record
        ]
    assert_rows_equal(csv_files.read_records(spark, str(tmp_path), "abc"), expected)


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        tuple(random_edge_case_text(rng) for _ in range(3)) for _ in range(2000)
    ] + [(None, None, None), ("NULL",) * 3]
    schema = "a string, b string, c string"
    folder = str(tmp_path / "out")
    csv_files.write_csv(
        spark.createDataFrame(rows, schema), folder, records_per_file=300
    )
    assert_rows_equal(
        csv_files.read_csv(spark, folder, schema),
        [tuple(text or None for text in row) for row in rows],
    )


@pytest.mark.parametrize("skip_repeated_headers", [False, True])
def test_read_lines_drops_only_headers_from_multi_split_file(
    spark, tmp_path, settings, skip_repeated_headers
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"line {index}" for index in range(400)]
    (tmp_path / "long.csv").write_text(
        "\n".join(["", "the header", *lines[:200], "the header", *lines[200:]])
    )
    expected = lines if skip_repeated_headers else [*lines, "the header"]
    result_df = csv_files.read_lines(spark, str(tmp_path), skip_repeated_headers)
    assert_rows_equal(result_df, [("long.csv", line) for line in expected])


def test_builds_star_schema_and_cast_dimension_from_csv_exports(spark, tmp_path):
    data_dir = get_supplied_data_dir("sf0.001")
    for table, feed in TABLE_FEEDS.items():
        header = ["unused", *reversed(FEED_FIELDS[feed])]
        records = [
            [row.get(FIELD_COLUMNS.get(field, field)) for field in header]
            for row in read_rows(data_dir, table)
        ]
        (tmp_path / f"{feed}.csv").write_bytes(
            csv_text(header, *records, ending="\r\n").encode()
        )
    assert_matches_sql(
        jobs.movie_star_build(spark, str(tmp_path)), "movie_star_build", data_dir
    )
    expected_cast = [
        row[1:]
        for row in to_row_tuples(stated("bridge_rows", data_dir))
        if row[0] == "DimCast"
    ]
    assert_rows_equal(
        jobs.dim_cast(spark, str(tmp_path)).drop("actor_business_key"), expected_cast
    )


def test_rejects_export_with_missing_field(spark, tmp_path):
    (tmp_path / "keywords.csv").write_text("id,tags\n1,[]\n")
    with pytest.raises(ValueError, match="lacks the fields"):
        jobs.dim_keywords(spark, str(tmp_path))


def test_reads_landing_files_in_place_and_quarantines_malformed_records(
    spark, tmp_path, warehouse
):
    csv_by_feed = {
        "ratings": "userId,movieId,rating,timestamp\n1,7,2.5,9\n1,7,good,9\n",
        "credits": 'cast,crew,id\n"cut off\n[],[],7\n',
        "movies_metadata": csv_text(
            FEED_FIELDS["movies_metadata"], ["x"] * 17, ["torn"] * 6
        ),
    }
    for feed, text in csv_by_feed.items():
        (tmp_path / "landing" / feed / "day 1").mkdir(parents=True)
        (tmp_path / "landing" / feed / "day 1" / "a+b.csv").write_text(text)
    for job in (jobs.read_ratings_csv, jobs.read_credits_csv, jobs.read_metadata_csv):
        assert job(spark, str(tmp_path), warehouse).count() == 2
    path = "day 1/a+b.csv"
    assert_rows_equal(warehouse.read("LandedRatings"), [(path, 1, 7, 2.5, 9)])
    assert_rows_equal(warehouse.read("BadRatingLines"), [(path, "1,7,good,9")])
    assert_rows_equal(warehouse.read("BadCreditLines"), [(path, '"cut off')])
    assert_rows_equal(
        warehouse.read("MisshapenMetadata").select("file_path", "field_count"),
        [(path, 6)],
    )
    (tmp_path / "landing" / "ratings" / "empty.csv").touch()
    inferred_df = jobs.infer_rating_types(spark, str(tmp_path)).filter(
        "field = 'rating'"
    )
    assert_rows_equal(
        inferred_df,
        [(path, "rating", 2, "string", 1), ("empty.csv", "rating", 0, "string", 0)],
    )
