from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from reelmart import daily, jobs
from reelmart.cli import main
from reelmart.sources.covers import LiveSite
from tests.odd_rows import day, film
from tests.pictures import make_solid_colour_png
from tests.support import (
    assert_rows_equal,
    get_labels_with_poster_urls,
    capture_spark_events,
    readable_images,
    stated,
    write_tables,
)


def test_failed_run_resumes_and_new_run_date_overwrites_outputs(
    spark, odd, warehouse, tmp_path, monkeypatch
):
    def raise_connection_error(*args, **kwargs):
        raise ConnectionError("the cover site is down")

    run_date = date(2022, 2, 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "poster_urls", raise_connection_error)
        jobs.daily_refresh(spark, odd, warehouse, run_date=run_date)
    assert not warehouse.has("PosterExamples")
    first_stage_files = warehouse.read("FactMovies").inputFiles()

    movie_count = len(stated("accepted", odd))
    bridge_counts = Counter(stated("bridge_rows", odd)["table_name"].to_pylist())
    example_count = sum(
        url in readable_images(odd, "poster_files")
        for *_, url in get_labels_with_poster_urls(odd)
    )
    expected = [
        ("FactMovies", 1, movie_count),
        ("DimPosterUrl", 2, movie_count),
        ("PosterExamples", 3, example_count),
    ]
    expected += [(table, 1, row_count) for table, row_count in bridge_counts.items()]
    for _ in range(2):
        assert_rows_equal(
            jobs.daily_refresh(spark, odd, warehouse, run_date=run_date), expected
        )
    assert warehouse.read("FactMovies").inputFiles() == first_stage_files
    assert warehouse.has("PosterGenreModel/genres")

    next_day_folder = write_tables(tmp_path, movies_metadata=[film(1)])
    counts_df = jobs.daily_refresh(
        spark, next_day_folder, warehouse, run_date=date(2022, 2, 2), workers=2
    )
    assert_rows_equal(
        counts_df.filter("row_count > 0"),
        [("FactMovies", 1, 1), ("DimPosterUrl", 2, 1)],
    )


def test_daily_refresh_reuses_labels_encodings_and_row_counts(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    movies = [film(1, "War"), film(2, "War", "Drama"), film(3, "Noir")]
    movies += [film(4, "War", None), film(5, "War", id=None), {}]
    poster_urls = {
        "1": "whole",
        "2": "torn",
        "4": "missing",
        "5": "whole",
        None: "whole",
    }
    folder = write_tables(
        tmp_path,
        movies_metadata=movies * 2,
        poster_lookups=[
            (n, imdb_id, day(1), 200, url)
            for n, (imdb_id, url) in enumerate(poster_urls.items())
        ]
        * 2,
        # The truncated image is synthetic test data.
        poster_files=[
            ("whole", make_solid_colour_png(9, 9, 9)),
            ("torn", make_solid_colour_png(9, 9, 9)[:20]),
            ("missing", None),
        ],
    )
    results = []
    events = capture_spark_events(
        spark, lambda: results.append(jobs.daily_refresh(spark, folder, warehouse))
    )

    expected_counts = [
        ("FactMovies", 1, 10),
        ("DimGenre", 1, 14),
        ("DimPosterUrl", 2, 10),
        ("PosterExamples", 3, 2),
    ]
    assert_rows_equal(results[0].filter("row_count > 0"), expected_counts)
    assert results[0].dtypes == [
        ("output_name", "string"),
        ("stage", "int"),
        ("row_count", "bigint"),
    ]
    assert_rows_equal(
        warehouse.read("LabelIndex"), [("Drama", 0, 1), ("Noir", 1, 1), ("War", 2, 4)]
    )
    assert_rows_equal(
        warehouse.read("UnreadablePosters").select("imdb_id", "genre"),
        [("2", "War"), ("2", "Drama")],
    )

    plans = [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert sum("poster_files.parquet" in plan for plan in write_plans) == 1
    # The fact table, the four bridge tables and the labels each scan their own columns.
    assert sum("movies_metadata.parquet" in plan for plan in write_plans) == 6
    assert not any(
        "FactMovies" in file or "DimGenre" in file for file in results[0].inputFiles()
    )


def test_daily_refresh_trains_on_posters_downloaded_from_live_source(
    spark, warehouse, tmp_path
):
    folder = write_tables(
        tmp_path, movies_metadata=[film(1, "War"), film(2, "Drama"), film(3, "Drama")]
    )
    posters = {
        "cover-1": make_solid_colour_png(200, 0, 0),
        "cover-2": make_solid_colour_png(0, 0, 200),
    }
    jobs.daily_refresh(
        spark,
        folder,
        warehouse,
        workers=2,
        source=LiveSite("cover-{}".format, posters.get),
    )
    assert_rows_equal(
        warehouse.read("DimPosterUrl").select("id", "poster_url"),
        [(n, f"cover-{n}") for n in "123"],
    )
    assert_rows_equal(
        warehouse.read("PosterExamples").select("imdb_id", "genre"),
        [("1", "War"), ("2", "Drama")],
    )


def test_cli_passes_paths_and_options_to_job(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path, movies_metadata=[film(1, imdb_id="tta"), film(2, imdb_id="ttb")]
    )
    output_dir = str(tmp_path / "warehouse")
    main(
        [
            "poster_urls",
            folder,
            output_dir,
            "--database",
            "films",
            "--workers",
            "2",
            "--source",
            "string:capwords",
        ]
    )
    assert_rows_equal(
        spark.table("films.DimPosterUrl").select("shard", "poster_url"),
        [(0, "A"), (1, "B")],
    )
    assert "poster_url" in capsys.readouterr().out


def test_cli_saves_csv_without_overwriting_existing_output(spark, tmp_path):
    folder = write_tables(tmp_path, movies_metadata=[film(1, "War")])
    output_dir = tmp_path / "result"
    command = ["label_pairs", folder, "--save", str(output_dir), "--csv"]
    main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert [file.read_text() for file in output_dir.glob("*.csv")] == [
        '"imdb_id","title","genre"\n"1","Film 1","War"\n'
    ]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in jobs.JOBS)
