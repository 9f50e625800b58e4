"""Small test cases with hand-calculated expected results. All films, people and ratings are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from reelmart import jobs
from reelmart.sources.schemas import FEED_FIELDS
from tests.odd_rows import NOON, cell, csv_text, day, film, vote
from tests.support import assert_rows_equal, to_row_tuples, write_tables


def epoch_seconds(year: int, month: int, day_of_month: int = 15) -> int:
    return int(datetime(year, month, day_of_month, tzinfo=timezone.utc).timestamp())


def make_fact_row(
    raw_id: str,
    title: str,
    imdb_id: str,
    vote_count: int | None = None,
    avg_rating: str | None = None,
) -> tuple:
    return (
        raw_id,
        title,
        imdb_id,
        *[None] * 8,
        vote_count,
        avg_rating and Decimal(avg_rating),
    )


def make_released_film(movie_id: int, year: int, *genres: str, **overrides) -> dict:
    return film(movie_id, *genres, release_date=f"{year}-06-01", **overrides)


RATED_FILM_TABLES = {
    "movies_metadata": [
        film(7, id="007"),
        *[film(8, title='a,"b"\n\\')] * 2,
        film(9, imdb_id="0"),
        film(1, id="x"),
    ],
    "ratings": [
        vote(1, 7, 2.0),
        vote(1, 7, 2.5),
        vote(2, 7, None),
        vote(1, 9, 7.0),
        vote(1, None, 1.0),
    ],
}
EXPECTED_FACTS = [
    make_fact_row("007", "Film 7", "7", 3, "2.3"),
    *[make_fact_row("8", 'a,"b"\n\\', "8")] * 2,
    make_fact_row("x", "Film 1", "1"),
]
CAST_CELL = "[{'id': 4, 'name': 'O\\'Hara', 'character': None}]"
CAST_TABLES = {"movie_credits": [("7", CAST_CELL), ("8", "[{'name': 'Cut")]}
GENRE_TABLES = {
    "movies_metadata": [
        *(film(movie_id, "War") for movie_id in (2, 3, 4, 10)),
        film(5, "War", "drama", "Drama"),
    ]
}
REPEATED_LOOKUP_TABLES = {
    "movies_metadata": [film(movie_id) for movie_id in range(1, 6)],
    "poster_lookups": [
        (1, "1", day(2), 200, "early 1"),
        (2, "3", day(9, 23), 200, "early 3"),
        *[
            (2 + imdb_id, str(imdb_id), day(10), 200, f"late {imdb_id}")
            for imdb_id in (1, 2, 3)
        ],
        (6, "4", day(11), 404, "refused"),
    ],
}
LANDING_TABLES = {
    "landing_files": [
        (
            "a",
            "movies_metadata",
            None,
            csv_text(
                fields := FEED_FIELDS["movies_metadata"], map(film(7).get, fields)
            ),
        ),
        (
            "b",
            "ratings",
            None,
            "userId,movieId,rating,timestamp\r\n1,7,4,9\r\n2,007,4.5,\n3,7,good,9\n4,7,1",
        ),
    ]
}

# Maps each job to (input tables, expected rows).
EXAMPLES = {
    jobs.fact_movies: (RATED_FILM_TABLES, EXPECTED_FACTS),
    jobs.fact_csv_roundtrip: (RATED_FILM_TABLES, EXPECTED_FACTS),
    jobs.landed_csv_to_fact: (
        LANDING_TABLES,
        [make_fact_row("7", "Film 7", "7", 2, "4.3")],
    ),
    jobs.rating_rollup: (
        RATED_FILM_TABLES,
        [(7, 3, Decimal("2.3")), (9, 1, Decimal("7.0")), (None, 1, Decimal("1.0"))],
    ),
    jobs.movie_catalog: (
        {
            "movies_metadata": [
                film(7, id="007"),
                make_released_film(
                    7, 1999, popularity="2e1", revenue="0", runtime="90"
                ),
            ]
        },
        [(7, "Film 7", "7", None, date(1999, 6, 1), 20.0, None, 90.0, 2)],
    ),
    jobs.movie_profiles: (
        {
            "movies_metadata": [
                film(7, "War"),
                film(7, "Drama", "War", spoken_languages=cell("Norse")),
            ],
            "movie_keywords": [("07", cell("sea", "ice", "sea"))],
            "ratings": RATED_FILM_TABLES["ratings"],
            "poster_lookups": [(1, "7", day(1), 200, "cover")],
            **CAST_TABLES,
        },
        [
            (
                7,
                "Film 7",
                ["Drama", "War"],
                ["Norse"],
                [],
                [],
                ["ice", "sea"],
                ["OHara"],
                3,
                "cover",
            )
        ],
    ),
    jobs.parse_cast_cells: (
        CAST_TABLES,
        [
            (
                "7",
                "[{'id': 4, 'name': 'OHara', 'character': null}]",
                [{"id": 4, "name": "OHara"}],
            ),
            ("8", "[{'name': 'Cut", None),
        ],
    ),
    jobs.cast_lossless: (CAST_TABLES, [("7", 0, 4, "O'Hara", None)]),
    jobs.dim_person: (
        {
            "movie_credits": [
                (
                    "1",
                    "[{'id': 1, 'name': 'Jo'}, {'id': 2, 'name': 'Jo'}, {'id': '3', 'name': 'Quoted'}]",
                    "cut",
                ),
                (
                    "2",
                    "[{'id': 1, 'name': 'J0'}, {'id': 1, 'name': 'J0'}]",
                    "[{'id': 1, 'name': 'J0'}]",
                ),
                (
                    "3",
                    None,
                    "[{'id': 1, 'name': 'Jo'}, {'id': 2, 'name': 'Kim'}, {'id': 4, 'name': None}]",
                ),
                ("n/a", "[{'id': 5, 'name': 'No film'}]"),
            ]
        },
        [(1, "Jo", 2, 1, 2, 2), (2, "Jo", 2, 1, 1, 1), (4, None, 0, 0, 0, 1)],
    ),
    jobs.orphan_audit: (
        RATED_FILM_TABLES
        | {
            "movie_keywords": [("5", "[]"), (" 5", "[]"), ("7", "[]")],
            "movie_credits": [("x", "[]")],
        },
        [
            ("ratings", 9, "rejected", 1),
            ("ratings", None, "no_id", 1),
            ("movie_keywords", 5, "unknown", 2),
            ("movie_credits", None, "no_id", 1),
        ],
    ),
    jobs.rating_delivery_audit: (
        {
            "ratings": [
                *[vote(1, 7, rating) for rating in (2.0, 2.0, 9.0)],
                *[
                    vote(user_id, 7, 2.0, exported=date(2020, 9, 20))
                    for user_id in (1, 2)
                ],
                *[vote(user_id, 8, 2.0, exported=None) for user_id in (1, 2, 2)],
            ]
        },
        [
            (date(2020, 9, 14), 3, 1, 1, 1, 0, 1),
            (date(2020, 9, 20), 2, 0, 1, 1, 1, 7),
            (None, 3, 0, 2, 1, 0, None),
        ],
    ),
    jobs.vote_drift: (
        RATED_FILM_TABLES
        | {
            "movies_metadata": [
                film(7, vote_count="2", vote_average="9"),
                film(8, vote_count="0"),
                film(9),
            ]
        },
        [
            (7, 2, 4.5, 3, 2.25, "more"),
            (8, 0, None, 0, None, "same"),
            (9, None, None, 1, 7.0, "unknown"),
        ],
    ),
    jobs.label_index: (GENRE_TABLES, [("Drama", 0, 1), ("War", 1, 5), ("drama", 2, 1)]),
    jobs.genre_split: (
        GENRE_TABLES,
        [
            ("War", "10", 1, 5, "test"),
            *[("War", str(n), n, 5, "training") for n in (2, 3, 4, 5)],
            ("Drama", "5", 1, 1, "training"),
            ("drama", "5", 1, 1, "training"),
        ],
    ),
    jobs.poster_shard_rerun: (
        REPEATED_LOOKUP_TABLES,
        [
            (n, n, str(n + 1), str(n + 1), url)
            for n, url in enumerate(["early 1", None, "late 3", None, None])
        ],
    ),
    jobs.poster_backfill: (
        REPEATED_LOOKUP_TABLES,
        [
            ("1", "early 1", 1, 1),
            ("2", "late 2", 2, 2),
            ("3", "early 3", 1, 1),
            *[(imdb_id, None, None, 2) for imdb_id in "45"],
        ],
    ),
    jobs.actor_careers: (
        {
            "movies_metadata": [
                make_released_film(1, 1990, "War", revenue="5"),
                make_released_film(2, 2000, "Drama", "War"),
                film(3),
            ],
            "movie_credits": [
                ("1", cell("Jo", "Jo")),
                ("2", cell("Jo")),
                ("3", cell("Kim")),
                ("4", cell("Lee")),
            ],
            "ratings": [
                vote(1, 1, 5.0, NOON - 1),
                vote(1, 1, 1.0),
                vote(2, 1, 1.0),
                vote(1, 2, 4.0),
            ],
        },
        [
            ("Jo", 2, 1990, 2000, Decimal(5), 2.0, "War"),
            ("Kim", 1, None, None, None, None, None),
        ],
    ),
    jobs.costar_pairs: (
        {
            "movie_credits": [
                ("1", cell("Kim", "Jo", "Lee", "Lee")),
                ("2", cell("Jo", "Kim")),
                ("3", cell("Jo")),
            ]
        },
        [("Jo", "Kim", 2, 2 / 3)],
    ),
    jobs.genre_year_cube: (
        {
            "movies_metadata": [
                make_released_film(1, 1990, "War", "Drama", revenue="5"),
                make_released_film(2, 1990, "War", runtime="80"),
            ],
            "ratings": [vote(1, 1, 1.0), vote(2, 1, 1.0), vote(1, 2, 4.0)],
        },
        [
            ("genre_year", "Drama", 1990, 1, Decimal(5), None, 2, 1.0),
            ("genre", "Drama", None, 1, Decimal(5), None, 2, 1.0),
            ("genre_year", "War", 1990, 2, Decimal(5), 80.0, 3, 2.0),
            ("genre", "War", None, 2, Decimal(5), 80.0, 3, 2.0),
            ("year", None, 1990, 2, Decimal(5), 80.0, 3, 2.0),
            ("all", None, None, 2, Decimal(5), 80.0, 3, 2.0),
        ],
    ),
    jobs.top_movies_per_genre: (
        {
            "movies_metadata": [film(movie_id, "War") for movie_id in (1, 2, 3)],
            "ratings": [
                vote(user_id, movie_id, rating)
                for movie_id, num_users, rating in (
                    (1, 20, 4.0),
                    (2, 21, 4.0),
                    (3, 19, 5.0),
                )
                for user_id in range(num_users)
            ],
        },
        [("War", 1, 2, "Film 2", 21, 4.0), ("War", 2, 1, "Film 1", 20, 4.0)],
    ),
    jobs.keyword_genre_lift: (
        {
            "movies_metadata": [
                film(movie_id, "War" if movie_id < 4 else "Drama")
                for movie_id in range(1, 7)
            ],
            "movie_keywords": [
                (str(movie_id), cell("sea" if movie_id < 5 else "ice"))
                for movie_id in range(1, 6)
            ],
        },
        [("War", "sea", 3, 3, 4, 1.25)],
    ),
    jobs.user_genre_taste: (
        {
            "movies_metadata": [film(1, "War", "Drama"), film(2, "War"), film(3)],
            "ratings": [vote(9, 1, 5.0), vote(9, 2, 2.0), vote(9, 3, 0.5)],
        },
        [(9, "War", 2, 3.5, 3.5, 1.0, True), (9, "Drama", 1, 5.0, 3.5, 0.5, False)],
    ),
    jobs.company_revenue_rank: (
        {
            "movies_metadata": [
                make_released_film(
                    1, 1990, revenue="60", production_companies=cell("A", "B")
                ),
                make_released_film(
                    2, 1990, revenue="30", production_companies=cell("C")
                ),
                make_released_film(3, 1990, revenue="10"),
                make_released_film(
                    4, 1991, revenue="5", production_companies=cell("A")
                ),
                make_released_film(
                    5, 1993, revenue="5", production_companies=cell("A")
                ),
            ]
        },
        [
            *[(1990, company, 1, Decimal(60), 0.6, 1, None) for company in "AB"],
            (1990, "C", 1, Decimal(30), 0.3, 3, None),
            (1991, "A", 1, Decimal(5), 1.0, 1, Decimal(60)),
            (1993, "A", 1, Decimal(5), 1.0, 1, None),
        ],
    ),
    jobs.country_language_mix: (
        {
            "movies_metadata": [
                make_released_film(
                    1,
                    1990,
                    production_countries=cell("Norland"),
                    spoken_languages=cell("Norse", ""),
                ),
                make_released_film(2, 1999, production_countries=cell("Norland")),
                make_released_film(3, 2000, production_countries=cell("Norland")),
            ]
        },
        [("Norland", 1990, language, 1, 2, 0.5) for language in ("Norse", "")],
    ),
    jobs.rating_trend: (
        {
            "ratings": [
                vote(1, 7, rating, epoch_seconds(2020, month))
                for month, rating in ((1, 1), (1, 1), (3, 2), (4, 5))
            ]
        },
        [
            (7, date(2020, 1, 1), 1, 1.0, 1, 1.0, 1.0),
            (7, date(2020, 3, 1), 1, 2.0, 2, 1.5, 1.5),
            (7, date(2020, 4, 1), 1, 5.0, 3, 8 / 3, 3.5),
        ],
    ),
    jobs.rater_retention: (
        {
            "ratings": [
                *[
                    vote(1, 7, 3.0, timestamp)
                    for timestamp in (
                        epoch_seconds(2020, 1, 1) - 1,
                        epoch_seconds(2020, 2),
                        epoch_seconds(2020, 2),
                    )
                ],
                vote(2, 7, 3.0, epoch_seconds(2019, 12)),
                vote(3, 7, 9.0, epoch_seconds(2019, 12)),
                vote(3, 7, 3.0, epoch_seconds(2020, 2)),
            ]
        },
        [
            (date(2019, 12, 1), 0, 2, 2, 1.0),
            (date(2019, 12, 1), 2, 2, 1, 0.5),
            (date(2020, 2, 1), 0, 1, 1, 1.0),
        ],
    ),
    jobs.similar_by_ratings: (
        {
            "ratings": [
                vote(user_id, movie_id, 2.0)
                for movie_id, num_users in ((1, 5), (2, 20), (3, 4))
                for user_id in range(num_users)
            ]
        },
        [(1, 1, 2, 5, 0.5), (2, 1, 1, 5, 0.5)],
    ),
    jobs.similar_by_keywords: (
        {
            "movie_keywords": [
                (str(movie_id), cell(*keywords))
                for movie_id, keywords in enumerate(["abcd", "abcef", "ab", "abcwxyz"])
            ]
        },
        [(0, 1, 3, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future of each selected job's rows. Jobs run concurrently, with whole-stage codegen enabled as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", True)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job.__name__), **EXAMPLES[job][0])
        for job in selected_jobs
    }
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(lambda job: to_row_tuples(job(session, input_dirs[job])), job)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXAMPLES[job][1])
