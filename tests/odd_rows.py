"""Edge-case rows for every raw table. All data, including the malformed text and corrupt bytes, is synthetic."""

import csv
import io
import math
from datetime import date, datetime, timezone

from reelmart.sources.schemas import FEED_FIELDS
from tests.pictures import make_solid_colour_png

BIG_ID = 2**40
NOON = 1_600_000_000
EDGE_CASE_NAMES = [
    "Children's",
    "",
    " ",
    "a/b",
    "..",
    "_x",
    "100%",
    "a+b c",
    "k=v:*[0]{1}",
    "007",
]
EDGE_CASE_NAMES += ["Féerie", "長" * 150, "😀", "\uffff"]
EDGE_CASE_LIST_CELLS = [
    None,
    "",
    "[]",
    "{}",
    "garbage",
    "[1, 2]",
    "[{'name': 'Kept'}, null]",
    " [{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}, {'name': 'drama '}]",
    "[{'id': 1, 'name': None}, {'id': 2}]",
    "[{'id': 1, 'name': 'O\\'Brien', 'character': 'a \"b\" c'}]",
    "[{'id': 1, 'name': \"O'Brien\", 'character': 'Says: None, [sic]}'}]",
    "[{'id': 1, 'name': 'A\\xa0\\xa0B'}, {'id': 2, 'name': 'C\\\\xa0D'}]",
    "[{'id': 1, 'name': 'Tab\\tand \\u200e mark\\\\', 'profile_path': None}]",
    "{'id': 1, 'name': 'Solo'}",
    "[{'id': 'x', 'name': 'A'}, {'id': '12', 'name': 'B'}, {'id': 1.5, 'name': 'C'}, {'id': [1], 'name': 'D'}]",
    "[{'id': 99999999999999999999, 'name': 'Huge'}, {'id': 1099511627776, 'name': 12}]",
    "[{'id':None, 'name': 'Nonesuch'}]",
    "[{'id': 1, 'name': 'A: None'}]",
    '[{"id": 1, "name": "A"}] it\'s junk',
    "[{'id': 1, 'name': 'Whole'}, {'id': 2, 'name': 'Cut o",
]


def cell(*names: str) -> str:
    return repr([{"id": index, "name": name} for index, name in enumerate(names)])


def day(number: int, hour: int = 0) -> datetime:
    return datetime(2022, 1, number, hour, tzinfo=timezone.utc)


def film(number: int, *genres: str, **columns) -> dict:
    return {
        "id": str(number),
        "title": f"Film {number}",
        "imdb_id": f"tt{number}",
        "genres": cell(*genres),
    } | columns


def update(
    update_id: int, changed_at: datetime, number: int, *genres: str, **columns
) -> dict:
    return {"update_id": update_id, "changed_at": changed_at, "removed": False} | film(
        number, *genres, **columns
    )


def make_delete_event(update_id: int, changed_at: datetime, number: int) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "removed": True,
        "id": str(number),
    }


def vote(user_id, movie_id, rating, rated_at=NOON, exported=date(2020, 9, 14)) -> tuple:
    return user_id, movie_id, rating, rated_at, exported


def csv_text(*records, ending: str = "\n") -> str:
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + ending)
    return "".join(lines)


def _metadata_rows() -> list[dict]:
    list_columns = (
        "genres",
        "spoken_languages",
        "production_companies",
        "production_countries",
    )
    production = {
        "production_companies": cell("Tie A", "Tie B"),
        "production_countries": cell("Nowhere"),
    }
    return [
        {},
        *[
            film(
                7,
                "Drama",
                release_date="2001-01-01",
                revenue=str(2**63 - 1),
                **production,
            )
        ]
        * 3,
        film(
            8,
            "Drama",
            release_date=" 2001-12-31 ",
            revenue=str(2**63 - 1),
            runtime=" 9e1 ",
            **production,
        ),
        film(
            9,
            "War",
            release_date="2002-02-28",
            revenue="+5",
            vote_count="3",
            vote_average="x",
            **production,
        ),
        film(7, "Comedy", id="007", title=None),
        film(7, "War", id=" 7 ", imdb_id="tt8"),
        film(
            BIG_ID,
            "Drama",
            release_date="0001-01-01",
            popularity="2e-06",
            revenue="-1",
            runtime="0",
        ),
        film(10, "Drama", id="1997-08-20", imdb_id="tt8"),
        film(11, "Drama", id=None),
        film(12, "Drama", id="9" * 20, imdb_id="t"),
        film(13, "Drama", id="13\n", imdb_id="tt13\n"),
        film(14, "Drama", imdb_id="0"),
        film(
            15,
            release_date="2001-02-30",
            popularity="NaN",
            revenue="1.0",
            runtime="1e999",
        ),
        film(
            16, release_date="0000-01-01", popularity="1d", revenue="1,000", runtime=""
        ),
        film(
            17,
            title=" NULL ",
            overview='a,"b"\\\n\r\n\r"\\"\x00"',
            homepage="",
            status="#\t",
            original_title='""',
        ),
        film(18, *EDGE_CASE_NAMES, imdb_id="tt" + "é/." * 40),
        *[
            film(
                20 + index,
                release_date="1999-09-09",
                revenue="9",
                **dict.fromkeys(list_columns, text),
            )
            for index, text in enumerate(EDGE_CASE_LIST_CELLS)
        ],
    ]


def _rating_rows() -> list[tuple]:
    return [
        *[vote(1, 7, 2.0)] * 2,
        vote(1, 7, 2.5),
        vote(1, 7, 2.5, exported=date(2021, 7, 1)),
        *[
            vote(BIG_ID, 8, 3.0, NOON + offset, date(2021, 1, 1))
            for offset in (3600, 5401, 0, 1800)
        ],
        *[vote(user_id, BIG_ID, 3.5 if user_id < 6 else 3.0) for user_id in range(20)],
        *[
            vote(2, 9, 4.0, rated_at)
            for rated_at in (
                None,
                0,
                1,
                4_102_444_799,
                4_102_444_800,
                -(2**63),
                2**63 - 1,
            )
        ],
        vote(None, None, None, None),
        vote(None, 14, -2.25),
        vote(3, None, 4.0),
        vote(3, 15, None),
        vote(3, 16, math.nan),
        vote(3, 17, math.inf),
        vote(3, 18, 1e12),
        vote(3, 20, 3.3),
    ]


def _update_rows() -> list[dict]:
    return [
        *[update(1001, day(5), 7, "War", title="Second")] * 2,
        update(1002, day(6), 7, "Musical", title="Second"),
        make_delete_event(1003, day(9), 8),
        update(1004, day(3), 8, "Late"),
        make_delete_event(1005, day(2), 9),
        make_delete_event(1006, day(3), 9),
        update(1007, day(4), 9, "War", revenue="+5"),
        update(1008, day(4), 15, "Loser"),
        update(1009, day(4), 15, title=None) | {"genres": "garbage"},
        make_delete_event(1010, day(1), 77),
        update(1011, day(1), 78, "New", id=" 078", title=None),
        update(1012, day(1), 16, imdb_id=None),
        update(1013, day(1), 17, id="x"),
    ]


def _lookup_rows() -> list[tuple]:
    return [
        *[(9001, "7", day(2), 200, "old")] * 2,
        (9003, "7", day(10), 200, "red"),
        (9002, "7", day(10), 200, "tie"),
        (9004, "7", day(11), 503, "failed"),
        (9005, "7", day(12), 200, None),
        (9006, "7", day(13), None, None),
        (9007, "", day(9, 23), 200, "red"),
        (9008, ("é/." * 40)[:100], day(10), 200, "blue"),
        *[
            (9010 + n, str(27 + n), day(3), 200, url)
            for n, url in enumerate(["empty", "x", "null", "cut", "", "page"])
        ],
    ]


def _landing_file_rows() -> list[tuple]:
    fields = FEED_FIELDS["movies_metadata"]
    record = [
        film(7, "Drama", overview='two\r\nlines, "quoted"\\', vote_count="3").get(field)
        for field in fields
    ]
    ratings_header = "userId,movieId,rating,timestamp"
    contents_by_feed = {
        "movies_metadata": [
            csv_text(
                fields,
                record,
                [],
                record[:6],
                record[5:],
                [*record, "surplus"],
                [" "],
                [""],
                record,
                ending=ending,
            )
            for ending in ("\n", "\r\n")
        ],
        "keywords": [
            csv_text(
                ["id", "keywords"],
                *enumerate(EDGE_CASE_LIST_CELLS),
                [None, "[{'name':\n'x'}]", "y"],
                [5],
                ending="\r\n",
            )
        ],
        "ratings": [
            f'\n{ratings_header}\r\n1,7,2.0,1\r\n\r\n{ratings_header}\n" 2 ",007,"25e-1",\n,,,\n \n1,7,NaN,1\n1,7,3,1,\n1.0,7,3,1\n#',
            f"u,m,r,t\n{BIG_ID},7,1,2147483647\nu,m,r,t\n1,{'9' * 20},1,-2147483648\n",
        ],
        "credits": [
            'cast,crew,id\n"a ""b"", c\\",,1\r\n"open,x,2\n,"",\ncast,crew,id\na"b,c,3\n"a"b,c,4\n x\ry , , 5 \n1,2'
        ],
    }
    return [
        (f"_odd/{feed} {index}+%41.csv.gz", feed, day(2), text)
        for feed, contents in contents_by_feed.items()
        for index, text in enumerate(
            [*contents, contents[0], "", ",".join(FEED_FIELDS[feed])]
        )
    ]


def tables() -> dict[str, list]:
    """Return the edge-case rows, keyed by table name."""
    red = make_solid_colour_png(200, 0, 0)
    blue = make_solid_colour_png(0, 0, 200, width=1, height=1)
    images = {
        "red": red,
        "blue": blue,
        "empty": b"",
        "null": None,
        "cut": red[:-5],
        "page": b"<p>",
    }
    list_cell_rows = [
        *[(str(20 + index), text) for index, text in enumerate(EDGE_CASE_LIST_CELLS)],
        *[
            (raw_id, cell(*EDGE_CASE_NAMES))
            for raw_id in ("7", "7", " 8", "14", "99", None, "", "n/a")
        ],
        ("007", cell("Extra")),
        (str(BIG_ID), cell(*EDGE_CASE_NAMES[:7])),
    ]
    return {
        "movies_metadata": _metadata_rows(),
        "ratings": _rating_rows(),
        "movie_keywords": list_cell_rows,
        "movie_credits": [
            (*row, crew)
            for row, (_, crew) in zip(list_cell_rows, reversed(list_cell_rows))
        ],
        "metadata_updates": _update_rows(),
        "poster_lookups": _lookup_rows(),
        "poster_files": list(images.items()),
        "poster_uploads": [
            (BIG_ID + n, None, day(2), content)
            for n, content in enumerate([*images.values(), red])
        ],
        "landing_files": _landing_file_rows(),
    }
