import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import array, col, transform

from reelmart.functions import cells, keys, paths, values
from tests.odd_rows import EDGE_CASE_NAMES


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def evaluate(column_fn, inputs) -> dict:
        df = spark.createDataFrame([(text,) for text in inputs], "text string")
        return dict(df.select("text", column_fn(col("text"))).collect())

    return evaluate


def test_parses_integers(apply):
    expected = {
        "7": 7,
        "007": 7,
        " +7 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    expected |= dict.fromkeys(
        [None, "", "7.0", "1e3", "\t7", "7\n", "1 2", "٧", str(2**63), "1997-08-20"]
    )
    assert apply(values.whole_number, expected) == expected


def test_parses_doubles(apply):
    expected = {"2e-06": 2e-06, " -1.5 ": -1.5, "7": 7.0, ".5": 0.5, "1E+2": 100.0}
    expected |= dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "1e999", "1d", "0x10", "1,5", "105 min"]
    )
    assert apply(values.number, expected) == expected


def test_parses_dates(apply):
    expected = {"2000-02-29": date(2000, 2, 29), " 0001-01-01 ": date.min}
    expected |= dict.fromkeys(
        [
            None,
            "2001-02-29",
            "0000-01-01",
            "2004",
            "2004-1-2",
            "2004-01-02T00",
            "1990/06/07",
        ]
    )
    assert apply(values.calendar_date, expected) == expected


def test_extracts_names_from_raw_repaired_and_json_converted_cells(apply):
    # Synthetic malformed cells, mapped to the names parsed as is, after repair and after conversion to JSON.
    expected = {
        "[{'name': 'A'}, {'id': 2}]": [["A", None]] * 3,
        "{'name': 'A'} junk": [["A"]] * 3,
        "[]": [[]] * 3,
        "[{'name': 'A', 'path': None}]": [None, ["A"], ["A"]],
        "[{'name': 'O\\'Brien'}]": [["O'Brien"], ["OBrien"], ["O'Brien"]],
        "[{'name': 'A\\xa0B'}]": [None, ["Axa0B"], ["A\xa0B"]],
        "[{'name': 'A\\\\xa0B'}]": [["A\\xa0B"], ["Axa0B"], ["A\\xa0B"]],
        "[{'name': 'A: None'}]": [["A: None"], ["A: null"], ["A: None"]],
        "[{'name': 'A'}, {'name': 'B": [None] * 3,
        "[{'name': 'A'}, null]": [None] * 3,
        "{'name': {'A'}": [None] * 3,
        "": [None] * 3,
    }

    def parse_in_all_modes(cell):
        return array(
            cells.names(cell),
            cells.names(cell, repaired=True),
            cells.names(cells.python_literal_to_json(cell)),
        )

    assert apply(parse_in_all_modes, expected) == expected


def test_python_literal_to_json_handles_very_long_cell(apply):
    entries = [
        {"name": f"N{n} 'None' \"\xa0\\" * 20, "character": "x"} for n in range(3000)
    ] + [{"name": None}]
    actual = apply(
        lambda cell: cells.names(cells.python_literal_to_json(cell)), [repr(entries)]
    )
    assert actual[repr(entries)] == [entry["name"] for entry in entries]


def test_escaped_file_names_are_safe_and_round_trip(apply):
    inputs = [*EDGE_CASE_NAMES, "%", "%41", "~/", "a\nb", "x" * 200, "x" * 201, "x.gz"]
    for escaped in apply(paths.escape_name, inputs).values():
        assert all(
            0 < len(name) < 250 and name.isascii() and name[0] not in "._"
            for name in escaped.split("/")
        )
    unescaped = apply(
        lambda text: transform(
            paths.split_path(paths.escape_name(text)), paths.unescape_name
        ),
        inputs,
    )
    assert unescaped == {text: [text] for text in inputs}


def test_stable_key_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    key_parts = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
        ("a", '","'),
    ]
    df = spark.createDataFrame(key_parts, "left string, right string")
    assert df.select(keys.stable_key("left", "right")).distinct().count() == len(
        key_parts
    )


def test_hash_shards_can_be_recomputed_outside_spark(apply):
    expected = {
        text: int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 7
        for text in EDGE_CASE_NAMES
    }
    assert apply(lambda text: keys.hash_shard(text, 7), expected) == expected
