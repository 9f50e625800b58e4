"""Tests for reading and writing web archives. All pages and corrupt packages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from reelmart.llm.archive_reader import (
    list_packages,
    read_indexes,
    read_records,
    resolve_revisits,
)
from reelmart.llm.archive_writer import write_archives
from reelmart.llm.zip_directory import read_directory
from tests.support import assert_rows_equal

PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (9, "https://example.org/b c\r\nWARC-Type: x", "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (2, None, None),
    (3, "https://example.org/é", ""),
    (4, "https://example.org/d", "\r\n\r\nWARC/1.1\r\n\r\n長\0"),
    (5, "https://example.org/twice", "twice"),
    (5, "https://example.org/twice", "twice"),
    (0, "https://example.org/thrice", "twice"),
    (6, "https://example.org/long", "<b>long</b>" * 200_000),
]


def test_pages_round_trip_through_valid_packages_and_revisits_resolve(spark, tmp_path):
    archive_dir = tmp_path / "the archive"
    pages_df = spark.createDataFrame(
        PAGES, "page_id bigint, url string, html string"
    ).selectExpr("*", "0 AS payload")
    write_archives(pages_df, str(archive_dir), package_bytes=600)
    packages = [zipfile.ZipFile(path) for path in archive_dir.glob("*.wacz")]
    assert len(packages) > 4
    for package in packages:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )

    (archive_dir / "left by a lost task.wacz").write_bytes(b"PK")
    records_df = resolve_revisits(
        read_records(read_indexes(list_packages(spark, str(archive_dir)))),
        ["page_id", "payload"],
    )
    actual_df = records_df.selectExpr(
        "int(page_id)",
        "int(original.page_id)",
        "coalesce(payload, original.payload)",
        "error",
    )
    original_ids = {1: 9, None: 9, 2: 3, 0: 5}
    assert_rows_equal(
        actual_df,
        [
            (page_id, original_ids.get(page_id), (html or "").encode(), None)
            for page_id, _, html in PAGES
        ],
    )


def make_third_party_archive(compression: int = zipfile.ZIP_STORED) -> bytes:
    """Mimic another tool's WACZ: plain WARC 1.0, a two-block gzipped index, and an EOCD signature in the ZIP comment."""
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n\r\nfirst\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 1\r\n\r\nx"
        % (b"A" * 32),
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\nlast\r\n\r\n",
    ]
    index_lines = [b"!meta 0 {}\n"]
    for i, record in enumerate(records):
        location = {
            "filename": "crawl.warc",
            "offset": str(sum(map(len, records[:i]))),
            "length": str(len(record)),
        }
        index_lines.append(
            f"key 2020 {json.dumps({'url': f'urn:{i}', **location})}\n".encode()
        )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("pages/pages.jsonl", "{}" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("archive/crawl.warc", b"".join(records), compression)
        blocks = [
            gzip.compress(b"".join(block))
            for block in (index_lines[:2], index_lines[2:])
        ]
        package.writestr("indexes/index.cdx.gz", b"".join(blocks))
        package.comment = b"PK\5\6 is how an end record starts"
    return buffer.getvalue()


@pytest.mark.parametrize(
    "limit", [1, 100, zipfile.ZIP64_LIMIT], ids=["all ZIP64", "some ZIP64", "plain"]
)
def test_read_directory_matches_stdlib_zipfile(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    content = make_third_party_archive()
    assert (b"PK\6\6" in content) == (limit <= 100)
    # zipfile mistakes the signature in the comment for the end of central directory (EOCD) record.
    file = pa.BufferReader(content)
    expected = zipfile.ZipFile(io.BytesIO(content.replace(b"PK\5\6 is", b"this is")))
    actual = {
        name: b"".join(member.stream(file))
        for name, member in read_directory(file).items()
    }
    assert actual == {name: expected.read(name) for name in expected.namelist()}


def test_locates_member_beyond_4_gib_without_scanning(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", "content")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        offset = read_directory(file)["far"].locate(file)
        assert offset > 5 << 30 and file.read_at(7, offset) == b"content"


def test_reads_third_party_packages_and_isolates_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
    packages = {
        "good 100%": make_third_party_archive(),
        "cut": make_third_party_archive()[:-90],
        "packed": make_third_party_archive(8),
    }
    for name, content in packages.items():
        (tmp_path / f"{name}.wacz").write_bytes(content)
    index_df = read_indexes(list_packages(spark, str(tmp_path)))
    records = read_records(index_df).collect()
    assert sorted(record.payload for record in records if not record.error) == [
        b"first",
        b"last",
    ]
    errors = " ".join(record.error for record in records if record.error)
    assert [
        errors.count(message)
        for message in ("its digest", "central directory", "not a stored member")
    ] == [1, 1, 3]
    assert_rows_equal(
        read_records(index_df.filter("url = 'urn:2'")).select("payload"), [(b"last",)]
    )
