"""Write web pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads.

Each package contains one WARC file, a CDXJ index, a page list and a manifest. The WARC file is stored without ZIP
compression to allow random access to its records. Each task streams its own packages to shared storage.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
)

from reelmart.arguments import require_at_least
from reelmart.llm.batches import slice_by_bytes, text_bytes
from reelmart.llm.warc import format_record, payload_digest
from reelmart.operators.skew import skew_join
from reelmart.sources.files import resolve_filesystem
from reelmart.storage import filesystem
from reelmart.storage.scratch import Scratch

CATALOGUE = "catalogue"
_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 0,
    package_bytes: int = 256 << 20,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to packages of roughly ``package_bytes`` each.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least ``revisit_bytes``
    are deduplicated: the row with the highest ``page_id`` (null is lowest), then ``url``, becomes the response record
    and the others become revisits of it. Duplicate rows produce duplicate records. Invalid URL characters are
    percent-encoded, and a null or empty URL becomes ``about:blank``. Records are timestamped with ``captured_at``,
    which defaults to the current time.

    Each task attempt writes to unique file names, and Spark commits the list of completed packages to the folder's
    ``catalogue`` table. Readers use that table, so orphaned files from a lost executor are never read.
    """
    require_at_least(1, package_bytes=package_bytes)
    folder = filesystem.qualify_path(pages.sparkSession, folder)
    captured_at = (captured_at or datetime.now()).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        rows = (
            row
            for batch in batches
            for chunk in slice_by_bytes(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as file:
                record_count = _write_package(
                    file, chain([first_row], rows), captured_at, package_bytes
                )
            yield pa.record_batch({"name": [name], "records": [record_count]})

    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank"))
    page = struct(col("page_id").cast("bigint").alias("page_id"), url.alias("url"))
    captures = pages.select(page.alias("page"), text_bytes("html").alias("payload"))
    captures = captures.withColumn("content", sha2("payload", 256))
    by_content = captures.filter(length("payload") >= revisit_bytes).groupBy("content")
    duplicates = by_content.agg(
        F.max("page").alias("original"), count("*").alias("rows")
    ).filter(col("rows") > 1)
    filesystem.make_folder(pages.sparkSession, folder)
    with Scratch(pages.sparkSession) as scratch:
        records = skew_join(
            captures, scratch.materialize(duplicates.drop("rows")), "content", "left"
        )
        filesystem.create_writer(
            records.mapInArrow(write_partition, "name string, records bigint")
        ).parquet(f"{folder}/{CATALOGUE}")


def _write_package(
    file: pa.NativeFile, rows: Iterator[dict], captured_at: datetime, size: int
) -> int:
    """Write records until ``rows`` is exhausted or the WARC file reaches ``size`` bytes. Return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    offset = 0
    warc_hash = hashlib.sha256()
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    with zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for row in rows:
                record, entry = _build_record(row, date)
                warc.write(record)
                warc_hash.update(record)
                entry |= {
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}"
                )
                page_lines.append(json.dumps({"url": entry["url"], "ts": date}))
                offset += len(record)
                if offset >= size:
                    break
        resources = [
            _build_resource_entry(
                f"archive/{_WARC_NAME}", warc_hash.hexdigest(), offset
            )
        ]
        for path, lines in {
            "indexes/index.cdxj": sorted(index_lines),
            "pages/pages.jsonl": page_lines,
        }.items():
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(path, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _build_resource_entry(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_record(row: dict, date: str) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a row."""
    page = row["page"]
    original = row["original"] or row["page"]
    payload = row["payload"]
    is_revisit = original != page

    def make_record_id(target_page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([target_page, row['content'], date])).urn}>"

    url = quote(page["url"], _URI_SAFE_CHARACTERS)
    digest = f"sha1:{payload_digest(payload)}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARACTERS),
            "WARC-Refers-To-Date": date,
        }
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
    }
    return format_record(headers, len(payload), b"" if is_revisit else payload), entry


def _surt_key(url: str) -> str:
    """Return the URL's SURT sort key: lowercased, without scheme or fragment, and with the host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
