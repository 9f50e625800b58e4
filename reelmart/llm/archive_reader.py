"""Read ZIP-packaged web archives (WACZ) without extracting them.

``read_indexes`` parses each package's central directory and loads its CDXJ indexes into a DataFrame of byte ranges.
Filter it as needed; ``read_records`` then repartitions it and fetches only those ranges, so a single large package
can be read by many tasks in parallel.

Corruption is isolated: an unreadable package or record produces a row with an ``error``. Storage errors fail the
task instead, so that Spark retries it.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.archive_writer import CATALOGUE
from reelmart.llm.warc import parse_record, payload_digest
from reelmart.llm.zip_directory import read_directory
from reelmart.operators.skew import get_shuffle_partitions, skew_join
from reelmart.sources.files import resolve_filesystem
from reelmart.storage import filesystem
from reelmart.storage.scratch import materialize

_ENTRY_SCHEMA = "package string, offset bigint, length bigint, url string, mime string, error string"
_RECORD_SCHEMA = """
    package string, offset bigint, record_id string, record_type string, url string, date string, page_id string,
    refers_to string, payload_digest string, payload binary, error string
"""
_INDEX_NAME_PATTERN = r"indexes/.*\.cdxj?(\.gz)?"
_CORRUPTION_ERRORS = (
    ValueError,
    KeyError,
    TypeError,
    OverflowError,
    EOFError,
    zlib.error,
    gzip.BadGzipFile,
)
# Limits for coalescing nearby records into one range read: bytes per read, and bytes between records.
_FETCH_BYTES, _GAP_BYTES = 1 << 20, 1 << 14
_BATCH_ROWS = 10_000


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's catalogue, falling back to a recursive scan for ``.wacz`` files."""
    if filesystem.exists(spark, f"{folder}/{CATALOGUE}"):
        package_path = concat(lit(f"{filesystem.qualify_path(spark, folder)}/"), "name")
        return spark.read.parquet(f"{folder}/{CATALOGUE}").select(
            package_path.alias("package")
        )
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.wacz"
    )
    return files.select(col("path").alias("package"))


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``package``, ``offset`` and ``length`` in that file, ``url`` and ``mime``."""
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["package"].to_pylist()
            for entry in _read_index_entries(path)
        )
        while rows := list(islice(entries, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages))
        .mapInArrow(read_partition, _ENTRY_SCHEMA)
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read each indexed record's ``record_id``, ``record_type``, ``url``, ``date``, ``page_id`` and ``payload``.

    ``payload_digest`` is computed from the payload and validated against the declared SHA-1. Revisit records have no
    payload; they carry the declared digest, and ``refers_to`` is the ID of the record that holds the payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("package"),
        ):
            with _open_package(package) as file:
                for group in _coalesce_reads(rows):
                    start, stop = group[0]["offset"], max(
                        entry["offset"] + entry["length"] for entry in group
                    )
                    data = memoryview(file.read_at(stop - start, start))
                    records = [
                        _build_record_row(entry, data[entry["offset"] - start :])
                        for entry in group
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    entries = materialize(entries.select("package", "offset", "length", "url", "error"))
    valid_entries = entries.where(col("error").isNull())
    error_entries = entries.where(col("error").isNotNull())
    partitioned = valid_entries.repartitionByRange(
        get_shuffle_partitions(valid_entries), "package", "offset"
    )
    records = partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
    return records.unionByName(error_entries.drop("length"), allowMissingColumns=True)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if there is none."""
    records = materialize(records.drop("original"))
    revisits = records.where(col("refers_to").isNotNull())
    non_revisits = records.where(col("refers_to").isNull())
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        skew_join(revisits, referenced, "refers_to", "left"), allowMissingColumns=True
    )


def _open_package(package: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(package)
    return fs.open_input_file(path)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        try:
            members = read_directory(file)
            indexes = [
                member
                for name, member in members.items()
                if re.fullmatch(_INDEX_NAME_PATTERN, name)
            ]
            if not indexes:
                raise ValueError("the package has no index")
            archives = {
                name.removeprefix("archive/"): (member.locate(file), member.size)
                for name, member in members.items()
                if name.startswith("archive/") and member.is_stored
            }
            for index in indexes:
                chunks = (
                    _gunzip(index.stream(file))
                    if index.name.endswith(".gz")
                    else index.stream(file)
                )
                lines = (
                    line
                    for line in _iter_lines(chunks)
                    if line.strip() and not line.startswith((b"!", b"@"))
                )
                yield from (
                    {"package": package, **_parse_index_entry(line, archives)}
                    for line in lines
                )
        except _CORRUPTION_ERRORS as exc:
            yield {"package": package, "error": repr(exc)}


def _parse_index_entry(line: bytes, archives: dict[str, tuple[int, int]]) -> dict:
    try:
        _, _, json_block = line.split(b" ", 2)
        fields = json.loads(json_block)
        if fields["filename"] not in archives:
            raise ValueError(f"{fields['filename']} is not a stored member")
        (start, size), offset, length = (
            archives[fields["filename"]],
            int(fields["offset"]),
            int(fields["length"]),
        )
        if not 0 <= offset < offset + length <= size:
            raise ValueError("the record lies outside its member")
        metadata = {
            name: str(fields[name]) for name in ("url", "mime") if name in fields
        }
        return {"offset": start + offset, "length": length, **metadata}
    except _CORRUPTION_ERRORS as exc:
        return {"error": repr(exc)}


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise EOFError("the index is cut off")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries so that each group takes one range read. Entries must be sorted by offset."""
    group, max_offset = [], 0
    for entry in entries:
        if group and entry["offset"] > max_offset:
            yield group
            group = []
        group.append(entry)
        max_offset = min(
            entry["offset"] + entry["length"] + _GAP_BYTES,
            group[0]["offset"] + _FETCH_BYTES,
        )
    yield group


def _build_record_row(entry: dict, data: memoryview) -> dict:
    try:
        headers, payload = parse_record(bytes(data[: entry["length"]]))
        is_revisit = headers["warc-type"] == "revisit"
        algorithm, _, declared_digest = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        declared_digest = (
            declared_digest
            if algorithm == "SHA1" and len(declared_digest) == 32
            else None
        )
        digest = declared_digest if is_revisit else payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError("the payload does not match its digest")
    except _CORRUPTION_ERRORS as exc:
        return entry | {"error": repr(exc)}
    return entry | {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": headers.get("warc-page-id"),
        "refers_to": headers.get("warc-refers-to") if is_revisit else None,
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
