"""Shared test helpers for writing small raw tables and comparing results."""

import json
import math
import os
import tempfile
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.statements import load_statement
from reelmart.sources.schemas import TABLE_SCHEMAS
from tests import pictures

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_supplied_data_dir(scale: str) -> str:
    """Return the directory of the supplied test dataset for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a raw table."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def write_rows(path: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows of a raw table to a single Parquet file, filling missing columns with null."""
    fields = (
        field.replace("`", "").split() for field in TABLE_SCHEMAS[table].split(", ")
    )
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every raw table to an input directory; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


@cache
def readable_images(folder: str, table: str) -> dict:
    """Return the pixels of each decodable image, keyed by the table's first column."""
    decoded = {
        next(iter(row.values())): pictures.decode(row["image_bytes"])
        for row in read_rows(folder, table)
    }
    return {key: pixels for key, pixels in decoded.items() if pixels is not None}


@cache
def stated(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(load_statement(name)))


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(normalize_timestamp, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def get_labels_with_poster_urls(folder: str) -> list[tuple]:
    """Return the genre, short IMDb ID, split and poster URL (or ``None``) for each label."""
    poster_urls = {
        imdb_id: url
        for imdb_id, url, _ in to_row_tuples(stated("current_covers", folder))
    }
    labels = to_row_tuples(stated("split_labels", folder))
    return [
        (genre, imdb_id, split, poster_urls.get(imdb_id))
        for genre, imdb_id, _, _, split in labels
    ]


def local_path(location: str) -> Path:
    """Convert a file location reported by Spark to a local path."""
    return Path(location.removeprefix("file:"))


def capture_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run the action and return the Spark event log entries it produces."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "tasks").read_text().splitlines()
        ]


def count_shuffled_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the number of shuffle records written by each task."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return [
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    ]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows its tasks read from files."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted(
        to_row_tuples(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, name: str, folder: str) -> None:
    """Assert that the result's column names and rows match the named reference SQL statement."""
    expected = stated(name, folder)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(to_row_tuples(result), to_row_tuples(expected))
