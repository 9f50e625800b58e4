"""Storage for job output: a folder of Parquet tables registered in one catalog database."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.operators.combine import run_concurrently
from reelmart.storage import filesystem
from reelmart.storage.scratch import new_persistent_path


class Warehouse:
    """Tables stored under ``location``, each in a folder named after the table.

    The files are the source of truth: a session with an empty catalog can read everything an earlier session wrote.
    By default ``database`` is derived from the location, so two warehouses never overwrite each other's tables.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.database = (
            database
            or f"reelmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    @classmethod
    def at(cls, spark: SparkSession, output: Output) -> Warehouse:
        """Resolve a job's ``output`` argument to a warehouse, defaulting to a new one in the checkpoint folder."""
        if isinstance(output, Warehouse):
            return output
        return cls(spark, output or new_persistent_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the folder path for the named table, model or set of files."""
        return f"{self.location}/{name}"

    def table_name(self, name: str) -> str:
        """Return the table's database-qualified catalog name."""
        return f"{self.database}.{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return filesystem.is_committed(self.spark, self.path(name))

    def has_files(self, name: str) -> bool:
        """Return whether the table has data files. A failed append can leave them without the marker ``has`` checks."""
        patterns = (
            f"{self.path(name)}/{partition_glob}[!_.]*.parquet"
            for partition_glob in ("", "*=*/")
        )
        return any(
            filesystem.has_glob_match(self.spark, pattern) for pattern in patterns
        )

    def read(self, name: str) -> DataFrame:
        """Read the table from the catalog, or from its files if it is not registered."""
        if self.spark.catalog.tableExists(self.table_name(name)):
            return self.spark.table(self.table_name(name))
        return self.spark.read.parquet(self.path(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Create or overwrite the table using the given Parquet writer options, and return it."""
        self._create_database()
        filesystem.create_writer(rows).options(**options).saveAsTable(
            self.table_name(name),
            "parquet",
            "overwrite",
            list(partition_by) or None,
            path=self.path(name),
        )
        return self.spark.table(self.table_name(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or overwrite independent tables concurrently, and return them by name."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to the table, creating it if needed, and return it. Existing files are never overwritten."""
        filesystem.create_writer(rows).parquet(self.path(name), "append")
        return self.attach(name, rows.schema)

    def replace_partition(
        self, name: str, rows: DataFrame, column: str, value: int
    ) -> DataFrame:
        """Overwrite one partition, leaving the others untouched, and return the whole table."""
        if not self.has_files(name):
            return self.write(name, rows, [column])
        filesystem.create_writer(rows.drop(column)).parquet(
            f"{self.path(name)}/{column}={value}", "overwrite"
        )
        if self.spark.catalog.tableExists(self.table_name(name)):
            self.spark.catalog.recoverPartitions(self.table_name(name))
            self.spark.catalog.refreshTable(self.table_name(name))
        return self.read(name)

    def attach(self, name: str, schema: StructType) -> DataFrame:
        """Register or refresh an unpartitioned catalog table over its current files, and return it."""
        catalog = self.spark.catalog
        table = self.table_name(name)
        if catalog.tableExists(table):
            catalog.refreshTable(table)
        else:
            self._create_database()
            catalog.createTable(table, self.path(name), "parquet", schema.toNullable())
        return self.spark.table(table)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view in the warehouse's database."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {query}")

    def _create_database(self) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, self.location],
        )


Output = Warehouse | str | None
