"""Access to the raw input folder that every job reads from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.functions.paths import escape_name, split_path, decode_path
from reelmart.operators.skew import repartition_small_scan
from reelmart.sources import csv_files, files, schemas
from reelmart.storage import filesystem
from reelmart.storage.scratch import materialize, new_temporary_path


class Exports:
    """Reader for the raw tables in one folder, each stored as a file or folder named ``<table>.parquet``.

    Metadata, ratings, keywords and credits may instead be CSV with a header, named ``<feed>.csv``; ratings then have
    no ``export_date``. Small CSV deliveries are stored as files in ``landing/<feed>/`` or packed as rows of the
    ``landing_files`` table. DataFrames passed by table name override the tables in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame):
        self.spark = spark
        self.folder = folder
        self._tables = tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def parquet_path(self, table: str) -> str:
        """Return the table's Parquet path, whether or not it exists."""
        return f"{self.folder}/{table}.parquet"

    def location(self, table: str) -> str:
        """Return the table's input path, preferring Parquet and falling back to its CSV export."""
        path = self.parquet_path(table)
        feed = schemas.TABLE_FEEDS.get(table)
        csv_path = f"{self.folder}/{feed}.csv"
        only_csv = (
            feed
            and not filesystem.exists(self.spark, path)
            and filesystem.exists(self.spark, csv_path)
        )
        return csv_path if only_csv else path

    def images(self, table: str) -> DataFrame:
        """Read an image table partitioned across all cores, since decoding is expensive relative to input size."""
        return repartition_small_scan(self[table])

    def delivery_paths(self, feed: str) -> DataFrame:
        """Return the ``file_path`` of each of the feed's deliveries, including empty files."""
        if folder := self.loose_deliveries(feed):
            file_path = decode_path(split_path(col("path")))
            return files.list_files(self.spark, folder).select(
                file_path.alias("file_path")
            )
        return self.packed_deliveries(feed).select("file_path")

    def delivery_lines(
        self, feed: str, skip_repeated_headers: bool = False
    ) -> DataFrame:
        """Read a single-line CSV feed as in ``read_lines``. Packed deliveries are split without unpacking to disk."""
        if folder := self.loose_deliveries(feed):
            return csv_files.read_lines(self.spark, folder, skip_repeated_headers)
        return csv_files.split_lines(
            self.packed_deliveries(feed), skip_repeated_headers
        )

    def delivery_folder(self, feed: str) -> str:
        """Return the folder of the feed's deliveries, first unpacking packed ones to a temporary path."""
        if folder := self.loose_deliveries(feed):
            return folder
        unpack_landing_files(
            self.packed_deliveries(feed), folder := new_temporary_path(self.spark)
        )
        return folder

    def packed_deliveries(self, feed: str) -> DataFrame:
        """Return ``file_path`` and ``csv_text`` for the feed's rows in ``landing_files``."""
        return (
            self["landing_files"]
            .filter(col("feed") == feed)
            .select("file_path", "csv_text")
        )

    def loose_deliveries(self, feed: str) -> str | None:
        """Return the feed's landing folder, or ``None`` if it does not exist."""
        folder = f"{self.folder}/landing/{feed}"
        return folder if filesystem.is_folder(self.spark, folder) else None

    def _read(self, table: str) -> DataFrame:
        path = self.location(table)
        if path != self.parquet_path(table):
            return self._read_csv(
                path,
                schemas.TABLE_FEEDS[table],
                StructType.fromDDL(schemas.TABLE_SCHEMAS[table]),
            )
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(path)

    def _read_csv(self, path: str, feed: str, schema: StructType) -> DataFrame:
        """Read a full CSV export, taking the field order from its header and dropping fields not in ``schema``."""
        header = (
            self.spark.read.options(**csv_files.DIALECT, header=True).csv(path).columns
        )
        if missing := sorted(set(schemas.FEED_FIELDS[feed]) - set(header)):
            raise ValueError(f"{path} lacks the fields {missing}")
        columns = [schemas.FIELD_COLUMNS.get(field, field) for field in header]
        if feed in schemas.MULTI_LINE_FEEDS:
            # Jobs scan these exports several times and multi-line CSV is not splittable, so parse it only once.
            records = csv_files.read_records(self.spark, path, columns)
            return materialize(records).select(*schema.names)
        read_fields = [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in columns
        ]
        reader = self.spark.read.schema(StructType(read_fields)).options(
            **csv_files.DIALECT, header=True
        )
        return reader.csv(path).to(schema)


def unpack_landing_files(deliveries: DataFrame, folder: str) -> None:
    """Write packed deliveries to the folder as files, byte for byte."""
    content = col("csv_text").cast("binary").alias("content")
    files.write_files(
        deliveries.select(escape_name("file_path").alias("path"), content), folder
    )
