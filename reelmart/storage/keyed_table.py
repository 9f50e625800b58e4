"""Upserts on plain Parquet, which does not support ``MERGE``."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, month, pmod, xxhash64, year
from pyspark.sql.types import DateType, StructType

from reelmart.storage import filesystem
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Warehouse

DELETED_COLUMN = "_deleted"
_BATCH, _PART = "_batch", "_part"
# Session config for the number of hash buckets in a new table. The count is fixed when the table is created.
BUCKETS_SETTING = "spark.reelmart.table.buckets"

# Maps each partition to its data folders.
_Folders = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch writes only its changed rows to a separate folder, and reads return the latest row per key.
    Uncommitted folders are ignored and a retried batch overwrites its earlier output, so a job can safely restart
    at any point. Rows are partitioned by the first key column: by month if it is a date, otherwise by hash. Every
    ``compact_every`` batches, the changed partitions are compacted into a snapshot from which later reads start.

    Opening the table registers a catalog view of its current rows under the table's name.
    ``view`` is the view's query, which refers to those rows as ``stored``.

    ``rules`` maps each value column to a SQL aggregate that reads and compaction use to merge a key's rows instead of
    taking the latest. Batches can then be merged without reading the table. The aggregates must be commutative and
    associative, like ``max``. Rules are persisted with the table, and tables with rules do not support deletes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        view: str = "SELECT * FROM stored",
        rules: Mapping[str, str] | None = None,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = name
        self._folder = warehouse.path(name)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {DELETED_COLUMN} boolean, {_BATCH} bigint"
        self._keys = list(keys)
        self._values = [column for column in self._schema.names if column not in keys]
        self._compact_every = compact_every
        self._view = view
        self._buckets, self._rules = self._stored_buckets(), self._stored_rules(rules)
        self.catalog_name = warehouse.table_name(name)
        self.publish()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._finished("changes")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were ``before`` the given batch.

        ``matching`` holds the keys to look up and must include the first key column. It is used to prune partitions
        and to filter rows before their versions are merged.
        """
        folders = self._live_folders(before)
        if matching is not None and folders:
            target_partitions = {
                f"{_PART}={part}"
                for (part,) in matching.select(self._partition()).distinct().collect()
            }
            folders = {
                part: folders[part] for part in target_partitions & folders.keys()
            }
        return (
            self._latest(folders, matching)
            .filter(~col(DELETED_COLUMN))
            .select(*self._schema.names)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a committed batch, including the ``DELETED_COLUMN`` flag."""
        return self._latest(self._written("changes", batch_id)).drop(_BATCH)

    def start(self, rows: DataFrame) -> None:
        """Write the initial rows as batch 0, unless the table already has a committed batch."""
        if not self.batches():
            self.upsert(0, rows)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert or replace rows, which must be unique by key. Delete keys whose ``DELETED_COLUMN`` is true."""
        if batch_id < self.next_batch() - 1:
            raise ValueError(
                f"batch {batch_id} is older than the last batch in {self._folder}"
            )
        if self._rules and DELETED_COLUMN in rows.columns:
            raise ValueError(
                f"{self._folder} combines rows by rules and takes no deletions"
            )
        changes_df = rows.select(
            *[col(field.name).cast(field.dataType) for field in self._schema],
            (
                col(DELETED_COLUMN)
                if DELETED_COLUMN in rows.columns
                else lit(False).alias(DELETED_COLUMN)
            ),
            lit(batch_id).cast("bigint").alias(_BATCH),
        )
        self._write("changes", batch_id, changes_df)
        last_snapshot_id = max(self._finished("snapshots", batch_id), default=0)
        if batch_id - last_snapshot_id >= self._compact_every:
            self._compact(batch_id, last_snapshot_id)
        self.publish()

    def merge(self, batch_id: int, rows: DataFrame, **aggregations: Column) -> None:
        """Upsert rows (unique by key), merging each with the existing row using one aggregate per value column.

        A table with ``rules`` already defines its aggregates and applies them on read.
        """
        if self._rules and aggregations:
            raise ValueError(f"{self._folder} combines rows by its own rules")
        with Scratch(self._spark) as scratch:
            if not self._rules and self._finished("changes", batch_id):
                rows = scratch.materialize(rows)
                combined_df = self.read(
                    before=batch_id, matching=rows.select(*self._keys)
                ).unionByName(rows)
                rows = combined_df.groupBy(*self._keys).agg(
                    *(aggregations[name].alias(name) for name in self._values)
                )
            self.upsert(batch_id, rows)

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add the increments, which must be unique by key, to the values stored before this batch."""
        self.merge(batch_id, increments, **{name: F.sum(name) for name in self._values})

    def publish(self, before: int | None = None) -> None:
        """Update the catalog view to show the current rows, or the rows as they were ``before`` the given batch."""
        self._warehouse.create_view(self._name, self.query(before))

    def query(self, before: int | None = None) -> str:
        """Build the SQL query for the catalog view."""
        if folders := [
            folder
            for part_folders in self._live_folders(before).values()
            for folder in part_folders
        ]:
            path_glob = f"{self._folder}/{{{','.join(folders)}}}".replace("`", "``")
            columns = ", ".join([*self._keys, *map(self._resolved, self._values)])
            group_by_clause = f"GROUP BY {', '.join(self._keys)} HAVING NOT max_by({DELETED_COLUMN}, {_BATCH})"
            stored_sql = (
                f"SELECT {columns} FROM parquet.`{path_glob}` {group_by_clause}"
            )
        else:
            columns = ", ".join(
                f"NULL::{field.dataType.simpleString()} AS {field.name}"
                for field in self._schema
            )
            stored_sql = f"SELECT {columns} WHERE false"
        return f"WITH stored AS ({stored_sql}) {self._view}"

    def _stored_buckets(self) -> int:
        """Load or initialize the bucket count. The default is one per core, capped to keep file listing fast."""
        path = f"{self._folder}/_buckets"
        if not filesystem.exists(self._spark, path) or not filesystem.get_total_bytes(
            self._spark, path
        ):
            default_buckets = min(self._spark.sparkContext.defaultParallelism, 256)
            filesystem.write_text(
                self._spark,
                path,
                self._spark.conf.get(BUCKETS_SETTING, str(default_buckets)),
            )
        return int(filesystem.read_text(self._spark, path))

    def _stored_rules(self, rules: Mapping[str, str] | None) -> dict[str, str]:
        """Load or initialize the merge rules, which are stored with the data so that all readers get the same rows."""
        path = f"{self._folder}/_rules"
        if not filesystem.exists(self._spark, path) or not filesystem.get_total_bytes(
            self._spark, path
        ):
            if not rules:
                return {}
            filesystem.write_text(
                self._spark,
                path,
                json.dumps({name: rules[name] for name in self._values}),
            )
        return json.loads(filesystem.read_text(self._spark, path))

    def _resolved(self, column: str) -> str:
        """Return the SQL aggregate that resolves the column's value across a key's stored rows."""
        aggregate = self._rules.get(column, f"max_by({column}, {_BATCH})")
        return f"{aggregate} AS {column}"

    def _partition(self) -> Column:
        field = self._schema[self._keys[0]]
        if isinstance(field.dataType, DateType):
            return concat_ws("-", year(field.name), month(field.name))
        return pmod(xxhash64(col(field.name).cast(field.dataType)), self._buckets)

    def _finished(self, kind: str, before: int | None = None) -> list[int]:
        batch_ids = map(
            int,
            filesystem.list_committed_subfolders(self._spark, f"{self._folder}/{kind}"),
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _written(self, kind: str, batch_id: int) -> _Folders:
        partitions = filesystem.list_matching_names(
            self._spark, f"{self._folder}/{kind}/{batch_id}/{_PART}=*"
        )
        return {part: [f"{kind}/{batch_id}/{part}"] for part in partitions}

    def _live_folders(self, before: int | None) -> _Folders:
        return self._folders_of(
            self._finished("snapshots", before), self._finished("changes", before)
        )

    def _folders_of(self, snapshot_ids: list[int], change_ids: list[int]) -> _Folders:
        """Map each partition to its latest snapshot folder, followed by any later change folders."""
        folders = {
            part: paths
            for batch_id in snapshot_ids
            for part, paths in self._written("snapshots", batch_id).items()
        }
        for batch_id in change_ids:
            if batch_id > max(snapshot_ids, default=-1):
                folders |= {
                    part: folders.get(part, []) + paths
                    for part, paths in self._written("changes", batch_id).items()
                }
        return folders

    def _latest(
        self, folders: _Folders, matching: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder}/{folder}"
            for part_folders in folders.values()
            for folder in part_folders
        ]
        rows = self._spark.read.schema(self._stored_schema).parquet(*paths)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if len(paths) == len(folders):
            return rows
        aggregations = [
            expr(self._resolved(column))
            for column in (*self._values, DELETED_COLUMN, _BATCH)
        ]
        return rows.groupBy(*self._keys).agg(*aggregations)

    def _compact(self, batch_id: int, last_snapshot_id: int) -> None:
        """Snapshot the changed partitions. Recent tombstones are kept so emptied partitions also get a new snapshot."""
        folders = self._folders_of(
            self._finished("snapshots", batch_id), self.batches()
        )
        changed_df = self._latest(
            {
                part: paths
                for part, paths in folders.items()
                if paths[-1].startswith("changes/")
            }
        )
        self._write(
            "snapshots",
            batch_id,
            changed_df.filter(~col(DELETED_COLUMN) | (col(_BATCH) > last_snapshot_id)),
        )

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        rebalanced_df = rows.withColumn(_PART, self._partition()).hint(
            "rebalance", _PART
        )
        filesystem.create_writer(rebalanced_df).parquet(
            f"{self._folder}/{kind}/{batch_id}", "overwrite", _PART
        )
