from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.storage.keyed_table import BUCKETS_SETTING, DELETED_COLUMN, KeyedTable
from reelmart.storage.scratch import Scratch, materialize, get_checkpoint_root
from reelmart.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, local_path

SCHEMA = "key string, amount bigint"


def folders_read(df) -> set[str]:
    return {"/".join(file.split("/")[-4:-1]) for file in df.inputFiles()}


@pytest.fixture
def table(warehouse):
    return KeyedTable(warehouse, "Amounts", SCHEMA, ["key"], compact_every=3)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        str(local_path(get_checkpoint_root(spark))) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(fake_spark)


def test_overwrite_and_append_work_with_or_without_catalog_entry(spark, warehouse):
    assert not warehouse.has("Numbers")
    warehouse.write("Numbers", spark.range(5))
    warehouse.write("Numbers", spark.range(2))
    warehouse.append("Numbers", spark.range(7, 8))
    assert_rows_equal(spark.table(warehouse.table_name("Numbers")), [(0,), (1,), (7,)])
    unregistered_warehouse = Warehouse(spark, warehouse.location, "elsewhere")
    assert unregistered_warehouse.append("Numbers", spark.range(1)).count() == 4
    assert unregistered_warehouse.write("Numbers", spark.range(1)).count() == 1


def test_missing_success_marker_does_not_cause_data_loss(spark, warehouse):
    df = spark.range(100).withColumn("part", lit(0))
    warehouse.write("Numbers", df)
    warehouse.write("Parts", df, partition_by=["part"])
    for table_name in ("Numbers", "Parts"):
        local_path(warehouse.path(f"{table_name}/_SUCCESS")).unlink()
    assert warehouse.append("Numbers", df.limit(1)).count() == 101
    assert warehouse.replace_partition("Parts", df.limit(1), "part", 1).count() == 101


def test_scratch_retains_only_latest_state_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.replace(spark.range(3))
        second_df = scratch.replace(first_df.union(first_df))
        files = [local_path(df.inputFiles()[0]) for df in (first_df, second_df)]
        assert second_df.count() == 6 and [file.exists() for file in files] == [
            False,
            True,
        ]
    assert not files[1].exists()


def test_replace_partition_can_add_and_truncate_partitions(spark, warehouse):
    df = spark.range(6).withColumn("part", (col("id") % 3).cast("int"))
    warehouse.replace_partition("Parts", df.filter("part = 0"), "part", 0)
    assert (
        warehouse.replace_partition("Parts", df.filter("part = 1"), "part", 1).count()
        == 4
    )
    assert_rows_equal(
        warehouse.replace_partition("Parts", df.limit(0), "part", 0), [(1, 1), (4, 1)]
    )


def test_writes_are_independent_of_cluster_defaults(spark, warehouse, table, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    for partition_value in (0, 1):
        warehouse.write(
            "Parts",
            spark.range(1).withColumn("part", lit(partition_value)),
            partition_by=["part"],
        )
    assert (
        warehouse.has("Parts")
        and spark.read.parquet(warehouse.path("Parts")).count() == 1
    )
    table.upsert(0, spark.createDataFrame([("a", 1)], SCHEMA))
    assert table.batches() == [0]


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, warehouse, table):
    assert table.read().count() == spark.table(table.catalog_name).count() == 0
    table.upsert(0, spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    changes = [("a", None, False), ("b", 2, True), ("d", 4, False)]
    table.upsert(
        1, spark.createDataFrame(changes, f"{SCHEMA}, {DELETED_COLUMN} boolean")
    )
    for current_df in (
        table.read(),
        spark.sql(f"SELECT * FROM {warehouse.database}.Amounts"),
    ):
        assert_rows_equal(current_df, [("a", None), ("c", 3), ("d", 4)])
    assert_rows_equal(
        table.read(before=1, matching=spark.createDataFrame([("b",)], "key string")),
        [("b", 2)],
    )
    with pytest.raises(ValueError, match="older"):
        table.upsert(0, table.read())


def test_replayed_batches_are_idempotent_across_compaction(spark, warehouse, table):
    for batch_id in (0, 0, 1, 2, 3, 3, 4):
        table.add(
            batch_id,
            spark.createDataFrame([("all", 1), (f"only {batch_id}", 1)], SCHEMA),
        )
    assert_rows_equal(
        table.read(), [("all", 5), *[(f"only {batch_id}", 1) for batch_id in range(5)]]
    )
    assert {folder.rpartition("/")[0] for folder in folders_read(table.read())} == {
        "snapshots/3",
        "changes/4",
    }


def test_merge_rules_apply_across_replay_compaction_and_reopen(spark, warehouse, table):
    table.upsert(0, spark.createDataFrame([("all", 1), (None, 1)], SCHEMA))
    table_with_rules = KeyedTable(
        warehouse,
        "Amounts",
        SCHEMA,
        ["key"],
        compact_every=2,
        rules={"amount": "sum(amount)"},
    )
    for batch_id in (1, 2, 2, 3):
        table_with_rules.merge(
            batch_id,
            spark.createDataFrame(
                [("all", 1), (None, batch_id), ("unknown", None)], SCHEMA
            ),
        )
    reopened_table = KeyedTable(warehouse, "Amounts", SCHEMA, ["key"])
    for current_df in (
        table_with_rules.read(),
        reopened_table.read(),
        spark.table(reopened_table.catalog_name),
    ):
        assert_rows_equal(current_df, [("all", 4), (None, 7), ("unknown", None)])
    assert {
        folder.rpartition("/")[0] for folder in folders_read(table_with_rules.read())
    } == {"snapshots/2", "changes/3"}
    with pytest.raises(ValueError, match="no deletions"):
        reopened_table.upsert(
            4, table_with_rules.read().withColumn(DELETED_COLUMN, lit(True))
        )
    with pytest.raises(ValueError, match="own rules"):
        reopened_table.merge(4, table_with_rules.read(), amount=F.max("amount"))


def test_reads_and_compaction_prune_unaffected_month_partitions(spark, warehouse):
    schema = "day date, amount bigint"
    days = [date(2020, month, 5) for month in (1, 2, 3)]
    table = KeyedTable(warehouse, "Days", schema, ["day"], 1)
    table.upsert(1, spark.createDataFrame([(day, 1) for day in days], schema))
    table.upsert(
        2,
        spark.createDataFrame(
            [(days[1], 7, False), (days[2], 1, True)],
            f"{schema}, {DELETED_COLUMN} boolean",
        ),
    )
    assert_rows_equal(spark.table(table.catalog_name), [(days[0], 1), (days[1], 7)])
    assert "snapshots/1/_part=2020-1" in folders_read(table.read())
    single_day_df = table.read(matching=spark.createDataFrame([days[1:2]], "day date"))
    assert folders_read(single_day_df) == {"snapshots/2/_part=2020-2"}


def test_key_lookup_prunes_buckets_after_bucket_count_config_changes(
    spark, warehouse, table, settings
):
    table.upsert(0, spark.range(50).selectExpr("string(id) AS key", "id AS amount"))
    settings({BUCKETS_SETTING: 97})
    matched_df = KeyedTable(warehouse, "Amounts", SCHEMA, ["key"]).read(
        matching=spark.sql("SELECT '7' AS key")
    )
    assert_rows_equal(matched_df, [("7", 7)])
    assert len(folders_read(matched_df)) == 1 < len(folders_read(table.read()))


def test_failed_batch_leaves_table_unchanged(spark, table):
    table.upsert(0, spark.createDataFrame([("a", 1)], SCHEMA))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('lost'), id) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(1, failing_df)
    assert table.next_batch() == 1
    assert_rows_equal(table.read(), [("a", 1)])
