"""Tests that table writes are atomic, batches are idempotent and cleanup never deletes another writer's files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from getsuji.operators.merge import ChangeLog, append_new_rows, covering_ranges, upsert
from getsuji.sources.scratch import (
    CHECKPOINT_DIR,
    materialise,
    scratch_path,
    temporary_scratch,
)
from getsuji.sources.warehouse import BatchId, Warehouse
from tests.comparison import assert_rows_equal


def ids(df):
    return sorted(row.id for row in df.collect())


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location.path)


def test_replace_and_append_preserve_reader_snapshots(spark, warehouse):
    table = warehouse.table("t")
    reader_table = reopen_warehouse(warehouse).table("t")
    assert not reader_table.exists()
    snapshot_df = table.replace(spark.range(2)).read()
    table.replace(snapshot_df.withColumn("id", col("id") + 5)).append(spark.range(1))
    assert (ids(snapshot_df), ids(reader_table.read())) == ([0, 1], [0, 5, 6])
    assert (ids(table.read_before_last_write()), ids(table.read_last_write())) == (
        [5, 6],
        [0],
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(2))
    failing_col = when(col("id") < 90, 1).otherwise(raise_error("halfway"))
    with pytest.raises(Exception, match="halfway"):
        table.replace(spark.range(100).withColumn("id", failing_col))
    assert ids(reopen_warehouse(warehouse).table("t").read()) == [0, 1]


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, warehouse, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        reopen_warehouse(warehouse).table("t").append(spark.range(1))
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        warehouse.table("t").append(spark.range(5, 7))
    assert ids(warehouse.table("t").read()) == [0]


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(2))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(spark.range(2).toDF("other"))


def test_append_is_idempotent_per_batch(spark, warehouse):
    for job, batch_number in [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 0)]:
        reopen_warehouse(warehouse).table("t").append(
            spark.range(1), BatchId(job, batch_number)
        )
    assert ids(warehouse.table("t").read()) == [0, 0, 0]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    df = spark.createDataFrame(
        [(1, "a/b"), (2, "c"), (3, None), (4, "d")], "id int, part string"
    )
    table = warehouse.table("t", partition_by="part").replace(df)
    original_files = table.read({"c"}).inputFiles()
    table.replace_partitions(
        df.where("id = 1"), table.partitions_of(df.where("id <> 2"))
    )
    assert ids(table.read()) == [1, 2]
    assert table.read({"c"}).inputFiles() == original_files


def test_drop_deletes_only_files_written_by_current_process(spark, warehouse):
    (other_writer_dir,) = (
        reopen_warehouse(warehouse).table("t").replace(spark.range(1)).folders()
    )
    table = warehouse.table("t")
    (current_writer_dir,) = table.replace(spark.range(2)).folders()
    table.drop()
    table.drop()
    assert not table.exists() and not Path(current_writer_dir).exists()
    assert warehouse.obsolete_folders() == [other_writer_dir]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_distribute_completes_partially_committed_batch(spark, warehouse):
    df = spark.range(4).withColumn("note", lit("x"))
    batch_id = BatchId("job", 0)
    target_col = when(col("id") < 1, "low").otherwise("high")
    columns_by_table = {"low": ["id"], "high": ["note", "id"], "no": ["id"]}
    warehouse.table("low").append(spark.range(1), batch_id)
    for _ in range(2):
        warehouse.distribute(
            df, target_col, columns_by_table, append=True, batch=batch_id
        )
    assert_rows_equal(warehouse.table("high").read(), [("x", 1), ("x", 2), ("x", 3)])
    assert (ids(warehouse.table("low").read()), ids(warehouse.table("no").read())) == (
        [0],
        [],
    )


def test_upsert_inserts_updates_and_deletes(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    schema = "id int, part int, size int"
    for changes in (
        [(1, 1, 5), (2, 1, 5), (3, 2, 5), (4, 3, 5)],
        [(1, 1, 6), (3, 2, 0), (5, 4, 7)],
    ):
        upsert(
            table, spark.createDataFrame(changes, schema), ["id"], keep=col("size") > 0
        )
    assert_rows_equal(table.read(), [(1, 1, 6), (2, 1, 5), (4, 3, 5), (5, 4, 7)])


def test_append_new_rows_returns_only_new_ids(spark, warehouse):
    table = warehouse.table("t")
    assert ids(append_new_rows(table, spark.range(3).union(spark.range(3)), "id")) == [
        0,
        1,
        2,
    ]
    assert ids(append_new_rows(table, spark.range(2, 5), "id")) == [3, 4]
    assert ids(append_new_rows(table, spark.range(0), "id")) == []


def test_covering_ranges_puts_outlier_id_in_separate_range(spark):
    df = spark.range(3, 4).union(spark.range(9000, 9005))
    assert sorted(covering_ranges(df, col("id"))) == [(3, 3), (9000, 9004)]


def test_view_reflects_writes_from_any_process(spark, warehouse):
    warehouse.table("t", partition_by="id").replace(spark.range(3)).expose(
        "default.numbers"
    )
    table = reopen_warehouse(warehouse).table("t")
    table.append(spark.range(1))
    assert ids(spark.sql("SELECT * FROM numbers")) == [0, 0, 1, 2]
    table.drop()
    assert (
        spark.table("numbers").dtypes == [("id", "bigint")]
        and spark.table("numbers").isEmpty()
    )
    table.replace(spark.range(7, 8))
    assert ids(spark.table("numbers")) == [7]


def test_cleanup_deletes_only_replaced_versions_written_by_current_process(
    spark, warehouse
):
    (other_writer_dir,) = (
        reopen_warehouse(warehouse).table("t").replace(spark.range(1)).folders()
    )
    for row_count in range(1, 6):
        warehouse.table("t", partition_by="id").replace(spark.range(row_count))
    assert len((warehouse.location / "data").names()) == 3
    warehouse.table("t").free_replaced()
    assert (
        warehouse.obsolete_folders() == [other_writer_dir]
        and len(ids(warehouse.table("t").read())) == 5
    )


def test_repeated_appends_are_compacted(spark, warehouse):
    table = warehouse.table("t")
    for i in range(70):
        table.append(spark.range(i, i + 1, numPartitions=1), BatchId("job", i))
    assert ids(table.read()) == list(range(70)) and ids(table.read_last_write()) == [69]
    assert len(table.folders()) == 7 and len(warehouse.obsolete_folders()) < 16


def test_change_log_keeps_one_row_per_key_across_compactions(spark, warehouse):
    change_log = ChangeLog(
        warehouse.table("t"), lambda df: df.groupBy("key").agg(F.max("id").alias("id"))
    )
    for i in range(10):
        change_log.add(spark.range(i, i + 1).withColumn("key", col("id") % 3))
    assert ids(change_log.read()) == [7, 8, 9] and ids(change_log.table.read()) == [
        5,
        6,
        7,
        8,
        9,
    ]
    change_log.compact()
    assert ids(change_log.table.read()) == [7, 8, 9]


def test_temporary_scratch_removes_only_directories_created_in_its_scope(spark):
    outer_df = materialise(spark.range(1))
    with temporary_scratch():
        spark.range(1).write.parquet(inner_path := scratch_path(spark, "rows"))
    assert not Path(inner_path).exists() and ids(outer_df) == [0]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path
        for path in materialise(spark.range(9)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
