"""Incremental upserts and streaming jobs match a full rebuild, regardless of batch boundaries and failures."""

import os
import time
from datetime import UTC, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import month, spark_partition_id

from getsuji.plans.facts import get_current_facts, get_cell_records
from getsuji.plans.history import upserts
from getsuji.sources.archive import read_table, stream_table
from getsuji.sources.filesystem import HadoopPath
from getsuji.sources.warehouse import Warehouse
from getsuji.streaming import figures, ingest, mart, monitors
from tests.comparison import assert_matches_reference, assert_rows_equal
from tests.rows import (
    create_arrow_table,
    create_input_df,
    observation,
    make_monthly_series,
)


def stored(table_name):
    return lambda warehouse: warehouse.table(table_name).read()


# Query name -> (input table, streaming job, result reader).
STREAMS = {
    "stream_csv_ingest": (
        "landed_files",
        ingest.maintain_staged,
        stored(ingest.LIVE_STAGED),
    ),
    "stream_mart": ("observations", mart.maintain_mart, stored(mart.LIVE_MART)),
    "stream_category_totals": (
        "observations",
        figures.maintain_category_totals,
        stored(figures.CATEGORY_TOTALS),
    ),
    "stream_revision_alerts": (
        "observations",
        figures.maintain_revision_alerts,
        figures.current_alerts,
    ),
    "stream_provisional_final_pairs": (
        "observations",
        figures.maintain_confirmations,
        figures.provisional_outcomes,
    ),
    "stream_new_labels": (
        "observations",
        monitors.maintain_label_register,
        stored(monitors.LABEL_REGISTER),
    ),
    "stream_daily_load_volume": (
        "observations",
        monitors.maintain_daily_volume,
        stored(monitors.DAILY_VOLUME),
    ),
    "stream_feed_spells": (
        "load_log",
        monitors.maintain_feed_spells,
        stored(monitors.FEED_SPELLS),
    ),
}


def fail_after_commit(patch, commit_number):
    """Inject a failure immediately after table commit `commit_number` (1-based)."""
    publish = HadoopPath.publish
    commit_counter = count(1)

    def publish_then_fail(*args):
        publish(*args)
        if next(commit_counter) == commit_number:
            raise OSError("power cut")

    patch.setattr(HadoopPath, "publish", publish_then_fail)


def write_input_batch(data_dir, table_name, batch_id, batch):
    """Write a batch with an mtime one year before the previous batch's, as can happen when copies preserve mtimes."""
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        batch, path := data_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
    )
    os.utime(path, (time.time() - batch_id * 366 * 86_400,) * 2)


def test_late_category_name_backfills_mart_after_mid_batch_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        mart.maintain_mart(
            stream_table(spark, str(tmp_path), "observations"), warehouse
        ).awaitTermination()

    fact = observation("37通信業")
    batches = [
        ([fact, observation("42鉄道業")], [(37, None), (42, None)]),
        ([observation("Ｇ情報"), fact], [(37, "情報"), (42, None)]),
        (
            [observation("G通信"), observation("38放送業")],
            [(37, "情報"), (37, "通信"), (38, "情報"), (38, "通信"), (42, None)],
        ),
    ]
    for batch_id, (rows, expected) in enumerate(batches, 1):
        write_input_batch(
            tmp_path, "observations", batch_id, create_arrow_table("observations", rows)
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            fail_after_commit(patch, batch_id)
            run_stream()
        run_stream()
        assert_rows_equal(
            warehouse.table(mart.LIVE_MART)
            .read()
            .select("middle_category", "large_category_name"),
            expected,
        )


def test_total_is_deleted_when_its_last_fact_is_withdrawn(spark, warehouse, tmp_path):
    for batch_id, rows in enumerate(
        [make_monthly_series([5.0, 6.0]), make_monthly_series([None])]
    ):
        write_input_batch(
            tmp_path, "observations", batch_id, create_arrow_table("observations", rows)
        )
        stream_df = stream_table(spark, str(tmp_path), "observations")
        figures.maintain_category_totals(stream_df, warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.table(figures.CATEGORY_TOTALS).read().select(month("month"), "total"),
        [(2, 6.0)],
    )


def test_reloading_one_district_writes_only_its_cells(spark, warehouse, tmp_path):
    cells_table = warehouse.table(figures.DISTRICT_CELLS)
    files_per_batch = []
    all_district_rows = [
        row
        for area in range(50)
        for row in make_monthly_series([1.0, 2.0], area_code=str(area))
    ]
    for batch_id, rows in enumerate(
        [all_district_rows, make_monthly_series([11.0, 2.0], area_code="7")]
    ):
        write_input_batch(
            tmp_path, "observations", batch_id, create_arrow_table("observations", rows)
        )
        stream_df = stream_table(spark, str(tmp_path), "observations")
        figures.maintain_category_totals(stream_df, warehouse).awaitTermination()
        files_per_batch.append(set(cells_table.read().inputFiles()))
    assert (
        files_per_batch[0] < files_per_batch[1]
        and cells_table.read_last_write().count() == 2
    )
    assert_rows_equal(
        warehouse.table(figures.CATEGORY_TOTALS).read().select("fact_count", "total"),
        [(50, 60), (50, 100)],
    )


def test_confirmation_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        observation(period_label=label)
        for label in ["2022年1月  p"] * 2000 + ["2022年1月"] * 5
    ]
    skewed_df = get_cell_records(create_input_df(session, "observations", rows))
    rows_per_partition = dict(
        figures.match_confirmations(skewed_df, skewed_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 10_000
        and max(rows_per_partition.values()) < 4000
    )


def test_upsert_loads_resumes_from_first_uncommitted_batch(
    spark, warehouse, awkward_dir, monkeypatch
):
    observations_df = read_table(spark, awkward_dir, "observations")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        fail_after_commit(patch, 2)
        upserts.upsert_loads(upserts.current_cell_log(warehouse), observations_df)
    cell_log = upserts.current_cell_log(Warehouse(spark, warehouse.location.path))
    upserts.upsert_loads(cell_log, observations_df)
    assert len((warehouse.location / "data").names()) == 3
    assert_matches_reference(cell_log.read(), "upsert_current_facts", awkward_dir)

    upserts.upsert_cell_records(cell_log, observations_df.where("load_id < 9"))
    assert_matches_reference(cell_log.read(), "upsert_current_facts", awkward_dir)


def test_upsert_landed_files_is_order_independent_and_idempotent(
    spark, warehouse, awkward_dir
):
    cells_table = warehouse.table("cells", partition_by="year")
    files_df = read_table(spark, awkward_dir, "landed_files")
    upserts.store_archived_cells(
        cells_table, read_table(spark, awkward_dir, "observations")
    )
    for batch_df in (
        files_df.where("file_id >= 30"),
        files_df.where("file_id < 50"),
        files_df.where("file_id < 10"),
    ):
        upserts.upsert_landed_files(cells_table, batch_df)
    assert_matches_reference(
        upserts.get_landed_changes(cells_table.read()),
        "merge_landed_into_archive",
        awkward_dir,
    )


def test_refresh_rewrites_only_changed_month_partitions(spark, warehouse):
    since = datetime(2023, 4, 1, tzinfo=UTC)
    initial_rows = make_monthly_series([1.0, 2.0, 3.0, 4.0])
    # February is reloaded unchanged, March is revised, April is withdrawn and May is added.
    observations_df = create_input_df(
        spark,
        "observations",
        initial_rows
        + make_monthly_series([2.0, 30.0, None, 5.0], first=1, loaded_at=since),
    )
    facts_table = warehouse.table("facts", partition_by="month").replace(
        get_current_facts(create_input_df(spark, "observations", initial_rows))
    )
    folders_before = facts_table.folders()

    report_df = upserts.refresh_months(facts_table, observations_df, since).withColumn(
        "month", month("month")
    )
    assert_rows_equal(report_df, [(3, 0, 0, 1, 1), (4, 0, 1, 0, 0), (5, 1, 0, 0, 1)])
    assert [folder in facts_table.folders() for folder in folders_before] == [
        True,
        True,
        False,
        False,
    ]
    assert_rows_equal(facts_table.read(), get_current_facts(observations_df))
