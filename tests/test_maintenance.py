"""Tests for compaction, rollback and peer groups."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from getsuji.plans.facts import read_facts
from getsuji.plans.history import rollback
from getsuji.plans.loading.compaction import (
    daily_partitioned_table,
    compact_by_month,
    compact_raw_table,
)
from getsuji.plans.models.peers import find_peers, compute_industry_mixes
from getsuji.sources.archive import read_table
from getsuji.sources.filesystem import HadoopPath
from tests.comparison import assert_rows_equal, run_reference_query
from tests.effort import measured, create_baseline_session
from tests.rows import create_input_df, month, observation, write_tables


def make_observations_loaded_at(*load_times):
    return [
        observation(loaded_at=datetime(2019, *load_time, tzinfo=UTC))
        for load_time in load_times
    ]


def test_compaction_preserves_rows_and_skips_compacted_months(
    spark, warehouse, tmp_path, monkeypatch
):
    # 15:00 UTC on January 31 is already February in Japan.
    rows = (
        make_observations_loaded_at((1, 1), (1, 2), (1, 31, 14), (1, 31, 15), (2, 9))
        * 2
    )
    table = daily_partitioned_table(warehouse)
    report_df = compact_raw_table(
        spark, write_tables(tmp_path, observations=rows), warehouse
    )
    assert_rows_equal(
        report_df.drop("bytes_after"),
        [(month(0), 6, 3, 6.0, 3, 1), (month(1), 4, 2, 4.0, 2, 1)],
    )
    assert warehouse.obsolete_folders() == []

    january_files = table.read({"2019-01"}).inputFiles()
    late_rows = make_observations_loaded_at((2, 20))
    table.append(create_input_df(spark, "observations", late_rows))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(HadoopPath, "publish", None)
        compact_by_month(warehouse)
    assert_rows_equal(
        table.read(), create_input_df(spark, "observations", rows + late_rows)
    )
    compact_by_month(warehouse)
    assert_rows_equal(
        table.read(), create_input_df(spark, "observations", rows + late_rows)
    )
    assert (
        len(table.read().inputFiles()) == 2
        and table.read({"2019-01"}).inputFiles() == january_files
    )


def test_rollback_restores_values_from_valid_loads_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    observations_df = read_table(spark, awkward_dir, "observations")
    faulty_loads_df = rollback.find_faulty_loads(
        observations_df, read_table(spark, awkward_dir, "load_log")
    )
    is_faulty = col("load_id").isin([row.load_id for row in faulty_loads_df.collect()])
    assert not rollback.roll_back_faulty_loads(spark, awkward_dir, warehouse).isEmpty()
    assert_rows_equal(
        warehouse.table(rollback.LOADED_FIGURES).read(),
        rollback.get_current_figures(observations_df.where(~is_faulty)),
    )
    assert_rows_equal(
        warehouse.table(rollback.QUARANTINED_ROWS).read(),
        observations_df.where(is_faulty),
    )

    folders_before = [table.folders() for table in warehouse.tables()]
    assert rollback.roll_back_faulty_loads(spark, awkward_dir, warehouse).isEmpty()
    assert [table.folders() for table in warehouse.tables()] == folders_before


def test_rollback_shuffles_unaffected_cells_only_on_write(spark, tmp_path):
    rows = [observation(area_code=str(area), row_id=area) for area in range(5000)]
    rows += [
        observation(area_code=area, row_id=row_id, load_id=2)
        for area, row_id in [("7", 5000), ("new", 5001)]
    ]
    data_dir = write_tables(
        tmp_path, observations=rows, load_log=[{"load_id": 2, "announced_rows": 3}]
    )
    session = create_baseline_session(spark)
    conf_before = session.conf.getAll
    with measured(session) as metrics:
        changes_df = rollback.roll_back_faulty_loads(session, data_dir)
    assert_rows_equal(
        changes_df.select("area_code", "restored_row_id"), [("7", 7), ("new", None)]
    )
    assert metrics.shuffled_rows < 1.1 * len(rows)
    assert session.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("tables", "tolerance"),
    [("sample_dir", 0), ("sample_dir", 0.8), ("awkward_dir", 0.01)],
)
def test_peer_similarity_matches_brute_force_within_tolerance(
    request, spark, tables, tolerance
):
    data_dir = request.getfixturevalue(tables)
    sales_pdf = (
        run_reference_query("facts", data_dir)
        .to_pandas()
        .query("tab_code == '001' & area_code != '00000' & value > 0")
    )
    industry_mixes = sales_pdf.pivot_table(
        "value", "area_code", "middle_category", fill_value=0
    )
    unit_vectors = industry_mixes.div(np.linalg.norm(industry_mixes, axis=1), axis=0)
    cosine_similarities = unit_vectors @ unit_vectors.T
    peer_rows = find_peers(
        compute_industry_mixes(read_facts(spark, data_dir)),
        tolerance=tolerance,
        block_rows=7,
    ).collect()
    assert (
        len({(row.area_code, row.peer_code) for row in peer_rows})
        == len(peer_rows)
        == len(industry_mixes) * min(5, len(industry_mixes) - 1)
    )
    for area, rank, peer, similarity in peer_rows:
        assert similarity == pytest.approx(cosine_similarities[area].drop(area)[peer])
        assert (
            similarity
            >= cosine_similarities[area].drop(area).nlargest(rank).min()
            - tolerance
            - 1e-9
        )
