"""End-to-end job tests covering expected output, retries, resuming failed runs and the CLI."""

import os
from collections import Counter

import pytest

from getsuji.cli import main
from getsuji.plans.loading.load import RAW, REJECTED_LINES
from getsuji.plans.mart import publish, refresh
from getsuji.plans.mart.serving import serve_latest_mart, serve_mart
from getsuji.plans.steps import run_steps
from getsuji.sources.archive import read_table
from getsuji.sources.warehouse import Warehouse
from getsuji.streaming.ingest import (
    LIVE_STAGED,
    stage_new_versions,
    watch_landing_folder,
)
from getsuji.streaming.monitors import FEED_SPELLS
from tests.comparison import assert_matches_reference, assert_rows_equal
from tests.rows import make_csv_line, write_landing_csv

INDUSTRIES = [
    *(
        "合計",
        "サービス産業計",
        "その他",
        "Ｇ情報通信業",
        "G情報通信業",
        "Ｈ運輸業，郵便業",
        "Ｈ運輸業",
        "計",
        "",
    ),
    *(
        "37通信業",
        "4６航空運輸業",
        "82その他の教育",
        "82aうち社会教育，職業・教育支援施設",
        "71学術",
    ),
]
# Major category code and name, then middle category code and name. H has two names, which duplicates its row.
# The heading for O appears only in an annual row.
MART = [
    (None, None, None, "その他"),
    ("G", "情報通信業", 37, "通信業"),
    ("H", "運輸業，郵便業", 46, "航空運輸業"),
    ("H", "運輸業", 46, "航空運輸業"),
    ("O", None, 82, "その他の教育"),
    (None, None, 71, "学術"),
]


@pytest.fixture
def landing(tmp_path):
    lines = [make_csv_line(industry, "2022年3月  p", 7) for industry in INDUSTRIES]
    write_landing_csv(
        tmp_path / "landing" / "sales.csv",
        *lines,
        make_csv_line("Ｏ教育", "2022年"),
        "cut,off",
    )
    return str(tmp_path / "landing")


def inject_step_failures(monkeypatch, failing_step, failures):
    """Count calls to each publish step and make the first `failures` calls to `failing_step` raise."""
    call_counts = Counter()

    def patch_step(name):
        original = getattr(publish, name)

        def wrapper(*args):
            call_counts[name.removeprefix("publish_")] += 1
            if (
                name == f"publish_{failing_step}"
                and call_counts[failing_step] <= failures
            ):
                raise OSError("disk full")
            return original(*args)

        monkeypatch.setattr(publish, name, wrapper)

    for table in (publish.STAGED, publish.CATEGORISED, publish.DIMENSION, publish.MART):
        patch_step(f"publish_{table}")
    return call_counts


@pytest.mark.parametrize(
    "job", [refresh.refresh_step_by_step, refresh.refresh_in_one_step]
)
def test_refresh_is_idempotent_and_drops_raw_table(warehouse, landing, job):
    for _ in range(2):
        assert_rows_equal(
            job(warehouse, landing),
            [("2022-03-01", "売上高", "全国", *row, 7.0, "百万円") for row in MART],
        )
        assert not warehouse.table(RAW).exists()
    expected_dimension = [
        ("G", "情報通信業"),
        ("H", "運輸業，郵便業"),
        ("H", "運輸業"),
        ("計", ""),
    ]
    assert_rows_equal(warehouse.table(publish.DIMENSION).read(), expected_dimension)
    assert_rows_equal(
        warehouse.table(REJECTED_LINES).read().select("line_text"), [("cut,off",)]
    )


def test_daily_job_retries_only_failed_step(warehouse, landing, monkeypatch):
    call_counts = inject_step_failures(monkeypatch, "mart", failures=1)
    assert refresh.refresh_step_by_step(warehouse, landing).count() == len(MART)
    assert call_counts == {"staged": 1, "categorised": 1, "dimension": 1, "mart": 2}


def test_one_step_job_retries_all_four_tables(warehouse, landing, monkeypatch):
    call_counts = inject_step_failures(monkeypatch, "mart", failures=1)
    assert refresh.refresh_in_one_step(warehouse, landing).count() == len(MART)
    assert call_counts == {"staged": 2, "categorised": 2, "dimension": 2, "mart": 2}


def test_failed_run_keeps_raw_table_and_is_resumed_by_next_run(
    spark, warehouse, landing, monkeypatch
):
    call_counts = inject_step_failures(monkeypatch, "dimension", failures=2)
    with pytest.raises(OSError, match="disk full"):
        refresh.refresh_step_by_step(warehouse, landing)
    assert warehouse.table(RAW).exists() and not warehouse.table(publish.MART).exists()
    assert refresh.refresh_step_by_step(
        Warehouse(spark, warehouse.location.path), landing
    ).count() == len(MART)
    assert call_counts == {"staged": 2, "categorised": 2, "dimension": 4, "mart": 2}
    assert not warehouse.table(RAW).exists()


def test_new_run_starts_only_after_resumed_run_succeeds(warehouse):
    started_steps = []

    def run_step(name):
        started_steps.append(name)
        if name == "b" and started_steps.count("b") <= 4:
            raise OSError("disk full")

    steps = {name: lambda name=name: run_step(name) for name in "abc"}
    for _ in range(2):
        with pytest.raises(OSError, match="disk full"):
            run_steps(warehouse.progress("job"), steps)
    run_steps(warehouse.progress("job"), steps)
    assert "".join(started_steps) == "abb" + "bb" + "bc" + "abc"


def test_cli_runs_extract_load_and_stage_individually(
    spark, warehouse, awkward_dir, tmp_path, capsys
):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = warehouse.location.path
    main(["extract", awkward_dir, landing_dir], spark)
    main(["extract", awkward_dir, landing_dir], spark)
    main(["load", "--append", landing_dir, warehouse_dir], spark)
    main(["stage", warehouse_dir], spark)
    assert_matches_reference(
        warehouse.table(publish.STAGED).read(), "extract_append_stage", awkward_dir
    )
    main(["load", "--append", landing_dir, warehouse_dir], spark)
    first_count, second_count = map(int, capsys.readouterr().out.split())
    assert second_count == 2 * first_count > 0


def test_cli_loads_by_header_and_reports_invalid_files(
    spark, warehouse, landing, capsys
):
    main(["load", "--by-header", landing, warehouse.location.path], spark)
    assert int(capsys.readouterr().out) == len(INDUSTRIES) + 1
    with pytest.raises(SystemExit, match="unsound files: 1"):
        main(["check", landing], spark)
    assert "sales.csv" in capsys.readouterr().out


def test_cli_refreshes_exposes_and_exports_mart(
    spark, warehouse, awkward_dir, tmp_path
):
    warehouse_dir = warehouse.location.path
    export_dir = str(tmp_path / "export")
    main(
        [
            "refresh",
            str(tmp_path / "landing"),
            warehouse_dir,
            "--extract-from",
            awkward_dir,
            "--retry-delay",
            "0",
        ],
        spark,
    )
    main(["expose", warehouse_dir, "mart", "dashboard_mart"], spark)
    main(["export", warehouse_dir, "mart", export_dir], spark)
    assert_matches_reference(
        spark.table("dashboard_mart"), "source_to_mart", awkward_dir
    )
    assert_matches_reference(
        spark.read.parquet(export_dir).drop("position"), "source_to_mart", awkward_dir
    )


def test_stream_stages_old_and_overwritten_files_exactly_once_across_restarts(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"
    staged_table = warehouse.table(LIVE_STAGED)
    write_landing_csv(landing_dir / "a.csv", make_csv_line(value=1))
    query = watch_landing_folder(warehouse, str(landing_dir), "1 hour")
    while not query.lastProgress and not query.awaitTermination(1):
        pass
    query.stop()
    write_landing_csv(landing_dir / "a.csv", make_csv_line(value=20))
    write_landing_csv(landing_dir / "old.csv", make_csv_line(value=3))
    os.utime(landing_dir / "old.csv", (86_400, 86_400))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Warehouse, "distribute", None)
        stage_new_versions(warehouse, str(landing_dir), files_per_batch=1)
    stage_new_versions(warehouse, str(landing_dir), files_per_batch=1)
    assert_rows_equal(staged_table.read().select("value"), [(1,), (20,), (3,)])


def test_served_mart_deletes_replaced_versions_and_stays_readable_after_failure(
    spark, warehouse, awkward_dir, monkeypatch
):
    serve_latest_mart(spark, awkward_dir, warehouse)
    assert warehouse.obsolete_folders() == []
    inject_step_failures(monkeypatch, "mart", failures=2)
    with pytest.raises(OSError, match="disk full"):
        serve_mart(
            warehouse,
            read_table(spark, awkward_dir, "landed_files").where("file_id < 5"),
            "latest_mart",
        )
    assert_matches_reference(
        spark.table("latest_mart"), "daily_mart_refresh", awkward_dir
    )
