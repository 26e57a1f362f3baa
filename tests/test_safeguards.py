"""Tests for the mart's data quality and diagnostic jobs, with hand-computed results. The corrupt files are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from getsuji.plans.loading.load import REJECTED_LINES
from getsuji.plans.mart.exports import categorised_ordered_export
from getsuji.plans.mart.publish import build_mart
from getsuji.plans.mart.refresh import LOADED_VERSIONS, sound_mart_refresh
from getsuji.plans.quality.overcount import explain_overcount, mart_overcount
from getsuji.plans.quality.totals import find_recoverable_cells
from tests.comparison import assert_rows_equal
from tests.rows import (
    HEADER_LINE,
    make_csv_line,
    create_input_df,
    month,
    observation,
    make_monthly_series,
    write_tables,
)


def test_refresh_keeps_valid_rows_despite_malformed_lines_and_error_pages(
    spark, warehouse, tmp_path
):
    def make_csv(value, *extra_lines):
        return "\n".join([HEADER_LINE, make_csv_line(value=value), *extra_lines])

    versions = [
        ("fine", make_csv(1)),
        ("fine", make_csv(2)),
        ("spoilt", make_csv(3)),
        ("spoilt", make_csv(4, "cut")),
    ]
    versions += [
        ("flawed", make_csv(5, "cut")),
        ("flawed", "<html>\n</html>"),
        ("hopeless", None),
    ]
    files = [
        (n, name, datetime(2023, 5, n, tzinfo=UTC), csv)
        for n, (name, csv) in enumerate(versions, 1)
    ]
    mart_df = sound_mart_refresh(
        spark, write_tables(tmp_path, landed_files=files), warehouse
    )
    assert_rows_equal(mart_df.select("value"), [(2.0,), (3.0,), (5.0,)])
    assert_rows_equal(
        warehouse.table(REJECTED_LINES).read().select("object_name", "line_text"),
        [("flawed", "cut")],
    )
    expected_reasons = [
        (2, "newest"),
        (3, "newer_versions_unsound"),
        (5, "no_sound_version"),
        (7, "no_sound_version"),
    ]
    assert_rows_equal(
        warehouse.table(LOADED_VERSIONS).read().select("file_id", "reason"),
        expected_reasons,
    )


def test_explain_overcount_breaks_down_total_by_row_type(spark):
    rows = [
        observation("37通信業", value=1.0),
        observation("37通信業", value=2.0),
        observation("37aうち電話", value=4.0),
    ]
    rows += [
        observation("38放送業", value=8.0),
        observation("38放送業", value=None),
        observation("その他", value=16.0),
    ]
    rows += [
        observation("37通信業", "2022年1月分", 32.0),
        observation("Ｇ情報"),
        observation("Ｇ通信"),
        observation("合計"),
    ]
    assert_rows_equal(
        explain_overcount(create_input_df(spark, "observations", rows)).drop(
            "tab_code"
        ),
        [
            ("G", 2022, 2, 1, 8, 4, 0, 0, 15, 30),
            ("G", None, 0, 0, 0, 0, 0, 32, 32, 64),
            ("unclassified", 2022, 0, 0, 0, 0, 16, 0, 0, 16),
        ],
    )


def test_overcount_report_reconciles_with_mart_total(spark, sample_dir):
    reported_total = (
        mart_overcount(spark, sample_dir).agg(F.sum("mart_total")).first()[0]
    )
    assert reported_total == pytest.approx(
        build_mart(spark, sample_dir).agg(F.sum("value")).first()[0], rel=1e-12
    )


def test_suppressed_value_is_recoverable_only_if_all_siblings_are_known(spark):
    rows = [
        *make_monthly_series([10.0] * 3, industry="Ｇ情報"),
        *make_monthly_series([None] * 3),
        *make_monthly_series([3.0, None], industry="38放送業"),
    ]
    assert_rows_equal(
        find_recoverable_cells(create_input_df(spark, "observations", rows)),
        [("001", "01", "G", month(0), 37, 7, 1)],
    )


def test_categorised_export_is_sorted_by_code_and_date(spark, tmp_path):
    labels = [
        ("42鉄道業", "2021年1月"),
        ("37通信業", "2022年10月"),
        ("37通信業", "2022年2月"),
        ("その他", "2023年1月"),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[observation("合計"), *(observation(*pair) for pair in labels)],
    )
    assert_rows_equal(
        categorised_ordered_export(spark, data_dir).select(
            "position", "middle_category", "date"
        ),
        [
            (1, None, "2023-01-01"),
            (2, 37, "2022-02-01"),
            (3, 37, "2022-10-01"),
            (4, 42, "2021-01-01"),
        ],
    )
