"""Tests for reading landing folders. The malformed files are synthetic."""

import bz2
import gzip
import zlib

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from getsuji import settings
from getsuji.plans.loading import load
from getsuji.plans.loading.extract import (
    land_datasets,
    read_landed_datasets,
    select_cells,
)
from getsuji.plans.quality.files import infer_landed_column_types, validate_files
from getsuji.sources.archive import read_table
from getsuji.sources.filesystem import HadoopPath
from getsuji.sources.landing import (
    explode_data_lines,
    get_latest_versions,
    read_landing_folder,
    read_whole_files,
)
from getsuji.sources.restoring import restore_landing_folder
from tests.comparison import assert_matches_reference, assert_rows_equal
from tests.rows import HEADER_LINE, make_csv_line, create_input_df, write_landing_csv


@pytest.mark.parametrize("whole_file_bytes", [10**6, 50, 0])
def test_line_numbers_match_for_whole_file_and_split_reads(
    spark, tmp_path, whole_file_bytes
):
    session = spark.newSession()
    landing_dir = tmp_path / "landing zone+%20"
    session.conf.set(settings.WHOLE_FILE_BYTES, whole_file_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines = [
        "\ufeffheader",
        *("" if line_no % 9 == 0 else f"行\r{line_no}" for line_no in range(2, 500)),
    ]
    (landing_dir / "地域 a=b").mkdir(parents=True)
    (landing_dir / "地域 a=b" / "1+%.csv").write_bytes("\r\n".join(lines).encode())
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(b"header\npacked\n"))
    (landing_dir / "short.csv").write_bytes(b"\nsecond\n \n")
    (landing_dir / "empty.csv").write_bytes(b"")

    expected = [
        ("地域 a=b/1+%.csv", line_no, line)
        for line_no, line in enumerate(lines[1:], 2)
        if line
    ]
    expected += [
        ("packed.csv.gz", 2, "packed"),
        ("short.csv", 2, "second"),
        ("short.csv", 3, " "),
    ]
    assert_rows_equal(
        read_landing_folder(session, str(landing_dir)).select(
            "object_name", "line_no", "line_text"
        ),
        expected,
    )


def test_lines_of_large_archived_file_are_spread_across_all_partitions(
    spark, awkward_dir
):
    session = spark.newSession()
    session.conf.set(settings.WHOLE_FILE_BYTES, 1000)
    whole_file_df, repartitioned_df = (
        explode_data_lines(read_table(spark_session, awkward_dir, "landed_files"))
        for spark_session in (spark, session)
    )
    assert_rows_equal(repartitioned_df, whole_file_df)
    assert repartitioned_df.select(
        spark_partition_id()
    ).distinct().count() >= settings.shuffle_partitions(session)
    assert_matches_reference(
        infer_landed_column_types(session, awkward_dir),
        "infer_landed_column_types",
        awkward_dir,
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_restored_folder_matches_archived_lines(spark, awkward_dir, tmp_path, mounted):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    landing_dir = (
        str(tmp_path / "着地 1") if mounted else "viewfs://cluster/shared/landing"
    )
    files_df = read_table(spark, awkward_dir, "landed_files")
    assert_rows_equal(
        read_landing_folder(spark, restore_landing_folder(files_df, landing_dir)),
        explode_data_lines(files_df),
    )
    with pytest.raises(FileExistsError):
        restore_landing_folder(files_df, landing_dir)
    assert sum(path.is_dir() for path in tmp_path.rglob("*")) < files_df.count() / 3


def test_restore_to_remote_storage_preserves_file_ids_after_shuffle_join(
    cramped_spark, sample_dir, tmp_path
):
    cramped_spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./shared", tmp_path.as_uri()
    )
    files_df = read_table(cramped_spark, sample_dir, "landed_files").withColumn(
        "file_id", 999 * (col("file_id") - 30)
    )
    landing_dir = restore_landing_folder(
        get_latest_versions(files_df), "viewfs://remote/shared/landing"
    )
    assert_rows_equal(
        read_landing_folder(cramped_spark, landing_dir),
        explode_data_lines(get_latest_versions(files_df)),
    )


def test_restore_rejects_folder_not_shared_with_executors(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        HadoopPath, "publish", lambda folder, name: folder.make_folder()
    )
    with pytest.raises(Exception, match="not shared"):
        restore_landing_folder(
            read_table(spark, awkward_dir, "landed_files"), str(tmp_path)
        )


def test_restored_file_contents_are_shuffled_at_most_once_without_broadcasts(
    cramped_spark, tmp_path
):
    files_df = create_input_df(
        cramped_spark,
        "landed_files",
        [{"file_id": file_id, "csv_text": "a\nb"} for file_id in range(400)],
    )
    lines_df = read_landing_folder(
        cramped_spark, restore_landing_folder(files_df, str(tmp_path))
    )
    assert lines_df.count() == 400
    # One exchange for the file contents and one for the file inventory.
    assert (
        lines_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_line_ending_handling_is_independent_of_file_size_and_compression(
    spark, tmp_path, whole_file_bytes
):
    session = spark.newSession()
    session.conf.set(settings.WHOLE_FILE_BYTES, whole_file_bytes)
    lines_by_ending = {
        "b\r": ["b\r"],
        "b\r\n": ["b"],
        "b\r\n\r": ["b", "\r"],
        "b\r\r\n": ["b\r"],
        "b": ["b"],
    }
    codecs = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".deflate": zlib.compress,
    }
    expected = []
    for case_no, (bom, ending) in enumerate(
        (bom, ending) for bom in ("", "\ufeff") for ending in lines_by_ending
    ):
        for suffix, compress in codecs.items():
            (tmp_path / f"{case_no}.csv{suffix}").write_bytes(
                compress(f"{bom}a\r\n{ending}".encode())
            )
            expected += [
                (f"{case_no}.csv{suffix}", *line)
                for line in enumerate(lines_by_ending[ending], 2)
            ]
    for lines_df in (
        read_landing_folder(session, str(tmp_path)),
        explode_data_lines(read_whole_files(session, str(tmp_path))),
    ):
        assert_rows_equal(
            lines_df.select("object_name", "line_no", "line_text"), expected
        )


def test_empty_compressed_and_hidden_files_are_loaded_or_reported(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "in 地域"
    for name in (
        "plain.csv",
        "_u.csv",
        "deep/er/.v.csv",
        "_old/w.csv",
        "deep/_SUCCESS",
    ):
        write_landing_csv(landing_dir / name, make_csv_line())
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress((landing_dir / "plain.csv").read_bytes())
    )
    (landing_dir / "deep" / "no bytes.csv").touch()
    validation_df = validate_files(read_whole_files(spark, str(landing_dir))).select(
        "object_name", "verdict"
    )
    assert_rows_equal(
        validation_df,
        [("plain.csv", "ok"), ("packed.csv.gz", "ok"), ("deep/no bytes.csv", "empty")],
    )
    assert load.replace_raw(warehouse, str(landing_dir)).count() == 2
    rejected_df = (
        warehouse.table(load.REJECTED_LINES).read().select("object_name", "reason")
    )
    assert_rows_equal(
        rejected_df,
        [(name, "hidden_name") for name in ("_u.csv", "deep/er/.v.csv", "_old")],
    )


def test_replace_is_idempotent_and_append_duplicates_rows(warehouse, tmp_path):
    write_landing_csv(
        tmp_path / "in" / "a.csv",
        make_csv_line(),
        make_csv_line(value="***"),
        make_csv_line(value=""),
    )
    landing_dir = str(tmp_path / "in")
    assert [load.replace_raw(warehouse, landing_dir).count() for _ in range(2)] == [
        2,
        2,
    ]
    rejected_table = warehouse.table(load.REJECTED_LINES)
    assert_rows_equal(
        rejected_table.read().drop("file_id"),
        [(3, "a.csv", "value", make_csv_line(value="***"))],
    )
    assert [load.append_raw(warehouse, landing_dir) for _ in range(2)] == [4, 6]
    assert rejected_table.read().count() == 3


def test_load_by_header_quarantines_malformed_lines_and_files(spark, warehouse):
    reversed_header = ",".join(["note", *reversed(HEADER_LINE.split(","))])
    csv_texts = [
        f"{reversed_header}\nx,5,u,p,a,01,i,t,001\nshort",
        HEADER_LINE.replace("unit", "value"),
        None,
    ]
    files_df = create_input_df(
        spark,
        "landed_files",
        [
            {"file_id": file_id, "csv_text": text}
            for file_id, text in enumerate(csv_texts)
        ],
    )
    raw_df = load.replace_raw_by_header(warehouse, files_df)
    assert_rows_equal(
        raw_df.drop("object_name"), [(0, 2, "001", "t", "i", "01", "a", "p", "u", 5.0)]
    )
    assert_rows_equal(
        warehouse.table(load.REJECTED_LINES).read().select("line_no", "reason"),
        [(3, "field_count")],
    )
    invalid_columns_by_file = dict(
        warehouse.table(load.REJECTED_FILES)
        .read()
        .select("file_id", "unusable_names")
        .collect()
    )
    assert invalid_columns_by_file == {1: ["unit", "value"], 2: HEADER_LINE.split(",")}


@pytest.mark.parametrize("mounted", [True, False])
def test_successful_extract_replaces_only_previous_extract(
    spark, warehouse, tmp_path, mounted
):
    def create_cells_df(*dataset_values):
        rows = [
            {
                "dataset_id": dataset_id,
                "tab_code": "002",
                "area_code": "13",
                "value_text": text,
            }
            for dataset_id, text in dataset_values
        ]
        return select_cells(create_input_df(spark, "source_cells", rows), "002", "13")

    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.is{mounted}.link./shared", tmp_path.as_uri()
    )
    landing_dir = str(tmp_path / "in") if mounted else f"viewfs://is{mounted}/shared/in"
    write_landing_csv(
        tmp_path / "in" / "extracts" / "by_hand.csv", make_csv_line(value=9)
    )
    land_datasets(create_cells_df(("01", "1"), ("01", "2"), ("02", "3")), landing_dir)
    land_datasets(create_cells_df(("01", "x"), ("03", "4")), landing_dir)
    with pytest.raises(Exception, match="provider down"):
        failing_expr = when(
            col("value") == "5", raise_error("provider down")
        ).otherwise(col("value"))
        land_datasets(
            create_cells_df(("01", "5"))
            .repartition(2)
            .withColumn("value", failing_expr),
            landing_dir,
        )
    with pytest.raises(FileExistsError, match="by_hand"):
        land_datasets(create_cells_df(("by_hand", "6")), landing_dir)

    assert_rows_equal(
        read_landed_datasets(spark, landing_dir).select("dataset_id", "value"),
        [("01", None), ("03", 4.0)],
    )
    assert_rows_equal(
        load.replace_raw(warehouse, landing_dir).select("value"),
        [(None,), (4.0,), (9.0,)],
    )
    csv_paths = list(tmp_path.rglob("*.csv"))
    assert {path.read_text(encoding="utf-8").splitlines()[0] for path in csv_paths} == {
        HEADER_LINE
    }
    assert sorted(path.name for path in csv_paths) == [
        "01.csv",
        "02.csv",
        "03.csv",
        "by_hand.csv",
    ]
    assert (
        spark.read.csv(landing_dir, header=True, recursiveFileLookup=True).count() == 3
    )
