"""Tests that jobs bound the number of rows per task, using small tables and a low row limit."""

from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    length,
    lit,
    octet_length,
    repeat,
    sequence,
    when,
)

from getsuji import settings
from getsuji.operators.grouping import repartition_and_deduplicate
from getsuji.queries import QUERIES
from getsuji.sources.archive import read_table
from tests.comparison import assert_matches_reference, assert_rows_equal
from tests.effort import measured, create_baseline_session
from tests.rows import (
    HEADER_LINE,
    make_csv_line,
    observation,
    make_monthly_series,
    write_tables,
)

TASK_ROWS = 100


def measure_and_verify_query(spark, query_name, data_dir):
    """Run a query with small tasks, check it against the reference result and return its execution metrics."""
    session = create_baseline_session(spark, TASK_ROWS)
    with measured(session) as metrics:
        result_df = QUERIES[query_name](session, data_dir)
        assert_matches_reference(result_df, query_name, data_dir)
    return metrics


def test_skewed_keys_are_deduplicated_before_shuffle(spark):
    session = create_baseline_session(spark, TASK_ROWS)
    session.conf.set(settings.LARGE_GROUP_ROWS, 5000)
    rows = [(None,), (7,)] * 10_000 + [(key,) for key in range(2000)]
    with measured(session) as metrics:
        assert_rows_equal(
            repartition_and_deduplicate(session.createDataFrame(rows, "key int")),
            set(rows),
        )
    assert metrics.most_rows_shuffled_to_a_task < 2 * TASK_ROWS


def test_mart_rows_do_not_fan_out_when_files_repeat_a_category_name(spark, tmp_path):
    def make_csv(day):
        data_lines = (make_csv_line(value=100 * day + i) for i in range(100))
        return "\n".join([HEADER_LINE, make_csv_line("Ｇ情報通信業"), *data_lines])

    files = [
        (day, f"{day}.csv", datetime(2023, 1, day, tzinfo=UTC), make_csv(day))
        for day in range(1, 21)
    ]
    metrics = measure_and_verify_query(
        spark, "mart_refresh_changes", write_tables(tmp_path, landed_files=files)
    )
    assert metrics.shuffled_rows < 2 * 100 * len(files)
    assert metrics.most_rows_shuffled_to_a_task < 2 * TASK_ROWS


def test_mart_changes_treat_signed_zeros_as_equal(spark, tmp_path):
    csv_texts = [
        "\n".join([HEADER_LINE, *[make_csv_line(value=zero)] * TASK_ROWS])
        for zero in ("0", "-0")
    ]
    files = [
        (day, "sales.csv", datetime(2023, 1, day, tzinfo=UTC), text)
        for day, text in enumerate(csv_texts, 1)
    ]
    data_dir = write_tables(tmp_path, landed_files=files)
    changes_df = QUERIES["mart_refresh_changes"](
        create_baseline_session(spark, TASK_ROWS), data_dir
    )
    assert_rows_equal(
        changes_df.select("value", "copies_before", "copies_after"),
        [(0.0, 0, TASK_ROWS)],
    )


def test_monthly_rows_are_not_reshuffled_for_each_period_total(spark, tmp_path):
    labels = ["2019年1月", "2019年4月", "2020年7月", "2019年"]
    rows = [
        observation(period_label=label, area_code=str(area))
        for area in range(600)
        for label in labels
    ]
    data_dir = write_tables(tmp_path, observations=rows)
    # Each row is shuffled twice: by cell, then by series. The row count adds one more shuffle record.
    assert (
        measure_and_verify_query(
            spark, "reconcile_period_totals", data_dir
        ).shuffled_rows
        <= 2 * len(rows) + 1
    )
    reconciled_df = QUERIES["reconcile_period_totals"](
        create_baseline_session(spark, TASK_ROWS), data_dir
    )
    assert reconciled_df.rdd.getNumPartitions() >= len(rows) / TASK_ROWS


def make_rows_with_duplicates():
    rows = [
        row
        for area in range(100)
        for row in make_monthly_series(range(20), area=str(area))
    ]
    return rows + rows[::10]


def test_export_bounds_text_bytes_per_file_when_long_labels_sort_together(
    spark, tmp_path
):
    # The note is synthetic. It is stored once, but its 2,000 rows expand to 200 MB when decoded.
    industry_col = when(
        col("industry") == "note", repeat(lit("note"), 25_000)
    ).otherwise(col("industry"))
    rows = [
        observation(industry="note"),
        *(observation(value=float(value)) for value in range(99)),
    ]
    base_df = read_table(
        spark, write_tables(tmp_path, observations=rows), "observations"
    )
    exploded_df = base_df.withColumn(
        "area", explode(sequence(lit(1), lit(2000)).cast("array<string>"))
    )
    exploded_df.withColumn("industry", industry_col).write.parquet(
        str(tmp_path / "long" / "observations.parquet")
    )

    exported_df = QUERIES["staged_ordered_export"](spark, str(tmp_path / "long"))
    text_bytes_df = exported_df.groupBy(input_file_name()).agg(
        F.sum(octet_length("industry")).alias("text")
    )
    assert max(row.text for row in text_bytes_df.collect()) < 100_000_000
    long_labels_df = exported_df.where(length("industry") == 100_000).select(
        "position", "area"
    )
    assert_rows_equal(
        long_labels_df, list(enumerate(sorted(map(str, range(1, 2001))), 99 * 2000 + 1))
    )


def test_strict_staging_deduplicates_in_small_tasks_and_splits_output_without_sorting(
    spark, tmp_path
):
    # Month 13 is a synthetic invalid value that forces a row into quarantine.
    rows = [*make_rows_with_duplicates(), observation(period_label="2022年13月")]
    metrics = measure_and_verify_query(
        spark, "stage_monthly_strict", write_tables(tmp_path, observations=rows)
    )
    assert not metrics.has_sorted_to_write
    assert metrics.most_rows_shuffled_to_a_task < 2 * TASK_ROWS
