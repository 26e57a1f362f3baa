"""Parse landed CSV lines into records and give invalid lines a rejection reason. Parsing needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from getsuji.functions import csv_lines
from getsuji.functions.compact import evaluate_once
from getsuji.functions.text import NUMERIC_PATTERN, empty_to_null, is_full_match
from getsuji.operators.partitions import repartition_small_scan
from getsuji.sources.archive import read_table

# Maps raw table column names to CSV header names, in the order expected in a landed file.
HEADER = {
    "tab_code": "tab_code",
    "item": "集計項目",
    "industry": "活動別産業区分",
    "area_code": "area_code",
    "area": "地域",
    "period_label": "時間軸（年・期・月の別）",
    "unit": "unit",
    "value": "value",
}
RAW_COLUMNS = list(HEADER)

# Both loaded and rejected lines record their source file and line number.
LINEAGE_COLUMNS = ["file_id", "line_no", "object_name"]
RECORD_COLUMNS = [*LINEAGE_COLUMNS, *RAW_COLUMNS]
REJECTION_COLUMNS = [*LINEAGE_COLUMNS, "reason", "line_text"]


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landed files, repartitioning if needed so that parsing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "landed_files"), "file_id"
    )


def content_lines(text: Column) -> Column:
    """Return an array of a file's non-empty lines, excluding the header. Null text gives an empty array."""
    lines = csv_lines.split_lines(coalesce(text, lit("")))
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def header_names(text: Column) -> Column:
    """Return the column names in a file's first line, or null if that line is empty or malformed."""
    header = csv_lines.extract_header(text)
    return when(header != "", csv_lines.fields_of(header))


def is_loadable(line: Column) -> Column:
    """Check whether a line matches the fixed CSV schema."""
    return csv_lines.is_valid_record(line, len(HEADER))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array parsed from each line, or null if the line is malformed."""
    return lines.withColumn(
        "fields", evaluate_once(csv_lines.fields_of(col("line_text")))
    )


def parse_lines(
    lines: DataFrame,
    field_indices: Sequence[Column | int] = range(len(HEADER)),
    field_count: Column | int = len(HEADER),
) -> DataFrame:
    """Parse each line into the raw table's columns. Invalid lines also get a `reason` and keep their original text.

    Each line must have `field_count` fields. `field_indices` gives the zero-based position of each column.
    """
    fields, reason = col("fields"), col("reason")
    record = {
        name: empty_to_null(get(fields, index))
        for name, index in zip(HEADER, field_indices, strict=True)
    }
    rejection_reason = (
        when(fields.isNull(), "quoting")
        .when(size(fields) != field_count, "field_count")
        .when(~is_full_match(record["value"], NUMERIC_PATTERN), "value")
    )
    record["value"] = when(reason.isNull(), record["value"]).cast("double")
    record["line_text"] = when(reason.isNotNull(), col("line_text"))
    return (
        with_fields(lines)
        .withColumn("reason", evaluate_once(rejection_reason))
        .withColumns(record)
        .drop("fields")
    )


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return the valid lines, parsed into the raw table's columns."""
    return parse_lines(lines).where(col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines verbatim with their rejection reasons. Valid lines are filtered out before parsing."""
    return parse_lines(lines.where(~is_loadable(col("line_text")))).select(
        REJECTION_COLUMNS
    )
