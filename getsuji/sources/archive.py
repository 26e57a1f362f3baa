"""Input tables, stored as Parquet files or directories named `<table>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "observations": (
        "row_id bigint, load_id bigint, loaded_at timestamp, tab_code string, item string, industry string,"
        " area_code string, area string, period_label string, unit string, value double"
    ),
    "load_log": "load_id bigint, feed string, started_at timestamp, write_mode string, announced_rows bigint",
    "landed_files": "file_id bigint, object_name string, landed_at timestamp, csv_text string",
    "source_cells": (
        "dataset_id string, tab_code string, item string, industry string, area_code string, area string,"
        " period_label string, unit string, value_text string, annotation string"
    ),
    "areas": "area_code string, area_name string, parent_code string, merged_into string",
    "label_reviews": "review_id bigint, industry string, middle_category int",
    "industry_classes": "class_code string, parent_code string, class_name string, surveyed boolean",
    "category_ranges": (
        "rule_id bigint, low_code int, high_code int, large_category string, valid_from date, valid_to date"
    ),
}

# Upstream codes for the national area, the sales table and the headcount table.
NATIONAL_AREA_CODE = "00000"
SALES_TAB_CODE = "001"
PERSONS_TAB_CODE = "002"

# Write mode for a load that replaces all earlier data from its feed.
TRUNCATE = "truncate"

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The explicit schema avoids scanning file footers for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that processes each file once, regardless of its age."""
    # A file stream rejects a path to a single file. The glob `{x}` matches either a file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)
