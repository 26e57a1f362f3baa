"""Load landed CSV files into the raw table. Invalid lines are stored as rejects, never silently dropped."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, size, when

from getsuji.functions.compact import evaluate_once
from getsuji.operators.sequences import OrderedGroups
from getsuji.plans.loading import records
from getsuji.sources.archive import read_table
from getsuji.sources.landing import (
    explode_data_lines,
    list_hidden_names,
    get_latest_versions,
    read_landing_folder,
)
from getsuji.sources.restoring import restore_landing_folder
from getsuji.sources.scratch import materialise, scratch_path
from getsuji.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW = "raw"
REJECTED_LINES = "rejected_lines"
REJECTED_FILES = "rejected_files"
QUARANTINED_LINES = "quarantined_lines"


def _store(warehouse: Warehouse, parsed: DataFrame, append: bool = False) -> DataFrame:
    target_table = when(col("reason").isNull(), RAW).otherwise(REJECTED_LINES)
    columns = {REJECTED_LINES: records.REJECTION_COLUMNS, RAW: records.RECORD_COLUMNS}
    warehouse.distribute(
        parsed.select(*records.REJECTION_COLUMNS, *records.RAW_COLUMNS),
        target_table,
        columns,
        append,
    )
    return warehouse.table(RAW).read()


def _parse_folder(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Parse the lines in a landing folder. Hidden paths cannot be read, so each one gets a rejection row."""
    parsed = records.parse_lines(read_landing_folder(spark, landing_folder))
    if hidden := list_hidden_names(spark, landing_folder):
        log.warning(
            "%d hidden names are not loaded, such as %s", len(hidden), hidden[0]
        )
        rejected = (
            spark.createDataFrame(hidden, "string")
            .toDF("object_name")
            .withColumn("reason", lit("hidden_name"))
        )
        return parsed.unionByName(rejected, allowMissingColumns=True)
    return parsed


def replace_raw(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Overwrite the raw table with the files in the landing folder, and return it."""
    return _store(warehouse, _parse_folder(warehouse.spark, landing_folder))


def append_raw(warehouse: Warehouse, landing_folder: str) -> int:
    """Append every file in the landing folder to the raw table, even if already loaded. Return the table's row count."""
    row_count = _store(
        warehouse, _parse_folder(warehouse.spark, landing_folder), append=True
    ).count()
    log.info("the raw table now has %d rows", row_count)
    return row_count


def summarise_last_append(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Count each file's loaded and rejected rows in the latest append, using the stored tables.

    `table_rows` is the raw table's cumulative row count, as if the files had been appended one by one in landing order.
    """
    raw = warehouse.table(RAW)
    loaded = raw.read_last_write()
    rejected = warehouse.table(REJECTED_LINES).read_last_write()
    rows_before = raw.read().count() - loaded.count()
    counts = (
        files.select("file_id", "object_name", "landed_at", lit(RAW).alias("table"))
        .join(
            loaded.groupBy("file_id").agg(count("*").alias("loaded_rows")),
            "file_id",
            "left",
        )
        .join(
            rejected.groupBy("file_id").agg(count("*").alias("rejected_rows")),
            "file_id",
            "left",
        )
        .fillna(0, ["loaded_rows", "rejected_rows"])
    )
    in_landing_order = OrderedGroups.of(
        materialise(counts), ["table"], ["landed_at", "file_id"]
    )
    return in_landing_order.with_running_total("added", col("loaded_rows")).rows.select(
        "file_id",
        "object_name",
        "loaded_rows",
        "rejected_rows",
        (col("added") + rows_before).alias("table_rows"),
    )


def _invalid_header_names(names: Column) -> Column:
    """Return the required header names that are missing or duplicated, or all of them if there is no header."""
    required = lit(list(records.HEADER.values()))
    return F.filter(
        required, lambda name: ~size(F.filter(names, lambda x: x == name)).eqNullSafe(1)
    )


def replace_raw_by_header(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the raw table with the files, resolving columns by header name, and return it."""
    with_headers = files.withColumn(
        "names", evaluate_once(records.header_names(col("csv_text")))
    )
    with_headers = with_headers.withColumn(
        "unusable_names", _invalid_header_names(col("names"))
    )
    is_valid = size("unusable_names") == 0
    warehouse.table(REJECTED_FILES).replace(
        with_headers.where(~is_valid).drop("csv_text")
    )

    positions = array(
        *(
            array_position("names", name).cast("int") - 1
            for name in records.HEADER.values()
        )
    )
    valid_files = with_headers.where(is_valid).select(
        *files.columns, positions.alias("places"), size("names").alias("width")
    )
    field_indices = [col("places")[index] for index in range(len(records.HEADER))]
    return _store(
        warehouse,
        records.parse_lines(
            explode_data_lines(valid_files), field_indices, col("width")
        ),
    )


def restore_current_objects(spark: SparkSession, data_dir: str) -> str:
    """Restore the latest archived version of each object to a scratch landing folder, and return its path."""
    latest_files = get_latest_versions(read_table(spark, data_dir, "landed_files"))
    return restore_landing_folder(latest_files, scratch_path(spark, "landing"))


def load_csv_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the raw table with the latest version of every landed object, and return it."""
    raw = replace_raw(
        warehouse or Warehouse.scratch(spark), restore_current_objects(spark, data_dir)
    )
    return raw.select("object_name", *records.RAW_COLUMNS)


def load_csv_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every version of every landed object to the raw table, and report row counts per file."""
    files = read_table(spark, data_dir, "landed_files")
    warehouse = warehouse or Warehouse.scratch(spark)
    append_raw(warehouse, restore_landing_folder(files, scratch_path(spark, "landing")))
    return summarise_last_append(warehouse, files)


def load_csv_by_header(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all landed files by header name, tolerating reordered or extra columns."""
    raw = replace_raw_by_header(
        warehouse or Warehouse.scratch(spark),
        records.read_landed_files(spark, data_dir),
    )
    return raw.select("file_id", "line_no", *records.RAW_COLUMNS)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine every invalid line in the landed files with its location, so that it can be reported to the sender."""
    rejected = records.get_rejected_lines(
        explode_data_lines(records.read_landed_files(spark, data_dir))
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .table(QUARANTINED_LINES)
        .replace(rejected)
        .read()
    )
