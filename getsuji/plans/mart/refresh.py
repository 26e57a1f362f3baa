"""End-to-end mart refresh jobs, triggered by a scheduler or run manually."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from getsuji.plans.loading.extract import land_datasets, select_cells
from getsuji.plans.loading.load import (
    RAW,
    append_raw,
    replace_raw,
    restore_current_objects,
)
from getsuji.plans.loading.records import read_landed_files
from getsuji.plans.mart import publish
from getsuji.plans.quality.files import validate_files
from getsuji.plans.steps import Steps, run_steps
from getsuji.sources.archive import read_table
from getsuji.sources.restoring import restore_landing_folder
from getsuji.sources.scratch import scratch_path
from getsuji.sources.warehouse import Warehouse

LOADED_VERSIONS = "loaded_versions"


def _build_refresh_steps(warehouse: Warehouse, landing_folder: str) -> Steps:
    raw_table = warehouse.table(RAW)
    return {
        "load": lambda: replace_raw(warehouse, landing_folder),
        "stage": lambda: publish.publish_staged(warehouse, raw_table.read()),
        "categorise": lambda: publish.publish_categorised(warehouse),
        "dimension": lambda: publish.publish_dimension(warehouse),
        "mart": lambda: publish.publish_mart(warehouse),
        "clean_up": raw_table.drop,
    }


def refresh_step_by_step(
    warehouse: Warehouse, landing_folder: str, retry_delay: float = 0
) -> DataFrame:
    """Rebuild the mart from the landing folder, one step per table. Retries and resumed runs skip completed steps."""
    run_steps(
        warehouse.progress("daily_refresh"),
        _build_refresh_steps(warehouse, landing_folder),
        retry_delay,
    )
    return warehouse.table(publish.MART).read()


def refresh_in_one_step(
    warehouse: Warehouse, landing_folder: str, retry_delay: float = 0
) -> DataFrame:
    """Rebuild the mart from the landing folder. The four tables share one step, so a retry rebuilds all of them."""
    raw_table = warehouse.table(RAW)
    steps = {
        "load": lambda: replace_raw(warehouse, landing_folder),
        "transform": lambda: publish.publish_all(warehouse, raw_table.read()),
        "clean_up": raw_table.drop,
    }
    run_steps(warehouse.progress("script_refresh"), steps, retry_delay)
    return warehouse.table(publish.MART).read()


def refresh_from_source(
    warehouse: Warehouse, cells: DataFrame, landing_folder: str, retry_delay: float = 0
) -> DataFrame:
    """Extract the selected cells of the provider's datasets to the landing folder, then rebuild the mart."""
    steps = {
        "extract": lambda: land_datasets(cells, landing_folder),
        **_build_refresh_steps(warehouse, landing_folder),
    }
    run_steps(warehouse.progress("source_refresh"), steps, retry_delay)
    return warehouse.table(publish.MART).read()


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and sum of values for each published table."""

    def summarise_table(name: str) -> DataFrame:
        value_sum = (
            lit(None).cast("double") if name == publish.DIMENSION else F.sum("value")
        )
        totals = (
            warehouse.table(name)
            .read()
            .agg(count("*").alias("row_count"), value_sum.alias("value_sum"))
        )
        return totals.select(lit(name).alias("table_name"), "*")

    tables = [publish.STAGED, publish.CATEGORISED, publish.DIMENSION, publish.MART]
    return reduce(DataFrame.unionByName, map(summarise_table, tables))


def daily_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the daily refresh: load the landed objects, publish the four tables and drop the raw table."""
    return refresh_step_by_step(
        warehouse or Warehouse.scratch(spark), restore_current_objects(spark, data_dir)
    )


def choose_versions(files: DataFrame) -> DataFrame:
    """Return the version to load for each object, with its validation result, line counts and selection `reason`.

    Prefer the latest valid version. If there is none, fall back to the latest version with any valid lines.
    """
    validated = validate_files(files).join(
        files.select("file_id", "landed_at"), "file_id"
    )
    recency = struct("landed_at", "file_id")
    priority = struct(
        "last_sound", (col("good_lines") > 0).alias("has_rows"), recency.alias("landed")
    )
    version = struct(
        priority.alias("merit"), "file_id", "verdict", "good_lines", "bad_lines"
    )
    best = validated.groupBy("object_name").agg(
        F.max(version).alias("best"), F.max(recency)["file_id"].alias("newest")
    )
    reason = (
        when(col("verdict") != "ok", "no_sound_version")
        .when(col("file_id") == col("newest"), "newest")
        .otherwise("newer_versions_unsound")
    )
    return (
        best.select("object_name", "newest", "best.*")
        .withColumn("reason", reason)
        .drop("merit", "newest")
    )


def sound_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the daily refresh on the best version of each object, so that a landed error page cannot erase its rows."""
    files = read_landed_files(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    selected = warehouse.table(LOADED_VERSIONS).replace(choose_versions(files)).read()
    folder = restore_landing_folder(
        files.join(selected, "file_id", "left_semi"), scratch_path(spark, "landing")
    )
    return refresh_step_by_step(warehouse, folder)


def script_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the four tables from the landed objects in a single step, and return a summary of each table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_in_one_step(warehouse, restore_current_objects(spark, data_dir))
    return summarise_tables(warehouse)


def source_to_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract national sales from the provider's datasets to CSV files, then load them and publish the mart."""
    cells = select_cells(read_table(spark, data_dir, "source_cells"))
    return refresh_from_source(
        warehouse or Warehouse.scratch(spark), cells, scratch_path(spark, "landing")
    )


def extract_append_stage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the three standalone jobs in sequence: extract, append to the raw table, and stage."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = scratch_path(spark, "landing")
    land_datasets(select_cells(read_table(spark, data_dir, "source_cells")), folder)
    append_raw(warehouse, folder)
    return publish.publish_staged(warehouse, warehouse.table(RAW).read())
