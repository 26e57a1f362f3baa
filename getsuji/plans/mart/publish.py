"""Publish the staged, categorised, dimension and mart tables. Each step reads the persisted upstream output."""

from pyspark.sql import DataFrame, SparkSession

from getsuji.plans.mart import transform
from getsuji.sources.archive import read_table
from getsuji.sources.warehouse import Warehouse

STAGED = "staged"
CATEGORISED = "categorised"
DIMENSION = "dimension"
MART = "mart"


def publish_staged(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the staged table and return it."""
    return warehouse.table(STAGED).replace(transform.stage(raw)).read()


def publish_categorised(warehouse: Warehouse) -> DataFrame:
    """Overwrite the categorised table and return it."""
    return (
        warehouse.table(CATEGORISED)
        .replace(transform.categorise(warehouse.table(STAGED).read()))
        .read()
    )


def publish_dimension(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dimension table and return it."""
    return (
        warehouse.table(DIMENSION)
        .replace(transform.build_category_dimension(warehouse.table(STAGED).read()))
        .read()
    )


def publish_mart(warehouse: Warehouse) -> DataFrame:
    """Overwrite the mart table and return it."""
    df = transform.join_category_names(
        warehouse.table(CATEGORISED).read(), warehouse.table(DIMENSION).read()
    )
    return warehouse.table(MART).replace(df).read()


def publish_all(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite all four tables and return the mart."""
    publish_staged(warehouse, raw)
    publish_categorised(warehouse)
    publish_dimension(warehouse)
    return publish_mart(warehouse)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def stage_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the archive's monthly rows, converting period labels to first-of-month date strings."""
    return publish_staged(
        warehouse or Warehouse.scratch(spark), _read_raw(spark, data_dir)
    )


def categorise_industries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly rows with their category code, name and letter, excluding totals and heading subtotals."""
    df = transform.categorise(transform.stage(_read_raw(spark, data_dir)))
    return (warehouse or Warehouse.scratch(spark)).table(CATEGORISED).replace(df).read()


def large_category_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the major category letters and names as they appear in the monthly heading rows."""
    df = transform.build_category_dimension(transform.stage(_read_raw(spark, data_dir)))
    return (warehouse or Warehouse.scratch(spark)).table(DIMENSION).replace(df).read()


def build_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the four tables from the archive, and return the mart that dashboards read."""
    return publish_all(
        warehouse or Warehouse.scratch(spark), _read_raw(spark, data_dir)
    )
