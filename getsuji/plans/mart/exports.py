"""Sorted exports for consumers that rely on row order, such as spreadsheets and diff tools.

The published tables themselves are not sorted: that would add the only full shuffle in the mart pipeline.
"""

from pyspark.sql import DataFrame, SparkSession

from getsuji.operators.ordered_export import export_in_order
from getsuji.plans.mart import publish, transform
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise, scratch_path

# The leading columns are the consumers' lookup keys; the rest are tie-breakers that make the order deterministic.
EXPORT_ORDER = {
    publish.STAGED: ["industry", "date", "item", "area", "value", "unit"],
    publish.CATEGORISED: [
        "middle_category",
        "date",
        "item",
        "area",
        "middle_category_name",
        "value",
        "unit",
    ],
    publish.MART: [
        "middle_category",
        "date",
        "item",
        "area",
        "large_category_name",
        "middle_category_name",
        "value",
        "unit",
    ],
}


def _stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.stage(read_table(spark, data_dir, "observations"))


def _export(df: DataFrame, table_name: str) -> DataFrame:
    return export_in_order(
        df, EXPORT_ORDER[table_name], scratch_path(df.sparkSession, "export")
    )


def staged_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged rows sorted by industry and date, with a global row number."""
    return _export(_stage_observations(spark, data_dir), publish.STAGED)


def categorised_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the categorised rows sorted by middle category and date, with a global row number."""
    return _export(
        transform.categorise(_stage_observations(spark, data_dir)), publish.CATEGORISED
    )


def mart_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart sorted by middle category and date, with a global row number."""
    staged = _stage_observations(spark, data_dir)
    dimension = materialise(transform.build_category_dimension(staged))
    return _export(
        transform.join_category_names(transform.categorise(staged), dimension),
        publish.MART,
    )
