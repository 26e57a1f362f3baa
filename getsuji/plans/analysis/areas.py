"""Aggregate facts up the area hierarchy and remap merged areas to their successors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from getsuji.operators.links import find_chain_ends, roll_up
from getsuji.plans.facts import CELL_KEYS, read_facts
from getsuji.sources.archive import NATIONAL_AREA_CODE, read_table


def roll_up_area_totals(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum the facts of each area and all its descendants, per table and month.

    Published national values are measured separately and excluded; the national row is the sum of the districts.
    """
    districts = facts.where(col("area_code") != NATIONAL_AREA_CODE).withColumnRenamed(
        "area_code", "node"
    )
    direct_totals = districts.groupBy("node", "tab_code", "month").agg(
        F.sum("value").alias("total"), lit(1).alias("reporting_areas")
    )
    parent_edges = areas.select("area_code", "parent_code").toDF("node", "next")
    totals = roll_up(
        direct_totals, parent_edges, ["tab_code", "month"], ["total", "reporting_areas"]
    )
    return totals.withColumnRenamed("node", "area_code")


def resolve_merged_areas(areas: DataFrame) -> DataFrame:
    """Return `area_code`, `present_code` and `steps` for each retired area whose merger chain ends at an active one."""
    chain_ends = find_chain_ends(
        areas.select("area_code", "merged_into").toDF("node", "next")
    )
    return chain_ends.where(col("steps") > 0).toDF("area_code", "present_code", "steps")


def aggregate_to_current_boundaries(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum facts by current area code. Facts whose area cannot be resolved keep their original code."""
    joined = facts.join(resolve_merged_areas(areas), "area_code", "left")
    remapped = joined.withColumn("area_code", coalesce("present_code", "area_code"))
    return remapped.groupBy(CELL_KEYS).agg(
        F.sum("value").alias("total"),
        count("*").alias("source_areas"),
        coalesce(F.max("steps"), lit(0)).cast("int").alias("longest_chain"),
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals at every level of the area hierarchy, since district groups publish no data of their own."""
    return roll_up_area_totals(
        read_facts(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def restate_merged_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the full history on current area boundaries, so that a merger does not look like growth."""
    return aggregate_to_current_boundaries(
        read_facts(spark, data_dir), read_table(spark, data_dir, "areas")
    )
