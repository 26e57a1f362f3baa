"""Revision history and point-in-time snapshots of monthly figures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from getsuji.functions.periods import jst_midnight
from getsuji.operators.sequences import OrderedGroups
from getsuji.plans.facts import (
    CELL_KEYS,
    CELL_KEYS_BY_AREA,
    latest_value_where,
    earliest_value_where,
    get_cell_records,
)
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import Warehouse

REVISION_HISTORY = "revision_history"
YEAR_STARTS = (date(2021, 1, 1), date(2022, 1, 1), date(2023, 1, 1))


def _with_previous_record(observations: DataFrame, *columns: str) -> OrderedGroups:
    """Order each cell's records by `row_id` and add the previous record, which may be a duplicate, as `before`."""
    records = get_cell_records(observations).select(
        *CELL_KEYS, "row_id", "value", "provisional", *columns
    )
    ordered = OrderedGroups.of(records, CELL_KEYS_BY_AREA, ["row_id"], has_copies=True)
    return ordered.with_previous("before", struct("row_id", "value", "provisional"))


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cell. Only a change in value or provisional status starts a new version."""
    same_value, same_status = (
        col("before")[name].eqNullSafe(col(name)) for name in ("value", "provisional")
    )
    version_starts = _with_previous_record(observations, "loaded_at").where(
        ~same_value | ~same_status
    )
    versions = (
        version_starts.with_position("version")
        .with_next("valid_to", col("loaded_at"))
        .rows
    )
    return versions.select(
        *CELL_KEYS,
        col("version").cast("int"),
        "value",
        "provisional",
        col("loaded_at").alias("valid_from"),
        "valid_to"
    )


def count_changes_by_load(observations: DataFrame) -> DataFrame:
    """Count each load's records by change type, ignoring duplicates."""
    previous = col("before")
    provisional = col("provisional")
    conditions = {
        "new_cells": previous.isNull(),
        "reverted": provisional & ~previous["provisional"],
        "finalised": ~provisional & previous["provisional"],
        "revised": ~previous["value"].eqNullSafe(col("value")),
        "unchanged": lit(True),
    }
    first_matching_kind = coalesce(
        *(when(condition, kind) for kind, condition in conditions.items())
    )
    is_duplicate = previous["row_id"].eqNullSafe(col("row_id"))
    changes = _with_previous_record(observations, "load_id").rows.where(~is_duplicate)
    classified = changes.withColumn("kind", first_matching_kind)
    return classified.groupBy("load_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in conditions)
    )


def get_cells_as_of(observations: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a snapshot of each cell as of 00:00 JST on each day. All snapshots are computed in one aggregation."""
    snapshots = []
    for day in days:
        is_before_cutoff = col("loaded_at") < jst_midnight(day)
        latest_values = (
            latest_value_where(is_before_cutoff, column).alias(column)
            for column in ("value", "provisional")
        )
        snapshots.append(struct(lit(day).alias("as_of"), *latest_values))
    cells = get_cell_records(observations).groupBy(CELL_KEYS)
    wide = cells.agg(
        array(*snapshots).alias("snapshots"),
        max_by("value", "row_id").alias("present_value"),
    )
    snapshot_rows = wide.select(*CELL_KEYS, "present_value", inline("snapshots")).where(
        col("provisional").isNotNull()
    )
    has_changed = ~col("value").eqNullSafe(col("present_value"))
    return snapshot_rows.select(
        "as_of", *CELL_KEYS, "value", "provisional", has_changed.alias("changed_since")
    )


def get_first_releases(observations: DataFrame) -> DataFrame:
    """Return the first provisional value and the first final value of each cell."""
    provisional = col("provisional")
    cells = get_cell_records(observations).groupBy(CELL_KEYS)
    return cells.agg(
        earliest_value_where(provisional).alias("provisional_value"),
        earliest_value_where(~provisional).alias("final_value"),
    )


def compute_revision_statistics(releases: DataFrame) -> DataFrame:
    """Summarise the magnitude and direction of provisional-to-final revisions per table and middle category.

    The median is exact. It is computed by ranking, because one category's pairs may not fit in a single task.
    """
    group_keys = ["tab_code", "middle_category"]
    provisional = col("provisional_value")
    final = col("final_value")
    revision = (final - provisional) / provisional
    pairs = releases.where((provisional > 0) & (final > 0))
    revisions = materialise(
        pairs.select(
            *CELL_KEYS, revision.alias("revision"), F.abs(revision).alias("size")
        )
    )
    by_size = OrderedGroups.of(revisions, group_keys, ["size", "area_code", "month"])
    ranked = by_size.with_position("rank").with_group_size("ranks").rows
    is_median_row = F.abs(2 * col("rank") - col("ranks") - 1) <= 1
    return ranked.groupBy(group_keys).agg(
        count("*").alias("pairs"),
        avg("revision").alias("mean_revision"),
        avg(when(is_median_row, col("size"))).alias("median_abs_revision"),
        avg((col("revision") > 0).cast("int")).alias("upward_share"),
    )


def fact_revision_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of each monthly figure with its validity interval, so that past reports can be audited."""
    versions = build_version_history(read_table(spark, data_dir, "observations"))
    return (
        (warehouse or Warehouse.scratch(spark))
        .table(REVISION_HISTORY)
        .replace(versions)
        .read()
    )


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change counts per load, including late loads whose provisional figures overwrote final ones."""
    return count_changes_by_load(read_table(spark, data_dir, "observations"))


def facts_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = YEAR_STARTS
) -> DataFrame:
    """Return the monthly figures as of the given days, flagging those that have changed since."""
    return get_cells_as_of(read_table(spark, data_dir, "observations"), days)


def provisional_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of each industry's provisional figures."""
    return compute_revision_statistics(
        get_first_releases(read_table(spark, data_dir, "observations"))
    )
