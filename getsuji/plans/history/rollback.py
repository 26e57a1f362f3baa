"""Roll back loads whose row count differs from the count declared by the sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from getsuji.functions.periods import parse_year
from getsuji.operators.joins import lookup_join, split_by_bloom_filter
from getsuji.operators.merge import read_or_empty, upsert
from getsuji.operators.partitions import short_scans
from getsuji.operators.row_counts import count_rows
from getsuji.plans.facts import get_latest_by_key
from getsuji.plans.history.upserts import (
    LABEL_KEYS,
    LABEL_KEYS_BY_AREA,
    to_labelled_cells,
)
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import Table, Warehouse

LOADED_FIGURES = "loaded_figures"
QUARANTINED_ROWS = "quarantined_rows"

_FIGURE_COLUMNS = ["load_id", "row_id", "value"]


def get_current_figures(
    observations: DataFrame, target_cells: DataFrame | None = None
) -> DataFrame:
    """Return the latest value of each labelled cell, with its source `load_id` and `row_id`.

    If `target_cells` is given, a Bloom filter drops nearly all other cells before the shuffle.
    """
    cells = to_labelled_cells(observations)
    if target_cells is not None:
        cells, _ = split_by_bloom_filter(cells, target_cells, LABEL_KEYS)
    return get_latest_by_key(cells, LABEL_KEYS_BY_AREA, *_FIGURE_COLUMNS).drop("year")


def find_faulty_loads(observations: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the `load_id` of each load whose distinct row count differs from `announced_rows`."""
    row_counts = count_rows(observations, "load_id").select(
        "load_id", zeroifnull("distinct_rows").alias("rows")
    )
    return (
        row_counts.join(load_log, "load_id")
        .where(col("rows") != col("announced_rows"))
        .select("load_id")
    )


def roll_back(
    figures: Table, quarantine: Table, observations: DataFrame, loads: DataFrame
) -> DataFrame:
    """Quarantine the rows of the given loads, restore the figures they overwrote, and return the changed cells.

    Each table is written only if it has pending changes, so an interrupted or completed rollback is safe to rerun.
    """
    loads = materialise(loads.select("load_id", lit(True).alias("undone")).distinct())
    is_rolled_back = col("undone")
    flagged = lookup_join(observations, loads, ["load_id"])
    pending_loads = loads.join(
        read_or_empty(quarantine, observations).select("load_id").distinct(),
        "load_id",
        "left_anti",
    )
    if not (quarantine.exists() and pending_loads.isEmpty()):
        to_quarantine = lookup_join(
            observations, materialise(pending_loads), ["load_id"]
        ).where(is_rolled_back)
        quarantine.append(to_quarantine.select(observations.columns))

    affected = (
        lookup_join(figures.read(), loads, ["load_id"])
        .where(is_rolled_back)
        .drop("undone")
    )
    affected = materialise(
        affected.withColumnsRenamed(
            {name: f"undone_{name}" for name in _FIGURE_COLUMNS}
        )
    )
    changes = materialise(
        affected.join(
            get_current_figures(flagged.where(is_rolled_back.isNull()), affected),
            LABEL_KEYS,
            "left",
        )
    )
    is_restored = col("row_id").isNotNull()
    if not changes.isEmpty():
        with short_scans(figures.read()):
            upsert(
                figures,
                changes.select(figures.read().columns),
                LABEL_KEYS,
                keep=is_restored,
            )
    return changes.select(
        *LABEL_KEYS,
        when(is_restored, "restored").otherwise("deleted").alias("action"),
        *(f"undone_{name}" for name in _FIGURE_COLUMNS),
        col("row_id").alias("restored_row_id"),
        col("value").alias("restored_value"),
    )


def roll_back_faulty_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll back every load with a row count mismatch. If the figures table is missing, build it from all loads first."""
    warehouse = warehouse or Warehouse.scratch(spark)
    observations = read_table(spark, data_dir, "observations")
    figures = warehouse.table(
        LOADED_FIGURES, partition_by=parse_year(col("period_label")), gather=False
    )
    if not figures.exists():
        with short_scans(observations):
            figures.replace(get_current_figures(observations))
    faulty_loads = find_faulty_loads(
        observations, read_table(spark, data_dir, "load_log")
    )
    return roll_back(
        figures, warehouse.table(QUARANTINED_ROWS), observations, faulty_loads
    )
