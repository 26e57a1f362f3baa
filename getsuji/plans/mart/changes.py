"""Compute the changes that each daily refresh made to the mart, for all runs at once.

No per-run snapshot is built. Each file is valid for an interval of runs, as are its rows and category names. A mart
row is valid where a row's interval overlaps a name's, so each file is parsed once however many runs load it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from getsuji.functions.industries import LETTERS
from getsuji.functions.periods import DAILY_RUN_OFFSET, JST, time_bucket
from getsuji.operators.grouping import repartition_and_combine
from getsuji.operators.joins import lookup_join
from getsuji.operators.partitions import short_scans
from getsuji.plans.loading.records import get_valid_records, read_landed_files
from getsuji.plans.mart import transform
from getsuji.sources.landing import explode_data_lines
from getsuji.sources.scratch import materialise, temporary_scratch
from getsuji.sources.warehouse import Warehouse

MART_CHANGES = "mart_changes"

# Validity interval in run dates: `since` is inclusive; `until` is exclusive, and null if the interval is open-ended.
_SPAN_COLUMNS = ["since", "until"]


def _loaded_files(files: DataFrame) -> DataFrame:
    """Return the files loaded by any run, with their validity intervals. Only an object's latest file per run is kept."""
    day = time_bucket(
        col("landed_at"), timedelta(days=1), JST.utcoffset(None) - DAILY_RUN_OFFSET
    )
    by_object_and_run = files.groupBy(
        "object_name", date_from_unix_date(day + 1).alias("since")
    )
    latest_files = by_object_and_run.agg(
        F.max(struct("landed_at", "file_id"))["file_id"].alias("file_id")
    )
    until = lead("since").over(Window.partitionBy("object_name").orderBy("since"))
    return files.join(
        latest_files.select("file_id", "since", until.alias("until")), "file_id"
    )


def _compute_count_deltas(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Return the number of active intervals (`copies`) and its change (`step`) per key and `run_date`."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy("digest", *keys, "run_date").agg(F.sum("step").alias("step"))

    endpoints = intervals.select(
        *keys, posexplode(array(*_SPAN_COLUMNS)).alias("is_end", "run_date")
    ).dropna(subset="run_date")
    # Partition by a hash of the keys. Using the keys directly would make the window shuffle again if one is a double.
    events = endpoints.select(
        xxhash64(*keys).alias("digest"),
        *keys,
        "run_date",
        (1 - 2 * col("is_end")).alias("step"),
    )
    deltas = repartition_and_combine(events, ["digest"], sum_deltas).where("step != 0")
    active_count = F.sum("step").over(
        Window.partitionBy("digest", *keys).orderBy("run_date")
    )
    return deltas.withColumn("copies", active_count).drop("digest")


def _name_spans(staged: DataFrame) -> DataFrame:
    """Return non-overlapping validity intervals per large category and name, with a null name where there is none.

    An interval is not split when only the number of files containing the name changes: that can happen on every run,
    and each split would duplicate every row of the category in the join.
    """

    def to_intervals(deltas: DataFrame, keys: list[str]) -> DataFrame:
        until = lead("run_date").over(Window.partitionBy(keys).orderBy("run_date"))
        return deltas.select(
            *keys,
            "copies",
            col("run_date").alias("named_since"),
            until.alias("named_until"),
        )

    name_keys = ["large_category", "large_category_name"]
    category_keys = ["large_category"]
    names = materialise(
        transform.build_category_dimension(staged, *_SPAN_COLUMNS).where(
            col("large_category").isin(LETTERS)
        )
    )
    initial_counts = names.select(
        *category_keys, lit(date(1900, 1, 1)).alias("run_date"), lit(0).alias("copies")
    ).distinct()
    category_counts = (
        _compute_count_deltas(names, category_keys)
        .drop("step")
        .unionByName(initial_counts)
    )
    name_transitions = _compute_count_deltas(names, name_keys).where(
        "copies = step OR copies = 0"
    )
    name_intervals = to_intervals(name_transitions, name_keys).where("copies > 0")
    return name_intervals.unionByName(
        to_intervals(category_counts, category_keys).where("copies = 0"), True
    ).drop("copies")


def compute_mart_changes(files: DataFrame) -> DataFrame:
    """Return the mart rows whose occurrence count changed in each run, with the counts before and after."""
    staged = materialise(
        transform.stage(
            get_valid_records(explode_data_lines(_loaded_files(files))), *_SPAN_COLUMNS
        ),
        short_files=True,
    )
    with_names = lookup_join(
        transform.categorise(staged, *_SPAN_COLUMNS),
        materialise(_name_spans(staged)),
        ["large_category"],
    )
    intervals = with_names.withColumns(
        {
            "since": greatest("since", "named_since"),
            "until": least("until", "named_until"),
        }
    )
    overlaps = col("until").isNull() | (col("since") < col("until"))
    with short_scans(staged):
        deltas = materialise(
            _compute_count_deltas(intervals.where(overlaps), transform.MART_COLUMNS)
        )
    return deltas.select(
        "run_date",
        *transform.MART_COLUMNS,
        when(col("step") > 0, "added").otherwise("removed").alias("change"),
        (col("copies") - col("step")).alias("copies_before"),
        col("copies").alias("copies_after"),
    )


def mart_refresh_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the mart rows that each daily refresh added and removed, so that dashboard changes can be traced."""
    table = (warehouse or Warehouse.scratch(spark)).table(MART_CHANGES)
    with temporary_scratch():
        return table.replace(
            compute_mart_changes(read_landed_files(spark, data_dir))
        ).read()
