"""Shared data model and helpers for the history and analysis jobs.

A *series* is one middle category of one table in one area, and a *cell* is one month of a series. Every row loaded
for a cell is a *record*; the one with the highest `row_id` is the latest. A *fact* is a cell whose latest record has
a non-null value.

A cell can have any number of records, so they are deduplicated with functions that support map-side aggregation.
After that, group sizes are bounded regardless of the input: at most 2,400 months per series, and at most 100 middle
categories per area and month. Windows over facts are therefore safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, first, last, lit, max_by, min_by, when

from getsuji import settings
from getsuji.functions import industries, periods
from getsuji.functions.units import unit_scale
from getsuji.sources.archive import read_table

SERIES_KEYS = ["tab_code", "area_code", "middle_category"]
CELL_KEYS = [*SERIES_KEYS, "month"]

# Spark compares the first sort key much faster than the rest, so the highest-cardinality key goes first.
_SERIES_KEYS_BY_AREA = ["area_code", "middle_category", "tab_code"]
CELL_KEYS_BY_AREA = ["area_code", "month", "middle_category", "tab_code"]


def filter_valid_months(observations: DataFrame) -> DataFrame:
    """Keep rows whose period label is a month in the standard format, adding `month` and `provisional`."""
    label = col("period_label")
    return observations.where(periods.is_valid_month(label)).withColumns(
        {
            "month": periods.parse_month(label),
            "provisional": periods.is_provisional(label),
        }
    )


def filter_middle_categories(observations: DataFrame) -> DataFrame:
    """Keep rows at the middle category level, regardless of period, adding `middle_category`."""
    industry = col("industry")
    filtered = observations.where(industries.is_middle_category(industry))
    return filtered.withColumn("middle_category", industries.middle_category(industry))


def get_cell_records(observations: DataFrame) -> DataFrame:
    """Return the records that belong to a cell. Duplicates from retried loads are not removed."""
    return filter_valid_months(filter_middle_categories(observations))


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str | Column], *columns: str
) -> DataFrame:
    """Return `columns` from the row with the highest `row_id` for each key, including nulls."""
    return df.groupBy(*keys).agg(
        *(max_by(column, "row_id").alias(column) for column in columns)
    )


def get_latest_by_cell(df: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the record with the highest `row_id` for each cell."""
    return get_latest_by_key(df, CELL_KEYS_BY_AREA, *columns).select(
        *CELL_KEYS, *columns
    )


def latest_value_where(condition: Column, column: str = "value") -> Column:
    """Build an aggregate that returns `column` from the matching row with the highest `row_id`."""
    return max_by(column, when(condition, col("row_id")))


def earliest_value_where(condition: Column, column: str = "value") -> Column:
    """Build an aggregate that returns `column` from the matching row with the lowest `row_id`."""
    return min_by(column, when(condition, col("row_id")))


def get_current_cells(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the nullable `value` and any extra `columns` from each cell's latest record."""
    return get_latest_by_cell(get_cell_records(observations), "value", *columns)


def get_current_facts(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the cells whose latest value is non-null. A withdrawn value does not fall back to an older one."""
    return get_current_cells(observations, *columns).where(col("value").isNotNull())


def read_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current facts from the archive. Downstream table and area filters are still pushed down to the scan."""
    return get_current_facts(read_table(spark, data_dir, "observations"), *columns)


def partition_by_series(facts: DataFrame, costly: bool = False) -> DataFrame:
    """Repartition facts by series and add `month_index`, so that subsequent series windows share one shuffle.

    Spark coalesces small partitions. Set `costly` to prevent that when expensive per-row work follows.
    """
    partition_args = [settings.shuffle_partitions(facts.sparkSession)] if costly else []
    repartitioned = facts.repartition(*partition_args, *SERIES_KEYS)
    return repartitioned.withColumn("month_index", periods.month_index(col("month")))


def series_window(*extra_keys: str | Column) -> WindowSpec:
    """Return a window partitioned by series and any `extra_keys`."""
    return Window.partitionBy(*_SERIES_KEYS_BY_AREA, *extra_keys)


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return series_window().orderBy("month_index")


def month_range_window(start: int, end: int) -> WindowSpec:
    """Return a series window over calendar month offsets `start` to `end`, inclusive. Missing months add no rows."""
    return ordered_series_window().rangeBetween(start, end)


def lag_months(months: int, column: str = "value") -> Column:
    """Lag `column` by exactly `months` calendar months within the series. Null if that month is missing."""
    return first(column).over(month_range_window(-months, -months))


def with_unit_size(series: DataFrame) -> DataFrame:
    """Replace `unit` with `unit_size`, the multiplier to yen or persons. Expects the output of `partition_by_series`.

    Missing or unknown units are forward-filled within the series, then backfilled, and otherwise default to 1.
    """
    with_factor = series.withColumn(
        "unit_size", unit_scale(col("unit"))["factor"]
    ).drop("unit")
    unbounded_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_known = last("unit_size", ignorenulls=True)
    first_known = first("unit_size", ignorenulls=True)
    return with_factor.withColumn(
        "unit_size",
        coalesce(
            last_known.over(ordered_series_window()),
            first_known.over(unbounded_window),
            lit(1),
        ),
    )
