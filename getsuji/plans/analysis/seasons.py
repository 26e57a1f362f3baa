"""Monthly pivots and seasonal adjustment of each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, year

from getsuji.plans.facts import (
    CELL_KEYS,
    SERIES_KEYS,
    partition_by_series,
    month_range_window,
    read_facts,
    series_window,
)


def pivot_by_month(facts: DataFrame) -> DataFrame:
    """Pivot facts to one row per series and year, with a column per month. Requires the `provisional` column."""
    month_of_year = F.month("month")
    value = col("value")
    month_columns = (
        F.max(when(month_of_year == month, value)).alias(f"m{month:02d}")
        for month in range(1, 13)
    )
    return facts.groupBy(*SERIES_KEYS, year("month").alias("year")).agg(
        *month_columns,
        count("*").cast("int").alias("month_count"),
        count_if("provisional").cast("int").alias("provisional_months"),
    )


def adjust_by_moving_average(facts: DataFrame) -> DataFrame:
    """Seasonally adjust the positive facts using classical multiplicative decomposition.

    The trend is a centred 12-month moving average. Each calendar month's seasonal factor is its mean ratio to the
    trend, normalised so that the 12 factors average 1. Series too short or sparse to yield all 12 are dropped.
    """
    value = col("value")
    window_13m = month_range_window(-6, 6)
    window_11m = month_range_window(-5, 5)
    # The two outermost months appear in only one of the sums, which gives them half weight.
    trend = when(
        count("*").over(window_13m) == 13,
        (F.sum(value).over(window_13m) + F.sum(value).over(window_11m)) / 24,
    )
    with_trend = partition_by_series(facts.where(value > 0)).withColumns(
        {"trend": trend, "season": F.month("month")}
    )

    season_window = series_window("season")
    with_raw_factor = with_trend.withColumns(
        {
            "raw_factor": avg(value / col("trend")).over(season_window),
            "first_of_season": F.min("month").over(season_window),
        }
    )
    deduplicated_factor = when(
        col("month") == col("first_of_season"), col("raw_factor")
    )
    mean_factor = when(
        count(deduplicated_factor).over(series_window()) == 12,
        avg(deduplicated_factor).over(series_window()),
    )
    with_factor = with_raw_factor.withColumn(
        "factor", col("raw_factor") / mean_factor
    ).where(col("factor").isNotNull())
    return with_factor.select(
        *CELL_KEYS, value, "trend", "factor", (value / col("factor")).alias("adjusted")
    )


def yearly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosstab of every series, with years as rows and months as columns."""
    return pivot_by_month(read_facts(spark, data_dir, "provisional"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove seasonality from every series, so that consecutive months are comparable."""
    return adjust_by_moving_average(read_facts(spark, data_dir))
