"""Forecast each series one year ahead from its growth rate, seasonality and latest level.

All three are medians on the log scale, so misplaced digits and past temporary downturns do not skew the forecast.
Every step is a window function within one series, so they all share a single shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    median,
    month,
    when,
)

from getsuji.functions.numbers import clip
from getsuji.plans.facts import (
    SERIES_KEYS,
    partition_by_series,
    lag_months,
    read_facts,
    series_window,
    with_unit_size,
)

LAST_TRAINING_YEAR = 2021
# Trailing months of the last year used to estimate the level: enough for the median to tolerate two outliers.
_LEVEL_MONTHS = 5
# Clip log values to this bound so that exp() does not overflow a double.
_MAX_LOG_VALUE = 700.0


def forecast_next_year(facts: DataFrame, last_year: int) -> DataFrame:
    """Forecast the year after `last_year` for each series that has all twelve months of `last_year`.

    Requires a `unit` column. Later facts only populate `actual`. `forecast` is in the series' last training unit.
    """
    value = col("value")
    log_value = col("log")
    year = F.year("month")
    history = (
        partition_by_series(facts, costly=True)
        .withColumn("actual", lag_months(-12))
        .where(year <= last_year)
    )
    value_in_latest_unit = (
        value * col("unit_size") / max_by("unit_size", "month").over(series_window())
    )
    with_log = with_unit_size(history).withColumn("log", log(value_in_latest_unit))

    with_yoy_diff = with_log.withColumn("step", log_value - lag_months(12, "log"))
    growth = coalesce(median("step").over(series_window()), lit(0.0))
    year_offset = col("month_index") / 12 - last_year
    detrended = with_yoy_diff.withColumn("growth", growth).withColumn(
        "flat", log_value - col("growth") * year_offset
    )
    centred = detrended.withColumn(
        "swing", col("flat") - median("flat").over(series_window(year))
    )
    seasonal_effect = coalesce(
        median("swing").over(series_window(month("month"))), lit(0.0)
    )
    latest = centred.withColumn("season", seasonal_effect).where(year == last_year)

    recent_level = when(
        month("month") > 12 - _LEVEL_MONTHS, col("flat") - col("season")
    )
    with_level = latest.withColumns(
        {
            "level": median(recent_level).over(series_window()),
            "months": count("*").over(series_window()),
        }
    )
    predicted = exp(
        clip(
            col("level") + col("season") + col("growth") * (year_offset + 1),
            _MAX_LOG_VALUE,
        )
    )
    # A series with no positive value in its trailing months is treated as discontinued and forecast as zero.
    forecast = coalesce(predicted, lit(0.0)).alias("forecast")
    complete = with_level.where(col("months") == 12)
    return complete.select(
        *SERIES_KEYS, add_months("month", 12).alias("month"), "actual", forecast
    )


def forecast_series(
    spark: SparkSession, data_dir: str, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Forecast the year after `last_year` (2022 by default) from prior years, with actuals for comparison."""
    return forecast_next_year(read_facts(spark, data_dir, "unit"), last_year)
