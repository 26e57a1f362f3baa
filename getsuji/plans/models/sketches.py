"""Approximate aggregates using sketches built per task, so raw values and keys are never shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
    year,
)

from getsuji.functions.periods import to_jst_date
from getsuji.plans.facts import read_facts
from getsuji.sources.archive import NATIONAL_AREA_CODE, read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most 0.1% of the group size.
_RANK_ACCURACY = 1_000
# A sketch keeps the 2 ** 14 smallest hashes. It is exact up to that many keys, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))


def estimate_monthly_cardinality(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series, distinct cells and cumulative distinct cells per load month (JST).

    A theta sketch depends only on the set of keys, so duplicate rows and file layout do not affect the estimates.
    The cumulative union processes only one sketch per month.
    """
    series_keys = ["tab_code", "area_code", "industry"]
    monthly_sketches = observations.groupBy(
        trunc(to_jst_date(col("loaded_at")), "month").alias("load_month")
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(_null_safe_hash(*series_keys), _SKETCH_BITS).alias("series"),
        theta_sketch_agg(
            _null_safe_hash(*series_keys, "period_label"), _SKETCH_BITS
        ).alias("cells"),
    )
    cumulative_sketch = theta_union_agg("cells", _SKETCH_BITS).over(
        Window.orderBy("load_month")
    )
    return monthly_sketches.select(
        "load_month",
        "row_count",
        theta_sketch_estimate("series").alias("series_estimate"),
        theta_sketch_estimate("cells").alias("cell_estimate"),
        theta_sketch_estimate(cumulative_sketch).alias("cells_to_date"),
    )


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the fact count and four approximate quantiles per table, middle category and year."""
    aggregated = facts.groupBy(
        "tab_code", "middle_category", year("month").alias("year")
    ).agg(
        count("*").alias("fact_count"),
        percentile_approx("value", list(QUANTILES.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("quantiles")


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series and cells loaded each month, and the cumulative number of distinct cells."""
    return estimate_monthly_cardinality(read_table(spark, data_dir, "observations"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of district values for each industry and year."""
    return estimate_value_quantiles(
        read_facts(spark, data_dir).where(col("area_code") != NATIONAL_AREA_CODE)
    )
