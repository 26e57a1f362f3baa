"""Reconcile monthly sales with the published row and column totals using iterative proportional fitting (IPF).

Each area and year forms an independent table of at most 100 middle categories by 12 months. Spark builds the tables
and applies the factors. Only fitting the twelve monthly factors runs in NumPy, vectorised over thousands of tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    forall,
    get,
    inline,
    lit,
    make_date,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from getsuji.functions import industries, periods
from getsuji.functions.numbers import array_sum
from getsuji.functions.text import is_full_match
from getsuji.plans.facts import latest_value_where
from getsuji.sources.archive import SALES_TAB_CODE, read_table

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000_000


def _fit_monthly_factors(series: pa.Array, service_totals: pa.Array) -> pa.Array:
    """Fit each table's monthly factors so that monthly sums match their targets after scaling to yearly totals."""
    table_ids = series.value_parent_indices().to_numpy()
    values = series.flatten().field("months").flatten().to_numpy().reshape(-1, 12)
    yearly = series.flatten().field("yearly").to_numpy()
    totals = service_totals.flatten().to_numpy().reshape(-1, 12)
    targets = totals * (np.bincount(table_ids, yearly) / totals.sum(axis=1))[:, None]
    factors = np.ones_like(targets)
    for _ in range(_MAX_ITERATIONS):
        if not len(table_ids):
            return pa.ListArray.from_arrays(
                np.arange(0, factors.size + 1, 12, dtype="int32"), factors.ravel()
            )
        active_ids, offsets, sizes = np.unique(
            table_ids, return_index=True, return_counts=True
        )
        scaled = values * factors[table_ids]
        corrections = targets[active_ids] / np.add.reduceat(
            scaled * (yearly / scaled.sum(axis=1))[:, None], offsets
        )
        factors[active_ids] *= corrections
        # Stop updating a table as soon as it converges, so its result does not depend on the rest of the batch.
        unconverged = np.repeat(np.abs(corrections - 1).max(axis=1) > _TOLERANCE, sizes)
        table_ids = table_ids[unconverged]
        values = values[unconverged]
        yearly = yearly[unconverged]
    raise ArithmeticError(f"balancing has not converged after {_MAX_ITERATIONS} sweeps")


def _collect_sales_by_year(observations: DataFrame) -> DataFrame:
    """Collect twelve `months` and the `yearly` total per area, year and middle category (null = service total)."""
    industry = col("industry")
    label = col("period_label")
    month_number = col("number")
    is_coded = industries.is_middle_category(industry)
    is_month = periods.is_valid_month(label)
    sales = observations.where(
        (col("tab_code") == SALES_TAB_CODE)
        & (is_coded | (industry == industries.SERVICE_TOTAL))
    )
    parsed = sales.where(
        is_month | is_full_match(label, f"{periods.YEAR}年")
    ).withColumns(
        {
            "year": periods.parse_year(label),
            "number": F.month(periods.parse_month(label)),
            "middle_category": industries.middle_category(industry),
        }
    )
    return parsed.groupBy("area_code", "year", "middle_category").agg(
        array(
            *(latest_value_where(month_number == month) for month in range(1, 13))
        ).alias("months"),
        latest_value_where(month_number.isNull()).alias("yearly"),
    )


def _all_positive(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull() & (value > 0))


def balance_sales(observations: DataFrame) -> DataFrame:
    """Scale the monthly sales of each area's complete years to match the yearly totals and the service totals.

    A year is complete if all required values are present and positive. The two sets of totals rarely agree, so the
    yearly totals are authoritative and the service totals determine only the distribution across months.
    """
    months = col("months")
    is_total = col("middle_category").isNull()
    required_values = when(is_total, months).otherwise(
        array_append(months, col("yearly"))
    )
    reported = _collect_sales_by_year(observations).where(array_max(months).isNotNull())
    tables = reported.groupBy("area_code", "year").agg(
        sort_array(
            collect_list(when(~is_total, struct("middle_category", months, "yearly")))
        ).alias("series"),
        F.max(when(is_total, months)).alias("service_totals"),
        bool_and(_all_positive(required_values)).alias("ok"),
    )
    complete = tables.where(
        col("ok") & col("service_totals").isNotNull() & (size("series") > 0)
    )
    factors = arrow_udf(_fit_monthly_factors, "array<double>")(
        "series", "service_totals"
    )
    series = complete.withColumn("factors", factors).select(
        "area_code", "year", "factors", inline("series")
    )
    scaled = series.withColumn(
        "scaled", zip_with(months, "factors", lambda value, factor: value * factor)
    )
    rescaled = scaled.withColumn("own_factor", col("yearly") / array_sum(col("scaled")))
    return rescaled.select("*", posexplode(months).alias("place", "value")).select(
        "area_code",
        "middle_category",
        make_date("year", col("place") + 1, lit(1)).alias("month"),
        "value",
        (get("scaled", "place") * col("own_factor")).alias("balanced"),
    )


def balance_to_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales with the published totals using minimal proportional adjustments."""
    return balance_sales(read_table(spark, data_dir, "observations"))
