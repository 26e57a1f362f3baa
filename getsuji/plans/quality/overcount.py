"""Explain why a sum over the dashboard mart exceeds the sum of the current values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, when, year

from getsuji.functions import industries, periods
from getsuji.plans.facts import CELL_KEYS
from getsuji.plans.mart import transform
from getsuji.sources.archive import read_table


def _sum_or_zero(amount: Column) -> Column:
    return coalesce(F.sum(amount), lit(0.0))


def explain_overcount(observations: DataFrame) -> DataFrame:
    """Break down the mart total by cause of overcounting for each table, major category and year.

    The excess over the current total comes from revised or reloaded values (`restated`), values that were later
    `withdrawn`, subcategory rows that double-count part of their category (`sub_rows`), and join fan-out when a major
    category has multiple names (`extra_names`). Rows in the `residual` class have no code, and rows with malformed
    dates (`sloppy_dates`) have no year. Neither can be identified as revisions, so they are reported separately.
    """
    industry, row_type, current, raw_total = map(
        col, ["industry", "kind", "current", "stated"]
    )
    label = col("period_label")
    monthly_rows = observations.where(
        periods.looks_monthly(label) & industries.is_categorised(industry)
    ).withColumns(
        {
            "month": when(periods.is_valid_month(label), periods.parse_month(label)),
            "middle_category": industries.middle_category(industry),
        }
    )
    row_type_expr = (
        when(col("month").isNull(), "sloppy_dates")
        .when(col("middle_category").isNull(), "residual")
        .when(industries.is_middle_category(industry), "whole")
        .otherwise("sub_rows")
    )
    cells = monthly_rows.groupBy(*CELL_KEYS, row_type_expr.alias("kind")).agg(
        max_by("value", "row_id").alias("current"), F.sum("value").alias("stated")
    )
    category = industries.report_category(col("middle_category")).alias("category")
    is_middle_category = row_type == "whole"
    totals = cells.groupBy("tab_code", category, year("month").alias("year")).agg(
        _sum_or_zero(when(is_middle_category, current)).alias("current_total"),
        _sum_or_zero(when(is_middle_category, raw_total - current)).alias("restated"),
        _sum_or_zero(when(is_middle_category & current.isNull(), raw_total)).alias(
            "withdrawn"
        ),
        *(
            _sum_or_zero(when(row_type == name, raw_total)).alias(name)
            for name in ("sub_rows", "residual", "sloppy_dates")
        ),
        _sum_or_zero(raw_total).alias("stated"),
    )
    names_by_category = transform.build_category_dimension(
        transform.stage(observations)
    ).groupBy(col("large_category").alias("category"))
    name_counts = names_by_category.count().where(
        col("category").isin(industries.LETTERS)
    )
    fanout_factor = coalesce("count", lit(1))
    totals_with_counts = totals.join(broadcast(name_counts), "category", "left").select(
        *totals.columns, "count"
    )
    fanout_columns = {
        "extra_names": raw_total * (fanout_factor - 1),
        "mart_total": raw_total * fanout_factor,
    }
    return totals_with_counts.withColumns(fanout_columns).drop("stated", "count")


def mart_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing the mart overstates each major category, broken down by cause."""
    return explain_overcount(read_table(spark, data_dir, "observations"))
