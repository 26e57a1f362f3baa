"""Reconcile the published totals, which the mart drops, against the sum of their components.

Totals and components come from the same table, so each check scans it once and combines them in an aggregation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    format_string,
    lit,
    quarter,
    size,
    when,
    year,
)

from getsuji.functions import industries, periods
from getsuji.functions.compact import evaluate_once
from getsuji.functions.numbers import array_sum, is_within_tolerance
from getsuji.functions.text import is_full_match
from getsuji.operators.partitions import estimate_task_count
from getsuji.plans.facts import (
    SERIES_KEYS,
    filter_valid_months,
    filter_middle_categories,
    get_latest_by_key,
    latest_value_where,
)
from getsuji.sources.archive import PERSONS_TAB_CODE, read_table

# Published values are rounded to whole units. Allow for rounding error across nine major categories and two totals.
_MAJORS_TOLERANCE = 5
_GRAND_TOLERANCE = 1

_MAJOR_MONTH_KEYS = ["tab_code", "area_code", "large_category", "month"]
_QUARTERS = ["1～3月", "4～6月", "7～9月", "10～12月"]
_MULTI_MONTH_PATTERN = f"{periods.YEAR}年(?:{'|'.join(_QUARTERS)}|度)?"


def _major_figures(observations: DataFrame) -> DataFrame:
    """Return the latest `value`, possibly null, of each major category's components by `code` and total (null `code`)."""
    industry, code = col("industry"), col("code")
    with_code = filter_valid_months(observations).withColumn(
        "code",
        when(
            industries.is_middle_category(industry),
            industries.middle_category(industry),
        ),
    )
    large_category = when(code.isNull(), industries.heading_letter(industry)).otherwise(
        industries.large_category(code)
    )
    categorised = with_code.withColumn(
        "large_category", evaluate_once(large_category)
    ).where(col("large_category").isNotNull())
    return get_latest_by_key(categorised, [*_MAJOR_MONTH_KEYS, code], "value")


def check_major_totals(observations: DataFrame) -> DataFrame:
    """Compare each major category's published monthly total with the sum of its middle categories."""
    code, value = col("code"), col("value")
    latest_values = _major_figures(observations).where(value.isNotNull())
    published = F.max(when(code.isNull(), value))
    parts_sum = F.sum(when(code.isNotNull(), value))
    status = (
        when(published.isNull(), "no_total")
        .when(parts_sum.isNull(), "no_parts")
        .when(is_within_tolerance(published, parts_sum, count(code)), "ok")
        .otherwise("differs")
    )
    return latest_values.groupBy(_MAJOR_MONTH_KEYS).agg(
        published.alias("published"),
        parts_sum.alias("parts_sum"),
        count(code).alias("part_count"),
        status.alias("status"),
    )


def find_recoverable_cells(observations: DataFrame) -> DataFrame:
    """Find withheld cells that are their major category's only unknown component and derive them from its total.

    A component that the area reports in other months but omits in this one also counts as unknown, which prevents
    recovery. `margin` is the maximum rounding error of `implied_value`.
    """
    code, value = col("code"), col("value")
    withheld_code = when(value.isNull(), code)
    published = F.max(when(code.isNull(), value))
    known_parts_sum = coalesce(F.sum(when(code.isNotNull(), value)), lit(0.0))
    categories = (
        _major_figures(observations)
        .groupBy(_MAJOR_MONTH_KEYS)
        .agg(
            when(count(withheld_code) == 1, F.max(withheld_code)).alias(
                "middle_category"
            ),
            (published - known_parts_sum).alias("implied_value"),
            (count(value) / 2).alias("margin"),
            collect_set(code).alias("delivered"),
        )
    )
    category_window = Window.partitionBy("area_code", "large_category", "tab_code")
    missing_codes = array_except(
        flatten(collect_set("delivered").over(category_window)), "delivered"
    )
    complete_categories = categories.withColumn("missing", size(missing_codes)).where(
        col("missing") == 0
    )
    return complete_categories.drop("delivered", "missing").dropna(
        subset=["middle_category", "implied_value"]
    )


def check_grand_totals(observations: DataFrame) -> DataFrame:
    """Check per area and month that major categories sum to the service total, and with the residual to the grand total."""
    industry = col("industry")
    heading = col("heading")
    is_named_heading = industry.isin(industries.NAMED_HEADINGS)
    heading_expr = when(is_named_heading, industry).otherwise(
        industries.heading_letter(industry)
    )
    uncoded_rows = observations.where(~industries.has_code(industry))
    heading_rows = (
        filter_valid_months(uncoded_rows)
        .withColumn("heading", evaluate_once(heading_expr))
        .where(heading.isNotNull())
    )
    totals = heading_rows.groupBy("tab_code", "area_code", "month").agg(
        latest_value_where(heading == industries.GRAND_TOTAL).alias("grand_total"),
        latest_value_where(heading == industries.SERVICE_TOTAL).alias("service_total"),
        latest_value_where(heading == industries.RESIDUAL).alias("residual"),
        array_compact(
            array(
                *(
                    latest_value_where(heading == letter)
                    for letter in industries.LETTERS
                )
            )
        ).alias("majors"),
    )
    majors_sum = when(size("majors") > 0, array_sum(col("majors")))
    service_total = col("service_total")
    checks = {
        "majors_ok": is_within_tolerance(
            col("majors_sum"), service_total, _MAJORS_TOLERANCE
        ),
        "grand_ok": is_within_tolerance(
            service_total + col("residual"), col("grand_total"), _GRAND_TOLERANCE
        ),
    }
    return (
        totals.withColumn("majors_sum", majors_sum).drop("majors").withColumns(checks)
    )


def check_period_totals(observations: DataFrame) -> DataFrame:
    """Compare each series' published quarterly, annual and fiscal-year values with its aggregated monthly values."""
    label = col("period_label")
    month = col("month")
    value = col("value")
    is_month = periods.is_valid_month(label)
    period_rows = filter_middle_categories(observations).where(
        is_month | is_full_match(label, _MULTI_MONTH_PATTERN)
    )
    period_keys = [
        when(is_month, periods.parse_month(label)).alias("month"),
        when(~is_month, label).alias("own_label"),
    ]
    latest_values = get_latest_by_key(
        period_rows, [*SERIES_KEYS, *period_keys], "value"
    ).where(value.isNotNull())

    year_label = format_string("%d年", year(month))
    quarter_label = concat(year_label, element_at(lit(_QUARTERS), quarter(month)))
    rollup_labels = array(
        quarter_label, year_label, format_string("%d年度", periods.fiscal_year(month))
    )
    target_labels = when(month.isNull(), array("own_label")).otherwise(rollup_labels)
    # A series has a bounded number of periods. Repartition before exploding to shuffle each month once, not per total.
    partitioned = latest_values.repartition(
        estimate_task_count(observations.sparkSession, observations.count()),
        *SERIES_KEYS,
    )
    exploded = partitioned.withColumn("period_label", explode(target_labels))

    monthly_value = when(month.isNotNull(), value)
    month_count = count(month)
    published = F.max(when(month.isNull(), value))
    # Headcount is a stock measure rather than a flow, so multi-month periods report the mean.
    monthly_aggregate = when(
        col("tab_code") == PERSONS_TAB_CODE, avg(monthly_value)
    ).otherwise(F.sum(monthly_value))
    status = (
        when(month_count < when(label.endswith("月"), 3).otherwise(12), "incomplete")
        .when(is_within_tolerance(published, monthly_aggregate, month_count), "ok")
        .otherwise("differs")
    )
    reconciled = exploded.groupBy(*SERIES_KEYS, label).agg(
        published.alias("published"),
        month_count.alias("month_count"),
        monthly_aggregate.alias("from_months"),
        status.alias("status"),
    )
    return reconciled.where(col("published").isNotNull())


def reconcile_major_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that middle categories sum to their major category, allowing one unit of rounding error each."""
    return check_major_totals(read_table(spark, data_dir, "observations"))


def reconcile_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each area's monthly grand total and service total against their components."""
    return check_grand_totals(read_table(spark, data_dir, "observations"))


def reconcile_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published quarterly, annual and fiscal-year values against the monthly values."""
    return check_period_totals(read_table(spark, data_dir, "observations"))


def recoverable_withheld_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the withheld cells that can be recovered by subtracting the other components from the published total."""
    return find_recoverable_cells(read_table(spark, data_dir, "observations"))
