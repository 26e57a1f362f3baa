"""Period-over-period metrics per series. Lags use calendar months, so a gap never misaligns a comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, row_number, struct, when

from getsuji.functions import periods
from getsuji.functions.numbers import safe_ratio
from getsuji.plans.facts import (
    CELL_KEYS,
    SERIES_KEYS,
    ordered_series_window,
    partition_by_series,
    month_range_window,
    lag_months,
    read_facts,
    series_window,
)
from getsuji.sources.archive import SALES_TAB_CODE

BASE_YEAR = 2019


def compute_growth_rates(facts: DataFrame) -> DataFrame:
    """Compute month-on-month and year-on-year growth for each fact."""
    value = col("value")
    with_lags = partition_by_series(facts).withColumns(
        {"last_month": lag_months(1), "last_year": lag_months(12)}
    )
    return with_lags.select(
        *CELL_KEYS,
        value,
        safe_ratio(value - col("last_month"), col("last_month")).alias(
            "month_on_month"
        ),
        safe_ratio(value - col("last_year"), col("last_year")).alias("year_on_year"),
    )


def compute_running_totals(facts: DataFrame) -> DataFrame:
    """Compute each fact's trailing 12-month total (null if a month is missing) and fiscal year-to-date total."""
    trailing_window = month_range_window(-11, 0)
    fiscal_ytd_window = series_window("fiscal_year").orderBy("month_index")
    with_fiscal_year = partition_by_series(facts).withColumn(
        "fiscal_year", periods.fiscal_year(col("month"))
    )
    return with_fiscal_year.select(
        *CELL_KEYS,
        when(
            count("*").over(trailing_window) == 12, F.sum("value").over(trailing_window)
        ).alias("moving_total"),
        "fiscal_year",
        F.sum("value").over(fiscal_ytd_window).alias("fiscal_to_date"),
        row_number().over(fiscal_ytd_window).alias("fiscal_months"),
    )


def index_series(facts: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Rebase each series to a base-year mean of 100. Drop series without a complete base year and a positive mean."""
    base_year_value = when(F.year("month") == base_year, col("value"))
    base_mean = when(
        count(base_year_value).over(series_window()) == 12,
        avg(base_year_value).over(series_window()),
    )
    with_base = facts.withColumn("base", base_mean).where(col("base") > 0)
    return with_base.select(
        *CELL_KEYS, "base", (100 * col("value") / col("base")).alias("index_value")
    )


def find_declines(facts: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months of year-on-year decline in each series."""
    with_prior_year = partition_by_series(facts).withColumns(
        {"earlier": lag_months(12), "series_end": F.max("month").over(series_window())}
    )
    declining = with_prior_year.where(col("value") < col("earlier"))
    # Gaps and islands: month index minus row number is constant over consecutive months, so it identifies the run.
    with_run_id = declining.withColumn(
        "run", col("month_index") - row_number().over(ordered_series_window())
    )
    streaks = with_run_id.groupBy(*SERIES_KEYS, "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").cast("int").alias("month_count"),
        F.sum(col("earlier") - col("value")).alias("shortfall"),
        (F.max("month") == F.max("series_end")).alias("ongoing"),
    )
    return streaks.where(col("month_count") >= min_months).drop("run")


def find_troughs(facts: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Find each series' lowest ratio to the same month of the base year, and the month it first recovered."""
    year, ratio = F.year("month"), col("level")
    calendar_month_window = series_window(month("month"))
    base_value = F.max(when(year == base_year, col("value"))).over(
        calendar_month_window
    )
    with_base = partition_by_series(facts.where(year >= base_year)).withColumn(
        "base", base_value
    )
    with_ratio = with_base.where((year > base_year) & (col("base") > 0)).withColumn(
        "level", col("value") / col("base")
    )
    with_trough = with_ratio.withColumn(
        "trough_month", F.min(struct(ratio, "month")).over(series_window())["month"]
    )

    recovery_month = F.min(
        when((col("month") >= col("trough_month")) & (ratio >= 1), col("month"))
    )
    return with_trough.groupBy(*SERIES_KEYS, "trough_month").agg(
        F.min(ratio).alias("lowest_ratio"),
        recovery_month.alias("recovery_month"),
        (
            periods.month_index(recovery_month)
            - periods.month_index(col("trough_month"))
        ).alias("months_to_recover"),
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-on-month and year-on-year growth for every current fact."""
    return compute_growth_rates(read_facts(spark, data_dir))


def moving_and_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing 12-month sales, which remove seasonality, and fiscal year-to-date sales from April."""
    return compute_running_totals(
        read_facts(spark, data_dir).where(col("tab_code") == SALES_TAB_CODE)
    ).drop("tab_code")


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every series to a 2019 mean of 100, so that series of different magnitudes fit on one chart."""
    return index_series(read_facts(spark, data_dir))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of three or more months of year-on-year decline, with their cumulative shortfall."""
    return find_declines(read_facts(spark, data_dir))


def slump_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' trough relative to 2019 and its time to recovery."""
    return find_troughs(read_facts(spark, data_dir))
