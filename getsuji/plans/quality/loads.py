"""Data quality checks for loads: completeness, duplicates, timeliness and row flow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last_day,
    max_by,
    median,
    when,
    xxhash64,
)

from getsuji.functions import industries, periods
from getsuji.operators.joins import lookup_join
from getsuji.operators.row_counts import count_rows
from getsuji.plans.facts import filter_valid_months
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise


def compare_row_counts(observations: DataFrame, load_log: DataFrame) -> DataFrame:
    """Compare expected and actual row counts for each logged or stored load, reporting the first failed check."""
    stored_rows = col("stored_rows")
    distinct_rows = col("distinct_rows")
    expected_rows = col("announced_rows")
    counts = count_rows(observations, "load_id")
    loads = load_log.join(counts, "load_id", "full").fillna(
        0, ["stored_rows", "distinct_rows"]
    )
    status = (
        when(col("feed").isNull(), "not_logged")
        .when(stored_rows == 0, "no_rows")
        .when(stored_rows > distinct_rows, "stored_twice")
        .when(expected_rows.isNull(), "unannounced")
        .when(expected_rows != distinct_rows, "count_differs")
        .otherwise("ok")
    )
    return loads.select(
        "load_id",
        "feed",
        expected_rows,
        stored_rows,
        distinct_rows,
        status.alias("status"),
    )


def count_rows_by_rule(observations: DataFrame) -> DataFrame:
    """Count the rows that each mart rule includes or excludes per load, in a single pass."""
    industry = col("industry")
    outcome = col("fate")
    staged_outcome = (
        when(
            industry.isNull() | industry.isin(industries.EXCLUDED_SUB_ROWS), "excluded"
        )
        .when(industries.is_categorised(industry), "categorised")
        .otherwise("heading")
    )
    classified = observations.withColumn(
        "fate", when(periods.looks_monthly(col("period_label")), staged_outcome)
    )
    return classified.groupBy("load_id").agg(
        count("*").alias("raw_rows"),
        count(outcome).alias("staged_rows"),
        *(
            count_if(outcome == name).alias(f"{name}_rows")
            for name in ("excluded", "categorised", "heading")
        ),
        count_if((outcome == "categorised") & col("value").isNull()).alias(
            "null_value_rows"
        ),
    )


def find_duplicate_cells(observations: DataFrame) -> DataFrame:
    """Find cells that appear on multiple lines within a load, and flag conflicting values.

    Duplicates are rare, so the first pass shuffles only key hashes to find candidates. The second pass groups by
    the full key to resolve hash collisions.
    """
    key_cols = ["load_id", "tab_code", "area_code", "industry", "period_label"]
    labelled = observations.dropna(subset=["industry", "period_label"]).withColumn(
        "hash", xxhash64(*key_cols)
    )
    hashes = labelled.groupBy("hash").agg(
        (F.min("row_id") < F.max("row_id")).alias("suspect")
    )
    rows = labelled.select(*key_cols, "hash", "row_id", "value")
    candidates = lookup_join(
        rows, materialise(hashes.where("suspect")), ["hash"]
    ).where("suspect")
    min_value = F.min("value")
    max_value = F.max("value")
    has_null = bool_or(col("value").isNull())
    cells = candidates.groupBy(key_cols).agg(
        count_distinct("row_id").alias("statements"),
        (min_value.isNotNull() & (has_null | (min_value != max_value))).alias(
            "conflicting"
        ),
        min_value.alias("lowest_value"),
        max_value.alias("highest_value"),
        F.max("row_id").alias("last_row_id"),
        max_by("value", "row_id").alias("last_value"),
    )
    return cells.where(col("statements") > 1)


def measure_delivery_lags(observations: DataFrame) -> DataFrame:
    """Compute days from month end to first delivery, and months behind the latest data, per table and area."""
    deliveries = filter_valid_months(observations).groupBy(
        "tab_code", "area_code", "month"
    )
    lags = deliveries.agg(
        datediff(periods.to_jst_date(F.min("loaded_at")), last_day("month")).alias(
            "lag"
        )
    )
    lag_stats = materialise(
        lags.groupBy("tab_code", "area_code").agg(
            count("*").alias("month_count"),
            median("lag").alias("median_lag"),
            F.max("lag").alias("max_lag"),
            F.max("month").alias("newest_month"),
        )
    )
    latest_month_index = periods.month_index(col("newest_month"))
    return lag_stats.withColumn(
        "months_behind",
        lag_stats.select(F.max(latest_month_index)).scalar() - latest_month_index,
    )


def check_load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts against the load log to find failed, duplicated or incomplete loads."""
    return compare_row_counts(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "load_log"),
    )


def row_flow_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each load's raw row count and its row count in the mart."""
    return count_rows_by_rule(read_table(spark, data_dir, "observations"))


def repeated_cells_in_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate cells within each load, distinguishing identical values from conflicting ones."""
    return find_duplicate_cells(read_table(spark, data_dir, "observations"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's delivery lag and identify areas with stale data."""
    return measure_delivery_lags(read_table(spark, data_dir, "observations"))
