"""Time series cleaning: gap filling, outlier detection, unit conversion and name normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    substr,
    transform,
    when,
)

from getsuji.functions.numbers import array_median
from getsuji.functions.text import normalise_text
from getsuji.functions.units import unit_scale
from getsuji.plans.facts import (
    CELL_KEYS,
    SERIES_KEYS,
    ordered_series_window,
    partition_by_series,
    get_current_cells,
    month_range_window,
    read_facts,
    series_window,
)
from getsuji.sources.archive import read_table


def find_gaps(cells: DataFrame) -> DataFrame:
    """Find the month ranges with no value inside each series. `cells` must include the null-valued cells."""
    numbered = partition_by_series(cells).withColumn(
        "cell_no", row_number().over(ordered_series_window())
    )
    # Between two consecutive facts, every month counts as missing and every cell as withheld.
    with_gap_sizes = numbered.where(col("value").isNotNull()).withColumns(
        {
            "missing_months": lead("month_index").over(ordered_series_window())
            - col("month_index")
            - 1,
            "withheld_months": lead("cell_no").over(ordered_series_window())
            - col("cell_no")
            - 1,
        }
    )
    return with_gap_sizes.where(col("missing_months") > 0).select(
        *SERIES_KEYS,
        add_months("month", 1).alias("first_missing"),
        add_months("month", "missing_months").alias("last_missing"),
        "missing_months",
        "withheld_months",
    )


def interpolate_missing_months(series: DataFrame, *ffill_columns: str) -> DataFrame:
    """Fill the gaps between each series' first and last month. Expects the output of `partition_by_series`.

    Missing values are linearly interpolated, and `ffill_columns` are forward-filled.
    """
    value = col("value")
    offset = col("offset")
    span = col("span")
    with_next = series.withColumns(
        {
            "span": coalesce(
                lead("month_index").over(ordered_series_window()) - col("month_index"),
                lit(1),
            ),
            "next_value": lead(value).over(ordered_series_window()),
        }
    )
    exploded = with_next.withColumn("offset", explode(sequence(lit(0), span - 1)))
    return exploded.select(
        *SERIES_KEYS,
        add_months("month", offset).alias("month"),
        when(offset == 0, value)
        .otherwise(value + (col("next_value") - value) * offset / span)
        .alias("value"),
        (offset > 0).alias("filled"),
        *ffill_columns,
    )


def find_outliers(
    facts: DataFrame,
    half_window: int = 6,
    mad_threshold: float = 10,
    relative_threshold: float = 0.5,
) -> DataFrame:
    """Find facts that deviate from the median of the other facts within `half_window` months on either side.

    Requires at least `half_window` neighbours. The deviation must exceed both `mad_threshold` median absolute
    deviations (MAD) and `relative_threshold` times the absolute median, so that a small change in a very smooth
    series is not flagged.
    """
    median = col("typical")
    deviation = F.abs(col("value") - col("typical"))
    preceding, following = (
        collect_list("value").over(month_range_window(*bounds))
        for bounds in ((-half_window, -1), (1, half_window))
    )
    with_neighbours = (
        partition_by_series(facts)
        .withColumn("neighbours", concat(preceding, following))
        .where(size("neighbours") >= half_window)
    )
    with_median = with_neighbours.withColumn("typical", array_median(col("neighbours")))
    candidates = with_median.where(deviation > relative_threshold * F.abs(median))
    mad = array_median(
        transform("neighbours", lambda neighbour: F.abs(neighbour - median))
    )
    return candidates.select(*CELL_KEYS, "value", median, mad.alias("spread")).where(
        deviation > mad_threshold * col("spread")
    )


def convert_to_base_units(facts: DataFrame) -> DataFrame:
    """Convert values to yen or persons based on `unit`, flagging series that use more than one known unit."""
    scale = col("scale")
    with_scale = facts.withColumn("scale", unit_scale(col("unit")))
    return with_scale.select(
        *CELL_KEYS,
        scale["base_unit"].alias("base_unit"),
        (col("value") * scale["factor"]).alias("amount"),
        (size(collect_set(scale).over(series_window())) > 1).alias("mixed_units"),
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent month spans in a series that have the same `name`."""
    name = col("name")
    window = series_window().orderBy("first_month")
    flagged = spans.withColumn("renamed", name != lag(name).over(window))
    with_run_id = flagged.withColumn("run", count_if("renamed").over(window))
    return with_run_id.groupBy(*SERIES_KEYS, "run", name).agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("fact_count").alias("fact_count"),
    )


def find_name_spans(facts: DataFrame) -> DataFrame:
    """Find the month spans in which each series kept the same normalised name. Requires the `industry` column."""
    name = col("name")
    month = col("month")
    raw_name = substr("industry", lit(3))
    span_columns = {
        "name": raw_name,
        "first_month": month,
        "last_month": month,
        "fact_count": lit(1),
    }
    # Text normalisation is expensive, so run it once per span of identical raw names instead of once per fact.
    raw_spans = _merge_adjacent_spans(
        partition_by_series(facts, costly=True).withColumns(span_columns)
    )
    normalised_spans = _merge_adjacent_spans(
        raw_spans.withColumn("name", normalise_text(name))
    )
    current_name = max_by(name, "run").over(series_window()).alias("current_name")
    return normalised_spans.select(
        *SERIES_KEYS, "first_month", "last_month", name, "fact_count", current_name
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in every series, distinguishing withheld months from months that were never loaded."""
    return find_gaps(get_current_cells(read_table(spark, data_dir, "observations")))


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps for tools that need a continuous monthly series, flagging the interpolated rows."""
    return interpolate_missing_months(partition_by_series(read_facts(spark, data_dir)))


def outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data errors, such as misplaced digits, spurious zeros or wrong signs."""
    return find_outliers(read_facts(spark, data_dir))


def harmonise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the current facts to yen or persons, and flag the series whose raw values are not comparable."""
    return convert_to_base_units(read_facts(spark, data_dir, "unit"))


def industry_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each series' historical names to its current name, so that a rename does not split it on a dashboard."""
    return find_name_spans(read_facts(spark, data_dir, "industry"))
