"""Strict variants of the staged table and the mart, with validated dates and no double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, struct, translate, when

from getsuji.functions import industries, periods
from getsuji.functions.text import drop_leading_chars, normalise_text, is_full_match
from getsuji.operators.row_counts import count_rows, deduplicate_rows
from getsuji.plans.facts import CELL_KEYS, get_current_facts
from getsuji.sources.archive import read_table
from getsuji.sources.warehouse import Warehouse

STRICTLY_STAGED = "strictly_staged"
QUARANTINED_PERIODS = "quarantined_periods"
CURRENT_MART = "current_mart"

_REPAIRABLE_MONTH_PATTERN = f"{periods.YEAR}年(?:0?[1-9]|1[0-2])月分?p?"
_SPACES = " \N{IDEOGRAPHIC SPACE}"


def validate_periods(observations: DataFrame) -> DataFrame:
    """Return deduplicated monthly rows with their label's validation result (`verdict`) and parsed month, if any."""
    label = col("period_label")
    resolved_label = col("read_as")
    data_cols = ["period_label", "industry", "area_code", "value"]
    monthly = deduplicate_rows(observations.select("row_id", *data_cols)).where(
        periods.looks_monthly(label)
    )
    flagged = monthly.withColumn("clean", periods.is_valid_month(label))
    normalised = flagged.withColumn(
        "folded", when(~col("clean"), normalise_text(label))
    )
    is_repairable = is_full_match(col("folded"), _REPAIRABLE_MONTH_PATTERN)
    resolved = normalised.withColumn(
        "read_as", when(col("clean"), label).when(is_repairable, col("folded"))
    )
    status = (
        when(col("clean"), "clean")
        .when(resolved_label.isNotNull(), "repaired")
        .otherwise("quarantined")
    )
    return resolved.select(
        "row_id",
        status.alias("verdict"),
        periods.parse_month(resolved_label).alias("month"),
        periods.is_provisional(resolved_label).alias("provisional"),
        *data_cols,
    )


def stage_strictly(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Overwrite the staged (valid month) and quarantine (invalid month) tables, and return their union."""
    validated = validate_periods(observations)
    tables = [QUARANTINED_PERIODS, STRICTLY_STAGED]
    target_table = when(col("month").isNull(), QUARANTINED_PERIODS).otherwise(
        STRICTLY_STAGED
    )
    warehouse.distribute(
        validated, target_table, dict.fromkeys(tables, validated.columns)
    )
    return (
        warehouse.table(STRICTLY_STAGED)
        .read()
        .unionByName(warehouse.table(QUARANTINED_PERIODS).read())
    )


def get_most_common_category_names(observations: DataFrame) -> DataFrame:
    """Return the most frequent name for each major category letter, with spaces removed. At most nine rows."""
    industry = col("industry")
    headings = observations.where(industries.heading_letter(industry).isNotNull())
    label_counts = count_rows(headings, "industry")
    letter = industries.heading_letter(industry).alias("large_category")
    grouped = label_counts.groupBy(
        letter, translate(drop_leading_chars(industry, 1), _SPACES, "").alias("name")
    )
    candidates = grouped.agg(F.sum("distinct_rows").alias("rows")).where(
        col("name") != ""
    )
    most_common = min_by("name", struct(-col("rows"), "name"))
    return candidates.groupBy("large_category").agg(
        most_common.alias("large_category_name")
    )


def build_deduplicated_mart(observations: DataFrame) -> DataFrame:
    """Return one row per fact with its category columns, without superseded values, sub-rows or join fan-out."""
    facts = get_current_facts(observations, "item", "area", "industry", "unit")
    categorised = facts.withColumn(
        "large_category", industries.large_category(col("middle_category"))
    )
    enriched = categorised.join(
        broadcast(get_most_common_category_names(observations)),
        "large_category",
        "left",
    )
    name = drop_leading_chars(col("industry"), 2).alias("middle_category_name")
    return enriched.select(
        *CELL_KEYS,
        "item",
        "area",
        "large_category",
        "large_category_name",
        name,
        "value",
        "unit",
    )


def stage_monthly_strict(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage deduplicated monthly rows with parsed dates. Malformed labels are repaired or else quarantined."""
    return stage_strictly(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, "observations"),
    )


def current_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a deduplicated mart with exactly one row per current fact."""
    df = build_deduplicated_mart(read_table(spark, data_dir, "observations"))
    return (
        (warehouse or Warehouse.scratch(spark)).table(CURRENT_MART).replace(df).read()
    )
