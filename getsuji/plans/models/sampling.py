"""Sample series for manual audit, using the stratified design that the statistics office uses for respondents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, max_by, when, xxhash64

from getsuji.operators.sequences import OrderedGroups
from getsuji.plans.facts import read_facts
from getsuji.sources.archive import PERSONS_TAB_CODE
from getsuji.sources.scratch import materialise

# Railways, air transport and postal services have so few firms that all of them are surveyed.
TAKE_ALL_CATEGORIES = [42, 46, 49]
# Minimum headcounts for the medium and large size classes.
MEDIUM_SIZE_THRESHOLD = 1_000
LARGE_SIZE_THRESHOLD = 100_000

_STRATUM_KEYS = ["middle_category", "size_class"]


def draw_sample(
    facts: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Return every employment series with its stratum, selection flag and sampling weight.

    Series are ranked within each stratum by a hash of their key, and the top-ranked ones are selected. This gives
    equal selection probability within a stratum, an exact sample size, and a reproducible sample for a given seed.
    """
    persons = col("persons")
    stratum_size = col("stratum_size")
    series = facts.where(col("tab_code") == PERSONS_TAB_CODE).groupBy(
        "area_code", "middle_category"
    )
    size_class = (
        when(persons < MEDIUM_SIZE_THRESHOLD, "small")
        .when(persons < LARGE_SIZE_THRESHOLD, "medium")
        .otherwise("large")
    )
    key_hash = xxhash64(lit(seed), "area_code", "middle_category")
    sampling_frame = series.agg(max_by("value", "month").alias("persons")).withColumns(
        {"size_class": size_class, "lot": key_hash}
    )
    strata = OrderedGroups.of(
        materialise(sampling_frame), _STRATUM_KEYS, ["lot", "area_code"]
    )

    is_take_all = (col("size_class") == "large") | col("middle_category").isin(
        TAKE_ALL_CATEGORIES
    )
    sample_size = when(is_take_all, stratum_size).otherwise(
        ceil(stratum_size / sampling_interval)
    )
    ranked = strata.with_position("rank").with_group_size("stratum_size").rows
    return ranked.select(
        "area_code",
        *_STRATUM_KEYS,
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
        (col("rank") <= sample_size).alias("selected"),
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all large series and take-all industries, plus 10% of the rest, stratified by industry and size."""
    return draw_sample(read_facts(spark, data_dir))
