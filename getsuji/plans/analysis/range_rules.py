"""Assign major categories from a manually maintained rule table, for classifications that change over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    make_ym_interval,
    min_by,
    sequence,
)

from getsuji.functions.industries import HIGHEST_CODE
from getsuji.functions.periods import FIRST_MONTH, LAST_MONTH
from getsuji.plans.facts import CELL_KEYS, read_facts
from getsuji.sources.archive import read_table


def resolve_rules(rules: DataFrame) -> DataFrame:
    """Return the lowest-ID matching rule and the match count for each middle category and month that a rule covers.

    This turns a range join into an equi-join. Regardless of the number of rules, the result has at most
    100 x 2,400 narrow rows, so it is safe to broadcast.
    """
    code = col("middle_category")
    month = col("month")
    rule_codes = rules.withColumn(
        "middle_category", explode(sequence(lit(0), lit(HIGHEST_CODE)))
    )
    in_range = rule_codes.where(code.between(col("low_code"), col("high_code")))
    all_months = sequence(
        lit(FIRST_MONTH), lit(LAST_MONTH), make_ym_interval(months=lit(1))
    )
    has_started = col("valid_from").isNull() | (month >= col("valid_from"))
    not_expired = col("valid_to").isNull() | (month < col("valid_to"))
    matches = in_range.withColumn("month", explode(all_months)).where(
        has_started & not_expired
    )
    return matches.groupBy(code, month).agg(
        F.min("rule_id").alias("rule_id"),
        min_by("large_category", "rule_id").alias("large_category"),
        count("*").cast("int").alias("fitting_rules"),
    )


def classify(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per fact, with the lowest-ID rule that matches its code and month, if any."""
    classified = facts.join(
        broadcast(resolve_rules(rules)), ["middle_category", "month"], "left"
    )
    return classified.select(
        *CELL_KEYS, "value", "rule_id", "large_category", "fitting_rules"
    ).fillna(0, "fitting_rules")


def classify_by_range_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign major category letters to the current facts from the range table, exposing rule overlaps and gaps."""
    return classify(
        read_facts(spark, data_dir), read_table(spark, data_dir, "category_ranges")
    )
