"""The four transformations from raw rows to the mart.

Source files mix totals, major categories and middle categories in one industry column, so summing the raw rows
triple-counts every value. The mart uses the middle category as its grain and adds the major category as
dimension attributes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from getsuji.functions import industries, periods
from getsuji.functions.text import drop_leading_chars, empty_to_null, nfkc
from getsuji.operators.joins import lookup_join

STAGED_COLUMNS = ["date", "item", "industry", "area", "value", "unit"]
MART_COLUMNS = [
    "date",
    "item",
    "area",
    "large_category",
    "large_category_name",
    "middle_category",
    "middle_category_name",
    "value",
    "unit",
]


def with_date(df: DataFrame) -> DataFrame:
    """Add a `date` string column derived from the period label."""
    stripped = df.withColumn(
        "date", periods.strip_provisional_suffix(col("period_label"))
    )
    return stripped.withColumn("date", periods.to_date_string(col("date")))


def stage(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return monthly rows with their period as a `date` string. `extra_cols` pass through as leading columns."""
    monthly = raw.where(periods.looks_monthly(col("period_label")))
    return with_date(monthly).select(*extra_cols, *STAGED_COLUMNS)


def categorise(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to middle categories and the residual class, and split the industry label into name, letter and code."""
    industry = col("industry")
    coded = staged.where(industries.is_categorised(industry)).withColumn(
        "code", industries.middle_category(industry)
    )
    return coded.select(
        *extra_cols,
        "date",
        "item",
        "area",
        industries.middle_category_name(industry).alias("middle_category_name"),
        industries.large_category(col("code")).alias("large_category"),
        col("code").alias("middle_category"),
        "value",
        "unit",
    )


def build_category_dimension(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the major category dimension from the distinct (letter, name) pairs of labels without a code.

    Any such label is treated as a heading, so invalid labels are included, and a letter can have several names.
    """
    industry = col("industry")
    headings = staged.where(
        ~industries.has_code(industry) & ~industry.isin(industries.NAMED_HEADINGS)
    )
    letter = nfkc(empty_to_null(substring(industry, 1, 1))).alias("large_category")
    labels = headings.select(*extra_cols, "industry").distinct()
    return labels.select(
        *extra_cols,
        letter,
        drop_leading_chars(industry, 1).alias("large_category_name"),
    ).distinct()


def join_category_names(
    categorised: DataFrame, dimension: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the mart by left-joining major category names. Rows fan out if their letter has several names."""
    names = dimension.where(col("large_category").isin(industries.LETTERS))
    # Spark probes a broadcast table much faster with a numeric join key than with a string key.
    facts, lookup = (
        df.withColumn("letter_no", F.ascii("large_category"))
        for df in (categorised, names)
    )
    return lookup_join(facts, lookup.drop("large_category"), ["letter_no"]).select(
        *extra_cols, *MART_COLUMNS
    )
