"""Data quality checks for manually entered labels. Rows are aggregated by label first, so each label is parsed once."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    left,
    length,
    lit,
    make_date,
    min_by,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    translate,
    when,
)

from getsuji.functions import industries, periods
from getsuji.functions.text import (
    NUMERIC_PATTERN,
    drop_leading_chars,
    normalise_text,
    is_full_match,
)
from getsuji.operators.row_counts import count_rows
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise

_MONTH_NUMBER_PATTERN = "(?:0?[1-9]|1[0-2])"
# Period kind -> (pattern following the year in the normalised label, length in months).
_PERIOD_KINDS = {
    "month": (f"{_MONTH_NUMBER_PATTERN}月分?", 1),
    "quarter": ("(?:0?1~0?3|0?4~0?6|0?7~0?9|10~12)月", 3),
    "year": ("", 12),
    "fiscal_year": ("度", 12),
}


def _filter_monthly_rows(observations: DataFrame) -> DataFrame:
    return observations.where(
        periods.looks_monthly(col("period_label")) & col("industry").isNotNull()
    )


def build_period_calendar(observations: DataFrame) -> DataFrame:
    """Parse each period label into its kind and date range, and flag whether staging treats it as monthly."""
    label = col("period_label")
    base_label = col("bare")
    kind = col("kind")
    labels = (
        observations.where(label.isNotNull())
        .groupBy(label)
        .agg(count("*").alias("row_count"))
    )
    cleaned = labels.withColumn("folded", normalise_text(label)).withColumn(
        "bare", regexp_replace("folded", r"p\z", "")
    )
    kinds = (
        when(is_full_match(base_label, f"{periods.YEAR}年{suffix}"), name)
        for name, (suffix, _) in _PERIOD_KINDS.items()
    )
    num_months = coalesce(
        *(when(kind == name, months) for name, (_, months) in _PERIOD_KINDS.items())
    )
    first_month = (
        when(kind == "year", 1)
        .when(kind == "fiscal_year", periods.FISCAL_YEAR_START)
        .when(
            kind != "unknown",
            regexp_extract(base_label, "年([0-9]+)", 1).try_cast("int"),
        )
    )
    first_day = make_date(periods.parse_year(base_label), first_month, lit(1))
    return cleaned.withColumn("kind", coalesce(*kinds, lit("unknown"))).select(
        label,
        kind,
        periods.is_provisional(col("folded")).alias("provisional"),
        first_day.alias("first_day"),
        date_sub(add_months(first_day, num_months), 1).alias("last_day"),
        periods.looks_monthly(label).alias("taken_as_monthly"),
        "row_count",
    )


def summarise_spelling_variants(observations: DataFrame) -> DataFrame:
    """Return each normalised industry label's most common spelling, with row and area counts across all variants."""
    labelled = observations.where(col("industry").isNotNull())
    label_counts = count_rows(labelled, "industry", "area_code").withColumnRenamed(
        "distinct_rows", "rows"
    )
    normalised = label_counts.withColumn(
        "normal_label", normalise_text(col("industry"))
    )
    by_spelling = ["normal_label", "industry"]
    by_area = ["normal_label", "area_code"]
    subtotals = normalised.groupingSets(
        [by_spelling, by_area], *by_spelling, "area_code"
    ).agg(F.sum("rows").alias("rows"))
    is_spelling = col("industry").isNotNull()
    return subtotals.groupBy("normal_label").agg(
        min_by("industry", when(is_spelling, struct(-col("rows"), "industry"))).alias(
            "usual_spelling"
        ),
        count("industry").alias("spellings"),
        F.sum(when(is_spelling, col("rows"))).alias("row_count"),
        count("area_code").alias("area_count"),
    )


def classify_label_roles(observations: DataFrame) -> DataFrame:
    """Classify each industry label in the monthly rows by its role under the mart's rules."""
    industry = col("industry")
    has_code = industries.has_code(industry)
    role = (
        when(industry.isin(industries.GRAND_TOTAL, industries.SERVICE_TOTAL), "total")
        .when(industry == industries.RESIDUAL, "residual")
        .when(industry.isin(industries.EXCLUDED_SUB_ROWS), "excluded_sub_row")
        .when(
            has_code & industry.contains(industries.SUB_ROW_MARKER), "counted_sub_row"
        )
        .when(
            industries.large_category(industries.middle_category(industry)).isNotNull(),
            "middle",
        )
        .when(has_code, "unclassified_code")
        .when(industries.heading_letter(industry).isNotNull(), "major")
        .otherwise("stray")
    )
    labels = _filter_monthly_rows(observations).groupBy(industry)
    return labels.agg(
        role.alias("role"),
        count("*").alias("row_count"),
        count_distinct("area_code").alias("area_count"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def measure_fanout(observations: DataFrame) -> DataFrame:
    """Count names, fact rows and resulting mart rows for each of the nine category letters, without running the join."""
    industry = col("industry")
    name_count = count_distinct("name")
    fact_rows = coalesce(F.sum("rows"), lit(0))
    labels = (
        _filter_monthly_rows(observations)
        .where(~industry.isin(industries.EXCLUDED_SUB_ROWS))
        .groupBy(industry)
        .count()
    )
    heading_letter = industries.heading_letter(industry)
    categorised = labels.select(
        coalesce(
            heading_letter,
            industries.large_category(industries.middle_category(industry)),
        ).alias("large_category"),
        when(heading_letter.isNotNull(), drop_leading_chars(industry, 1)).alias("name"),
        when(heading_letter.isNull(), col("count")).alias("rows"),
    )
    letters = observations.sparkSession.tvf.explode(lit(industries.LETTERS)).toDF(
        "large_category"
    )
    all_categories = categorised.dropna(subset="large_category").unionByName(
        letters, allowMissingColumns=True
    )
    return all_categories.groupBy("large_category").agg(
        name_count.alias("name_count"),
        F.min("name").alias("first_name"),
        F.max("name").alias("last_name"),
        fact_rows.alias("fact_rows"),
        (fact_rows * greatest(name_count, lit(1))).alias("mart_rows"),
        when(name_count == 0, "unnamed")
        .when(name_count == 1, "ok")
        .otherwise("fans_out")
        .alias("status"),
    )


def match_classes(observations: DataFrame, industry_classes: DataFrame) -> DataFrame:
    """Match each coded label to a class by longest code prefix, and check its survey scope and name."""
    industry = col("industry")
    digits = col("digits")
    best_match = col("best")
    labels = count_rows(observations.where(industries.has_code(industry)), "industry")
    raw_code = regexp_extract(industry, "^[0-9]+", 0)
    corrected_code = when(
        raw_code == industries.AIR_TRANSPORT_RAW_CODE, industries.AIR_TRANSPORT
    ).otherwise(raw_code)
    max_code_length = industry_classes.select(
        coalesce(F.max(length("class_code")), lit(0))
    ).scalar()
    truncated_code = left(corrected_code, max_code_length).alias("digits")
    label_counts = labels.select(
        industry, col("distinct_rows").alias("row_count"), truncated_code
    )

    prefix_lengths = label_counts.withColumn(
        "length", explode(sequence(lit(0), length(digits)))
    )
    candidates = prefix_lengths.join(
        industry_classes, left(digits, col("length")) == col("class_code"), "left"
    )
    # The codes matching a label are prefixes of each other, so the lexicographic maximum is the longest.
    longest_match = F.max(struct("class_code", "class_name", "surveyed"))
    matched = candidates.groupBy(industry, "row_count").agg(longest_match.alias("best"))
    status = (
        when(best_match["class_code"].isNull(), "unknown")
        .when(best_match["surveyed"], "surveyed")
        .otherwise("not_surveyed")
    )
    return matched.select(
        industry,
        best_match["class_code"].alias("class_code"),
        status.alias("status"),
        coalesce(
            normalise_text(industry).endswith(normalise_text(best_match["class_name"])),
            lit(False),
        ).alias("name_matches"),
        "row_count",
    )


def count_special_marks(source_cells: DataFrame) -> DataFrame:
    """Count each non-numeric placeholder and compute its share of cells per dataset and table."""
    table_keys = ["dataset_id", "tab_code"]
    text = coalesce("value_text", lit(""))
    normalised = col("folded")
    # Group all numeric values under a null spelling to keep cardinality low while still counting every cell.
    spellings = source_cells.groupBy(
        *table_keys, when(~is_full_match(text, NUMERIC_PATTERN), text).alias("spelling")
    ).agg(count("*").alias("cells"), count("annotation").alias("annotated"))
    mark = (
        when(normalised == "", "(blank)")
        .when(normalised.rlike("[0-9]"), "(number)")
        .otherwise(
            translate(normalised, string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    by_mark = spellings.withColumn("folded", normalise_text(col("spelling"))).groupBy(
        *table_keys, mark.alias("mark")
    )
    counts = materialise(
        by_mark.agg(
            F.sum("cells").alias("cell_count"),
            F.sum("annotated").alias("annotated_count"),
        )
    )
    table_sizes = counts.groupBy(table_keys).agg(F.sum("cell_count").alias("size"))
    mark_counts = counts.dropna(subset="mark").join(table_sizes, table_keys)
    return mark_counts.withColumn("share", col("cell_count") / col("size")).drop("size")


def parse_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar of all period labels in the archive to identify those that staging misclassifies."""
    return build_period_calendar(read_table(spark, data_dir, "observations"))


def normalise_industry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group industry labels that differ only in character width or whitespace, and pick the most common spelling."""
    return summarise_spelling_variants(read_table(spark, data_dir, "observations"))


def industry_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each industry label's role, including double-counted sub-rows and unrecognised labels in the dimension."""
    return classify_label_roles(read_table(spark, data_dir, "observations"))


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find major categories with multiple names, whose mart totals are inflated by join fan-out."""
    return measure_fanout(read_table(spark, data_dir, "observations"))


def classification_scope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coded labels against the classification for unknown codes, out-of-scope classes and name mismatches."""
    return match_classes(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "industry_classes"),
    )


def special_mark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each dataset's cells that an extract would leave blank, by placeholder."""
    return count_special_marks(read_table(spark, data_dir, "source_cells"))
