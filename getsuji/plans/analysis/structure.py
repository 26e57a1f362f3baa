"""Reports across series: subtotals, shares, contributions and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from getsuji.functions.industries import LETTERS, UNCLASSIFIED, report_category
from getsuji.functions.numbers import safe_ratio
from getsuji.plans.facts import (
    partition_by_series,
    lag_months,
    latest_value_where,
    read_facts,
    get_cell_records,
)
from getsuji.sources.archive import (
    NATIONAL_AREA_CODE,
    PERSONS_TAB_CODE,
    SALES_TAB_CODE,
    read_table,
)

_AREA_MONTH_KEYS = ["tab_code", "area_code", "month"]
_CATEGORY_YEAR_KEYS = ["middle_category", "year"]
_ALL_CATEGORIES = "all"


def _sum_by_category(**measures: Column) -> Column:
    """Aggregate the measures into an array with one struct of sums per `category`. Empty categories have null sums."""

    def build_category_struct(category: str) -> Column:
        in_category = col("category") == category
        totals = (
            F.sum(when(in_category, measure)).alias(name)
            for name, measure in measures.items()
        )
        return struct(lit(category).alias("category"), *totals)

    return array(*map(build_category_struct, [*LETTERS, UNCLASSIFIED]))


def _get_comparable_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that have a prior-year value, adding it as `earlier` along with their `category`."""
    comparable = (
        partition_by_series(facts)
        .withColumn("earlier", lag_months(12))
        .where(col("earlier").isNotNull())
    )
    return comparable.withColumn("category", report_category(col("middle_category")))


def _yearly_district_sales(facts: DataFrame) -> DataFrame:
    sales = facts.where(
        (col("tab_code") == SALES_TAB_CODE) & (col("area_code") != NATIONAL_AREA_CODE)
    )
    grouped = sales.groupBy("area_code", "middle_category", year("month").alias("year"))
    return grouped.agg(F.sum("value").alias("total"))


def _sum_across_districts(totals: DataFrame) -> DataFrame:
    """Sum district totals per category and year. Safe to broadcast: at most 100 categories x 200 years."""
    return totals.groupBy(_CATEGORY_YEAR_KEYS).agg(
        F.sum("total").alias("category_total")
    )


def compute_subtotals(facts: DataFrame) -> DataFrame:
    """Compute each major category's subtotal and share, plus the grand total, per area and month."""
    categorised = facts.withColumn("category", report_category(col("middle_category")))
    grand_total = struct(
        lit(_ALL_CATEGORIES).alias("category"),
        count("*").alias("fact_count"),
        F.sum("value").alias("total"),
    )
    monthly_totals = categorised.groupBy(_AREA_MONTH_KEYS).agg(
        _sum_by_category(fact_count=lit(1), total=col("value")).alias("parts"),
        grand_total.alias("overall"),
    )
    totals = monthly_totals.select(
        *_AREA_MONTH_KEYS, "overall", inline(concat("parts", array("overall")))
    )
    return (
        totals.dropna(subset="total")
        .withColumn("share", try_divide("total", "overall.total"))
        .drop("overall")
    )


def compute_growth_contributions(facts: DataFrame) -> DataFrame:
    """Compute major category contributions to year-on-year growth per area and month, using series in both years."""
    category_sums = _sum_by_category(
        current_total=col("value"), earlier_total=col("earlier")
    )
    monthly_totals = (
        _get_comparable_facts(facts)
        .groupBy(_AREA_MONTH_KEYS)
        .agg(category_sums.alias("parts"), F.sum("earlier").alias("base"))
    )
    totals = monthly_totals.select(*_AREA_MONTH_KEYS, "base", inline("parts")).dropna(
        subset="current_total"
    )
    contribution = safe_ratio(col("current_total") - col("earlier_total"), col("base"))
    return totals.withColumn("contribution", contribution).drop("base")


def compute_diffusion_index(facts: DataFrame) -> DataFrame:
    """Compute the percentage of district series up year on year, per major category and month. Flat ones count half."""
    value = col("value")
    prior_year_value = col("earlier")
    rising_count = count_if(value > prior_year_value)
    flat_count = count_if(value == prior_year_value)
    comparable = _get_comparable_facts(
        facts.where(col("area_code") != NATIONAL_AREA_CODE)
    )
    return comparable.groupBy("tab_code", "category", "month").agg(
        rising_count.alias("rising"),
        count_if(value < prior_year_value).alias("falling"),
        flat_count.alias("flat"),
        (100 * (rising_count + flat_count / 2) / count("*")).alias("diffusion"),
    )


def find_top_districts(
    facts: DataFrame, areas: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` districts by yearly sales in each middle category, with their share of the category total."""
    totals = _yearly_district_sales(facts)
    # Filtering on the rank lets Spark keep only each task's top rows before shuffling by category.
    rank = row_number().over(
        Window.partitionBy(_CATEGORY_YEAR_KEYS).orderBy(desc("total"), "area_code")
    )
    top_districts = totals.withColumn("rank", rank).where(col("rank") <= top_n)
    enriched = top_districts.join(
        broadcast(_sum_across_districts(totals)), _CATEGORY_YEAR_KEYS
    ).join(areas, "area_code", "left")
    share = safe_ratio(col("total"), col("category_total")).alias("share")
    return enriched.select(
        *_CATEGORY_YEAR_KEYS, "rank", "area_code", "area_name", "total", share
    )


def compute_location_quotients(facts: DataFrame) -> DataFrame:
    """Compute each middle category's share of a district's yearly sales, relative to its share across all districts."""
    totals = _yearly_district_sales(facts.where(col("value") > 0))
    local_share = col("total") / F.sum("total").over(
        Window.partitionBy("area_code", "year")
    )
    overall_share = col("category_total") / F.sum("category_total").over(
        Window.partitionBy("year")
    )
    category_shares = _sum_across_districts(totals).select(
        *_CATEGORY_YEAR_KEYS, overall_share.alias("overall_share")
    )
    shares = totals.withColumn("local_share", local_share).join(
        broadcast(category_shares), _CATEGORY_YEAR_KEYS
    )
    quotient = (col("local_share") / col("overall_share")).alias("quotient")
    return shares.select(
        "area_code",
        *_CATEGORY_YEAR_KEYS,
        "total",
        "local_share",
        "overall_share",
        quotient
    )


def compute_productivity(observations: DataFrame) -> DataFrame:
    """Compute sales per person-month by area, major category and year, using months that report both measures."""
    tab_code = col("tab_code")
    grouped = get_cell_records(
        observations.where(tab_code.isin(SALES_TAB_CODE, PERSONS_TAB_CODE))
    ).groupBy("area_code", "middle_category", "month")
    pivoted = grouped.agg(
        latest_value_where(tab_code == SALES_TAB_CODE).alias("sales"),
        latest_value_where(tab_code == PERSONS_TAB_CODE).alias("persons"),
    )
    valid_pairs = pivoted.where(col("sales").isNotNull() & (col("persons") > 0))
    category = report_category(col("middle_category")).alias("category")
    return valid_pairs.groupBy("area_code", category, year("month").alias("year")).agg(
        count("*").alias("pairs"),
        F.sum("sales").alias("sales_total"),
        F.sum("persons").alias("person_months"),
        (F.sum("sales") / F.sum("persons")).alias("sales_per_person"),
    )


def compute_shift_share(facts: DataFrame) -> DataFrame:
    """Decompose year-on-year sales growth per district and month into a product of overall, mix and local factors.

    `expected_total` is what the district would have sold if each of its industries had grown at the all-district rate.
    """
    sales = facts.where(
        (col("tab_code") == SALES_TAB_CODE)
        & (col("area_code") != NATIONAL_AREA_CODE)
        & (col("value") > 0)
    )
    comparable = _get_comparable_facts(sales)
    current_total = F.sum("value")
    prior_total = F.sum("earlier")
    overall_factor = F.sum(current_total).over(Window.partitionBy("month")) / F.sum(
        prior_total
    ).over(Window.partitionBy("month"))
    # Safe to broadcast: at most 100 categories x 2,400 months, regardless of the number of districts.
    category_growth = comparable.groupBy("month", "middle_category").agg(
        (current_total / prior_total).alias("growth"), overall_factor.alias("overall")
    )
    expected_total = F.sum(col("earlier") * col("growth"))
    overall_factor = F.max("overall")
    return (
        comparable.join(broadcast(category_growth), ["month", "middle_category"])
        .groupBy("area_code", "month")
        .agg(
            prior_total.alias("earlier_total"),
            current_total.alias("current_total"),
            expected_total.alias("expected_total"),
            overall_factor.alias("overall_factor"),
            try_divide(expected_total, prior_total * overall_factor).alias(
                "mix_factor"
            ),
            try_divide(current_total, expected_total).alias("local_factor"),
        )
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report major category subtotals that, unlike the published ones, always sum to the grand total."""
    return compute_subtotals(read_facts(spark, data_dir))


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each area's growth to major categories, excluding new and discontinued series."""
    return compute_growth_contributions(read_facts(spark, data_dir))


def diffusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a major category's growth is nationwide or concentrated in a few large districts."""
    return compute_diffusion_index(read_facts(spark, data_dir))


def top_areas_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten districts by sales for each industry and year."""
    return find_top_districts(
        read_facts(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location quotients by district and industry. A quotient above 1 indicates specialisation."""
    return compute_location_quotients(read_facts(spark, data_dir))


def sales_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per worker by area, major category and year."""
    return compute_productivity(read_table(spark, data_dir, "observations"))


def shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each district's growth to the national trend, its industry mix and its local performance."""
    return compute_shift_share(read_facts(spark, data_dir))
