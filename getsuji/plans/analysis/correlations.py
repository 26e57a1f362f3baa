"""Pairwise correlations between industry growth rates.

Value pairs are never materialised. Each area and month forms one vector of growth rates, and each task uses matrix
products to reduce its vectors to a few 100 x 100 matrices of partial sums. Only those sums are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, log, sqrt, struct, when

from getsuji.functions.industries import HIGHEST_CODE
from getsuji.functions.numbers import clip
from getsuji.plans.facts import partition_by_series, lag_months, read_facts
from getsuji.sources.archive import SALES_TAB_CODE

_NUM_CODES = HIGHEST_CODE + 1
_SUM_COLUMNS = ["products", "sum_a", "sum_b", "squares_a", "squares_b"]
_PARTIAL_SCHEMA = "code_a int, code_b int, points bigint, " + ", ".join(
    f"{name} double"
    for name in [*_SUM_COLUMNS, "lowest_a", "lowest_b", "highest_a", "highest_b"]
)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per pair. Matrix entry [a, b] summarises category a's growth where b is also present."""
    counts, products, sums, squares = np.zeros((4, _NUM_CODES, _NUM_CODES))
    minima, maxima = np.full((2, _NUM_CODES, _NUM_CODES), [[[np.inf]], [[-np.inf]]])
    for batch in batches:
        codes, rates = (
            field.to_numpy() for field in batch["rates"].flatten().flatten()
        )
        indices = batch["rates"].value_parent_indices().to_numpy(), codes
        growth, present = np.zeros((2, batch.num_rows, _NUM_CODES))
        growth[indices], present[indices] = rates, 1
        counts += present.T @ present
        products += growth.T @ growth
        sums += growth.T @ present
        squares += (growth**2).T @ present
        for code in np.unique(codes):
            row_mask = present[:, code] > 0
            paired_growth = np.where(
                present[row_mask] > 0, growth[row_mask, code, None], np.nan
            )
            minima[code] = np.fmin(minima[code], np.fmin.reduce(paired_growth))
            maxima[code] = np.fmax(maxima[code], np.fmax.reduce(paired_growth))
    a, b = np.nonzero(np.triu(counts, 1))
    side_stats = [
        matrix[pair]
        for matrix in (sums, squares, minima, maxima)
        for pair in ((a, b), (b, a))
    ]
    columns = [
        a.astype("int32"),
        b.astype("int32"),
        counts[a, b].astype("int64"),
        products[a, b],
        *side_stats,
    ]
    yield pa.record_batch(
        columns, names=[column.split()[0] for column in _PARTIAL_SCHEMA.split(", ")]
    )


def _sum_squared_deviations(side: str) -> Column:
    """Sum the squared deviations of one side of a pair. Null for a constant side, which rounding error could mask."""
    deviations = F.sum(f"squares_{side}") - F.sum(f"sum_{side}") ** 2 / F.sum("points")
    return when(
        (F.min(f"lowest_{side}") < F.max(f"highest_{side}")) & (deviations > 0),
        deviations,
    )


def compute_growth_correlations(facts: DataFrame, min_points: int = 24) -> DataFrame:
    """Compute the Pearson correlation of year-on-year log growth per middle category pair, across areas and months."""
    with_prior_year = partition_by_series(facts.where(col("value") > 0)).withColumn(
        "earlier", lag_months(12)
    )
    rate = struct("middle_category", log(col("value") / col("earlier")))
    by_area_month = with_prior_year.dropna(subset="earlier").groupBy(
        "tab_code", "area_code", "month"
    )
    rate_vectors = by_area_month.agg(collect_list(rate).alias("rates")).select("rates")
    partial_sums = rate_vectors.mapInArrow(_compute_partial_sums, _PARTIAL_SCHEMA)

    co_moment = F.sum("products") - F.sum("sum_a") * F.sum("sum_b") / F.sum("points")
    correlation = clip(
        co_moment / sqrt(_sum_squared_deviations("a") * _sum_squared_deviations("b")),
        1.0,
    )
    pairs = partial_sums.groupBy("code_a", "code_b").agg(
        F.sum("points").alias("points"), correlation.alias("correlation")
    )
    return pairs.where(col("points") >= min_points)


def industry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation of sales growth between industries within the same areas."""
    return compute_growth_correlations(
        read_facts(spark, data_dir).where(col("tab_code") == SALES_TAB_CODE)
    )
