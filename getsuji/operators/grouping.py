"""High-cardinality aggregations, where the output has about as many rows as the input."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from getsuji import settings
from getsuji.operators.joins import split_by_bloom_filter
from getsuji.operators.partitions import find_skewed_keys, estimate_task_count


def repartition_and_combine(
    df: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `combine`, scaling the number of partitions to the row count.

    `combine` must group by at least `keys` and accept its own output as input. Spark's map-side aggregation would
    make each task hold everything it reads. Here only skewed keys are pre-aggregated, so that no task receives all
    of their rows.
    """
    spark, row_count = df.sparkSession, df.count()
    if row_count <= settings.limit(spark, settings.TASK_ROWS):
        return combine(df)
    if (skewed_keys := find_skewed_keys(df, keys)) is not None:
        skewed_rows, other_rows = split_by_bloom_filter(df, skewed_keys, keys)
        df = other_rows.unionByName(combine(skewed_rows))
    return combine(df.repartition(estimate_task_count(spark, row_count), *keys))


def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, scaling the number of partitions to the row count."""
    return repartition_and_combine(df, df.columns, lambda subset: subset.distinct())
