"""Partition sizing and skew detection, to balance work across all cores."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from getsuji import settings

# Spark's default minimum split size for file scans.
_TASK_BYTES = 4 * 1024 * 1024
_COMPACTED_TASK_BYTES = 64 * 1024 * 1024
_SAMPLES_PER_LARGE_GROUP = 100


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for a scan, which is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for each task's rows to fit in memory, with at least one task per core."""
    return max(
        row_count // settings.limit(spark, settings.TASK_ROWS) + 1,
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def short_scans(stored: DataFrame) -> Iterator[int]:
    """Temporarily raise the minimum scan partition count to the task count `stored` needs, and yield that count.

    Spark splits scans by on-disk size, but rows with repeated strings are about twenty times larger uncompressed.
    """
    spark = stored.sparkSession
    n_tasks = estimate_task_count(spark, stored.count())
    with settings.at_least(spark, "spark.sql.files.minPartitionNum", n_tasks):
        yield n_tasks


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores, ahead of work that is much more expensive than the read.

    Text compresses so well that a few megabytes of Parquet can require a lot of parsing. A scan that already has a
    task per core is returned unchanged, so this never shuffles large inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if estimate_scan_bytes(df) < n_cores * _TASK_BYTES
        else df
    )


def compact_small_file_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of many small files according to its total size, with at least one partition per core.

    Spark starts a task for every 32 files however small, and each task would write another small file. Files of
    a few hundred kilobytes or more already give reasonably sized tasks, and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = estimate_scan_bytes(df) // _COMPACTED_TASK_BYTES
    is_fragmented = df.rdd.getNumPartitions() > max(n_cores, 8 * target_partitions)
    return (
        df.repartition(max(n_cores, target_partitions), *keys) if is_fragmented else df
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], skew_threshold: int | None = None
) -> DataFrame | None:
    """Return the keys and `estimated_rows` of groups above `skew_threshold` rows, or None if there are none.

    The result is capped at one key per shuffle partition so that it can be broadcast; any group beyond that cap is
    smaller than an average partition. Sizes are estimated from a sample, which only affects partitioning: every row
    is still processed.
    """
    spark = df.sparkSession
    skew_threshold = skew_threshold or settings.limit(spark, settings.LARGE_GROUP_ROWS)
    fraction = min(1.0, _SAMPLES_PER_LARGE_GROUP / skew_threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    group_sizes = sample.groupBy(*keys).agg(
        (count("*") / fraction).alias("estimated_rows")
    )
    largest_first = group_sizes.where(col("estimated_rows") > skew_threshold).orderBy(
        desc("estimated_rows")
    )
    skewed_keys = largest_first.limit(settings.shuffle_partitions(spark)).toArrow()
    return spark.createDataFrame(skewed_keys) if skewed_keys.num_rows else None
