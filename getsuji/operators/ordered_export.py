"""Globally sorted exports with consecutive row numbers across all output files."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    rand,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from getsuji.functions.compact import typed_literal
from getsuji.operators.partitions import estimate_scan_bytes, short_scans
from getsuji.sources.scratch import materialise

# Spark numbers part files with five digits; with more files, filename order would no longer match row order.
_MOST_FILES = 100_000
# Average on-disk bytes per range. Ranges of short rows are limited by row count instead.
_RANGE_BYTES = 32 * 1024 * 1024
# Uncompressed string bytes per range. A long repeated string is stored once, but a sort holds one copy per row.
_RANGE_TEXT_BYTES = 64 * 1024 * 1024
# Sampled rows per range. At this sample size, range sizes vary by about 6%.
_SAMPLES_PER_RANGE = 300
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def export_in_order(df: DataFrame, sort_columns: Sequence[str], path: str) -> DataFrame:
    """Write `df` to a new folder of Parquet files whose filename order matches the row order, and read it back.

    Rows are sorted ascending with nulls first, and a leading `position` column numbers them from 1. Each task sorts,
    counts and writes one range partition, which is limited in row count and string bytes; only the range bounds and
    sizes are collected in one place.
    """
    # Materialise so that range sampling does not recompute the input, and so that its size is known.
    materialised = materialise(df, short_files=True)
    with short_scans(materialised) as n_tasks:
        # Break ties by scan position, so that a large group of equal rows can span several ranges.
        keyed = materialised.withColumn(
            "_key",
            struct(*sort_columns, monotonically_increasing_id().alias("_origin")),
        )
        bounds = _estimate_range_bounds(
            keyed, max(estimate_scan_bytes(materialised) // _RANGE_BYTES + 1, n_tasks)
        )
        partitioned, n_partitions = _partition_by_bounds(keyed, bounds)
        return _write_ranges(partitioned, sort_columns, n_partitions, path)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _estimate_range_bounds(keyed: DataFrame, n_ranges: int) -> DataFrame:
    """Return one row with the sorted `bounds` of about `n_ranges` ranges, or more where rows are long.

    `repartitionByRange` balances only row counts, so long rows that sort together would all land in one partition.
    Here each row is sampled in proportion to the fraction of a range it fills, and the sample is split evenly.
    """
    rows_per_range = keyed.count() // n_ranges + 1
    samples_per_range = min(_SAMPLES_PER_RANGE, rows_per_range)
    lengths = (
        zeroifnull(octet_length(name))
        for name, dtype in keyed.dtypes
        if dtype == "string"
    )
    weight = greatest(lit(1 / rows_per_range), sum(lengths, lit(0)) / _RANGE_TEXT_BYTES)
    sample = materialise(
        keyed.select("_key", weight.alias("share")).where(
            rand(0) < samples_per_range * col("share")
        )
    )
    # Sort the sample with one task for each range that the sample itself would fill.
    n_tasks = int(sample.agg(F.sum("share")).first()[0] or 0) + 1
    sorted_sample = sample.repartitionByRange(n_tasks, "_key").sortWithinPartitions(
        "_key"
    )
    lower_bounds = sorted_sample.where(
        _row_index_in_partition() % samples_per_range == 0
    )
    return materialise(
        lower_bounds.agg(sort_array(collect_list("_key")).alias("bounds"))
    )


def _partition_by_bounds(keyed: DataFrame, bounds: DataFrame) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows and the partition count. The first range has no lower bound."""
    max_range_id = max(bounds.select(size("bounds")).first()[0] - 1, 0)
    range_id = col("_range")
    assigned = keyed.withColumn("_range", lit(0))
    # Binary search for the last bound that is less than or equal to the row's key.
    for bit in reversed(range(max_range_id.bit_length())):
        candidate_id = range_id + (1 << bit)
        meets_bound = get(bounds.scalar(), candidate_id) <= col("_key")
        assigned = assigned.withColumn(
            "_range", when(meets_bound, candidate_id).otherwise(range_id)
        )
    ranges_per_file = max_range_id // _MOST_FILES + 1
    n_partitions = max_range_id // ranges_per_file + 1
    return (
        assigned.drop("_key")
        .repartitionById(n_partitions, (range_id / ranges_per_file).cast("int"))
        .drop("_range"),
        n_partitions,
    )


def _write_ranges(
    partitioned: DataFrame, sort_columns: Sequence[str], n_partitions: int, path: str
) -> DataFrame:
    # Cache so that both passes share one sort. A lost partition is recomputed with the same bounds.
    ordered = partitioned.sortWithinPartitions(*sort_columns).persist()
    try:
        row_counts = dict(ordered.groupBy(spark_partition_id()).count().collect())
        offsets = list(
            accumulate(
                (row_counts.get(i, 0) for i in range(n_partitions - 1)), initial=1
            )
        )
        offset = get(typed_literal(offsets, "array<bigint>"), spark_partition_id())
        position = offset + _row_index_in_partition()
        numbered = ordered.select(position.alias("position"), "*")
        numbered.write.option("maxRecordsPerFile", 0).parquet(path)
    finally:
        ordered.unpersist()
    return partitioned.sparkSession.read.schema(numbered.schema).parquet(path)
