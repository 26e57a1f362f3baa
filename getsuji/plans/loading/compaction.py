"""Compact the small files left by daily appends to the raw table into a few files per month."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    size,
    substring,
    trunc,
)

from getsuji.functions.compact import map_lookup
from getsuji.functions.periods import to_jst_date
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import TARGET_FILE_BYTES, Table, Warehouse

LOADED_ROWS = "loaded_rows"

# A month needs compaction when its file count exceeds 1 + total bytes / _SMALL_FILE_BYTES.
_SMALL_FILE_BYTES = 16 * 1024 * 1024
_MONTH_CHARS = len("2023-04")


def _load_day() -> Column:
    return to_jst_date(col("loaded_at"))


def _load_month() -> Column:
    return trunc(_load_day(), "month").alias("load_month")


def daily_partitioned_table(warehouse: Warehouse, name: str = LOADED_ROWS) -> Table:
    """Return a table partitioned by the JST date of `loaded_at`, the layout used by daily appends."""
    return warehouse.table(name, partition_by=_load_day())


def get_monthly_file_stats(table: Table) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) for each `load_month`."""
    metadata = (
        col("_metadata")
        if table.folders()
        else lit(None).cast("struct<file_path: string, file_size: bigint>")
    )
    files = (
        table.read()
        .select(
            _load_month(),
            metadata["file_path"],
            metadata["file_size"].alias("file_size"),
        )
        .distinct()
    )
    return files.groupBy("load_month").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_by_month(warehouse: Warehouse, name: str = LOADED_ROWS) -> None:
    """Compact only the months of a daily-partitioned table that have too many files, in one commit per pass.

    Replaced files are deleted if this process wrote them; otherwise they are marked as obsolete.
    """
    month = substring(_load_day().cast("string"), 1, _MONTH_CHARS)
    table = warehouse.table(name, partition_by=month, gather=False)
    needs_compaction = col("load_month").isNotNull() & (
        col("files") > 1 + col("bytes") / _SMALL_FILE_BYTES
    )
    # Tiny files shrink so much when merged that a month may need a second pass.
    while (
        pending_months := get_monthly_file_stats(table)
        .where(needs_compaction)
        .collect()
    ):
        file_counts = {
            str(row.load_month)[:_MONTH_CHARS]: row.bytes // TARGET_FILE_BYTES + 1
            for row in pending_months
        }
        file_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        partitions = {
            partition
            for partition in table.partitions()
            if partition[:_MONTH_CHARS] in file_counts
        }
        rows = table.read(partitions)
        bucket = pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"),
            map_lookup(month, file_counts, "int"),
        )
        bucketed = rows.withColumn(
            "_file", map_lookup(month, file_offsets, "int") + bucket
        )
        table.replace_partitions(
            bucketed.repartitionById(sum(file_counts.values()), "_file").drop("_file"),
            partitions,
        )
        table.free_replaced()


def compact_raw_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the loaded rows and report monthly row and file stats. A missing table is created with daily partitions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = daily_partitioned_table(warehouse)
    if not table.exists():
        table.replace(read_table(spark, data_dir, "observations"))
    stats_before = materialise(
        get_monthly_file_stats(table).select(
            "load_month", col("files").alias("files_before")
        )
    )
    compact_by_month(warehouse)
    row_stats = (
        table.read()
        .groupBy(_load_month())
        .agg(
            count("*").alias("row_count"),
            size(collect_set(_load_day())).alias("day_count"),
            F.sum("value").alias("value_sum"),
        )
    )
    stats_after = get_monthly_file_stats(table).toDF(
        "load_month", "files_after", "bytes_after"
    )
    return row_stats.join(stats_before, "load_month").join(stats_after, "load_month")
