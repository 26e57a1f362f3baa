"""Streaming ingestion of landed files into staging tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from getsuji.functions import periods
from getsuji.operators.merge import read_or_empty
from getsuji.operators.partitions import repartition_small_scan
from getsuji.plans.loading import records
from getsuji.plans.mart.transform import STAGED_COLUMNS, with_date
from getsuji.sources.archive import stream_table
from getsuji.sources.landing import (
    explode_data_lines,
    list_file_versions,
    list_hidden_names,
    read_landing_folder,
)
from getsuji.sources.warehouse import BatchId, Warehouse
from getsuji.streaming.runner import start

log = logging.getLogger(__name__)

WATCHED_VERSIONS = "watched_versions"
LIVE_STAGED = "live_staged"
LIVE_REJECTED_LINES = "live_rejected_lines"


def _stage(lines_df: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    is_valid = col("reason").isNull()
    parsed_df = with_date(
        records.parse_lines(lines_df).where(
            ~is_valid | periods.looks_monthly(col("period_label"))
        )
    )
    warehouse.distribute(
        parsed_df.select(*records.REJECTION_COLUMNS, *STAGED_COLUMNS),
        when(is_valid, LIVE_STAGED).otherwise(LIVE_REJECTED_LINES),
        {
            LIVE_REJECTED_LINES: records.REJECTION_COLUMNS,
            LIVE_STAGED: ["file_id", "line_no", *STAGED_COLUMNS],
        },
        append=True,
        batch=batch,
    )


def maintain_staged(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append monthly rows from a stream of landed files to the staging table, and quarantine invalid lines."""

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        _stage(
            explode_data_lines(repartition_small_scan(batch_df, "file_id")),
            warehouse,
            batch,
        )

    return start(files, warehouse, LIVE_STAGED, write_batch, every)


def stage_new_versions(
    warehouse: Warehouse, landing_folder: str, files_per_batch: int = 10_000
) -> None:
    """Stage every unprocessed file version in the landing folder, regardless of age or size.

    Spark's file source reads each path only once, but senders overwrite their objects, so versions are tracked here.
    They are recorded before being read, so an interrupted batch is retried with the same files.
    """
    spark = warehouse.spark
    versions_table = warehouse.table(WATCHED_VERSIONS)
    if hidden_names := list_hidden_names(spark, landing_folder):
        log.warning(
            "%d hidden names are not staged, such as %s",
            len(hidden_names),
            hidden_names[0],
        )
    while True:
        batch = versions_table.last_batch(WATCHED_VERSIONS)
        if not warehouse.table(LIVE_STAGED).has_taken(batch):
            versions = [
                row.version for row in versions_table.read_last_write().collect()
            ]
            _stage(
                read_landing_folder(spark, landing_folder, versions), warehouse, batch
            )
        listed_df = list_file_versions(spark, landing_folder)
        new_df = listed_df.join(
            read_or_empty(versions_table, listed_df), "version", "left_anti"
        )
        if new_df.isEmpty():
            return
        versions_table.append(
            new_df.limit(files_per_batch), BatchId(batch.job, batch.number + 1)
        )


def watch_landing_folder(
    warehouse: Warehouse, landing_folder: str, every: str
) -> StreamingQuery:
    """Poll a landing folder at an interval such as "5 minutes" and stage new file versions."""
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        trigger_df,
        warehouse,
        WATCHED_VERSIONS,
        lambda *_: stage_new_versions(warehouse, landing_folder),
        every,
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage every landed file exactly once, recording each row's source file and line number."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_staged(
        stream_table(spark, data_dir, "landed_files"), warehouse
    ).awaitTermination()
    return warehouse.table(LIVE_STAGED).read()
