"""Restore landing folders from the landed file archive. A restored folder can hold multiple versions of an object."""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    pmod,
    regexp_extract,
    row_number,
    substring,
    when,
)

from getsuji import settings
from getsuji.operators.partitions import repartition_small_scan
from getsuji.sources.filesystem import HadoopPath

_INVENTORY_FILE = "inventory.parquet"
_INVENTORY_SCHEMA = (
    "file_id bigint, object_name string, landed_at timestamp, slot bigint"
)
_VERSIONS_DIR = "versions"
_RESTORED_MARKER = "_restored"
_IDS_PER_BUCKET = 10_000


def find_restored_folder(folder: HadoopPath) -> HadoopPath | None:
    """Return the CSV directory of a restored landing folder, or None if the folder was not restored."""
    return folder / _VERSIONS_DIR if (folder / _INVENTORY_FILE).exists() else None


def inventory_slot(uri: Column) -> Column:
    """Derive a restored file's inventory join key from its URI: the file id, or the bucket and Spark's file counter."""
    patterns = (
        "/file_id=(-?[0-9]+)[.]csv$",
        "/shelf=(-?[0-9]+)/[^/]*$",
        "c([0-9]+)[.]txt$",
    )
    file_id, bucket, file_index = (
        regexp_extract(uri, pattern, 1).try_cast("bigint") for pattern in patterns
    )
    return coalesce(file_id, bucket * _IDS_PER_BUCKET + file_index)


def join_inventory(df: DataFrame, folder: HadoopPath) -> DataFrame:
    """Join the inventory on `slot` to add each restored file's archived id, object name and landing time."""
    return (
        folder.spark.read.schema(_INVENTORY_SCHEMA)
        .parquet((folder / _INVENTORY_FILE).path)
        .join(df, "slot", "right")
    )


def restore_landing_folder(files_df: DataFrame, folder: str) -> str:
    """Write archived files to a new landing folder, to replay a past load or recover a lost folder.

    Files are stored by id. Object names are sender-controlled, so they go in an inventory and are never used in paths.
    """
    location = HadoopPath(files_df.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    versions_dir = location / _VERSIONS_DIR
    versions_dir.publish(_RESTORED_MARKER)
    parsed_uri = urlparse(versions_dir.uri())
    if parsed_uri.scheme == "file":
        inventory_df = _write_to_mounted_folder(
            files_df, Path(unquote(parsed_uri.path))
        )
    else:
        inventory_df = _write_through_spark(files_df, versions_dir)
    inventory_df.write.parquet((location / _INVENTORY_FILE).path)
    return folder


def _write_to_mounted_folder(files_df: DataFrame, folder: Path) -> DataFrame:
    """Return the inventory DataFrame, which writes each file as a side effect when it is evaluated.

    On a mounted folder, Hadoop spawns several processes to set each new file's permissions, which costs far more
    than loading the file. Files are renamed into place only when complete, so a task can be retried at any point.
    A task fails if it cannot see the marker file, because the folder is then not shared with its machine.
    """
    bucket = floor(col("file_id") / _IDS_PER_BUCKET)
    bucketed_df = repartition_small_scan(files_df, "file_id").withColumns(
        {"shelf": bucket, "slot": col("file_id")}
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (folder / _RESTORED_MARKER).exists():
            raise FileNotFoundError(
                f"{folder} is not shared by all machines of the cluster"
            )
        temp_name = f".{uuid4().hex}"
        for batch in batches:
            texts = batch["csv_text"].fill_null("")
            for bucket, file_id, text in zip(
                batch["shelf"], batch["file_id"], texts, strict=True
            ):
                temp_path = folder / f"shelf={bucket}" / temp_name
                temp_path.parent.mkdir(exist_ok=True)
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(temp_path.with_name(f"file_id={file_id}.csv"))
            yield batch.select(["file_id", "object_name", "landed_at", "slot"])

    return bucketed_df.mapInArrow(write_files, _INVENTORY_SCHEMA)


def _write_through_spark(files_df: DataFrame, folder: HadoopPath) -> DataFrame:
    """Write the files with Spark's text writer, which numbers them within each bucket, and return the inventory."""
    num_partitions = settings.shuffle_partitions(files_df.sparkSession)
    file_id = col("file_id")
    # Assign consecutive ids to different buckets so that even a few files are spread across all tasks.
    base_id = file_id - pmod(file_id, lit(num_partitions * _IDS_PER_BUCKET))
    bucket = call_function("div", base_id, lit(_IDS_PER_BUCKET)) + pmod(
        file_id, lit(num_partitions)
    )
    bucketed_df = files_df.withColumn("shelf", bucket).repartition(
        num_partitions, "shelf"
    )
    text_df = bucketed_df.sortWithinPartitions("shelf", "file_id").select(
        "shelf", _prepare_for_text_writer(col("csv_text"))
    )
    text_df.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        "shelf"
    ).text(folder.path)
    file_index = row_number().over(Window.partitionBy("shelf").orderBy("file_id")) - 1
    return bucketed_df.withColumn(
        "slot", col("shelf") * _IDS_PER_BUCKET + file_index
    ).drop("csv_text", "shelf")


def _prepare_for_text_writer(text: Column) -> Column:
    """Compensate for the LF that the text writer appends, so the file has the same lines as the input.

    An unterminated last line gets a CRLF: if it was truncated after a CR, a bare LF would make that CR part of the
    line ending.
    """
    without_final_lf = when(text.endswith("\n"), substring(text, 1, length(text) - 1))
    return coalesce(without_final_lf, concat(text, lit("\r")), lit(""))
