"""Read the CSV objects that upstream producers deliver to landing directories.

File-level DataFrames use the `landed_files` schema. Line-level ones replace `csv_text` with `line_no` and `line_text`.
"""

import re
from collections.abc import Collection
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    struct,
    timestamp_seconds,
    url_decode,
    when,
    xxhash64,
)

from getsuji import settings
from getsuji.functions.csv_lines import split_lines
from getsuji.functions.text import replace_all
from getsuji.operators.joins import lookup_join
from getsuji.operators.partitions import compact_small_file_scan
from getsuji.sources.extracts import METADATA_DIR
from getsuji.sources.filesystem import HadoopPath
from getsuji.sources.restoring import (
    join_inventory,
    find_restored_folder,
    inventory_slot,
)
from getsuji.sources.scratch import materialise

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Extensions that Spark's text reader decompresses in addition to those of Hadoop's codecs.
_SPARK_CODEC_EXTENSIONS = [".gzip", ".zst", ".zstd"]
# Hidden names that writers use for their own metadata.
_METADATA_NAME_PATTERN = rf"{METADATA_DIR}|_SUCCESS|_temporary|\..*\.crc"
_BYTE_ORDER_MARK_BYTES = 3


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest version of each object. The aggregation uses only metadata columns, not file contents."""
    latest_ids = files.groupBy("object_name").agg(
        F.max(struct("landed_at", "file_id"))["file_id"].alias("file_id")
    )
    return files.join(latest_ids, "file_id", "left_semi")


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines, dropping headers and empty lines, which still count towards `line_no`.

    Lines from large files are repartitioned so that no single task has to parse an entire large file.
    """
    spark = files.sparkSession
    is_large = octet_length("csv_text") > settings.limit(
        spark, settings.WHOLE_FILE_BYTES
    )
    large_file_lines = _split_lines(files.where(is_large)).repartition(
        settings.shuffle_partitions(spark), "file_id", "line_no"
    )
    return _split_lines(files.where(~is_large)).unionByName(large_file_lines)


def _split_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", posexplode(split_lines(col("csv_text"))).alias("line_no", "line_text")
    )
    return (
        lines.drop("csv_text")
        .withColumn("line_no", col("line_no") + 1)
        .where(_is_data_line())
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def read_landing_folder(
    spark: SparkSession, landing_dir: str, versions: Collection[int] | None = None
) -> DataFrame:
    """Recursively read a landing directory's data lines, optionally filtered to `versions` from `list_file_versions`.

    Small files are read whole, which provides line numbers at no extra cost. Large and compressed files are read line
    by line, with one task per block for uncompressed files. Both methods produce the same lines.
    """
    landing = HadoopPath(spark, landing_dir)
    files = _list_files(landing)
    version_filter = (
        lit(True) if versions is None else _file_version_hash().isin(list(versions))
    )
    needs_line_scan = (
        col("_metadata.file_size") > settings.limit(spark, settings.WHOLE_FILE_BYTES)
    ) | _is_compressed(spark)
    lines = _split_lines(
        _to_file_texts(
            files.where(version_filter & ~needs_line_scan),
            col("content").cast("string"),
            landing,
        )
    )
    if files.where(version_filter & needs_line_scan).isEmpty():
        return lines
    return lines.unionByName(
        _with_file_metadata(
            _number_lines(landing, version_filter & needs_line_scan).where(
                _is_data_line()
            ),
            landing,
        )
    )


def read_whole_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each file in a landing directory as one row of decompressed text, including headers and empty files."""
    landing = HadoopPath(spark, landing_dir)
    file_texts = _to_file_texts(
        _read_text(landing, wholetext=True), col("value"), landing
    )
    # Spark lists empty files but returns no rows for them, so their modification time is unavailable.
    files = _list_files(landing)
    listed_files = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    normalised_uri = regexp_replace("uri", ":///", ":/").alias("uri")
    empty_files = listed_files.select(normalised_uri).subtract(
        files.select(_file_metadata_columns()).select(normalised_uri)
    )
    empty_files = empty_files.withColumns(
        {"modified": timestamp_seconds(lit(0)), "csv_text": lit("")}
    )
    return file_texts.unionByName(_with_file_metadata(empty_files, landing))


def list_file_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a `version` hash for each non-empty file. The hash changes when the file is overwritten."""
    return _list_files(HadoopPath(spark, landing_dir)).select(
        _file_version_hash().alias("version")
    )


def list_hidden_names(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the paths that Spark readers skip because their names start with `_` or `.`, excluding known metadata."""
    landing, hidden_paths = HadoopPath(spark, landing_dir), []
    for depth in [] if find_restored_folder(landing) else count():
        hidden_paths += landing.matches("[!_.]*/" * depth + "[_.]*")
        if not landing.holds("[!_.]*/" * (depth + 1) + "*"):
            break
    return [
        path
        for path in hidden_paths
        if not re.fullmatch(_METADATA_NAME_PATTERN, path.rpartition("/")[2])
    ]


def _list_files(landing: HadoopPath) -> DataFrame:
    root = find_restored_folder(landing) or landing
    return landing.spark.read.load(
        root.path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _read_text(landing: HadoopPath, **options: str | bool) -> DataFrame:
    return landing.spark.read.text(
        (find_restored_folder(landing) or landing).path,
        recursiveFileLookup=True,
        **options,
    )


def _is_compressed(spark: SparkSession) -> Column:
    """Return a predicate for files that the text reader decompresses, based on the cluster's available codecs."""
    factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codecs = (
        codec.newInstance()
        for codec in factory.getCodecClasses(spark._jsc.hadoopConfiguration())
    )
    extensions = sorted(
        {*_SPARK_CODEC_EXTENSIONS, *(codec.getDefaultExtension() for codec in codecs)}
    )
    return col("_metadata.file_name").rlike(
        rf"(?i)(?:{'|'.join(map(re.escape, extensions))})\z"
    )


def _file_version_hash() -> Column:
    return xxhash64(
        "_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size"
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_modification_time").alias("modified"),
    ]


def _to_file_texts(files: DataFrame, text: Column, landing: HadoopPath) -> DataFrame:
    """Build file-level rows, compacted on the inventory join key so compaction and join need at most one shuffle."""
    file_texts = files.select(*_file_metadata_columns(), text.alias("csv_text"))
    partition_key = (
        inventory_slot(col("uri")) if find_restored_folder(landing) else col("uri")
    )
    return _with_file_metadata(
        compact_small_file_scan(file_texts.withColumn("slot", partition_key), "slot"),
        landing,
    )


def _number_lines(landing: HadoopPath, file_filter: Column) -> DataFrame:
    """Assign per-file line numbers to a text scan, offsetting each block by the line counts of preceding blocks."""
    line = col("value")
    position_columns = col("_metadata.file_block_start").alias(
        "block"
    ), monotonically_increasing_id().alias("id")
    plain_size = when(~_is_compressed(landing.spark), col("_metadata.file_size")).alias(
        "plain_size"
    )
    # Split boundaries depend on the executors available at scan time, so materialise the lines to keep them stable.
    lines = materialise(
        _read_text(landing, lineSep="\n")
        .where(file_filter)
        .select(*_file_metadata_columns(), *position_columns, plain_size, line)
    )
    block_stats = lines.groupBy("uri", "plain_size", "block").agg(
        F.count("*").alias("lines"),
        F.max("id").alias("last_id"),
        F.sum(octet_length(line) + 1).alias("bytes"),
        F.sum(octet_length(line) - octet_length(replace_all(line, "\r"))).alias(
            "returns"
        ),
    )
    block_stats = materialise(block_stats)
    file_window = Window.partitionBy("uri").orderBy("block")
    has_trailing_cr = (
        col("uri").isin(_find_files_ending_in_cr(landing, block_stats))
        & lead("block").over(file_window).isNull()
    )
    line_offset = F.sum("lines").over(file_window) - col("last_id")
    unterminated_line_id = when(has_trailing_cr, col("last_id"))
    block_offsets = materialise(
        block_stats.select(
            "uri",
            "block",
            line_offset.alias("shift"),
            unterminated_line_id.alias("cut_id"),
        )
    )
    return lookup_join(lines, block_offsets, ["uri", "block"]).select(
        "uri",
        "modified",
        (col("id") + col("shift")).cast("int").alias("line_no"),
        when(col("id") == col("cut_id"), line)
        .otherwise(regexp_replace(line, r"\r\z", ""))
        .alias("line_text"),
    )


def _find_files_ending_in_cr(landing: HadoopPath, block_stats: DataFrame) -> list[str]:
    """Find files ending in a bare CR, which is not a line terminator. The text reader cannot distinguish it from CRLF.

    An uncompressed file ends in LF if its line lengths, each counting an LF, sum to its size. Other files containing
    CRs are reread with CR as the separator: the record count equals the CR count only if the last byte is a CR.
    """
    file_stats = block_stats.groupBy("uri", "plain_size").agg(
        F.sum("bytes").alias("bytes"), F.sum("returns").alias("returns")
    )
    size_matches = (
        (col("plain_size") - col("bytes"))
        .isin(0, _BYTE_ORDER_MARK_BYTES)
        .eqNullSafe(True)
    )
    cr_counts = dict(
        file_stats.where((col("returns") > 0) & ~size_matches)
        .select("uri", "returns")
        .collect()
    )
    if not cr_counts:
        return []
    records = (
        _read_text(landing, lineSep="\r")
        .select(_file_metadata_columns())
        .where(col("uri").isin(*cr_counts))
    )
    return [
        uri
        for uri, record_count in records.groupBy("uri").count().collect()
        if record_count == cr_counts[uri]
    ]


def _with_file_metadata(df: DataFrame, landing: HadoopPath) -> DataFrame:
    """Replace the `uri` and `modified` columns with the source file's `file_id`, `object_name` and `landed_at`."""
    if find_restored_folder(landing):
        with_slot = (
            df
            if "slot" in df.columns
            else df.withColumn("slot", inventory_slot(col("uri")))
        )
        return join_inventory(with_slot, landing).drop("uri", "modified", "slot")
    depth = len([part for part in landing.uri().split("/") if part])
    relative_uri = regexp_replace("uri", f"^(?:[^/]+/+){{{depth}}}", "")
    object_name = url_decode(replace(relative_uri, lit("+"), lit("%2B")))
    with_metadata = df.select(
        xxhash64(object_name, "modified").alias("file_id"),
        object_name.alias("object_name"),
        "*",
    )
    return with_metadata.withColumnRenamed("modified", "landed_at").drop("uri", "slot")
