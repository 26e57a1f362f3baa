"""Extract national sales from the provider's datasets into the landing folder."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha2,
    when,
)

from getsuji.functions.periods import is_provisional
from getsuji.functions.text import empty_to_null, numeric_or_null, is_full_match
from getsuji.operators.joins import lookup_join
from getsuji.operators.merge import merge
from getsuji.plans.loading.records import HEADER, RAW_COLUMNS
from getsuji.sources.archive import NATIONAL_AREA_CODE, SALES_TAB_CODE, read_table
from getsuji.sources.extracts import (
    EXTRACTS_DIR,
    METADATA_DIR,
    draft_folder,
    list_extract_names,
    publish_extract,
)
from getsuji.sources.filesystem import HadoopPath
from getsuji.sources.scratch import materialise, scratch_path
from getsuji.sources.warehouse import Table, Warehouse

# Standard CSV that preserves text exactly. By default Spark escapes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Loading is fastest when each file can be read whole, so large datasets are split across files.
_ROWS_PER_FILE = 100_000
# Other ids may not be valid file names. Their files are named `~<digest>`, and an index maps that back to the id.
_SAFE_ID_PATTERN = "[0-9A-Za-z][0-9A-Za-z._-]{0,99}"
_LABEL_COLUMNS = [name for name in RAW_COLUMNS if name != "value"]


def select_cells(
    source_cells: DataFrame,
    tab_code: str = SALES_TAB_CODE,
    area_code: str = NATIONAL_AREA_CODE,
) -> DataFrame:
    """Select the cells of one table and area. Placeholders become null, never zero; numeric strings are kept verbatim."""
    filtered = source_cells.where(
        (col("tab_code") == tab_code) & (col("area_code") == area_code)
    )
    labels = (empty_to_null(col(name)).alias(name) for name in _LABEL_COLUMNS)
    return filtered.select(
        "dataset_id", *labels, numeric_or_null(col("value_text")).alias("value")
    )


def _id_index(landing: HadoopPath) -> Table:
    return Warehouse(landing.spark, (landing / METADATA_DIR).path).table("dataset_ids")


def land_datasets(
    cells: DataFrame, landing_folder: str, single_files: bool = False
) -> None:
    """Write each dataset to `extracts/<id>.csv`, replacing all files from the previous extract.

    Unless `single_files` is set, a large dataset is written by several tasks and continues in `<id>+2.csv` and
    so on. If computing the rows fails, existing files are left unchanged.
    """
    landing = HadoopPath(cells.sparkSession, landing_folder)
    dataset_id = col("dataset_id")
    digest = concat(lit("~"), coalesce(sha2(dataset_id, 256), lit("none")))
    named = cells.withColumn(
        "dataset",
        when(is_full_match(dataset_id, _SAFE_ID_PATTERN), dataset_id).otherwise(digest),
    )
    rows = named.select(
        "dataset",
        *(col(name).alias(header_name) for name, header_name in HEADER.items()),
    )
    rows = (
        rows.repartition("dataset")
        if single_files
        else rows.hint("rebalance", "dataset")
    )
    with draft_folder(landing) as staging_dir:
        writer = rows.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=0 if single_files else _ROWS_PER_FILE
        )
        writer.partitionBy("dataset").csv(staging_dir.path)
        if staging_dir.holds("dataset=~*"):
            hashed_ids = named.where(col("dataset").startswith("~")).select(
                "dataset", dataset_id
            )
            merge(_id_index(landing), hashed_ids, lambda ids: ids.distinct())
        files, part_counts = {}, Counter()
        for path in staging_dir.matches("dataset=*/part-*.csv"):
            part_counts.update(
                [stem := path.partition("/")[0].removeprefix("dataset=")]
            )
            files[
                (
                    f"{stem}.csv"
                    if part_counts[stem] == 1
                    else f"{stem}+{part_counts[stem]}.csv"
                )
            ] = (staging_dir / path)
        publish_extract(landing, staging_dir, files, ",".join(HEADER.values()) + "\n")


def read_landed_datasets(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read the latest `land_datasets` output with each row's `path`. We wrote these files, so malformed lines fail fast."""
    landing = HadoopPath(spark, landing_folder)
    schema = ", ".join(
        [*(f"`{HEADER[name]}` string" for name in _LABEL_COLUMNS), "value double"]
    )
    file_names = set(list_extract_names(landing)) & set(
        (landing / EXTRACTS_DIR).names()
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST")
    rows = reader.csv(
        [(landing / EXTRACTS_DIR / name).path for name in sorted(file_names)]
    )
    rows = rows.select("*", "_metadata.file_name").toDF(*RAW_COLUMNS, "file")
    rows = rows.withColumn(
        "dataset", regexp_replace("file", r"(?:[+][0-9]+)?[.]csv\z", "")
    )
    dataset_id = col("dataset")
    index = _id_index(landing)
    if index.exists():
        rows = lookup_join(rows, index.read(), ["dataset"])
        dataset_id = when(
            dataset_id.startswith("~"), empty_to_null(col("dataset_id"))
        ).otherwise(dataset_id)
    path = concat(lit(f"{EXTRACTS_DIR}/"), "file")
    return rows.select(dataset_id.alias("dataset_id"), *RAW_COLUMNS, path.alias("path"))


def extract_national_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the national sales of every dataset as CSV, and return the rows read back from the files."""
    folder = scratch_path(spark, "landing")
    land_datasets(select_cells(read_table(spark, data_dir, "source_cells")), folder)
    return read_landed_datasets(spark, folder).drop("path")


def publish_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final figures, then all figures, to the same paths, and list the files after each release."""
    folder = scratch_path(spark, "landing")
    cells = select_cells(read_table(spark, data_dir, "source_cells"))

    def publish_release(release_no: int, df: DataFrame) -> DataFrame:
        land_datasets(df, folder, single_files=True)
        files = read_landed_datasets(spark, folder).groupBy("dataset_id", "path")
        file_stats = files.agg(
            count("*").alias("row_count"), F.sum("value").alias("value_sum")
        )
        return materialise(file_stats.select(lit(release_no).alias("release_no"), "*"))

    final_cells = cells.where(~is_provisional(col("period_label")).eqNullSafe(True))
    return publish_release(1, final_cells).unionByName(publish_release(2, cells))
