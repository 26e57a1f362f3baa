"""Rebuild the raw table from the archive of loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from getsuji.operators.joins import aggregate_by_key
from getsuji.operators.row_counts import deduplicate_rows
from getsuji.plans.loading.load import RAW
from getsuji.plans.loading.records import RAW_COLUMNS
from getsuji.sources.archive import TRUNCATE, read_table
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import Warehouse


def get_rows_after_replay(observations: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the deduplicated rows that would remain after replaying all logged loads in order.

    No load is actually rerun. A feed's last successful truncating load discards everything before it, so the log
    determines which loads are retained. A load with no rows counts as failed and truncates nothing.
    """
    loads = load_log.withColumn("turn", struct("started_at", "load_id"))
    truncating_loads = loads.where(col("write_mode") == TRUNCATE)
    successful = truncating_loads.join(
        observations.select("load_id").distinct(), "load_id", "left_semi"
    )
    last_truncates = aggregate_by_key(
        successful, "feed", F.max("turn").alias("restart")
    )
    retained_loads = loads.join(last_truncates, "feed", "left").where(
        col("turn") >= coalesce("restart", "turn")
    )
    deduplicated = deduplicate_rows(
        observations.select("row_id", "load_id", *RAW_COLUMNS)
    )
    rows = deduplicated.join(
        materialise(retained_loads.select("load_id", "feed")), "load_id"
    )
    return rows.select("row_id", "load_id", "feed", *RAW_COLUMNS)


def replay_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the raw table from each feed's history of truncating and appending loads."""
    rows = get_rows_after_replay(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "load_log"),
    )
    return (warehouse or Warehouse.scratch(spark)).table(RAW).replace(rows).read()
