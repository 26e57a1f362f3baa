"""Serve the mart to dashboards through a stable SQL view that always points to the latest refresh."""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from getsuji.functions.periods import JST
from getsuji.plans.mart.publish import MART
from getsuji.plans.mart.refresh import refresh_step_by_step
from getsuji.sources.archive import read_table
from getsuji.sources.landing import get_latest_versions
from getsuji.sources.restoring import restore_landing_folder
from getsuji.sources.scratch import scratch_path, temporary_scratch
from getsuji.sources.warehouse import Warehouse

DASHBOARD_ANSWERS = "dashboard_answers"
PAST_REFRESHES = (
    datetime(2023, 6, 1, 2, tzinfo=JST),
    datetime(2023, 7, 1, 2, tzinfo=JST),
)


def serve_mart(warehouse: Warehouse, files: DataFrame, view_name: str) -> None:
    """Refresh the mart from the latest files, update the view, and clean up table versions this process replaced.

    The view is switched only once the new mart is complete, so a failed refresh leaves the previous one readable.
    """
    with temporary_scratch():
        folder = restore_landing_folder(
            get_latest_versions(files), scratch_path(warehouse.spark, "landing")
        )
        refresh_step_by_step(warehouse, folder)
    warehouse.table(MART).expose(view_name)
    for table in warehouse.tables():
        table.free_replaced()


def serve_latest_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    past_refreshes: Sequence[datetime] = PAST_REFRESHES,
) -> DataFrame:
    """Replay past refreshes, run the current one, and return a dashboard query's results on the view after each."""
    view_name = "latest_mart" if warehouse else f"latest_mart_{uuid4().hex}"
    warehouse = warehouse or Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "landed_files")
    results_table = warehouse.table(DASHBOARD_ANSWERS)
    for refresh_no, snapshot in enumerate(
        [*(files.where(col("landed_at") < ts) for ts in past_refreshes), files], 1
    ):
        serve_mart(warehouse, snapshot, view_name)
        grouped = spark.table(view_name).groupBy("date", "large_category")
        result = grouped.agg(
            count("*").alias("row_count"), F.sum("value").alias("value_sum")
        )
        write = results_table.replace if refresh_no == 1 else results_table.append
        write(result.select(lit(refresh_no).alias("refresh_no"), "*"))
    return results_table.read()
