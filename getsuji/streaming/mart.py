"""Incremental mart updates that avoid the daily full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from getsuji.functions.industries import LETTERS
from getsuji.operators.merge import append_new_rows, merge
from getsuji.plans.mart import transform
from getsuji.sources.archive import stream_table
from getsuji.sources.warehouse import BatchId, Warehouse
from getsuji.streaming.runner import start

LIVE_CATEGORISED = "live_categorised"
LIVE_DIMENSION = "live_dimension"
LIVE_MART = "live_mart"


def maintain_mart(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the categorised, dimension and mart tables from a stream of raw rows, deduplicated by `row_id`.

    New rows are appended. A new category name also applies to that category's existing rows, so the mart is
    partitioned by category letter and a partition is rewritten only when its category gets a new name. The dimension
    records the `batch` in which each name first appeared.
    """
    categorised_table = warehouse.table(LIVE_CATEGORISED)
    dimension_table = warehouse.table(LIVE_DIMENSION)
    mart_table = warehouse.table(LIVE_MART, partition_by="large_category", gather=False)

    def deduplicate_names(names_df: DataFrame) -> DataFrame:
        return names_df.groupBy("large_category", "large_category_name").agg(
            F.min("batch").alias("batch")
        )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        staged_df = transform.stage(batch_df, "row_id")
        category = col("large_category")
        new_rows_df = append_new_rows(
            categorised_table,
            transform.categorise(staged_df, "row_id"),
            "row_id",
            batch,
        )
        merge(
            dimension_table,
            transform.build_category_dimension(staged_df).withColumn(
                "batch", lit(batch.number)
            ),
            deduplicate_names,
            batch,
        )

        new_names_df = dimension_table.read().where(col("batch") == batch.number)
        stale_partitions = mart_table.partitions_of(
            new_names_df.where(category.isin(LETTERS))
        )
        needs_rewrite = category.isNotNull() & category.isin(stale_partitions)
        updates_df = (
            categorised_table.read()
            .where(needs_rewrite)
            .unionByName(new_rows_df.where(~needs_rewrite))
        )
        mart_table.replace_partitions(
            transform.join_category_names(updates_df, dimension_table.read(), "row_id"),
            stale_partitions,
            batch,
        )

    # Select columns up front because Spark does not prune them across the foreachBatch boundary.
    projected_df = observations.select(
        "row_id", "period_label", "item", "industry", "area", "value", "unit"
    )
    return start(projected_df, warehouse, LIVE_MART, write_batch, every)


def stream_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive into the mart, backfilling earlier rows with late-arriving category names."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_mart(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return warehouse.table(LIVE_MART).read()
