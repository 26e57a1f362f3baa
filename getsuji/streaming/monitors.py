"""Streaming monitors for feed deliveries: new labels, daily volume and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from getsuji.functions.industries import has_code
from getsuji.functions.periods import (
    DAILY_RUN_OFFSET,
    JST,
    is_provisional,
    to_jst_date,
    to_microseconds,
    time_bucket,
)
from getsuji.operators.merge import merge, upsert
from getsuji.operators.row_counts import bitmap_bit, bitmap_word_index
from getsuji.sources.archive import TRUNCATE, stream_table
from getsuji.sources.warehouse import BatchId, Warehouse
from getsuji.streaming.runner import start

LABEL_REGISTER = "label_register"
SEEN_ROWS = "seen_rows"
DAILY_VOLUME = "daily_volume"
FEED_SPELLS = "feed_spells"

# Feeds deliver monthly; a gap longer than this counts as an outage.
SESSION_GAP = timedelta(days=45)


def maintain_label_register(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of industry labels with their first occurrence, by load time, and last-seen time."""
    industry = col("industry")
    first_row = F.min(struct("loaded_at", "row_id", "load_id", "area_code"))
    by_label = observations.where(industry.isNotNull()).groupBy(industry)
    labels_df = by_label.agg(
        first_row["loaded_at"].alias("first_seen"),
        first_row["load_id"].alias("first_load_id"),
        first_row["area_code"].alias("first_area_code"),
        F.max("loaded_at").alias("last_seen"),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        upsert(
            warehouse.table(LABEL_REGISTER),
            batch_df.withColumn("has_code", has_code(industry)),
            ["industry"],
            batch,
        )

    return start(labels_df, warehouse, LABEL_REGISTER, write_batch, every)


def maintain_daily_volume(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct counts of rows, loads and areas for each window between daily runs.

    Seen rows are tracked in a bitmap with 64 consecutive `row_id`s per word. Setting a bit is idempotent, so retried
    loads are deduplicated before the shuffle, and the state is much smaller than a list of ids.
    """
    day = timedelta(days=1)
    offset = JST.utcoffset(None) - DAILY_RUN_OFFSET
    run_number = time_bucket(col("loaded_at"), day, offset)
    run_start = timestamp_micros(
        run_number * to_microseconds(day) - to_microseconds(offset)
    )
    row_bit = bitmap_bit(col("row_id"))
    keys = {
        "load_month": trunc(to_jst_date(run_start), "month"),
        "window_start": run_start,
        "load_id": col("load_id"),
        "area_code": col("area_code"),
        "word": bitmap_word_index(col("row_id")),
    }
    bitmap_columns = {
        "all_bits": row_bit,
        "provisional_bits": when(
            is_provisional(col("period_label")), row_bit
        ).otherwise(0),
        "null_value_bits": when(col("value").isNull(), row_bit).otherwise(0),
    }
    seen_table = warehouse.table(SEEN_ROWS, partition_by="load_month")

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(bit_or(name).alias(name) for name in bitmap_columns)
        )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        merge(seen_table, batch_df, merge_bitmaps, batch)
        volume_df = (
            seen_table.read_last_write()
            .groupBy("window_start")
            .agg(
                F.sum(bit_count("all_bits")).alias("row_count"),
                count_distinct("load_id").alias("load_count"),
                count_distinct("area_code").alias("area_count"),
                F.sum(bit_count("provisional_bits")).alias("provisional_rows"),
                F.sum(bit_count("null_value_bits")).alias("null_value_rows"),
            )
        )
        upsert(warehouse.table(DAILY_VOLUME), volume_df, ["window_start"], batch)

    bitmaps_df = observations.select(
        *(column.alias(name) for name, column in (keys | bitmap_columns).items())
    )
    return start(bitmaps_df, warehouse, DAILY_VOLUME, write_batch, every)


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each feed's delivery sessions (spells) unless an outage separates them. A single load is also a session."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("load_count", "truncating_loads", "announced_total")
        )
        bounds = F.min("first_started_at").alias("first_started_at"), F.max(
            "last_started_at"
        ).alias("last_started_at")
        return df.groupBy("feed", "spell").agg(*bounds, *sums).drop("spell")

    # Sessions that start in the same SESSION_GAP-wide bucket always merge. Pre-aggregating them limits the window's
    # input to about eight rows per feed and year, regardless of the number of loads.
    preaggregated_df = aggregate_sessions(
        spells.withColumn("spell", time_bucket(col("first_started_at"), SESSION_GAP))
    )
    feed_window = Window.partitionBy("feed").orderBy("first_started_at")
    previous_end = F.max("last_started_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_started_at") - unix_micros(previous_end)
    flagged_df = preaggregated_df.withColumn(
        "after_outage", gap_micros > to_microseconds(SESSION_GAP)
    )
    return aggregate_sessions(
        flagged_df.withColumn("spell", count_if("after_outage").over(feed_window))
    )


def maintain_feed_spells(
    load_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each feed's delivery sessions. A late-arriving load can merge two sessions."""
    loads_df = load_log.select(
        "feed",
        col("started_at").alias("first_started_at"),
        col("started_at").alias("last_started_at"),
        lit(1).cast("bigint").alias("load_count"),
        col("write_mode").eqNullSafe(TRUNCATE).cast("bigint").alias("truncating_loads"),
        col("announced_rows").alias("announced_total"),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        merge(warehouse.table(FEED_SPELLS), batch_df, join_spells, batch)

    return start(loads_df, warehouse, FEED_SPELLS, write_batch, every)


def stream_new_labels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive and record when and where each label first appeared, to detect new spellings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_label_register(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return warehouse.table(LABEL_REGISTER).read()


def stream_daily_load_volume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive and compute the load volume for each daily run, deduplicating retried loads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_daily_volume(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return warehouse.table(DAILY_VOLUME).read()


def stream_feed_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the load log into sessions of regular delivery. The gap between two sessions is an outage."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_feed_spells(
        stream_table(spark, data_dir, "load_log"), warehouse
    ).awaitTermination()
    return warehouse.table(FEED_SPELLS).read()
