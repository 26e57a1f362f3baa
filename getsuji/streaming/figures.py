"""Streaming jobs that track monthly figures as they are reported, confirmed, revised and withdrawn."""

from datetime import timedelta
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from getsuji import settings
from getsuji.functions.industries import report_category
from getsuji.functions.periods import to_microseconds, time_bucket
from getsuji.operators.joins import salted_join
from getsuji.operators.merge import ChangeLog, any_of, append_new_rows, covering_ranges
from getsuji.plans.facts import (
    CELL_KEYS,
    CELL_KEYS_BY_AREA,
    get_latest_by_key,
    get_cell_records,
)
from getsuji.sources.archive import NATIONAL_AREA_CODE, stream_table
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import BatchId, Warehouse
from getsuji.streaming.runner import start

DISTRICT_CELLS = "district_cells"
BUCKET_TOTALS = "bucket_totals"
CATEGORY_TOTALS = "category_totals"
REVISION_ALERTS = "revision_alerts"
STATEMENT_LOG = "statement_log"
CONFIRMATIONS = "confirmations"

CONFIRMATION_PERIOD = timedelta(days=90)
_NUM_AREA_BUCKETS = 64


def _get_latest_by_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row with the highest `batch` for each key."""
    return df.groupBy(keys).agg(
        *(max_by(name, "batch").alias(name) for name in df.drop(*keys).columns)
    )


def maintain_category_totals(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain totals across districts by table, major category and month.

    Each batch stores only its own cells, then re-aggregates the affected months and district buckets. Unlike
    applying deltas, this does not accumulate rounding errors.
    """
    value_columns = ["row_id", "value", "provisional"]
    keys = ["tab_code", "category", "month"]
    measures = {"fact_count": count("value"), "total": F.sum("value")}
    measures["provisional_count"] = count_if(
        col("provisional") & col("value").isNotNull()
    )

    def get_latest_cells(df: DataFrame) -> DataFrame:
        # Sort to enable data skipping on bucket and month.
        return get_latest_by_key(
            df, [*CELL_KEYS_BY_AREA, "bucket"], *value_columns
        ).sortWithinPartitions("bucket", "month")

    cell_log = ChangeLog(warehouse.table(DISTRICT_CELLS), get_latest_cells)
    subtotal_log = ChangeLog(
        warehouse.table(BUCKET_TOTALS),
        lambda df: _get_latest_by_batch(df, [*keys, "bucket"]),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        cell_log.add(batch_df, batch)
        buckets, months = (
            cell_log.table.read_last_write()
            .agg(collect_set("bucket"), collect_set("month"))
            .first()
        )
        affected_df = cell_log.read().where(
            col("bucket").isin(buckets) & col("month").isin(months)
        )
        grouped = affected_df.withColumn(
            "category", report_category(col("middle_category"))
        ).groupBy(*keys, "bucket")
        subtotals_df = grouped.agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        subtotal_log.add(subtotals_df.withColumn("batch", lit(batch.number)), batch)
        totals_df = (
            subtotal_log.read()
            .groupBy(keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        warehouse.table(CATEGORY_TOTALS).replace(
            totals_df.where(col("fact_count") > 0), batch
        )

    bucket = pmod(F.hash("area_code"), lit(_NUM_AREA_BUCKETS)).alias("bucket")
    districts_df = get_cell_records(
        observations.where(col("area_code") != NATIONAL_AREA_CODE)
    ).select(*CELL_KEYS, *value_columns, bucket)
    return start(districts_df, warehouse, CATEGORY_TOTALS, write_batch, every)


def _alert_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(
        warehouse.table(REVISION_ALERTS), lambda df: _get_latest_by_batch(df, CELL_KEYS)
    )


def current_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts. In the stored table, a later row with a null `alert` acts as a tombstone."""
    return _alert_log(warehouse).read().where(col("alert").isNotNull()).drop("batch")


def maintain_revision_alerts(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of figures that were withdrawn or differ from their first value by more than 10%.

    State holds only each cell's first and latest record, so its size does not depend on the number of revisions.
    """
    first = col("first_value")
    current = col("current_value")
    first_and_latest_df = (
        get_cell_records(observations)
        .groupBy(CELL_KEYS)
        .agg(
            min_by("value", "row_id").alias("first_value"),
            max_by("value", "row_id").alias("current_value"),
            F.max("row_id").alias("current_row_id"),
        )
    )
    direction = when(current > first, "up").otherwise("down")
    is_withdrawn = first.isNotNull() & current.isNull()
    exceeds_threshold = 10 * F.abs(current - first) > F.abs(first)
    flagged_df = first_and_latest_df.withColumn(
        "alert", when(is_withdrawn, "withdrawn").when(exceeds_threshold, direction)
    )
    alert_log = _alert_log(warehouse)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        # Materialise first: a streaming aggregation commits its state only once its output is fully consumed.
        batch_df = materialise(batch_df.withColumn("batch", lit(batch.number)))
        updates_df = batch_df.where(col("alert").isNotNull())
        if alert_log.table.exists():
            updates_df = updates_df.union(
                batch_df.where(col("alert").isNull()).join(
                    alert_log.table.read(), CELL_KEYS, "left_semi"
                )
            )
        alert_log.add(updates_df, batch)

    return start(flagged_df, warehouse, REVISION_ALERTS, write_batch, every)


def match_confirmations(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Match provisional records in `earlier_df` to final records in `later_df` within the confirmation period.

    The join key is the cell and a time bucket, so records too far apart to match are never compared. The pair count
    is quadratic in a cell's records, so the salting threshold is the square root of the large-group row limit.
    """
    bucket = time_bucket(col("loaded_at"), CONFIRMATION_PERIOD)
    loaded_micros = unix_micros("loaded_at")
    provisional_df = earlier_df.where("provisional").select(
        *CELL_KEYS,
        explode(array(bucket, bucket + 1)).alias("bucket"),
        loaded_micros.alias("stated"),
        col("row_id").alias("provisional_row_id"),
    )
    final_df = later_df.where(~col("provisional")).select(
        *CELL_KEYS,
        bucket.alias("bucket"),
        loaded_micros.alias("confirmed"),
        col("row_id").alias("final_row_id"),
        col("value").alias("final_value"),
    )
    within_period = (col("confirmed") - col("stated")).between(
        0, to_microseconds(CONFIRMATION_PERIOD)
    )
    skew_threshold = isqrt(
        settings.limit(earlier_df.sparkSession, settings.LARGE_GROUP_ROWS)
    )
    matches_df = salted_join(
        provisional_df, final_df, [*CELL_KEYS, "bucket"], "inner", skew_threshold
    ).where(within_period)
    return matches_df.select("provisional_row_id", "final_row_id", "final_value")


def maintain_confirmations(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Log each record once, and append each provisional/final match when the second of its records arrives."""
    log_table = warehouse.table(STATEMENT_LOG)
    confirmations_table = warehouse.table(CONFIRMATIONS)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_df = append_new_rows(log_table, batch_df, "row_id", batch)
        prior_df = _filter_to_confirmation_window(
            log_table.read_before_last_write(), new_df
        )
        matches_df = match_confirmations(
            new_df, prior_df.unionByName(new_df)
        ).unionByName(match_confirmations(prior_df, new_df))
        confirmations_table.append(matches_df, batch)

    records_df = get_cell_records(observations).select(
        "row_id", *CELL_KEYS, "loaded_at", "provisional", "value"
    )
    return start(records_df, warehouse, CONFIRMATIONS, write_batch, every)


def _filter_to_confirmation_window(
    logged_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Keep logged records close enough in time to match a new one. Predicate pushdown skips the other files."""
    loaded_micros = unix_micros("loaded_at")
    period_micros = to_microseconds(CONFIRMATION_PERIOD)
    ranges = (
        (lit(low - period_micros), lit(high + period_micros))
        for low, high in covering_ranges(new_df, loaded_micros)
    )
    return logged_df.where(
        any_of(
            [
                col("loaded_at").between(*map(timestamp_micros, bounds))
                for bounds in ranges
            ]
        )
    )


def provisional_outcomes(warehouse: Warehouse) -> DataFrame:
    """Left join all provisional records to their confirmations. Unconfirmed records appear once."""
    provisional_df = warehouse.table(STATEMENT_LOG).read().where("provisional")
    renamed_df = provisional_df.withColumnsRenamed(
        {"row_id": "provisional_row_id", "value": "provisional_value"}
    )
    outcomes_df = renamed_df.join(
        warehouse.table(CONFIRMATIONS).read(), "provisional_row_id", "left"
    )
    return outcomes_df.select(
        "provisional_row_id",
        "final_row_id",
        *CELL_KEYS,
        "provisional_value",
        "final_value",
    )


def stream_category_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive into monthly totals, using the latest revision of each figure."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_category_totals(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return warehouse.table(CATEGORY_TOTALS).read()


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive into alerts for heavily revised figures. An alert clears once its figure is back in range."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_revision_alerts(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return current_alerts(warehouse)


def stream_provisional_final_pairs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archive and report whether each provisional figure was confirmed within 90 days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    maintain_confirmations(
        stream_table(spark, data_dir, "observations"), warehouse
    ).awaitTermination()
    return provisional_outcomes(warehouse)
