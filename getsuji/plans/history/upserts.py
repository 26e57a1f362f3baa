"""Update tables incrementally from new loads instead of rebuilding them from the whole archive."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from getsuji.functions import periods
from getsuji.operators.merge import ChangeLog, merge
from getsuji.plans.facts import (
    CELL_KEYS,
    get_current_facts,
    get_latest_by_key,
    get_latest_by_cell,
    get_cell_records,
)
from getsuji.plans.loading.records import get_valid_records, read_landed_files
from getsuji.sources.archive import read_table
from getsuji.sources.landing import explode_data_lines
from getsuji.sources.scratch import materialise
from getsuji.sources.warehouse import BatchId, Table, Warehouse

CURRENT_CELLS = "current_cells"
LABELLED_CELLS = "labelled_cells"
MONTHLY_FACTS = "monthly_facts"
LAST_REFRESH = datetime(2023, 4, 1, tzinfo=UTC)

_RECORD_COLUMNS = ["row_id", "value", "unit", "loaded_at", "provisional"]
LABEL_KEYS = ["tab_code", "area_code", "industry", "period_label"]
# LABEL_KEYS plus the partition column, with the highest-cardinality column first for faster sorting.
LABEL_KEYS_BY_AREA = ["area_code", "period_label", "industry", "tab_code", "year"]
_LANDED_SCHEMA = (
    "struct<landed_at: timestamp, file_id: bigint, line_no: int, value: double>"
)


def current_cell_log(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of each cell's latest record. A full reload of a feed writes only that feed's rows."""
    return ChangeLog(
        warehouse.table(CURRENT_CELLS),
        lambda df: get_latest_by_cell(df, *_RECORD_COLUMNS),
    )


def upsert_cell_records(
    cell_log: ChangeLog, observations: DataFrame, batch: BatchId | None = None
) -> None:
    """Upsert observations into the cell change log.

    The record with the highest `row_id` is kept, whether stored or incoming, so batches can be reordered or replayed.
    """
    cell_log.add(
        get_cell_records(observations).select(*CELL_KEYS, *_RECORD_COLUMNS), batch
    )


def upsert_loads(
    cell_log: ChangeLog, observations: DataFrame, num_batches: int = 3
) -> None:
    """Upsert an archive in batches by `load_id` range. A rerun with the same rows skips committed batches."""
    # Progress is keyed by a fingerprint of the rows, so that an archive with new rows is not treated as already merged.
    min_id, max_id, row_count, digest = observations.agg(
        F.min("load_id"), F.max("load_id"), count("*"), bit_xor(xxhash64("row_id"))
    ).first()
    min_id, max_id = min_id or 0, max_id or 0
    bounds = [
        min_id - 1 + (max_id - min_id + 1) * step // num_batches
        for step in range(num_batches + 1)
    ]
    for batch_index, (lower, upper) in enumerate(pairwise(bounds)):
        batch = BatchId(
            f"{row_count} rows with digest {digest} in {num_batches} batches",
            batch_index,
        )
        if not cell_log.table.has_taken(batch):
            upsert_cell_records(
                cell_log,
                observations.where(col("load_id").between(lower + 1, upper)),
                batch,
            )


def to_labelled_cells(df: DataFrame) -> DataFrame:
    """Drop rows with null keys, strip the provisional suffix from `period_label`, and add the `year` partition column."""
    label = col("period_label")
    stripped_label = left(label, length(label) - len(periods.PROVISIONAL_SUFFIX))
    return df.dropna(subset=LABEL_KEYS).withColumns(
        {
            "period_label": when(
                label.endswith(periods.PROVISIONAL_SUFFIX), stripped_label
            ).otherwise(label),
            "year": periods.parse_year(label),
        }
    )


def store_archived_cells(cells: Table, observations: DataFrame) -> None:
    """Initialise the labelled cells table from the latest archived values, including totals and longer periods."""
    archived = get_latest_by_key(
        to_labelled_cells(observations), LABEL_KEYS_BY_AREA, "value"
    )
    archived = archived.withColumnRenamed("value", "old_value")
    cells.replace(
        archived.withColumns(
            {"archived": lit(True), "landed": lit(None).cast(_LANDED_SCHEMA)}
        )
    )


def upsert_landed_files(cells: Table, files: DataFrame) -> None:
    """Upsert landed files into `cells`. Each cell tracks its source line, so older files cannot overwrite newer ones."""
    lines_by_cell = to_labelled_cells(
        get_valid_records(explode_data_lines(files))
    ).groupBy(LABEL_KEYS_BY_AREA)
    latest_line = F.max(struct("landed_at", "file_id", "line_no", "value")).alias(
        "landed"
    )
    changes = materialise(lines_by_cell.agg(latest_line))

    def merge_by_key(df: DataFrame) -> DataFrame:
        max_values = (
            F.max(name).alias(name) for name in ("old_value", "archived", "landed")
        )
        return df.groupBy(LABEL_KEYS_BY_AREA).agg(*max_values)

    merge(
        cells,
        changes.withColumns(
            {"old_value": lit(None).cast("double"), "archived": lit(False)}
        ),
        merge_by_key,
    )


def get_landed_changes(cells: DataFrame) -> DataFrame:
    """Return each stored cell with its archived value, current value and merge action."""
    landed = col("landed")
    old_value = col("old_value")
    action = (
        when(landed.isNull(), "kept")
        .when(~col("archived"), "inserted")
        .when(landed["value"].eqNullSafe(old_value), "unchanged")
        .otherwise("updated")
    )
    value = when(landed.isNull(), old_value).otherwise(landed["value"])
    return cells.select(
        *LABEL_KEYS, old_value, value.alias("value"), action.alias("action")
    )


def refresh_months(facts: Table, observations: DataFrame, since: datetime) -> DataFrame:
    """Refresh a month-partitioned fact table with the loads from `since` onwards, and report the changed months.

    Only months present in those loads are recomputed, and only partitions that differ are overwritten.
    """
    affected_months = (
        get_cell_records(observations.where(col("loaded_at") >= since))
        .select("month")
        .distinct()
    )
    months = [row.month for row in affected_months.collect()]
    labels = [
        label for month in months for label in periods.standard_month_labels(month)
    ]
    recomputed = get_current_facts(observations.where(col("period_label").isin(labels)))
    stored = facts.read({str(month) for month in months}).withColumnRenamed(
        "value", "old_value"
    )
    compared = materialise(recomputed.join(stored, CELL_KEYS, "full"))

    value = col("value")
    old_value = col("old_value")
    counts = compared.groupBy("month").agg(
        count_if(old_value.isNull()).alias("added"),
        count_if(value.isNull()).alias("removed"),
        count_if(value != old_value).alias("revised"),
        count(value).alias("fact_count"),
    )
    report = counts.where(col("added") + col("removed") + col("revised") > 0)
    changed_partitions = facts.partitions_of(report)
    rows = compared.where(
        col("month").cast("string").isin(changed_partitions) & value.isNotNull()
    ).drop(old_value)
    facts.replace_partitions(rows, changed_partitions)
    return report


def upsert_current_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the archive in batches into a table holding the latest record of each monthly figure."""
    cell_log = current_cell_log(warehouse or Warehouse.scratch(spark))
    upsert_loads(cell_log, read_table(spark, data_dir, "observations"))
    cell_log.compact()
    return cell_log.read()


def merge_landed_into_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the landed files into the archived figures, so that a final figure replaces its provisional one."""
    cells = (warehouse or Warehouse.scratch(spark)).table(
        LABELLED_CELLS, partition_by="year", gather=False
    )
    store_archived_cells(cells, read_table(spark, data_dir, "observations"))
    upsert_landed_files(cells, read_landed_files(spark, data_dir))
    return get_landed_changes(cells.read())


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Overwrite only the months changed from `since` onwards. If the table is missing, build it from earlier loads first."""
    observations = read_table(spark, data_dir, "observations")
    facts = (warehouse or Warehouse.scratch(spark)).table(
        MONTHLY_FACTS, partition_by="month"
    )
    if not facts.exists():
        facts.replace(get_current_facts(observations.where(col("loaded_at") < since)))
    return refresh_months(facts, observations, since)
