"""Merge a batch of changes into a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from getsuji.operators.grouping import repartition_and_deduplicate
from getsuji.operators.joins import split_by_bloom_filter
from getsuji.sources.warehouse import BatchId, CombineFn, Table

_MAX_RANGES = 32


def read_or_empty(table: Table, df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of `df` if the table does not exist yet."""
    return table.read() if table.exists() else df.limit(0)


@dataclass(frozen=True)
class ChangeLog:
    """A keyed, merge-on-read table: each batch appends only its own rows, regardless of which keys it affects.

    `combine` reduces the data to one row per key. It is applied on read and whenever the table's folders are merged.
    """

    table: Table
    combine: CombineFn

    def add(self, changes: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append the changes without rewriting the existing rows for their keys."""
        self.table.append(self.combine(changes), batch_id, self.combine)

    def read(self) -> DataFrame:
        """Return one row per key. Filters on the keys are still pushed down to the scan."""
        return (
            self.combine(self.table.read())
            if len(self.table.folders()) > 1
            else self.table.read()
        )

    def compact(self) -> None:
        """Rewrite the table with one row per key, for consumers that read the files directly."""
        if len(self.table.folders()) > 1:
            self.table.replace(self.read())


def covering_ranges(df: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return a few ranges that cover all non-null values of `column` and exclude large gaps between them."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    buckets = df.where(column.isNotNull()).groupBy(
        floor(column / ((max_value - min_value) / _MAX_RANGES + 1))
    )
    return [
        (low, high)
        for _, low, high in buckets.agg(F.min(column), F.max(column)).collect()
    ]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, in a form that supports Parquet predicate pushdown."""
    return reduce(or_, conditions, lit(False))


def _rewrite_table(
    table: Table,
    changes: DataFrame,
    apply_changes: Callable[[DataFrame], DataFrame],
    batch_id: BatchId | None,
) -> None:
    if table.has_taken(batch_id):
        return
    if table.partition_by is None or not table.exists():
        table.replace(apply_changes(read_or_empty(table, changes)), batch_id)
    else:
        affected_partitions = table.partitions_of(changes)
        table.replace_partitions(
            apply_changes(table.read(affected_partitions)),
            affected_partitions,
            batch_id,
        )


def merge(
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: BatchId | None = None,
) -> None:
    """Apply `combine` to the union of the existing rows and the changes, and write the result.

    Only the affected partitions are read and rewritten; they become the table's last write.
    """
    _rewrite_table(
        table,
        changes,
        lambda existing: combine(existing.unionByName(changes)),
        batch_id,
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    batch_id: BatchId | None = None,
    keep: Column | None = None,
) -> None:
    """Insert or replace rows by key. Changes that do not satisfy `keep` are treated as deletes."""
    upserts = changes if keep is None else changes.where(keep)
    if not table.exists():
        table.replace(upserts, batch_id)
        return

    def apply_changes(existing: DataFrame) -> DataFrame:
        candidates, unchanged = split_by_bloom_filter(existing, changes, keys)
        return upserts.unionByName(
            candidates.join(changes, list(keys), "left_anti")
        ).unionByName(unchanged)

    # Compute the changes once and in full, even if the batch is already committed: a streaming
    # aggregation saves its state only after its output has been fully consumed.
    changes.persist().count()
    try:
        _rewrite_table(table, changes, apply_changes, batch_id)
    finally:
        changes.unpersist()


def append_new_rows(
    table: Table, df: DataFrame, id_column: str, batch_id: BatchId | None = None
) -> DataFrame:
    """Append and return the deduplicated rows whose id is not in the table. Rows sharing an id must be identical.

    Ids increase over time, so filtering on the batch's id ranges skips nearly all existing files, even if
    a few old rows are redelivered.
    """
    new_rows = repartition_and_deduplicate(df)
    if table.exists():
        ids = col(id_column)
        existing = table.read().where(
            any_of([ids.between(*bounds) for bounds in covering_ranges(df, ids)])
        )
        new_rows = new_rows.join(existing, id_column, "left_anti")
    return table.append(new_rows, batch_id).read_last_write()
