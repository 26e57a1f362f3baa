"""Skew-resistant ordered window functions.

A window processes each group in a single task. To avoid that for skewed groups, they are first range-partitioned
into slices on the ordering columns. Windows then run per slice, and one summary row per slice carries state across
slice boundaries. Non-skewed groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from getsuji import settings
from getsuji.operators.partitions import find_skewed_keys
from getsuji.sources.scratch import materialise

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow
_PRECEDING_FRAME = Window.unboundedPreceding, -1
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Keys must be non-null, and sort ties must not affect the result.

    The `with_` methods can only reference columns that existed at construction or at the last `where` call.
    """

    keys: Sequence[str]
    order: Sequence[str]
    # Rows of non-skewed (`whole`) and skewed (`sliced`) groups, including the columns added so far.
    whole: DataFrame
    sliced: DataFrame | None = None
    # Skewed rows as last materialised, used to compute the per-slice summaries.
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        has_copies: bool = False,
    ) -> OrderedGroups:
        """Build ordered groups from `df`, which should be cheap to recompute.

        Range partitioning cannot split identical rows. Set `has_copies` if the input has redundant duplicates:
        skewed groups are then deduplicated, while other groups keep them as adjacent rows.
        """
        skewed_keys = find_skewed_keys(df, keys)
        if skewed_keys is None:
            return cls(keys, order, df)
        skewed, non_skewed = (
            df.join(broadcast(skewed_keys), list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        num_partitions = settings.shuffle_partitions(df.sparkSession)
        partitioned = (skewed.distinct() if has_copies else skewed).repartitionByRange(
            num_partitions, *keys, *order
        )
        # Range boundaries are non-deterministic, so materialise the slices before anything reads them.
        materialised = materialise(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(keys, order, non_skewed, materialised, materialised)

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent windows treat the remaining rows as adjacent."""
        materialised = (
            None if self.sliced is None else materialise(self.sliced.where(condition))
        )
        return replace(
            self,
            whole=self.whole.where(condition),
            sliced=materialised,
            stored=materialised,
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's value, or null for a group's first row. Wrap nullable values in a struct."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's value, or null for a group's last row. Wrap nullable values in a struct."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of `amount` within the group, including the current row."""
        return self._with_column(
            name,
            own=lambda window: F.sum(amount).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            carry=lambda window: F.sum(F.sum(amount)).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=lambda own, carry: own + coalesce(carry, lit(0)),
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group."""
        return self.with_running_total(name, lit(1))

    def with_group_size(self, name: str) -> OrderedGroups:
        """Add the group's row count."""
        return self._with_column(
            name,
            own=lambda window: count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            carry=lambda window: F.sum(count("*")).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            combine=lambda own, carry: carry,
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedGroups:
        return self._with_column(
            name,
            own=lambda window: offset_fn(value).over(window),
            carry=lambda window: offset_fn(
                boundary_agg(value, struct(*self.order))
            ).over(window),
            combine=coalesce,
        )

    def _with_column(
        self,
        name: str,
        own: Callable[[WindowSpec], Column],
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a window column. `own` runs within a group or slice, and `carry` over a group's per-slice aggregates."""
        whole = self.whole.withColumn(
            name, own(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        slice_keys = [_SLICE_COLUMN, *self.keys]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        # Safe to broadcast: at most one row per slice plus one per skewed group, or twice the shuffle partition count.
        summaries = broadcast(
            self.stored.groupBy(slice_keys).agg(
                carry(cross_slice_window).alias(_CARRY_COLUMN)
            )
        )
        result = combine(
            own(Window.partitionBy(slice_keys).orderBy(*self.order)), col(_CARRY_COLUMN)
        )
        sliced = (
            self.sliced.join(summaries, slice_keys, "left")
            .withColumn(name, result)
            .drop(_CARRY_COLUMN)
        )
        return replace(self, whole=whole, sliced=sliced)
