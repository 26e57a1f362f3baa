"""Link each series across structural breaks so that historical values are comparable with current ones.

A *unit* change is declared in the data and is converted exactly. A *merger* is also declared, but its size must be
estimated: districts are aggregated to current boundaries, and any residual jump when the set of reporting districts
changes is removed. A *rebasing* is undeclared. It is detected as an abrupt jump that, unlike a digit error or a
temporary downturn, persists two years later.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exists,
    exp,
    expm1,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    median,
    month,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from getsuji.functions.numbers import array_median
from getsuji.functions.periods import month_index
from getsuji.plans.analysis.areas import resolve_merged_areas
from getsuji.plans.analysis.cleaning import interpolate_missing_months
from getsuji.plans.facts import (
    CELL_KEYS,
    ordered_series_window,
    partition_by_series,
    month_range_window,
    lag_months,
    read_facts,
    series_window,
    with_unit_size,
)
from getsuji.sources.archive import read_table

# A rebasing shifts a series by at least a factor of 1.2, and by at least this multiple of its median absolute jump.
_MIN_JUMP = math.log(1.2)
_MIN_JUMP_SCORE = 6
# With fewer than two other years as a seasonal baseline, the series must double or halve.
_MIN_JUMP_WITHOUT_BASELINE = math.log(2)
# Minimum fraction of a jump that must persist.
_MIN_PERSISTENCE_RATIO = 2 / 3
# A jump this close to a power of ten, on a log10 scale, is treated as an undeclared unit change.
_POWER_OF_TEN_TOLERANCE = 0.05


def _aggregate_to_current_boundaries(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum facts by current area: `published` has reported values only, while `amount` includes interpolated ones."""
    amounts = with_unit_size(partition_by_series(facts, costly=True)).withColumn(
        "value", col("value") * col("unit_size")
    )
    mapped = interpolate_missing_months(amounts, "unit_size").join(
        resolve_merged_areas(areas), "area_code", "left"
    )
    restated = mapped.withColumns(
        {
            "district": col("area_code"),
            "area_code": coalesce("present_code", "area_code"),
        }
    )
    totals = restated.groupBy(CELL_KEYS).agg(
        F.sum("value").alias("amount"),
        F.sum(when(~col("filled"), col("value"))).alias("published"),
        F.max(when(~col("filled"), col("unit_size"))).alias("unit_size"),
        count_if(~col("filled")).alias("source_areas"),
        count_if("filled").alias("missing_areas"),
        bit_xor(xxhash64("district")).alias("line_up"),
    )
    return totals.where(col("source_areas") > 0)


def _with_jumps(totals: DataFrame) -> DataFrame:
    """Add `jump`: each month's log difference minus the median for the same calendar month in other years.

    Also add `level`, the cumulative sum of the jumps, which is the seasonally adjusted and detrended series.
    """
    log, step = col("log"), col("step")
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_positive = last(
        when(log.isNotNull(), struct(log, "line_up", "month")), ignorenulls=True
    ).over(preceding_window)
    logs = (
        partition_by_series(totals, costly=True)
        .withColumn("log", F.log("amount"))
        .withColumn("before", last_positive)
    )
    steps = logs.withColumns(
        {
            "step": log - col("before.log"),
            "regrouped": log.isNotNull() & (col("line_up") != col("before.line_up")),
            "adjacent": month_index(col("before.month")) == col("month_index") - 1,
            "yearly_step": log - lag_months(12, "log"),
        }
    )
    baseline_step = when(~col("regrouped") & col("adjacent"), step)
    seasonal_window = series_window(month("month")).orderBy("month_index")
    frames = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    other_years = concat(
        *(
            collect_list(baseline_step).over(seasonal_window.rowsBetween(*frame))
            for frame in frames
        )
    )
    with_baseline = steps.withColumn("other_years", other_years)
    jumps = with_baseline.withColumn(
        "jump", step - coalesce(array_median(col("other_years")), lit(0.0))
    )
    level = coalesce(F.sum("jump").over(ordered_series_window()), lit(0.0))
    return jumps.withColumn("level", when(log.isNotNull(), level))


def _lag_and_lead(value: Column) -> list[Column]:
    """Return the value from the previous and next rows of the series, defaulting to zero at either end."""
    return [
        shift(value, default=0.0).over(ordered_series_window()) for shift in (lag, lead)
    ]


def _is_level_shift() -> Column:
    """Check that the jump persists between every three-month window in the two years before and the two years after.

    This excludes the start and end of a long downturn, and months that only stand out in comparison with one.
    """

    def scaled_rolling_medians(levels: Column) -> Column:
        starts = sequence(lit(1), greatest(size(levels) - 2, lit(1)))
        return transform(
            starts,
            lambda start: try_divide(
                array_median(F.slice(levels, start, 3)), col("jump")
            ),
        )

    shift = array_min(scaled_rolling_medians(col("levels_after"))) - array_max(
        scaled_rolling_medians(col("levels_before"))
    )
    return shift >= _MIN_PERSISTENCE_RATIO


def _is_rebasing() -> Column:
    """Check that a jump is large, is not a spike, and shifts year-over-year growth immediately and 9-11 months later.

    Near the end of a series, its last three months are used instead, so a downturn with no recovery yet can be
    misclassified as a break. Jumps in the last two months are not evaluated.
    """
    jump = col("jump")
    upcoming_steps = col("coming")

    def persists(yearly_steps: Column) -> Column:
        return (
            try_divide(array_median(yearly_steps) - col("usual_growth"), jump)
            >= _MIN_PERSISTENCE_RATIO
        )

    has_baseline = col("adjacent") & (size("other_years") >= 2)
    min_jump = when(has_baseline, _MIN_JUMP).otherwise(_MIN_JUMP_WITHOUT_BASELINE)
    has_precedent = exists(
        "other_years", lambda other_step: F.abs(col("step") - other_step) < min_jump / 2
    )
    is_large = (
        F.abs(jump) >= greatest(min_jump, _MIN_JUMP_SCORE * col("usual_surprise"))
    ) & ~has_precedent
    is_immediate = coalesce(persists(col("first_coming")), lit(True))
    is_spike = (
        least(
            *(try_divide(jump + neighbour, jump) for neighbour in _lag_and_lead(jump)),
            lit(1.0),
        )
        < _MIN_PERSISTENCE_RATIO
    )
    # Values are rounded to whole units, which alone can cause a jump in a series with very small values.
    is_rounding = F.abs(col("amount") * expm1(-jump)) <= 2 * col("unit_size")
    is_persistent = (
        (size(upcoming_steps) >= 3)
        & is_immediate
        & persists(F.slice(upcoming_steps, -3, 3))
    )
    return is_large & ~is_spike & ~is_rounding & is_persistent & _is_level_shift()


def _break_size() -> Column:
    """Return the size of a merger or rebasing as a log difference."""
    jump, kind = col("jump"), col("break_kind")
    # A digit error at a merger is included in its jump, and is offset by an outlier jump in the adjacent month.
    outlier_jump = when(
        kind.isNull() & (F.abs(jump) >= _MIN_JUMP_WITHOUT_BASELINE), jump
    ).otherwise(0.0)
    log10_jump = jump / math.log(10)
    rounded_jump = when(
        F.abs(log10_jump - F.round(log10_jump)) < _POWER_OF_TEN_TOLERANCE,
        F.round(log10_jump) * math.log(10),
    )
    return when(kind == "merger", sum(_lag_and_lead(outlier_jump), jump)).when(
        kind == "rebasing", coalesce(rounded_jump, jump)
    )


def link_series(facts: DataFrame, areas: DataFrame) -> DataFrame:
    """Restate each series using its current boundaries, level and unit. `facts` must include a `unit` column.

    `value` is the published value summed over the `source_areas`, and `linked` is `value` times `link_factor`. The
    factor is 1 from the last break onwards. `break_kind` flags the first month after each break. `missing_areas` counts
    areas with a gap in that month: their interpolated values help estimate break sizes but are excluded from the totals.
    """
    with_stats = _with_jumps(
        _aggregate_to_current_boundaries(facts, areas)
    ).withColumns(
        {
            "usual_surprise": median(F.abs("jump")).over(series_window()),
            "usual_growth": median("yearly_step").over(series_window()),
            "first_coming": collect_list("yearly_step").over(month_range_window(0, 2)),
            "coming": collect_list("yearly_step").over(month_range_window(0, 11)),
            "levels_before": collect_list("level").over(month_range_window(-24, -1)),
            "levels_after": collect_list("level").over(month_range_window(0, 23)),
            "last_unit_size": max_by("unit_size", "month").over(series_window()),
            "new_unit": col("unit_size")
            != lag("unit_size").over(ordered_series_window()),
        }
    )
    kind = (
        when(col("regrouped"), "merger")
        .when(_is_rebasing(), "rebasing")
        .when(col("new_unit"), "unit")
    )
    later_months = (
        series_window()
        .orderBy(desc("month_index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    log_adjustment = coalesce(F.sum("size").over(later_months), lit(0.0))
    linked = (
        with_stats.withColumn("break_kind", kind)
        .withColumn("size", _break_size())
        .select(
            *CELL_KEYS,
            "source_areas",
            "missing_areas",
            (col("published") / col("unit_size")).alias("value"),
            "break_kind",
            (exp(log_adjustment) * col("unit_size") / col("last_unit_size")).alias(
                "link_factor"
            ),
        )
    )
    return linked.withColumn("linked", col("value") * col("link_factor"))


def link_series_over_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust every series for unit changes, mergers and rebasings to support long-term comparisons."""
    return link_series(
        read_facts(spark, data_dir, "unit"), read_table(spark, data_dir, "areas")
    )
