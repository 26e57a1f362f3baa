"""Seasonal adjustment using regression with ARIMA errors and automatic shock detection.

Each log series is modelled as a random walk with drift plus noise (an ARIMA(0,1,1) process), a fixed effect for each
calendar month, and any significant calendar effects and shocks. Shocks are detected by forward selection and backward
elimination, following Chen and Liu, "Joint Estimation of Model Parameters and Outlier Effects in Time Series"
(1993). Spark collects each series (at most 2,400 months) into one row and distributes the rows across all tasks.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from getsuji.functions.holidays import monthly_day_counts
from getsuji.functions.periods import FIRST_MONTH, LAST_MONTH
from getsuji.plans.facts import (
    CELL_KEYS,
    SERIES_KEYS,
    partition_by_series,
    read_facts,
    with_unit_size,
)

MIN_MONTHS = 24
# Shock type -> fraction of the effect retained from one month to the next.
SHOCK_DECAY_RATES = {"outlier": 0.0, "temporary_change": 0.7, "level_shift": 1.0}
# Critical t-values for calendar effects and shocks. Shocks need a higher one because far more are tested.
_CALENDAR_T, _SHOCK_T = 2.5, 4.0
# Candidate signal-to-noise ratios: trend innovation variance divided by noise variance.
_ROUGHNESS_GRID = np.array([0.01, 0.2, 4.0])
# Lower bound on the noise standard deviation, so that rounding errors are not detected as shocks.
_MIN_NOISE = 1e-3
_COMPONENTS = ["log_trend", "log_season", "log_calendar", "log_shock", "shock_no"]


def _calendar_regressors() -> np.ndarray:
    """Return the weekday/weekend contrast, weekday holidays and length of each month, centred by calendar month."""
    days, weekdays, holidays = np.array(
        [
            monthly_day_counts(year)
            for year in range(FIRST_MONTH.year, LAST_MONTH.year + 1)
        ]
    ).T
    regressors = np.array([weekdays - 2.5 * (days - weekdays), holidays, days]).T
    return (regressors - regressors.mean(axis=0)).reshape(-1, 3)


def _forward_select_regressors(
    whitened: np.ndarray, penalties: np.ndarray, t_crit: np.ndarray
) -> tuple[list[int], int]:
    """Greedily select significant regressors, and return their indices and the index of the most likely roughness.

    For each roughness, `whitened` holds the regressors followed by the series, transformed to have independent errors.
    """
    selected, dof = [], whitened.shape[1]
    while True:
        sum_squares = np.einsum("rij,rij->rj", whitened, whitened) + 1e-12
        best = np.argmin(penalties + (dof - len(selected)) * np.log(sum_squares[:, -1]))
        projections = np.abs(whitened[best, :, -1] @ whitened[best, :, :-1]) / np.sqrt(
            sum_squares[best, :-1]
        )
        # Most regressors have no true effect, so the median projection gives a noise estimate robust to shocks.
        scores = projections / max(1.4826 * np.median(projections), _MIN_NOISE) / t_crit
        idx = np.argmax(scores.round(6))
        if scores[idx] < 1 or 2 * len(selected) >= dof:
            return selected, best
        selected.append(idx)
        direction = whitened[:, :, [idx]] / np.sqrt(sum_squares[:, idx, None, None])
        whitened = whitened - direction * (direction.mT @ whitened)
        penalties = penalties + np.log(sum_squares[:, idx])


def _backward_eliminate_regressors(
    whitened: np.ndarray, selected: list[int], t_crit: np.ndarray
) -> np.ndarray:
    """Drop regressors that are insignificant in the joint fit, and return all coefficients (zero if not retained)."""
    coefficients = np.zeros(len(t_crit))
    while selected:
        pseudoinverse = np.linalg.pinv(whitened[:, selected])
        beta = pseudoinverse @ whitened[:, -1]
        sigma = np.linalg.norm(
            whitened[:, -1] - whitened[:, selected] @ beta
        ) / np.sqrt(len(whitened) - len(selected))
        scores = (
            np.abs(beta)
            / np.linalg.norm(pseudoinverse, axis=1)
            / max(sigma, _MIN_NOISE)
            / t_crit[selected]
        )
        if scores.min() >= 1:
            coefficients[selected] = beta
            break
        selected = np.delete(selected, scores.argmin()).tolist()
    return coefficients


class _DecompositionModel:
    """Design matrices and factorisation shared by all series with the same months and the same `used` mask."""

    def __init__(self, months: np.ndarray, used: np.ndarray, calendar: np.ndarray):
        times = months - months[0]
        lags = times[:, None] - times[used]
        self.walk = np.minimum.outer(times, times[used])
        self.months = months
        self.used = used
        self.regular = np.column_stack([np.eye(12)[months % 12], times])
        shocks = [
            (lags >= 0) * (decay ** np.arange(times[-1] + 1))[lags]
            for decay in SHOCK_DECAY_RATES.values()
        ]
        self.optional = np.hstack([calendar[months - 12 * FIRST_MONTH.year], *shocks])
        self.kind = np.repeat(
            [-1, *range(len(SHOCK_DECAY_RATES))],
            [calendar.shape[1], *[used.sum()] * len(SHOCK_DECAY_RATES)],
        )

        # Projecting onto this basis removes seasonality and drift, and decorrelates the errors for any roughness.
        contrasts = np.linalg.qr(self.regular[used], mode="complete").Q[
            :, self.regular.shape[1] :
        ]
        walk_variances, rotation = np.linalg.eigh(
            contrasts.T @ self.walk[used] @ contrasts
        )
        self.axes = contrasts @ rotation
        self.variances = 1 + np.outer(_ROUGHNESS_GRID, walk_variances)
        self.rotated = self.axes.T @ self.optional[used]

    def decompose(self, amounts: np.ndarray) -> np.ndarray:
        """Return the monthly components of one series. Unused months get components but do not affect the fit."""
        months = self.months
        used = self.used
        effect_type = self.kind
        log_amounts = np.log(amounts[self.used])
        whitened = (
            np.column_stack([self.rotated, self.axes.T @ log_amounts])
            / np.sqrt(self.variances)[:, :, None]
        )
        t_crit = np.where(effect_type < 0, _CALENDAR_T, _SHOCK_T)
        selected, best = _forward_select_regressors(
            whitened, np.log(self.variances).sum(axis=1), t_crit
        )
        beta = _backward_eliminate_regressors(whitened[best], selected, t_crit)

        effects = (
            self.optional @ (beta * (effect_type == i))
            for i in range(-1, len(SHOCK_DECAY_RATES))
        )
        calendar, outliers, transients, level_shifts = effects
        linearised = log_amounts - self.optional[used] @ beta
        noise = self.axes @ (self.axes.T @ linearised / self.variances[best])
        random_walk = _ROUGHNESS_GRID[best] * self.walk @ noise
        *levels, drift = np.linalg.lstsq(
            self.regular[used], linearised - noise - random_walk[used]
        )[0]
        trend = (
            np.mean(levels) + drift * (months - months[0]) + random_walk + level_shifts
        )
        shocks = np.abs(beta[effect_type >= 0]).reshape(len(SHOCK_DECAY_RATES), -1)
        shock_no = np.full(len(months), np.nan)
        shock_no[used] = np.where(shocks.any(axis=0), shocks.argmax(axis=0), np.nan)
        return np.array(
            [
                trend,
                (levels - np.mean(levels))[months % 12],
                calendar,
                outliers + transients,
                shock_no,
            ]
        )


def _decompose_all(
    months: np.ndarray, amounts: np.ndarray, calendar: np.ndarray
) -> np.ndarray:
    """Decompose a batch of series and concatenate their components. Only positive values are used for fitting."""
    components = [np.full((len(_COMPONENTS), len(series)), np.nan) for series in months]
    groups = defaultdict(list)
    for i, (series_months, series_amounts) in enumerate(
        zip(months, amounts, strict=True)
    ):
        groups[series_months.tobytes(), (series_amounts > 0).tobytes()].append(i)
    for indices in groups.values():
        shared_months = months[indices[0]]
        used = amounts[indices[0]] > 0
        if used.sum() >= MIN_MONTHS and len(set(shared_months[used] % 12)) == 12:
            model = _DecompositionModel(shared_months, used, calendar)
            for i in indices:
                components[i] = model.decompose(amounts[i])
    return np.hstack(components)


def _decompose_series(months: Column, amounts: Column) -> Column:
    """Decompose a series, given as month and amount arrays, into an array of per-month component structs."""
    calendar = _calendar_regressors()

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in _COMPONENTS)}>>")
    def decompose(months: pa.Array, amounts: pa.Array) -> pa.Array:
        components = _decompose_all(
            months.to_numpy(zero_copy_only=False),
            amounts.to_numpy(zero_copy_only=False),
            calendar,
        )
        structs = pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in components], _COMPONENTS
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *months.value_lengths().to_numpy()]), structs
        )

    return decompose(months, amounts)


def adjust_by_model(facts: DataFrame) -> DataFrame:
    """Decompose facts with a `unit` column into trend, noise, and seasonal, calendar and transient shock factors.

    `adjusted` removes only seasonal and calendar effects: shocks are real, and are modelled so that they do not bias
    the other factors. `shock` is the type of shock starting in that month. A series with fewer than 24 positive
    values, or with none for some calendar month, is passed through unchanged with `modelled` set to false.
    """
    partitioned = with_unit_size(partition_by_series(facts, costly=True))
    fact = struct(
        "month_index",
        "month",
        "value",
        "unit_size",
        (col("value") * col("unit_size")).alias("amount"),
    )
    series = partitioned.groupBy(SERIES_KEYS).agg(
        sort_array(collect_list(fact)).alias("fact")
    )
    fitted = series.withColumn(
        "parts", _decompose_series(col("fact.month_index"), col("fact.amount"))
    )
    monthly = fitted.select(*SERIES_KEYS, inline(arrays_zip("fact", "parts"))).select(
        *SERIES_KEYS, "fact.*", "parts.*"
    )
    season, calendar, shock = (
        coalesce(exp(f"log_{name}"), lit(1.0))
        for name in ("season", "calendar", "shock")
    )
    return monthly.select(
        *CELL_KEYS,
        "value",
        col("log_trend").isNotNull().alias("modelled"),
        (exp("log_trend") / col("unit_size")).alias("trend"),
        season.alias("seasonal_factor"),
        calendar.alias("calendar_factor"),
        shock.alias("shock_factor"),
        get(lit(list(SHOCK_DECAY_RATES)), col("shock_no").cast("int")).alias("shock"),
        (col("value") / season / calendar).alias("adjusted"),
    )


def model_based_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove seasonal, working-day and holiday effects from each series using a model that is robust to shocks."""
    return adjust_by_model(read_facts(spark, data_dir, "unit"))
