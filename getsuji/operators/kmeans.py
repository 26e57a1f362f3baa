"""K-means with multiple initialisations run in parallel.

MLlib supports only a single run, which often merges two true clusters or wastes a cluster on an outlier.
Here each pass over the data updates all runs together, so twenty runs cost little more than one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    size,
    transform,
    try_divide,
    xxhash64,
)

from getsuji.functions.compact import typed_literal
from getsuji.functions.numbers import squared_distance

_NUM_STARTS = 20
# The fit has converged when no centre moves by more than this fraction of the RMS point-to-centre distance.
_CONVERGENCE_TOLERANCE = 1e-3


def _sample_next_centres(
    points: DataFrame, centres: list[list[list[float]]]
) -> dict[int, list[float]]:
    """Sample the next centre for each run, weighting points by squared distance to the run's nearest centre.

    Weighted sampling with exponential keys reduces to a minimum, which is partially aggregated before the shuffle.
    """
    point, run_centres = col("point"), col("own")
    runs = points.select(
        point,
        posexplode(typed_literal(centres, "array<array<array<double>>>")).alias(
            "start", "own"
        ),
    )
    weight = coalesce(
        array_min(
            transform(run_centres, lambda centre: squared_distance(point, centre))
        ),
        lit(1.0),
    )
    uniform = (pmod(xxhash64(point, "start", size(run_centres)), lit(1 << 53)) + 1) / (
        1 << 53
    )
    sampled = runs.groupBy("start").agg(
        min_by(point, try_divide(-log(uniform), weight)).alias("winner")
    )
    return dict(sampled.dropna().collect())


def _init_centres(points: DataFrame, n_clusters: int) -> np.ndarray:
    """Initialise each run's centres with k-means++, using one pass over the points per cluster."""
    centres = [[] for _ in range(_NUM_STARTS)]
    while (
        len(centres[0]) < n_clusters
        and len(sampled := _sample_next_centres(points, centres)) == _NUM_STARTS
    ):
        centres = [
            [*run_centres, sampled[run]] for run, run_centres in enumerate(centres)
        ]
    return np.array(centres)


def _cluster_sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and coordinate sums for each run and cluster."""
    n_runs, n_clusters, n_features = centres.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_runs, n_clusters, 2 + n_features))
        for batch in batches:
            vectors = batch["point"].flatten().to_numpy().reshape(-1, n_features)
            for run, run_centres in enumerate(centres):
                sq_distances = ((vectors[:, None] - run_centres) ** 2).sum(axis=2)
                membership = np.eye(n_clusters)[sq_distances.argmin(axis=1)]
                sums[run] += membership.T @ np.column_stack(
                    [np.ones(len(vectors)), sq_distances.min(axis=1), vectors]
                )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    totals = (
        points.mapInArrow(sum_partition, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
        .collect()
    )
    return np.array([total for _, total in sorted(totals)]).reshape(
        n_runs, n_clusters, -1
    )


def fit_centres(
    df: DataFrame, column: str, n_clusters: int, most_passes: int = 1000
) -> list[list[float]]:
    """Fit k-means to a column of equal-length arrays and return the centres of the best run.

    Returns fewer than `n_clusters` centres if there are too few distinct points. Raises `ArithmeticError` if the fit
    has not converged after `most_passes` iterations.
    """
    points = df.select(col(column).alias("point"))
    centres = _init_centres(points, n_clusters)
    if not centres.size:
        return []
    for _ in range(most_passes):
        counts, inertia, sums = np.split(_cluster_sums(points, centres), [1, 2], axis=2)
        means = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        rms_distance = np.sqrt(inertia.sum(axis=(1, 2)) / counts[0].sum())
        best_run = np.lexsort([rms_distance.round(12), (counts == 0).sum(axis=(1, 2))])[
            0
        ]
        if (
            np.abs(means[best_run] - centres[best_run]).max()
            <= _CONVERGENCE_TOLERANCE * rms_distance[best_run] + 1e-12
        ):
            return sorted(centres[best_run].tolist())
        centres = means
    raise ArithmeticError(f"k-means has not settled after {most_passes} passes")


def nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    """Return the zero-based index of the centre closest to the point."""
    sq_distances = transform(
        typed_literal(centres, "array<array<double>>"),
        lambda centre: squared_distance(point, centre),
    )
    return array_position(sq_distances, array_min(sq_distances)).cast("int") - 1
