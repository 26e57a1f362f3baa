"""Cluster series by seasonal profile using k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    month,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from getsuji.functions.numbers import array_sum, squared_distance
from getsuji.operators.kmeans import fit_centres, nearest_centre
from getsuji.plans.facts import SERIES_KEYS, partition_by_series, read_facts
from getsuji.sources.archive import SALES_TAB_CODE
from getsuji.sources.scratch import materialise


def compute_seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Return mean-normalised monthly medians and the peak month for series with positive facts in all 12 months."""
    positive = partition_by_series(facts.where(col("value") > 0), costly=True)
    by_month = positive.groupBy(*SERIES_KEYS, month("month").alias("season"))
    medians = sort_array(collect_list(struct("season", "median")))["median"]
    series = (
        by_month.agg(F.median("value").alias("median"))
        .groupBy(SERIES_KEYS)
        .agg(medians.alias("medians"))
    )
    complete = series.where(size("medians") == 12).withColumn(
        "mean", array_sum(col("medians")) / 12
    )
    return complete.select(
        *SERIES_KEYS,
        array_position("medians", array_max("medians")).cast("int").alias("peak_month"),
        transform("medians", lambda median: median / col("mean")).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Assign each profile a `cluster` and compute its Euclidean `distance` from the cluster centroid."""
    profile = col("profile")
    materialised = materialise(profiles)
    assigned = materialised.withColumn(
        "cluster", nearest_centre(profile, fit_centres(materialised, "profile", k))
    )
    centroids = assigned.groupBy("cluster").agg(
        array(*(avg(profile[i]) for i in range(12))).alias("mean")
    )
    distance = sqrt(squared_distance(profile, col("mean"))).alias("distance")
    return assigned.join(broadcast(centroids), "cluster", "left").select(
        *profiles.columns, "cluster", distance
    )


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales series into five clusters by seasonal profile. A large `distance` indicates a possible outlier."""
    profiles = compute_seasonal_profiles(
        read_facts(spark, data_dir).where(col("tab_code") == SALES_TAB_CODE)
    )
    return cluster_profiles(profiles).drop("tab_code", "profile")
