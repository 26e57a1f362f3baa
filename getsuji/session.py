"""Spark session setup for the CLI. The jobs themselves run on any session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is never dropped, so streaming state grows without bound and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default encoding, this one has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load writes valid and invalid lines together; concurrent writers avoid sorting them by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "getsuji", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `overrides` take precedence, then spark-submit settings, then `SESSION_DEFAULTS`."""
    overrides = dict(overrides or {})
    # spark-submit settings are only readable after the JVM starts, but JVM memory must be configured before that.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    merged_conf = SESSION_DEFAULTS | dict(SparkConf().getAll()) | overrides
    return SparkSession.builder.config(map=merged_conf).appName(app_name).getOrCreate()
