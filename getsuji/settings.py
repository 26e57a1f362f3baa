"""Size thresholds used to choose between physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LARGE_GROUP_ROWS = "spark.getsuji.largeGroupRows"
BROADCAST_BYTES = "spark.getsuji.broadcastBytes"
WHOLE_FILE_BYTES = "spark.getsuji.wholeFileBytes"
TASK_ROWS = "spark.getsuji.taskRows"

_DEFAULTS = {
    LARGE_GROUP_ROWS: 500_000,
    BROADCAST_BYTES: 32 * 1024 * 1024,
    WHOLE_FILE_BYTES: 32 * 1024 * 1024,
    TASK_ROWS: 500_000,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size threshold, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def at_least(spark: SparkSession, name: str, number: int) -> Iterator[None]:
    """Temporarily raise a numeric Spark setting to at least `number` for actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    if previous_value is not None and int(previous_value) >= number:
        yield
        return
    spark.conf.set(name, number)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
