"""Corpus table readers, held-out folds, and bounded sampling for fitting small models."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, crc32, lit, pmod, xxhash64

from getsuji.operators.partitions import repartition_small_scan

HELD_OUT_FOLD = 2
_HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` for all documents, repartitioning small scans to use every core."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` is in the fold excluded from all training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(HELD_OUT_FOLD)


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1). It is deterministic, so task retries get the same result."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, limit: int, key: str, seed: int = 0) -> DataFrame:
    """Sample at most `limit` rows by taking those with the lowest hash of `key`.

    Rows are prefiltered by a hash threshold, so the tasks together emit little more than the sample size.
    """
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    key_hash = uniform_hash(key, lit(seed))
    return (
        df.where(key_hash * num_keys < 1.3 * limit + 100).orderBy(key_hash).limit(limit)
    )
