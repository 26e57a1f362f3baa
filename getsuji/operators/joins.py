"""Skew-aware joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from getsuji import settings
from getsuji.operators.partitions import find_skewed_keys, estimate_scan_bytes

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_salts"
_SALTS_PER_LARGE_GROUP = 10

# These Bloom filter parameters give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BROADCAST_BYTES_PER_WORD = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame fits the broadcast limit, checking file size, then uncompressed size."""
    limit = settings.limit(df.sparkSession, settings.BROADCAST_BYTES)
    row_json = to_json(struct("*"))
    return (
        estimate_scan_bytes(df) <= limit
        and (df.agg(F.sum(octet_length(row_json))).first()[0] or 0) <= limit
    )


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to a materialised lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    return salted_join(
        df,
        lookup,
        keys,
        "left",
        settings.limit(df.sparkSession, settings.LARGE_GROUP_ROWS),
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, skew_threshold: int
) -> DataFrame:
    """Run an inner or left join that spreads keys with more than `skew_threshold` rows across several tasks.

    Each skewed key is salted into buckets well below that size, and its lookup rows are replicated to every bucket.
    Rows with a null key never match, so they can take any salt value.
    """
    keys = list(keys)
    skewed_keys = find_skewed_keys(df, keys, skew_threshold)
    if skewed_keys is None:
        return df.join(lookup.hint("merge"), keys, how)
    bucket_size = skew_threshold / _SALTS_PER_LARGE_GROUP
    salt_counts = broadcast(
        skewed_keys.select(
            *keys,
            ceil(col("estimated_rows") / max(bucket_size, 1)).alias(_SALT_COUNT_COLUMN)
        )
    )
    n_salts = coalesce(_SALT_COUNT_COLUMN, lit(1))
    row_hash = F.hash(*df.columns, spark_partition_id())
    has_null_key = greatest(lit(False), *(col(key).isNull() for key in keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    salted = df.join(salt_counts, keys, "left").withColumn(_SALT_COLUMN, salt)
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN, _SALT_COUNT_COLUMN
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches of a materialised `lookup`.

    Each lookup key sets a few bits in one word of a Bloom filter. The filter is capped at the broadcast limit, so very
    many keys only add false positives for the exact check downstream. Key comparison is null-safe.
    """
    max_words = (
        settings.limit(df.sparkSession, settings.BROADCAST_BYTES)
        // _BROADCAST_BYTES_PER_WORD
    )
    n_words = max(min(lookup.count() // _KEYS_PER_WORD, max_words), 1)
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bloom_columns = {
        "_sieve_word": pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words)),
        "_own_bits": reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", one, pos) for pos in positions),
        ),
    }
    bloom_filter = (
        lookup.withColumns(bloom_columns)
        .groupBy("_sieve_word")
        .agg(bit_or("_own_bits").alias("_set_bits"))
    )
    probed = df.withColumns(bloom_columns).join(
        broadcast(bloom_filter), "_sieve_word", "left"
    )
    may_match = (
        col("_set_bits").bitwiseAND(col("_own_bits")).eqNullSafe(col("_own_bits"))
    )
    return probed.where(may_match).drop(*bloom_columns, "_set_bits"), probed.where(
        ~may_match
    ).drop(*bloom_columns, "_set_bits")


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame that may have skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, and the join would reuse the shuffle
    of a plain `groupBy`. Emitting the key as an aggregate forces the join to shuffle the aggregated rows itself.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(any_value(key).alias(key), *aggregates)
        .drop("_group")
    )
