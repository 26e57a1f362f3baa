"""Count and remove duplicates without shuffling one record per row. Rows with the same `row_id` are duplicates.

Ids are stored in a bitmap, 64 consecutive ids per word. Setting a bit is idempotent, and a load's ids are
consecutive, so each task reduces its rows to a few words before the shuffle. The counts are exact for any ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
)

from getsuji.operators.grouping import repartition_and_deduplicate
from getsuji.operators.joins import fits_broadcast
from getsuji.sources.scratch import materialise


def bitmap_word_index(row_id: Column) -> Column:
    """Return the index of the bitmap word that contains the id."""
    return shiftright(row_id, 6)


def bitmap_bit(row_id: Column) -> Column:
    """Return the bit mask for the id within its bitmap word."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
    )


def count_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return `stored_rows` (including duplicates) and `distinct_rows` (by `row_id`) for each key."""
    row_id = col("row_id")
    words = df.groupBy(*keys, bitmap_word_index(row_id)).agg(
        count("*").alias("rows"), bit_or(bitmap_bit(row_id)).alias("bits")
    )
    return words.groupBy(*keys).agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(bit_count("bits")).alias("distinct_rows"),
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows.

    If few bitmap words contain duplicates, as when some loads were retried, only the rows in those words are shuffled.
    """
    row_id = col("row_id")
    has_duplicates = count("*") > bit_count(bit_or(bitmap_bit(row_id)))
    words = df.groupBy(bitmap_word_index(row_id).alias("_word")).agg(
        has_duplicates.alias("has_copies")
    )
    dup_words = materialise(words.where("has_copies").select("_word"))
    if not fits_broadcast(dup_words):
        return repartition_and_deduplicate(df)
    join_condition = bitmap_word_index(row_id) == col("_word")
    unique, candidates = (
        df.join(broadcast(dup_words), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(repartition_and_deduplicate(candidates))
