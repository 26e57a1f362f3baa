"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from getsuji.llm.arrays import text_or_empty
from getsuji.llm.tables import read_table
from getsuji.operators.joins import lookup_join
from getsuji.sources.scratch import materialise

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def _find_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return the (`length`, `prefix`) groups that still have multiple rows after those two cheap comparisons."""
    shared_lengths = materialise(keys.groupBy("length").count().where(col("count") > 1))
    same_length = lookup_join(keys, shared_lengths, ["length"]).where(
        col("count").isNotNull()
    )
    return same_length.groupBy("length", "prefix").count().where(col("count") > 1)


def _bitmap_position(
    length: Column, prefix_hash: Column, num_words: int
) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a group."""
    bit_idx = pmod(xxhash64(length, prefix_hash), lit(64 * num_words))
    return shiftright(bit_idx, 6), call_function(
        "shiftleft", lit(1).cast("long"), (bit_idx % 64).cast("int")
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 256, bitmap_words: int = 1 << 20
) -> DataFrame:
    """Flag exact duplicates, returning `docs` with `text` dropped and `keep_id`, `group_size` and `kept` added.

    Among identical texts, the one with the largest `doc_id` is kept. Only texts that share both their length and their
    first `prefix_bytes` with another are hashed in full, and no text is shuffled: the candidate groups are broadcast
    as a bitmap of at most `bitmap_words` longs. A false positive costs an extra hash but does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with the same `doc_id` and text are
    deduplicated to one row. A null `doc_id` ranks below all others. Empty input returns an empty result.
    """
    row = struct(
        *(docs[f"`{name}`"] for name in docs.drop("text", *_RESULT_COLUMNS).columns)
    )
    rows = docs.select(
        row.alias("row"), "doc_id", text_or_empty().cast("binary").alias("content")
    )
    length = F.length("content")
    prefix_hash = xxhash64(substring("content", 1, prefix_bytes))
    candidate_groups = _find_candidate_groups(
        materialise(rows.select(length.alias("length"), prefix_hash.alias("prefix")))
    )

    word_idx, mask = _bitmap_position(col("length"), col("prefix"), bitmap_words)
    bitmap = materialise(
        candidate_groups.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_idx, mask = _bitmap_position(length, prefix_hash, bitmap_words)
    digest = when(col("bits").bitwiseAND(mask) != 0, unhex(sha2("content", 256)))
    probed = rows.withColumn("word", word_idx).join(broadcast(bitmap), "word", "left")
    hashed = materialise(probed.select("row", "doc_id", digest.alias("digest")))

    candidates = hashed.where(col("digest").isNotNull()).dropDuplicates(
        ["digest", "doc_id"]
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(
        candidates, materialise(digest_groups.where(col("group_size") > 1)), ["digest"]
    )
    keep_id = coalesce("keep_id", "doc_id")
    return grouped.unionByName(
        hashed.where(col("digest").isNull()), allowMissingColumns=True
    ).select(
        "row.*",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id of the retained copy and the size of its duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    flagged = find_exact_duplicates(
        docs.select("doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    return flagged.select("doc_id", *_RESULT_COLUMNS, "text_sha256")
