"""Cluster labels connected by chains of single-character edits, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    when,
    xxhash64,
)

from getsuji import settings
from getsuji.functions.text import normalise_text
from getsuji.operators.components import connected_components
from getsuji.operators.joins import aggregate_by_key
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise

# Shorter labels cause too many false matches, because distinct categories often differ by a single character.
MIN_FUZZY_MATCH_LENGTH = 6


def _digest_without_character(seed: int) -> Column:
    """Given one row per character of a label, compute a 64-bit digest of the label with that character deleted.

    The digest is the XOR of the hashes of all (position, character) pairs. Characters before the deletion keep their
    position and those after it shift left, so one running XOR yields every digest, regardless of label length.
    """

    def hash_character(position: Column) -> Column:
        return when(col("character") == "", 0).otherwise(
            xxhash64(lit(seed), position, "character")
        )

    original_hash = hash_character(col("place"))
    shifted_hash = hash_character(col("place") - 1)
    label_window = Window.partitionBy("id").orderBy("place")
    running_window, full_window = (
        label_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    prefix_correction = bit_xor(original_hash.bitwiseXOR(shifted_hash)).over(
        running_window
    )
    return (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(original_hash)
    )


def build_typo_edges(labels: DataFrame) -> DataFrame:
    """Build edges between the `id`s of distinct labels so that all labels at edit distance 1 are connected.

    Each label is indexed by its full text and by each single-character deletion variant. Labels that share a variant
    and deletion position differ only in that character, and all are one insertion away from the label that equals
    the variant. One edge per index entry to a common anchor therefore connects them, so the edge count scales with
    the total label length rather than the number of similar pairs.

    A window partition holds at most one label per position and alphabet character, and only 128-bit digests are
    shuffled.
    """
    num_partitions = settings.shuffle_partitions(labels.sparkSession)
    eligible_labels = labels.where(
        length("label") >= MIN_FUZZY_MATCH_LENGTH
    ).repartition(num_partitions, "id")
    # The trailing empty sentinel does not affect the digest, so deleting it yields the digest of the full label.
    character_array = array_append(split("label", ""), "")
    characters = eligible_labels.select(
        "id", posexplode(character_array).alias("place", "character")
    )
    digests = characters.withColumns(
        {"high": _digest_without_character(1), "low": _digest_without_character(2)}
    )
    deletion_index = digests.repartition("high")
    exact_match_id = F.min(when(col("character") == "", col("id"))).over(
        Window.partitionBy("high", "low")
    )
    substitution_anchor_id = F.min("id").over(
        Window.partitionBy("high", "low", "place")
    )
    return deletion_index.select(
        col("id").alias("left"),
        coalesce(exact_match_id, substitution_anchor_id).alias("right"),
    )


def group_spellings(raw_labels: DataFrame) -> DataFrame:
    """Return each distinct normalised `industry` label with its group's minimum label and size."""
    normalised = (
        raw_labels.select("industry")
        .distinct()
        .select(normalise_text(col("industry")).alias("label"))
    )
    distinct_labels = normalised.where(col("label") != "").distinct()
    labels = materialise(
        distinct_labels.withColumn("id", monotonically_increasing_id())
    )
    components = connected_components(build_typo_edges(labels)).withColumnRenamed(
        "node", "id"
    )
    members = labels.join(components, "id", "left").select(
        "label", coalesce("component", "id").alias("component")
    )
    groups = aggregate_by_key(
        members,
        "component",
        F.min("label").alias("group_label"),
        count("*").alias("group_size"),
    )
    return members.join(groups, "component").drop("component")


def group_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived and manually reviewed industry labels into candidate sets of spelling variants."""
    observations, reviews = (
        read_table(spark, data_dir, name) for name in ("observations", "label_reviews")
    )
    return group_spellings(
        observations.select("industry").union(reviews.select("industry"))
    )
