"""Near-duplicate detection: generate candidates with a MinHash LSH forest and verify them on the full shingle sets."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    size,
)

from getsuji.llm.arrays import text_or_empty, with_arrow_columns
from getsuji.llm.components import find_components, with_components
from getsuji.llm.lsh_forest import LSHForest
from getsuji.llm.set_join import is_similar, find_cross_component_edges
from getsuji.llm.shingles import shingle_sets
from getsuji.llm.tables import read_documents
from getsuji.operators.joins import fits_broadcast, aggregate_by_key
from getsuji.sources.scratch import materialise

# In overflow buckets (non-null `crowd`), verify only each document's top few candidates first. An exact similarity
# join then finds any missing edges.
_FIRST_TRIES = 3


def _materialise_with_broadcast_hint(ids: DataFrame) -> DataFrame:
    """Materialise `ids` and add a broadcast hint if the result is small enough, to avoid shuffling the texts."""
    ids = materialise(ids)
    return broadcast(ids) if fits_broadcast(ids) else ids


def _compute_sketches(
    texts: DataFrame, forest: LSHForest, shingle_size: int
) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each row's shingle set."""

    def sketch_block(block: pa.Array) -> tuple:
        shingles, offsets = shingle_sets(block, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        return np.diff(offsets), digests, forest.signatures(shingles, offsets)

    return with_arrow_columns(
        texts,
        sketch_block,
        "n_shingles long, digest binary, signature binary",
        col("text"),
    ).drop("text")


def _compute_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, shingle_size: int
) -> DataFrame:
    """Return `doc_id` and `shingles` for the documents listed in `doc_ids`."""

    def shingle_block(block: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(block, shingle_size)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    selected = texts.join(
        _materialise_with_broadcast_hint(doc_ids), "doc_id", "semi"
    ).distinct()
    return with_arrow_columns(
        selected, shingle_block, "shingles array<long>", col("text")
    ).drop("text")


def _select_candidate_pairs(neighbours: DataFrame, threshold_pct: int) -> DataFrame:
    """Select all pairs from small buckets, plus each document's top pairs by total prefix length across trees."""
    pairs = neighbours.where(
        (col("doc_id") != col("neighbour")) & (col("size_ratio") >= threshold_pct / 100)
    )
    in_small_bucket = bool_or(col("crowd").isNull()).alias("in_small_region")
    pair_key = least("doc_id", "neighbour").alias("left"), greatest(
        "doc_id", "neighbour"
    ).alias("right")
    pairs = pairs.groupBy(*pair_key).agg(
        F.sum("shared").alias("shared"), in_small_bucket
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("shared"), "left", "right")
    pairs_by_doc = pairs.withColumn("doc_id", explode(array("left", "right")))
    ranked = pairs_by_doc.withColumn("rank", row_number().over(rank_window))
    return (
        ranked.where(col("in_small_region") | (col("rank") <= _FIRST_TRIES))
        .select("left", "right")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    joined = pairs.join(doc_shingles.toDF("left", "one"), "left").join(
        doc_shingles.toDF("right", "other"), "right"
    )
    overlap = size(array_intersect("one", "other")).cast("long")
    return joined.where(
        is_similar(overlap, size("one") + size("other"), threshold_pct)
    ).select("left", "right")


def _find_unresolved_docs(neighbours: DataFrame, components: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for documents in overflow buckets that still span multiple components."""
    members = with_components(
        neighbours.where(col("crowd").isNotNull()).select("doc_id", "crowd"), components
    )
    buckets = aggregate_by_key(
        members,
        "crowd",
        (F.min("component_id") != F.max("component_id")).alias("is_mixed"),
    )
    return (
        members.join(buckets.where("is_mixed"), "crowd", "semi")
        .select("doc_id", "component_id")
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 85,
    shingle_size: int = 5,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    Two documents share an edge if their sets of `shingle_size`-word shingles have a Jaccard similarity of at least
    `threshold_pct` percent (inclusive). Each connected component is identified by its smallest `doc_id`, which is the
    document kept. Identical sets are deduplicated before entering the forest, so each exact duplicate adds only one
    edge. The default forest has a false negative rate of at most one in a million.

    A text that is null or has no words has an empty set and matches nothing, and long texts are not truncated. Rows
    that share a `doc_id` count as one document, which can match through any of its texts. A row with a null `doc_id`
    matches nothing and is kept. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    forest = forest or LSHForest.for_similarity(threshold_pct)
    sketches = materialise(_compute_sketches(texts, forest, shingle_size))
    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    exact_groups = aggregate_by_key(
        valid_sketches,
        "digest",
        F.min("doc_id").alias("left"),
        count("*").alias("rows"),
    ).where("rows > 1")
    exact_edges = valid_sketches.join(exact_groups, "digest").select(
        "left", col("doc_id").alias("right")
    )

    unique_sketches = valid_sketches.groupBy("digest").agg(
        *(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "signature"))
    )
    neighbours = materialise(forest.neighbours(unique_sketches))
    candidate_ids = neighbours.select(
        explode(array("doc_id", "neighbour")).alias("doc_id")
    ).distinct()
    doc_shingles = materialise(
        _compute_shingle_sets(texts, candidate_ids, shingle_size)
    )
    components = find_components(
        materialise(
            _verify_pairs(
                _select_candidate_pairs(neighbours, threshold_pct),
                doc_shingles,
                threshold_pct,
            ).union(exact_edges)
        )
    )

    unresolved = _materialise_with_broadcast_hint(
        _find_unresolved_docs(neighbours, components)
    )
    if not unresolved.isEmpty():
        missing_edges = materialise(
            find_cross_component_edges(
                doc_shingles.join(unresolved, "doc_id"), threshold_pct
            )
        )
        components = find_components(missing_edges.union(components))
    clustered = with_components(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 85,
    shingle_size: int = 5,
    forest: LSHForest | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, unchanged, with one row per non-null `doc_id`."""
    clustered = find_near_duplicates(docs, threshold_pct, shingle_size, forest)
    deduped = docs.join(
        _materialise_with_broadcast_hint(
            clustered.where(~col("kept")).select("doc_id").distinct()
        ),
        "doc_id",
        "anti",
    )
    duplicate_ids = _materialise_with_broadcast_hint(
        docs.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        unique_rows, duplicate_rows = (
            deduped.join(duplicate_ids, "doc_id", how) for how in ("anti", "semi")
        )
        deduped = unique_rows.union(duplicate_rows.dropDuplicates(["doc_id"]))
    return deduped.select(*(f"`{name}`" for name in docs.columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(read_documents(spark, data_dir))
