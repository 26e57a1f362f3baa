"""Approximate nearest neighbour search by Euclidean distance, using learned partitions and exact reranking."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from getsuji.llm.arrays import lengths_to_offsets, broadcast_model, with_arrow_columns
from getsuji.llm.learned_partitions import Router
from getsuji.llm.tables import bounded_sample, read_table
from getsuji.sources.scratch import materialise

QUERY_STEP = 100
_EXAMPLES_PER_PARTITION = 32
_PRODUCT_CELLS = 1 << 21
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialised (`vec_id`, `embedding`, `partition`) rows and their router, which is None for an empty index."""

    rows: DataFrame
    router: Router | None
    dimensions: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _route_to_partitions(
    vectors: DataFrame, router: Router, probes: int, coverage: np.ndarray | None = None
) -> DataFrame:
    """Return one row for each of a vector's most probable partitions, with the zero-based rank in `probe`.

    `coverage` is the fraction of a full result set that each partition can provide. Partitions are added beyond
    `probes` until their cumulative coverage reaches 1.
    """
    bc_router, coverage = broadcast_model(vectors.sparkSession, router), (
        np.ones(router.parts) if coverage is None else coverage
    )

    def route(embeddings: pa.Array) -> list[pa.Array]:
        ranked = bc_router.value.rank_partitions(_to_matrix(embeddings))
        n_probes = np.clip(
            (coverage[ranked].cumsum(axis=1) < 1).sum(axis=1) + 1,
            probes,
            ranked.shape[1],
        )
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_probes),
                ranked[np.arange(ranked.shape[1]) < n_probes[:, None]],
            )
        ]

    routed = with_arrow_columns(
        vectors, route, "partitions array<int>", col("embedding")
    )
    return routed.select(
        "vec_id", "embedding", posexplode("partitions").alias("probe", "partition")
    )


def build_index(
    vectors: DataFrame, max_examples: int = 8192, n_partitions: int | None = None
) -> VectorIndex:
    """Train a partition router on at most `max_examples` (`vec_id`, `embedding`) rows, then index all rows.

    By default the partition count grows with the square root of the row count, capped by the training sample size.
    A row is skipped if its id is null, or if its vector is null, all zeros, not of the most common dimension, or has
    a null or non-finite element. Other columns are ignored, and empty input produces an empty index.
    """
    valid = _filter_valid_vectors(vectors)
    modal_dim = (
        valid.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if modal_dim is None:
        return VectorIndex(valid.withColumn("partition", lit(0)), None, 0)
    valid = valid.where(size("embedding") == modal_dim["size"])
    examples = np.unique(
        _to_matrix(
            bounded_sample(valid, max_examples, "vec_id").toArrow()["embedding"]
        ),
        axis=0,
    )
    target_partitions = n_partitions or int(modal_dim["count"] ** 0.5 / 2)
    router = Router(
        examples,
        max(1, min(target_partitions, len(examples) // _EXAMPLES_PER_PARTITION)),
    )
    return VectorIndex(
        materialise(_route_to_partitions(valid, router, 1).drop("probe")),
        router,
        modal_dim["size"],
    )


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest rows: select candidates with a matrix product, then rerank by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and rows.num_rows:
        ids = rows["vec_id"].to_numpy()
        points = _to_matrix(rows["embedding"])
        sq_norms = np.einsum("ij,ij->i", points, points)
        block_size = _PRODUCT_CELLS // len(ids) + 1
        # Keep extra candidates to allow for the query's self-match and any duplicate ids.
        kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        for block in (
            queries[start : start + block_size]
            for start in range(0, queries.num_rows, block_size)
        ):
            query_vecs = _to_matrix(block["embedding"])
            approx_scores = sq_norms - 2 * query_vecs @ points.T
            tol = 1e-12 * (sq_norms + (query_vecs * query_vecs).sum(axis=1)[:, None])
            is_candidate = ~(
                approx_scores - tol
                > np.partition(approx_scores + tol, kth)[:, kth, None]
            )
            for query_id, query, candidates in zip(
                block["vec_id"].to_numpy(),
                query_vecs,
                map(np.flatnonzero, is_candidate),
            ):
                candidates = candidates[ids[candidates] != query_id]
                distances = np.linalg.norm(points[candidates] - query, axis=1)
                order = np.lexsort((ids[candidates], distances))
                top_k = order[
                    np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:k]
                ]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates][top_k],
                        distances[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduped = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall_by_probes(
    index: VectorIndex, k: int = 10, max_queries: int = 256
) -> np.ndarray:
    """Estimate recall@k for each probe count from 1, using sampled queries and brute-force ground truth."""
    if index.router is None:
        return np.ones(1)
    sample = materialise(bounded_sample(index.rows, max_queries, "vec_id", seed=1))
    bc_queries = broadcast_model(index.rows.sparkSession, sample.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(
                bc_queries.value, pa.table(batch), k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
    )
    routes = _route_to_partitions(
        sample, index.router, index.router.parts
    ).withColumnRenamed("vec_id", "query_id")
    neighbour_partitions = index.rows.select("vec_id", "partition").join(
        broadcast(ground_truth), "vec_id"
    )
    hits = neighbour_partitions.join(
        broadcast(routes.drop("embedding")), ["query_id", "partition"]
    )
    probes = (
        hits.groupBy("query_id", "vec_id")
        .agg(F.min("probe").alias("probe"))
        .toArrow()["probe"]
        .to_numpy()
    )
    return (
        np.bincount(probes, minlength=index.router.parts).cumsum() / len(probes)
        if len(probes)
        else np.ones(1)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    probes: int,
    k: int = 10,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the `k` nearest rows in each query's top `probes` partitions.

    Additional partitions are probed only if those hold too few rows. The score is the exact distance, with ties broken
    by the smaller id. Self-matches are excluded, and a duplicate id is returned once, at its minimum distance. Queries
    that fail the index's validation return no rows. To avoid skew from large or frequently probed partitions, both the
    queries and the indexed rows of a partition are split into blocks of about `block_values` vector elements.
    """
    if index.router is None:
        return _rank_top_k(
            queries.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )
    partition_sizes = (
        index.rows.groupBy("partition")
        .agg(count_distinct("vec_id").alias("ids"))
        .toArrow()
    )
    coverage = np.bincount(
        partition_sizes["partition"], partition_sizes["ids"], index.router.parts
    ) / (k + 1)
    routed_queries = _route_to_partitions(
        _filter_valid_vectors(queries).where(size("embedding") == index.dimensions),
        index.router,
        probes,
        coverage,
    )
    n_blocks = ceil(count("*") * index.dimensions / block_values)
    block_counts = index.rows.groupBy("partition").agg(n_blocks.alias("row_blocks"))
    block_counts = materialise(
        block_counts.join(
            routed_queries.groupBy("partition").agg(n_blocks.alias("query_blocks")),
            "partition",
        )
    )

    def assign_blocks(vectors: DataFrame, side: str, other_side: str) -> DataFrame:
        return vectors.join(broadcast(block_counts), "partition").select(
            "partition",
            "vec_id",
            "embedding",
            lit(side == "query").alias("is_query"),
            pmod(xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    def search_block_pair(group: pa.Table) -> pa.Table:
        return _find_k_nearest(
            group.filter(group["is_query"]),
            group.filter(pc.invert(group["is_query"])),
            k,
        )

    block_pairs = assign_blocks(routed_queries, "query", "row").unionByName(
        assign_blocks(index.rows, "row", "query")
    )
    return _rank_top_k(
        block_pairs.groupBy("partition", "query_block", "row_block").applyInArrow(
            search_block_pair, _CANDIDATE_SCHEMA
        ),
        k,
    )


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.97
) -> DataFrame:
    """Index the vectors and `search` them with the fewest probes whose measured recall reaches the target."""
    index = build_index(vectors)
    return search(
        index,
        queries,
        1 + int(np.searchsorted(recall_by_probes(index, k), target_recall)),
        k,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_neighbours(vectors, vectors.where(col("vec_id") % QUERY_STEP == 0))
