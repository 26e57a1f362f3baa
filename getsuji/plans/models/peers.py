"""Find the districts with the most similar industry mix, using the cosine similarity of their mean sales.

The first pass compares districts within blocks that share the same top industries. Cosine similarity is at most 1, so
a district whose peers in the block are all within the tolerance of 1 needs no further search. This becomes more likely
as the number of districts grows. Only the remaining districts are then compared with every block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from getsuji.plans.facts import read_facts
from getsuji.sources.archive import NATIONAL_AREA_CODE, SALES_TAB_CODE
from getsuji.sources.scratch import materialise

_NUM_CODES = 100
_PEERS_SCHEMA = "area_code string, peer_code string, similarity double"


def compute_industry_mixes(facts: DataFrame) -> DataFrame:
    """Compute each district's `mix`: its `mean` positive sales per `middle_category`, in descending order."""
    sales = facts.where(
        (col("tab_code") == SALES_TAB_CODE)
        & (col("area_code") != NATIONAL_AREA_CODE)
        & (col("value") > 0)
    )
    means = sales.groupBy("area_code", "middle_category").agg(
        avg("value").alias("mean")
    )
    mix = sort_array(collect_list(struct("mean", "middle_category")), asc=False)
    return means.groupBy("area_code").agg(mix.alias("mix"))


def _unit_vectors(districts: pa.Table) -> np.ndarray:
    mixes = districts["mix"].combine_chunks()
    vectors = np.zeros((districts.num_rows, _NUM_CODES))
    means, codes = (field.to_numpy() for field in mixes.flatten().flatten())
    vectors[pc.list_parent_indices(mixes).to_numpy(), codes] = means
    vectors /= vectors.max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_peers_in_block(queries: pa.Table, block: pa.Table, num_peers: int) -> pa.Table:
    similarities = np.minimum(_unit_vectors(queries) @ _unit_vectors(block).T, 1)
    k = min(num_peers + 1, block.num_rows)
    query_idx = np.arange(queries.num_rows).repeat(k)
    peer_idx = np.argpartition(-similarities, k - 1)[:, :k].ravel()
    pairs = {
        "area_code": queries["area_code"].take(query_idx),
        "peer_code": block["area_code"].take(peer_idx),
    }
    return pa.table(pairs | {"similarity": similarities[query_idx, peer_idx]}).filter(
        pc.not_equal(*pairs.values())
    )


def _rank_top_peers(candidates: DataFrame, num_peers: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("area_code").orderBy(desc("similarity"), "peer_code")
    )
    return candidates.select(
        "area_code", rank.alias("rank"), "peer_code", "similarity"
    ).where(col("rank") <= num_peers)


def find_peers(
    mixes: DataFrame,
    num_peers: int = 5,
    tolerance: float = 0.01,
    block_rows: int = 2000,
) -> DataFrame:
    """Rank each district's nearest peers. Every `similarity` is within `tolerance` of the exact value for its `rank`."""

    def search_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(pa.table, pa.table(batch).to_batches(block_rows)):
                yield from _top_peers_in_block(block, block, num_peers).to_batches()

    mixes = materialise(mixes)
    sorted_mixes = mixes.repartitionByRange(
        "mix.middle_category", "area_code"
    ).sortWithinPartitions("mix.middle_category")
    local_peers = materialise(
        _rank_top_peers(
            sorted_mixes.mapInArrow(search_within_blocks, _PEERS_SCHEMA), num_peers
        )
    )
    resolved = local_peers.where(
        (col("rank") == num_peers) & (col("similarity") >= 1 - tolerance)
    )
    unresolved = materialise(mixes.join(resolved, "area_code", "left_anti"))
    block_counts = {
        "asking": unresolved.count() // block_rows + 1,
        "asked": mixes.count() // block_rows + 1,
    }

    def assign_block_pairs(
        districts: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        bucketed = districts.withColumn(
            hashed_col, pmod(F.hash("area_code"), lit(block_counts[hashed_col]))
        )
        return bucketed.withColumn(
            replicated_col,
            explode(sequence(lit(0), lit(block_counts[replicated_col] - 1))),
        )

    block_pairs = (
        assign_block_pairs(unresolved, "asking", "asked")
        .groupBy(*block_counts)
        .cogroup(assign_block_pairs(mixes, "asked", "asking").groupBy(*block_counts))
    )
    candidates = block_pairs.applyInArrow(
        lambda queries, block: _top_peers_in_block(queries, block, num_peers),
        _PEERS_SCHEMA,
    )
    return local_peers.join(resolved, "area_code", "left_semi").unionByName(
        _rank_top_peers(candidates, num_peers)
    )


def peer_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five peers with the most similar industry mix for each district, for dashboard comparisons."""
    return find_peers(compute_industry_mixes(read_facts(spark, data_dir)))
