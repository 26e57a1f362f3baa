"""Exact set similarity join for sets that are still in different connected components.

Two similar sets share one of their rarest elements (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), which
prunes documents that only have boilerplate in common. The remaining candidates form neighbourhoods. Within each one,
sets outside the largest component are compared with all sets in bounded blocks, without materialising candidate pairs.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    xxhash64,
)

from getsuji import settings
from getsuji.llm.components import EDGE_SCHEMA, contract_edges, find_components
from getsuji.operators.joins import lookup_join, aggregate_by_key
from getsuji.sources.scratch import materialise

_BLOCK_SETS = 1024
_PRODUCT_SHINGLES = 2048


def is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold_pct: int
) -> Column | np.ndarray:
    """Return whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def _build_prefix_edges(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build a star graph over the sets sharing each prefix shingle, unless all are already in one component."""
    set_cols = (
        "doc_id",
        "component_id",
        xxhash64("shingles").alias("version"),
        size("shingles").alias("size"),
    )
    exploded = (
        sets.select(*set_cols, "shingles")
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    shared = aggregate_by_key(exploded, "shingle", count("*").alias("sets")).where(
        col("sets") > 1
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("sets"), "shingle"
    )
    ranked = exploded.join(shared, "shingle").withColumn(
        "rank", dense_rank().over(frequency_window).cast("long")
    )
    in_prefix = 100 * col("rank") >= threshold_pct * col("size").cast("long")
    prefixes = materialise(
        ranked.where(in_prefix).select("shingle", "doc_id", "component_id")
    )
    spans_components = F.min("component_id") != F.max("component_id")
    hubs = aggregate_by_key(
        prefixes,
        "shingle",
        F.min("doc_id").alias("left"),
        spans_components.alias("is_mixed"),
    ).where("is_mixed")
    return (
        prefixes.join(hubs, "shingle")
        .select("left", col("doc_id").alias("right"))
        .distinct()
    )


def _assign_cells(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate sets into cells, with one cell per (probe block, target block) pair in each neighbourhood."""
    weight = F.sum(
        greatest(size("shingles") / block_shingles, lit(1 / _BLOCK_SETS))
    ).alias("weight")
    components = candidates.groupBy("neighbourhood", "component_id").agg(weight)
    grid_size = isqrt(settings.shuffle_partitions(candidates.sparkSession))

    def count_blocks(full_blocks: Column) -> Column:
        """Return the block count, using up to 4x smaller blocks if a neighbourhood has fewer cells than tasks."""
        return floor(greatest(full_blocks, least(4 * full_blocks, lit(grid_size)))) + 1

    layout = components.groupBy("neighbourhood").agg(
        max_by("component_id", "weight").alias("largest"),
        count_blocks(F.sum("weight")).alias("target_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("probe_blocks"),
    )
    candidates = lookup_join(candidates, materialise(layout), ["neighbourhood"])

    def replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "neighbourhood",
            "component_id",
            "shingles",
            lit(side == "probe").alias("is_probe"),
            pmod(xxhash64("doc_id"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    probes = candidates.where(col("component_id") != col("largest"))
    return replicate(probes, "probe", "target").unionByName(
        replicate(candidates, "target", "probe")
    )


def _compare_cell(cell: pa.Table, threshold_pct: int) -> pa.Table:
    """Find edges between components by multiplying the probe and target incidence matrices."""
    components = cell["component_id"].to_numpy()
    is_probe = cell["is_probe"].to_numpy()
    sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(cell["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]

    # Only shingles that occur in more than one component need a matrix column.
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    starts = np.flatnonzero(is_first)
    labels = components[set_idx]
    is_shared = (
        np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts)
    )[is_first.cumsum() - 1]
    set_idx = set_idx[is_shared]
    columns = is_first[is_shared].cumsum() - 1

    overlap = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    splits = np.flatnonzero(np.diff(columns // _PRODUCT_SHINGLES)) + 1
    for chunk_rows, chunk_cols in zip(
        np.split(set_idx, splits), np.split(columns % _PRODUCT_SHINGLES, splits)
    ):
        incidence = np.zeros((len(sizes), chunk_cols.max(initial=0) + 1), np.float32)
        incidence[chunk_rows, chunk_cols] = 1
        overlap += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)
    probe_idx, target_idx = np.nonzero(
        is_similar(overlap, sizes[is_probe, None] + sizes[~is_probe], threshold_pct)
    )
    return contract_edges(
        components[is_probe][probe_idx], components[~is_probe][target_idx]
    )


def find_cross_component_edges(
    sets: DataFrame, threshold_pct: int, block_shingles: int = 1 << 18
) -> DataFrame:
    """Return edges that connect any two components with a similar pair of sets between them.

    `sets` must be materialised and have `doc_id`, `component_id` and `shingles` columns.
    """
    connected = find_components(materialise(_build_prefix_edges(sets, threshold_pct)))
    endpoints = explode(array("doc_id", "component_id")).alias("doc_id")
    neighbourhoods = connected.select(
        endpoints, col("component_id").alias("neighbourhood")
    ).distinct()
    cells = _assign_cells(
        materialise(sets.join(neighbourhoods, "doc_id")), block_shingles
    )
    by_cell = cells.groupBy("neighbourhood", "probe_block", "target_block")
    return by_cell.applyInArrow(
        lambda cell: _compare_cell(cell, threshold_pct), EDGE_SCHEMA
    )
