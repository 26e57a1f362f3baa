"""Traverse links such as "is part of" or "was merged into" to any depth, with cycle handling.

Links are rows of `node` and `next`, one per node. `next` may be null or reference a missing node. Each round of pointer
jumping collapses eight links into one, so a chain of length n takes log8(n) rounds and a typical hierarchy just one.
Each round holds at most one row per node: the transitive closure is never materialised.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    struct,
    when,
)

from getsuji.sources.scratch import materialise

_HOPS_PER_ROUND = 8


def _follow_links(links: DataFrame) -> DataFrame:
    """Return each node's `path` (its row and those of up to seven successors) and `next` (the node after the path)."""
    link_struct = struct(*links.columns)
    hops = links.select(col("node").alias("via"), link_struct.alias("hop"))
    paths = links.select("node", "next", array(link_struct).alias("path"))
    hop = when(col("next").isNotNull(), col("hop"))
    extended_path = when(hop.isNull(), col("path")).otherwise(array_append("path", hop))
    for _ in range(_HOPS_PER_ROUND - 1):
        # Completed paths use their own node as the join key, to avoid skew on the null key.
        joined = paths.withColumn("via", coalesce("next", "node")).join(
            hops, "via", "left"
        )
        paths = joined.select(
            "node", hop["next"].alias("next"), extended_path.alias("path")
        )
    return paths


def _filter_unresolved(links: DataFrame) -> DataFrame:
    return links.where(col("next").isNotNull())


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Return `node`, `end` and `steps` for each node whose chain ends at a node with no outgoing link.

    Nodes whose chain reaches a cycle or a missing node are omitted.
    """
    is_end = col("next").isNull()
    state = links.withColumns(
        {"end": when(is_end, col("node")), "steps": (~is_end).cast("bigint")}
    )
    end = element_at("path.end", -1).alias("end")
    steps = aggregate(
        "path.steps", lit(0).cast("bigint"), lambda acc, x: acc + x
    ).alias("steps")
    for n_rounds in count(1):
        state = materialise(_follow_links(state).select("node", "next", end, steps))
        resolved = state.where(col("end").isNotNull())
        # Any chain too long to be resolved yet must pass through a node resolved at this round's maximum depth.
        if resolved.where(col("steps") == _HOPS_PER_ROUND**n_rounds - 1).isEmpty():
            return resolved.select("node", "end", "steps")


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return `node` and `leader` for each node on a cycle, where the leader is the cycle's smallest node."""

    def find_successors(sources: DataFrame) -> DataFrame:
        return state.join(
            _filter_unresolved(sources).select(col("next").alias("node")).distinct(),
            "node",
            "left_semi",
        )

    state, stride = links.withColumn("leader", col("node")), 1
    while True:
        state = materialise(
            _follow_links(state).select(
                "node", "next", array_min("path.leader").alias("leader")
            )
        )
        stride *= _HOPS_PER_ROUND
        # Paths never leave the candidate set. Once the stride is at least the size of that set, one more
        # stride can only end on a cycle, and covers every node of that cycle.
        candidates = find_successors(state)
        if candidates.count() <= stride:
            return find_successors(candidates).select("node", "leader")


def roll_up(
    amounts: DataFrame, links: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by `node` and keys, counting each row once for its node and every node reachable from it."""
    cycles = materialise(find_cycle_members(links))
    # Removing the leader's outgoing link turns a cycle into a tree rooted at the leader; all members share its total.
    forest = links.join(cycles, "node", "left").select(
        "node", when(~col("node").eqNullSafe(col("leader")), col("next")).alias("next")
    )
    sums = [F.sum(measure).alias(measure) for measure in measures]
    while True:
        paths = materialise(
            _follow_links(forest).select(
                "node", "next", col("path.node").alias("receivers")
            )
        )
        target_nodes = coalesce("receivers", array("node"))
        propagated = amounts.join(paths, "node", "left").withColumn(
            "node", explode(target_nodes)
        )
        amounts = propagated.groupBy("node", *keys).agg(*sums)
        forest = paths.select("node", "next")
        if _filter_unresolved(forest).isEmpty():
            break
    non_leaders = cycles.where(col("node") != col("leader"))
    members = cycles.select(col("leader").alias("node"), col("node").alias("member"))
    totals = amounts.join(non_leaders, "node", "left_anti").join(
        members, "node", "left"
    )
    return totals.select(coalesce("member", "node").alias("node"), *keys, *measures)
