"""Connected components of a document graph, with edges contracted within each task before the distributed rounds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from getsuji import settings
from getsuji.operators.components import connected_components

EDGE_SCHEMA = "left long, right long"


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return edges with the same connectivity that link each node directly to the smallest node of its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.table({"left": nodes[parents], "right": nodes}).filter(
        pa.array(nodes[parents] != nodes)
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Return the `doc_id` to `component_id` mapping for a materialised edge list.

    The smallest id in a component is its `component_id` and has no row of its own. Each task first contracts bounded
    chunks of edges, which leaves little or no work for the star-contraction rounds that follow.
    """
    chunk_size = settings.limit(edges.sparkSession, settings.LARGE_GROUP_ROWS)

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in (batches := iter(batches)):
            chunk = pa.table(first_batch)
            while (
                chunk.num_rows < chunk_size
                and (batch := next(batches, None)) is not None
            ):
                chunk = pa.concat_tables([chunk, pa.table(batch)])
            yield from contract_edges(
                chunk["left"].to_numpy(), chunk["right"].to_numpy()
            ).to_batches()

    coalesced_edges = edges.select("left", "right").coalesce(
        edges.count() // chunk_size + 1
    )
    return connected_components(
        coalesced_edges.mapInArrow(contract_chunks, EDGE_SCHEMA)
    ).toDF("doc_id", "component_id")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id` by joining on `doc_id`, defaulting to the row's own id if it is connected to no smaller one."""
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
