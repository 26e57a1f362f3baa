"""LSH forest implemented as sorted lists of MinHash labels (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted list in which a document is adjacent to its longest-common-prefix neighbours. A bucket is a run
of documents with the same prefix. Its depth starts at `min_depth` and increases while it holds more than `leaf_size`
documents, which limits the candidates per document no matter how many similar documents exist.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, substring

from getsuji.llm.arrays import mix64, pack_binary, run_indices, unpack_binary
from getsuji.llm.shingles import minhash_signatures

_NEIGHBOUR_SCHEMA = (
    "doc_id long, neighbour long, shared long, size_ratio double, crowd long"
)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading MinHash values shared by each pair of labels, or return -1 for labels from different trees."""
    return np.logical_and.accumulate(left == right, axis=1).sum(axis=1) - 1


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters, with methods to compute signatures and candidate pairs."""

    trees: int
    min_depth: int = 5
    max_depth: int = 8
    leaf_size: int = 8

    @classmethod
    def for_similarity(cls, threshold_pct: int, miss_rate: float = 1e-6) -> Self:
        """Use enough trees that two sets at the threshold share no bucket with probability at most `miss_rate`."""
        tree_miss_rate = max(1 - (threshold_pct / 100) ** cls.min_depth, miss_rate)
        return cls(math.ceil(math.log(miss_rate, tree_miss_rate)))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each set's concatenated labels. A label is a tree index followed by `max_depth` MinHash values."""
        minhashes = minhash_signatures(
            shingles, offsets, self.trees * self.max_depth
        ).reshape(-1, self.trees, self.max_depth)
        labels = np.insert(minhashes, 0, np.arange(self.trees), axis=2)
        return pack_binary(labels.ravel(), labels[0].size * np.arange(len(offsets)))

    def neighbours(self, sketches: DataFrame) -> DataFrame:
        """Return (`doc_id`, `neighbour`) pairs from every tree, given sketches with `n_shingles` and `signature`.

        `shared` is the pair's common prefix length, and `size_ratio` is an upper bound on its similarity. If a bucket
        at `min_depth` is too large for all-pairs comparison, or may continue in another task, it is an overflow bucket:
        `crowd` holds its id, and each of its documents gets exactly one row. Labels are range-partitioned so that
        large buckets do not cause task skew.
        """
        label_size = 2 * (1 + self.max_depth)
        starts = explode(
            sequence(lit(1), lit(self.trees * label_size), lit(label_size))
        )
        labels = sketches.withColumn("start", starts).select(
            substring("signature", col("start"), label_size).alias("label"),
            "doc_id",
            "n_shingles",
        )
        sorted_labels = labels.repartitionByRange(
            "label", "doc_id"
        ).sortWithinPartitions("label", "doc_id")
        return sorted_labels.mapInArrow(
            lambda batches: map(self._pair_up, batches), _NEIGHBOUR_SCHEMA
        )

    def _pair_up(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Generate candidate pairs within one sorted batch of labels."""
        labels = unpack_binary(batch["label"], np.uint16)[0].reshape(batch.num_rows, -1)
        rows = np.arange(batch.num_rows)
        prefix_lengths = np.append(-1, _common_prefix_length(labels[1:], labels[:-1]))

        def assign_buckets(depth: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return each row's bucket size and position within its bucket at the given depth."""
            sizes = np.diff(np.flatnonzero(prefix_lengths < depth), append=len(rows))
            return sizes.repeat(sizes), run_indices(sizes)[1]

        bucket_size, position = assign_buckets(self.min_depth)
        is_overflow = (
            (bucket_size > self.leaf_size)
            | (rows == position)
            | (rows - position + bucket_size == len(rows))
        )
        extra_depth = sum(
            assign_buckets(depth)[0] > self.leaf_size
            for depth in range(self.min_depth, self.max_depth)
        )

        # In a small bucket, pair each document with all preceding ones. In an overflow bucket, pair it with the first
        # document of its leaf, and pair that one with its predecessor to connect the leaves. The first document of an
        # overflow bucket is paired with itself.
        overflow_lag = np.minimum(
            np.maximum(
                assign_buckets(self.min_depth + extra_depth)[1] % self.leaf_size, 1
            ),
            position,
        )
        doc_idx, pair_idx = run_indices(np.where(is_overflow, 1, position))
        neighbour_idx = doc_idx - np.where(
            is_overflow[doc_idx], overflow_lag[doc_idx], pair_idx + 1
        )

        bucket_ids = np.zeros(len(doc_idx), np.uint64)
        for values in labels[doc_idx, : 1 + self.min_depth].T:
            bucket_ids = mix64(bucket_ids + values + 1)
        doc_ids = batch["doc_id"].to_numpy()
        set_sizes = batch["n_shingles"].to_numpy()[np.stack([doc_idx, neighbour_idx])]
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "neighbour": doc_ids[neighbour_idx],
                "shared": _common_prefix_length(labels[doc_idx], labels[neighbour_idx]),
                "size_ratio": set_sizes.min(axis=0) / set_sizes.max(axis=0),
                "crowd": pa.array(
                    bucket_ids.view(np.int64), mask=~is_overflow[doc_idx]
                ),
            }
        )
