"""Pack documents into training sequences with the best-two-fit bin packing heuristic.

The heuristic is from Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from getsuji.llm.arrays import (
    Blocks,
    map_blocks,
    lengths_to_offsets,
    pack_binary,
    run_indices,
    broadcast_model,
    text_or_empty,
)
from getsuji.llm.subwords import SubwordEncoder
from getsuji.llm.tables import read_documents, tokenizer_file
from getsuji.sources.scratch import materialise

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_ID = 1


class _UnassignedPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.pieces = [[] for _ in range(capacity + 1)]
        for piece_idx in reversed(range(len(lengths))):
            self.pieces[lengths[piece_idx]].append(piece_idx)
        self.counts = np.array([len(pieces) for pieces in self.pieces])
        self.lengths = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> int:
        """Remove a piece of the given length and return its index."""
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return self.pieces[length].pop()

    def put_back(self, piece_idx: int, length: int) -> None:
        """Restore a piece removed by `take`."""
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1
        self.pieces[length].append(piece_idx)

    def longest_within(self, remaining: int) -> int:
        """Return the largest available length that fits the remaining capacity, or 0 if none does."""
        num_fitting = bisect_right(self.lengths, remaining)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def best_two_within(self, remaining: int) -> tuple[int, ...]:
        """Return the lengths of the two pieces that best fill the remaining capacity, or () if no pair fits.

        Ties are broken so that the smallest pieces stay available.
        """
        lengths = np.flatnonzero(self.counts[:remaining])
        shorter = lengths[: np.searchsorted(lengths, remaining // 2, "right")][::-1]
        longer = lengths[np.searchsorted(lengths, remaining - shorter, "right") - 1]
        totals = (shorter + longer) * ((longer > shorter) | (self.counts[shorter] > 1))
        return (
            (int(longer[totals.argmax()]), int(shorter[totals.argmax()]))
            if totals.any()
            else ()
        )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack pieces of 1 to `capacity` tokens and return the piece indices of each sequence.

    Each sequence is filled greedily with the longest piece that fits. Its smallest piece is then swapped for two
    unassigned pieces if that leaves less unused capacity.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    unassigned = _UnassignedPieces(lengths, capacity)
    sequences = []
    while unassigned.lengths:
        sequence, remaining = [], capacity
        while length := unassigned.longest_within(remaining):
            sequence.append(unassigned.take(length))
            remaining -= length
        min_len = lengths[sequence[-1]]
        if (
            remaining
            and len(sequence) > 1
            and sum(pair := unassigned.best_two_within(remaining + min_len)) > min_len
        ):
            replaced = sequence.pop()
            sequence += map(unassigned.take, pair)
            unassigned.put_back(replaced, min_len)
        sequences.append(sequence)
    return sequences


def split_into_pieces(
    docs: DataFrame,
    encoder: SubwordEncoder,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32); other columns are dropped.
    `eos_id` is appended to every document, so null or empty text yields a single one-token piece. Only documents
    longer than `capacity` are split. Each row is treated as a document, even if its `doc_id` is null or duplicated.
    Empty input yields no pieces.
    """
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def tokenize_and_split(blocks: Blocks) -> Blocks:
        for block in blocks:
            ids, offsets = encoder_bc.value.encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_idx = run_indices(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            span_cols = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    **span_cols,
                    "ids": pack_binary(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_blocks(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 1 << 14
) -> DataFrame:
    """Add each piece's `sequence_id` and its contiguous `offset` in that sequence. Only `length` is required.

    Pieces are hashed into groups of about `group_pieces`, so every group has the same length distribution regardless
    of corpus skew, and each group is packed independently. The grouping shuffles lengths rather than full rows.
    Pieces of equal length are assigned in the order they were materialised.
    """
    indexed = materialise(
        pieces.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    group_key = pmod(xxhash64("number"), lit(indexed.count() // group_pieces + 1))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        sequences = best_two_fit(group["length"].to_pylist(), capacity)
        order, (_, rank) = np.concatenate(sequences), run_indices(
            [len(sequence) for sequence in sequences]
        )
        row_ids = group["number"].to_numpy()[order]
        starts = lengths_to_offsets(group["length"].to_numpy()[order])[:-1]
        first_idx = np.arange(len(order)) - rank
        return pa.table(
            {
                "number": row_ids,
                "sequence_id": row_ids[first_idx],
                "offset": starts - starts[first_idx],
            }
        )

    groups = indexed.select("number", "row.length", group_key.alias("group")).groupBy(
        "group"
    )
    assignments = materialise(
        groups.applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return indexed.join(assignments, "number").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and the `offsets` at which attention must reset."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), SubwordEncoder(tokenizer_file(VOCABULARY))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
