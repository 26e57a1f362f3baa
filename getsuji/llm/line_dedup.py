"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's key is its 128-bit hash after trimming whitespace and lower-casing ASCII letters. Each index shard maps its
keys to slots in three arrays: the fingerprint, the document count, and the id of the document that retains the line.
Keys that occur in only one document need no slot, because their lookups fail the fingerprint check.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from getsuji import settings
from getsuji.llm.arrays import (
    Blocks,
    map_blocks,
    broadcast_model,
    text_or_empty,
    with_arrow_columns,
)
from getsuji.llm.perfect_hash import PerfectHash, build_perfect_hash
from getsuji.llm.tables import read_documents
from getsuji.operators.joins import lookup_join, aggregate_by_key
from getsuji.sources.scratch import materialise

_NULL_DOC_ID = -(1 << 63)
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "levels": "<i8",
    "ranks": "<u4",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}


@dataclass(frozen=True)
class _Lines:
    """A batch of texts split into lines, with the text index, line number and key of each line long enough to index."""

    by_text: list[list[bytes]]
    texts: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray

    def without(self, is_dropped: np.ndarray) -> tuple[pa.Array, list[int], np.ndarray]:
        """Remove the flagged lines and return the cleaned texts with their original and dropped line counts."""
        remaining = [list(lines) for lines in self.by_text]
        for text_idx, line_idx in zip(
            self.texts[is_dropped].tolist(), self.numbers[is_dropped].tolist()
        ):
            remaining[text_idx][line_idx] = None
        cleaned = pa.array(
            [
                b"\n".join([line for line in lines if line is not None])
                for lines in remaining
            ],
            pa.binary(),
        )
        n_dropped = np.bincount(self.texts[is_dropped], minlength=len(remaining))
        return cleaned.view(pa.string()), [len(lines) for lines in remaining], n_dropped


def _split_lines(texts: pa.Array, min_chars: int) -> _Lines:
    by_text = [text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist()]
    positions = []
    digests = []
    for text_idx, lines in enumerate(by_text):
        for line_idx, line in enumerate(lines):
            normalised = line.strip().lower()
            if (
                len(normalised) >= 4 * min_chars
                or len(normalised.decode(errors="replace")) >= min_chars
            ):
                positions += (text_idx, line_idx)
                digests.append(xxhash.xxh3_128_digest(normalised))
    positions = np.array(positions, np.int64)
    return _Lines(
        by_text,
        positions[::2],
        positions[1::2],
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_DOC_ID))


def _keys_to_numpy(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _line_keys(docs: DataFrame, min_chars: int, **long_cols: Column) -> DataFrame:
    """Return the key halves (`high`, `low`), `doc_id` and `long_cols` for each line of at least `min_chars`."""
    long_cols = {"doc_id": _non_null_doc_id(), **long_cols}
    col_names = list(long_cols)

    def hash_lines(blocks: Blocks) -> Blocks:
        for block in blocks:
            lines = _split_lines(block["text"], min_chars)
            high, low = lines.keys.view(np.int64).T
            yield pa.record_batch(
                {"high": high, "low": low}
                | {c: block[c].take(lines.texts) for c in col_names}
            )

    texts = docs.select(
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in long_cols.items()),
    )
    return map_blocks(
        texts,
        hash_lines,
        ", ".join(f"{name} long" for name in ["high", "low", *col_names]),
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys_to_numpy(lines)
    perfect_hash = build_perfect_hash(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = vars(perfect_hash) | {
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(
            lines["documents"].to_numpy()[slot_order], np.iinfo(np.uint32).max
        ),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **packed})


def _probe_shard(
    shard: Mapping[str, bytes],
    keys: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return a boolean mask of the (key, document) pairs whose line should be dropped."""
    arrays = (
        np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_ARRAY_DTYPES.items()
    )
    words, levels, ranks, fingerprints, counts, retained_doc_ids = arrays
    slots = PerfectHash(words, levels, ranks).slots(keys)
    is_indexed = (slots >= 0) & (fingerprints[slots] == keys[:, 1])
    return (
        is_indexed
        & (counts[slots] >= min_documents)
        & (retained_doc_ids[slots] != doc_ids)
    )


@dataclass(frozen=True)
class LineIndex:
    """Materialised index with one row of arrays per shard. A key's shard is its `high` half modulo `n_shards`."""

    shards: DataFrame
    n_shards: int
    min_chars: int

    def size(self) -> int:
        """Return the total size of the shard arrays in bytes."""
        return (
            self.shards.agg(F.sum(sum(map(octet_length, _SHARD_ARRAY_DTYPES)))).first()[
                0
            ]
            or 0
        )


def build_line_index(
    docs: DataFrame, min_chars: int = 20, shard_keys: int = 1 << 16
) -> LineIndex:
    """Index the normalised lines of at least `min_chars` characters that occur in more than one document."""
    aggs = count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    duplicates = materialise(
        _line_keys(docs, min_chars)
        .groupBy("high", "low")
        .agg(*aggs)
        .where("documents > 1")
    )
    n_shards = duplicates.count() // shard_keys + 1
    by_shard = duplicates.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
    )
    return LineIndex(
        materialise(by_shard.applyInArrow(_build_shard, schema)), n_shards, min_chars
    )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop duplicate lines using a broadcast index, which avoids shuffling the documents."""
    bc_shards = broadcast_model(docs.sparkSession, index.shards.toArrow().to_pylist())
    n_shards = index.n_shards
    min_chars = index.min_chars

    def drop_lines(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        lines = _split_lines(texts, min_chars)
        shard_ids = lines.keys[:, 0].view(np.int64) % n_shards
        line_doc_ids = doc_ids.to_numpy()[lines.texts]
        is_dropped = np.zeros(len(shard_ids), bool)
        for shard in bc_shards.value:
            in_shard = shard_ids == shard["shard"]
            is_dropped[in_shard] = _probe_shard(
                shard, lines.keys[in_shard], line_doc_ids[in_shard], min_documents
            )
        return lines.without(is_dropped)

    return with_arrow_columns(
        docs, drop_lines, _RESULT_SCHEMA, text_or_empty(), _non_null_doc_id()
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop duplicate lines by shuffling line keys to the shards, salting hot shards to limit the probes per task."""
    min_chars = index.min_chars
    rows_per_task = settings.limit(docs.sparkSession, settings.LARGE_GROUP_ROWS)
    # Aggregate matches per row rather than per `doc_id`, which may not be unique.
    row_hash = xxhash64("doc_id", "text")
    shard_id = pmod("high", lit(index.n_shards))
    probes = materialise(
        _line_keys(docs, min_chars, asker=row_hash).withColumn("shard", shard_id)
    )
    replica_counts = materialise(
        probes.groupBy("shard").agg(ceil(count("*") / rows_per_task).alias("replicas"))
    )
    probes = lookup_join(probes, replica_counts, ["shard"]).withColumn(
        "replica", pmod(xxhash64("doc_id", "low"), "replicas")
    )
    replica_id = explode(sequence(lit(0), col("replicas") - 1))
    replicas = (
        index.shards.join(replica_counts, "shard")
        .withColumn("replica", replica_id)
        .drop("replicas")
    )

    def find_matches(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return lookups[:0]
        return lookups.filter(
            _probe_shard(
                shard.to_pylist()[0],
                _keys_to_numpy(lookups),
                lookups["doc_id"].to_numpy(),
                min_documents,
            )
        )

    def drop_lines(texts: pa.Array, to_drop: pa.Array) -> tuple:
        lines, to_drop = _split_lines(texts, min_chars), [
            set(fingerprints or ()) for fingerprints in to_drop.to_pylist()
        ]
        entries = zip(lines.texts.tolist(), lines.keys[:, 1].view(np.int64).tolist())
        return lines.without(
            np.array(
                [fingerprint in to_drop[text_idx] for text_idx, fingerprint in entries],
                bool,
            )
        )

    cogrouped = probes.groupBy("shard", "replica").cogroup(
        replicas.groupBy("shard", "replica")
    )
    matches = cogrouped.applyInArrow(find_matches, probes.schema).withColumn(
        "asker", struct("doc_id", "asker")
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct(_non_null_doc_id().alias("doc_id"), row_hash).alias("asker"),
    )
    rows = rows.join(
        aggregate_by_key(matches, "asker", collect_set("low").alias("lost")),
        "asker",
        "left",
    )
    text = coalesce(col("row.text"), lit(""))
    cleaned = with_arrow_columns(rows, drop_lines, _RESULT_SCHEMA, text, col("lost"))
    row = col("row")
    for name in ("text", "n_lines", "n_dropped"):
        row = row.withField(name, col(name))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_shared_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 3
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` and `n_dropped` columns.

    A line whose key occurs in at least `min_documents` documents is removed from all but the one with the largest
    `doc_id`. The index is broadcast if its measured size is within the limit; the result is the same either way.

    A null or empty text counts as one empty line. It is returned as an empty string, as is a text with every line
    dropped. Lines are hashed without truncation. Rows that share a `doc_id` count as one document and are all
    returned; null is treated as a single id that sorts first. Empty input produces an empty result.
    """
    if min_documents < 2:
        raise ValueError(
            "a line must be in at least two documents to be dropped from one"
        )
    can_broadcast = index.size() <= settings.limit(
        docs.sparkSession, settings.BROADCAST_BYTES
    )
    return (_probe_with_broadcast if can_broadcast else _probe_with_shuffle)(
        docs, index, min_documents
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return each document's line counts and cleaned-text hash."""
    docs = read_documents(spark, data_dir)
    cleaned = drop_shared_lines(docs, build_line_index(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
