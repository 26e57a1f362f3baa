"""SentencePiece encoding and decoding of whole documents.

Text is split into words at boundaries that no piece can span, so words can be segmented independently. Distinct words
are segmented with the relational lattice. Token ids for a bounded number of common words are then broadcast, and the
rest are shuffled to the document buckets that need them. A run too long for the lattice, such as a line of thousands
of dashes, is segmented in full with the same recurrence, in the task that processes its document.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
)

from getsuji.llm.arrays import (
    Blocks,
    iter_block_slices,
    map_blocks,
    lengths_to_offsets,
    pack_binary,
    broadcast_model,
    take_runs,
    text_or_empty,
    unpack_binary,
    with_arrow_columns,
)
from getsuji.llm.lattice import repartition_by_word, segment_words
from getsuji.llm.long_runs import RunSegmenter
from getsuji.llm.piece_table import SPACE_MARKER, PieceModel, load_piece_model
from getsuji.llm.tables import uniform_hash, read_documents, tokenizer_file
from getsuji.llm.words import Words

MODEL_FILE = "piece_bpe_32k.model"
# The cost of the lattice fold is quadratic in word length.
_LATTICE_WORD_BYTES = 512
# Maximum number of bucket ids attached to each rare-word row passed through the lattice.
_BUCKETS_PER_REQUEST = 4096
# Together with the limit on the number of common words, this bounds the broadcast size.
_COMMON_WORD_BYTES = 32


class _TextCodec:
    """The subset of a model that tasks need to split text into words and decode token ids."""

    def __init__(self, model: PieceModel):
        self.is_joinable = model.is_joinable
        self.lead = " " * model.adds_space
        self.surfaces = pa.array(
            [*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
        )

    def cut(self, texts: pa.Array) -> Words:
        """Split texts into words that cover every byte, including any leading space the model adds."""
        prefixed = pc.binary_join_element_wise(
            self.lead, pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
        data, offsets = unpack_binary(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self.is_joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        return Words(
            data,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self.surfaces) - 1,
        )
        data, offsets = unpack_binary(self.surfaces.take(ids))
        raw_texts = pack_binary(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.lead)
                for text in raw_texts
            ],
            pa.string(),
        )


class _Lexicon:
    """Lookup table from `word` to `ids`, keyed by the word's 64-bit hash."""

    def __init__(self, table: pa.Table):
        (data, offsets), ids = (
            unpack_binary(table["word"].combine_chunks()),
            table["ids"].combine_chunks(),
        )
        hashes, first_idx = np.unique(
            Words(data, offsets[:-1], np.diff(offsets), offsets[:0]).hashes(),
            return_index=True,
        )
        self.index = pd.Index(hashes)
        ids = ids.take(first_idx)
        self.ids = ids.flatten().to_numpy()
        self.offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).astype(
            np.int32
        )


def _find_common_words(
    texts: DataFrame, codec: _TextCodec, fraction: float, limit: int
) -> DataFrame:
    """Return the most frequent words in a sample. Sampling affects only which words are broadcast, not their ids."""

    def count_words(blocks: Blocks) -> Blocks:
        for words in (codec.cut(block["text"]) for block in blocks):
            _, first_idx, counts = np.unique(
                words.hashes(), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"word": words.spell(first_idx).cast(pa.string()), "count": counts}
            )

    counts = map_blocks(
        texts.where(uniform_hash("doc_id", "text") < fraction),
        count_words,
        "word string, count long",
    )
    totals = (
        counts.where(octet_length("word") <= _COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("sum"))
    )
    return repartition_by_word(
        totals.orderBy(desc("sum"), "word").limit(limit).select("word")
    )


def _find_rare_words(
    texts: DataFrame, codec: _TextCodec, common_bc: Broadcast
) -> DataFrame:
    """Return each non-broadcast `word` short enough for the lattice, with the `buckets` it occurs in."""

    def extract_rare_words(blocks: Blocks) -> Blocks:
        for block in blocks:
            words = codec.cut(block["text"])
            is_common = common_bc.value.index.get_indexer(words.hashes()) >= 0
            rare_idx = np.flatnonzero(
                ~is_common & (words.lengths <= _LATTICE_WORD_BYTES)
            )
            buckets = block["bucket"].take(
                np.searchsorted(words.offsets, rare_idx, "right") - 1
            )
            bucket_words = pa.table(
                {"bucket": buckets, "word": words.spell(rare_idx).cast(pa.string())}
            )
            yield from bucket_words.group_by(
                bucket_words.column_names, use_threads=False
            ).aggregate([]).to_batches()

    occurrences = repartition_by_word(
        map_blocks(texts, extract_rare_words, "bucket int, word string")
    )
    requests = occurrences.groupBy("word", floor(col("bucket") / _BUCKETS_PER_REQUEST))
    return requests.agg(collect_set("bucket").alias("buckets")).select(
        "word", "buckets"
    )


def _compress(texts: pa.Array) -> list[list[bytes]]:
    return [
        list(
            map(
                zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()
            )
        )
    ]


def _encode_bucket(
    rows: pa.Table,
    codec: _TextCodec,
    common: _Lexicon,
    rare: _Lexicon,
    segmenter: RunSegmenter,
) -> pa.Table:
    """Encode one bucket of compressed texts by looking up each word's token ids, then check the decode round trip."""
    ids = np.append(common.ids, rare.ids)
    offsets = np.append(common.offsets[:-1], len(common.ids) + rare.offsets)
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist()),
        pa.string(),
    )
    results = []
    for block in iter_block_slices(texts):
        words = codec.cut(texts[block])
        lexicon_idx = common.index.get_indexer(hashes := words.hashes())
        is_long = words.lengths > _LATTICE_WORD_BYTES
        is_rare = (lexicon_idx < 0) & ~is_long
        if ((rare_idx := rare.index.get_indexer(hashes[is_rare])) < 0).any():
            raise ValueError("the documents changed while they were being encoded")
        lexicon_idx[is_rare] = len(common.index) + rare_idx
        starts = offsets[lexicon_idx]
        lengths = offsets[lexicon_idx + 1] - offsets[lexicon_idx]

        run_tokens = [
            segmenter.segment(run.decode())
            for run in words.spell(np.flatnonzero(is_long)).to_pylist()
        ]
        lengths[is_long] = list(map(len, run_tokens))
        starts[is_long] = len(ids) + lengths_to_offsets(lengths[is_long])[:-1]
        tokens, token_offsets = take_runs(
            np.concatenate([ids, *run_tokens]) if run_tokens else ids, starts, lengths
        )
        encoded = pa.ListArray.from_arrays(token_offsets[words.offsets], tokens)
        is_lossless = pc.equal(codec.decode(encoded), texts[block])
        results.append(
            pa.table(
                {
                    "doc_id": rows["doc_id"][block],
                    "ids": encoded,
                    "round_trip": is_lossless,
                }
            )
        )
    return pa.concat_tables(results)


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    common_words: int = 1 << 19,
    sample_bytes: int = 1 << 27,
    bucket_bytes: int = 1 << 21,
) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, `ids` and `round_trip` (whether decoding restores the text).

    The ids match SentencePiece's for texts and words of any length. Null or empty text yields no ids, and invalid
    UTF-8 is treated as U+FFFD. Every row is encoded, even if its `doc_id` is null or duplicated. Other columns are
    dropped, and empty input yields an empty result.
    """
    codec = _TextCodec(model)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    top_words = _find_common_words(
        texts, codec, sample_bytes / total_bytes, common_words
    )
    common_bc = broadcast_model(
        docs.sparkSession, _Lexicon(segment_words(top_words, model).toArrow())
    )

    texts = texts.withColumn(
        "bucket", pmod(F.hash("doc_id", "text"), lit(total_bytes // bucket_bytes + 1))
    )
    rare_words = segment_words(_find_rare_words(texts, codec, common_bc), model)
    rare_by_bucket = rare_words.select(
        explode("buckets").alias("bucket"), "word", "ids"
    ).groupBy("bucket")
    # Text dominates the shuffle size, and Spark's default codec compresses it poorly.
    buckets = (
        with_arrow_columns(texts, _compress, "text binary", col("text"))
        .groupBy("bucket")
        .cogroup(rare_by_bucket)
    )
    segmenter_bc = broadcast_model(docs.sparkSession, RunSegmenter(model))
    return buckets.applyInArrow(
        lambda rows, words: _encode_bucket(
            rows, codec, common_bc.value, _Lexicon(words), segmenter_bc.value
        ),
        "doc_id long, ids array<int>, round_trip boolean",
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `text` column decoded from `ids`.

    Null or empty `ids` decode to an empty string, and control ids are skipped. Null or out-of-range ids and invalid
    UTF-8 decode to U+FFFD. As in SentencePiece, a U+2581 in the original text decodes to a space.
    """
    codec = _TextCodec(model)
    ids = coalesce(col("ids"), array()).cast("array<int>")
    return with_arrow_columns(
        df, lambda id_lists: [codec.decode(id_lists)], "text string", ids
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and report whether decoding restores its text."""
    encoded = encode_texts(
        read_documents(spark, data_dir), load_piece_model(tokenizer_file(MODEL_FILE))
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )
