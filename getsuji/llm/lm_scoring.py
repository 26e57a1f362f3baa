"""Text scoring with a causal self-attention language model trained on every token of the training documents."""

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from getsuji.llm.arrays import (
    Blocks,
    map_blocks,
    pack_binary,
    broadcast_model,
    text_or_empty,
    unpack_binary,
    with_arrow_columns,
)
from getsuji.llm.attention import AttentionModel, AttentionConfig
from getsuji.llm.subwords import Encoder, SpacedWordEncoder
from getsuji.llm.tables import is_held_out, read_documents, tokenizer_file
from getsuji.llm.unigrams import count_unigrams
from getsuji.sources.scratch import materialise

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FOLDS = 7
_NUM_CONTEXT_CLASSES = 61
_ROUND_GROWTH = 7
_FIRST_RATE, _LATER_RATE = 0.02, 0.008


def _id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest dtype that holds every token id plus the text boundary token."""
    return np.min_scalar_type(vocabulary_size).newbyteorder("<")


def with_subword_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an `ids` column with the packed token ids of each full, ASCII-lower-cased text. Null text has no tokens."""
    bc_encoder = broadcast_model(docs.sparkSession, encoder)
    id_dtype = _id_dtype(encoder.vocabulary_size)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = bc_encoder.value.encode(pc.ascii_lower(texts))
        return [pack_binary(ids.astype(id_dtype), offsets)]

    return with_arrow_columns(docs, encode, "ids binary", text_or_empty())


def _count_contexts(encoded: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count each token by the context class of the preceding token. The vocabulary size bounds the matrix size."""
    n_cells = (vocabulary_size + 1) * _NUM_CONTEXT_CLASSES
    id_dtype = _id_dtype(vocabulary_size)

    def count_partition(blocks: Blocks) -> Blocks:
        counts = np.zeros(n_cells, np.int64)
        for block in blocks:
            ids, offsets = unpack_binary(block["ids"], id_dtype)
            tokens = np.insert(ids, offsets[1:], vocabulary_size).astype(np.int64)
            np.add.at(
                counts,
                tokens * _NUM_CONTEXT_CLASSES
                + np.roll(tokens, 1) % _NUM_CONTEXT_CLASSES,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_blocks(
        encoded.select("ids"), count_partition, "cell long, count long", sized_by="ids"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    context_counts = np.zeros(n_cells, np.float32)
    context_counts[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return context_counts.reshape(-1, _NUM_CONTEXT_CLASSES)


def _train_round(
    model: AttentionModel, shards: DataFrame, learning_rate: float
) -> None:
    """Train one replica per shard, then update `model` in place with their weights averaged by token count."""
    bc_model = broadcast_model(shards.sparkSession, model)
    id_dtype = _id_dtype(model.boundary)

    def train_replica(shard: pa.Table) -> pa.Table:
        replica, (ids, offsets) = deepcopy(bc_model.value), unpack_binary(
            shard["ids"].sort().combine_chunks(), id_dtype
        )
        replica.fit(ids, offsets, learning_rate)
        weights = np.concatenate(
            [values.ravel() for values in replica.weights.values()]
        )
        return pa.table({"tokens": [len(ids) + shard.num_rows], "weights": [weights]})

    replicas = shards.groupBy("shard").applyInArrow(
        train_replica, "tokens long, weights array<float>"
    )
    by_position = replicas.select(
        "tokens", posexplode("weights").alias("place", "weight")
    ).groupBy("place")
    means = by_position.agg(
        (F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("mean")
    ).toArrow()
    bc_model.unpersist()
    if means.num_rows:
        means = means.sort_by("place")["mean"].to_numpy()
        for values in model.weights.values():
            values.flat, means = means[: values.size], means[values.size :]


def train_attention_model(
    encoded: DataFrame,
    vocabulary_size: int,
    config: AttentionConfig = AttentionConfig(),
    shard_tokens: int = 1 << 21,
) -> AttentionModel:
    """Train for one epoch using local updates and parameter averaging.

    `encoded` is the materialised output of `with_subword_ids` with a unique `row_id`. Rows are hash-partitioned into
    shards of about `shard_tokens` tokens. Each round uses several times as many new shards as the previous one, so
    replicas are warm-started and few rounds are needed. Empty input produces an untrained model with a roughly
    uniform token distribution.
    """
    context_counts = _count_contexts(encoded, vocabulary_size)
    model = AttentionModel(context_counts, config)
    n_shards = int(context_counts.sum(dtype=np.float64)) // shard_tokens + 1
    sharded = encoded.select(
        "ids", pmod(xxhash64("row_id"), lit(n_shards)).alias("shard")
    )
    start = 0
    while start < n_shards:
        end = max(1, start * _ROUND_GROWTH)
        _train_round(
            model,
            sharded.where(col("shard").between(start, end - 1)),
            _LATER_RATE if start else _FIRST_RATE,
        )
        start = end
    return model


def with_model_scores(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a `score` column, the log10 probability of the full text, to the output of `with_subword_ids`."""
    bc_model = broadcast_model(encoded.sparkSession, model)
    id_dtype = _id_dtype(model.boundary)

    def score(ids: pa.Array) -> list[np.ndarray]:
        return [bc_model.value.log10_probabilities(*unpack_binary(ids, id_dtype))]

    return with_arrow_columns(encoded, score, "score double", col("ids"))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    encoder: Encoder,
    config: AttentionConfig = AttentionConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row with the attention model and a unigram baseline.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`. A null or empty
    text is scored as just the end-of-text token, and long texts are not truncated. Each row is a separate example for
    training and scoring, even if its `doc_id` is null or duplicated. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    unigrams = count_unigrams(texts.where(~col("held_out")))
    encoded = with_subword_ids(unigrams.begin_scores(texts), encoder).drop("text")
    encoded = materialise(encoded.withColumn("row_id", monotonically_increasing_id()))
    model = train_attention_model(
        encoded.where(~col("held_out")), encoder.vocabulary_size, config
    )
    scores = with_model_scores(
        encoded.select("row_id", "doc_id", "held_out", "ids"), model
    )
    baseline = unigrams.finish_scores(encoded, "row_id")
    return scores.join(baseline, "row_id").select(
        "doc_id", "held_out", *baseline.drop("row_id").columns, "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and return the log probability of every document."""
    encoder = SpacedWordEncoder(tokenizer_file(VOCABULARY))
    return score_texts(read_documents(spark, data_dir), is_held_out(FOLDS), encoder)
