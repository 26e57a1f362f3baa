import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from getsuji.llm import lm_scoring
from getsuji.llm.arrays import lengths_to_offsets
from getsuji.llm.attention import AttentionModel, AttentionConfig
from getsuji.llm.subwords import SpacedWordEncoder
from getsuji.llm.tables import read_documents, tokenizer_file
from getsuji.llm.unigrams import count_unigrams
from getsuji.sources.scratch import materialise
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)
from tests.llm.gradients import assert_gradients

SMALL_SHAPE = AttentionConfig(
    stride=4,
    overlap=2,
    dimensions=6,
    hidden=5,
    classes=4,
    own_embeddings=10,
    batch_windows=3,
)


def small_model():
    return AttentionModel(
        np.random.default_rng(0).integers(9, size=(21, 5)).astype(np.float32),
        SMALL_SHAPE,
    )


def encoder():
    return SpacedWordEncoder(tokenizer_file(lm_scoring.VOCABULARY))


def compute_unigram_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, is_held_out(doc_id), [*tokenize_words(text), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_subword_encoding_round_trips_all_words():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1),
        " a\u00a0b \n c'd ",
    ]
    word_encoder = encoder()
    (ids, offsets), id_to_token = word_encoder.encode(pa.array(texts)), {
        rank: token for token, rank in word_encoder.ranks.items()
    }
    decoded = [
        b"".join(map(id_to_token.get, token_ids))
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert decoded == [
        b"".join(b" " + word for word in text.encode().split()) for text in texts
    ]


def test_gradients_match_finite_differences():
    model = small_model()
    tokens, is_target, _ = model.windows(
        np.random.default_rng(1).integers(20, size=30), np.array([0, 9, 30])
    )
    assert_gradients(
        model.weights,
        lambda: -model.token_log_probabilities(tokens)[is_target].sum(),
        lambda: model.gradients(tokens, is_target),
    )


def test_windows_overlap_within_a_text_and_score_each_token_once():
    model = small_model()
    sequences = [[], [1], [2, 3, 4], list(range(5, 18)), []]
    tokens, is_target, window_offsets = model.windows(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert tokens[:, -4:][is_target].tolist() == [
        token for sequence in sequences for token in [*sequence, 20]
    ]
    assert tokens[window_offsets[3] :][:2].tolist() == [
        [20, 20, 20, 5, 6, 7, 8],
        [6, 7, 8, 9, 10, 11, 12],
    ]


def test_probabilities_sum_to_one_and_are_causal():
    tokens = np.tile(np.arange(7), (21, 1))
    tokens[:, 4] = np.arange(21)
    prev_log_probs, varied_log_probs, next_log_probs, _ = (
        small_model().token_log_probabilities(tokens).T
    )
    assert np.exp(varied_log_probs).sum() == pytest.approx(1) and np.ptp(
        prev_log_probs
    ) < 1e-6 < np.ptp(next_log_probs)


def test_unigram_scores_match_brute_force_on_sample_data(spark, sample_dir):
    result = lm_scoring.language_model_scores(spark, sample_dir).toArrow()
    docs_df = read_documents(spark, sample_dir)
    expected = compute_unigram_scores(
        docs_df.collect(), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows_equal(result.drop_columns("score"), expected)
    assert np.corrcoef(result["score"], result["base_score"])[0, 1] > 0.9


def test_averaged_replicas_generalize_word_order_to_unseen_texts(spark):
    words = "one two three four five six seven eight nine ten".split()
    rng = random.Random(0)
    ordered_texts = [
        " ".join((words * 30)[rng.randrange(10) :][: 100 + i]) for i in range(150)
    ]
    shuffled_text = " ".join(rng.sample(ordered_texts[0].split(), 100))
    docs_df = create_documents_df(
        spark, enumerate([shuffled_text, *ordered_texts])
    ).withColumn("row_id", col("doc_id"))
    encoded_df = materialise(lm_scoring.with_subword_ids(docs_df, encoder()))
    config = AttentionConfig(batch_windows=4)
    vocabulary_size = encoder().vocabulary_size
    model = lm_scoring.train_attention_model(
        encoded_df.where("doc_id > 1"), vocabulary_size, config, shard_tokens=3000
    )
    scores = dict(
        lm_scoring.with_model_scores(encoded_df, model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] < -100 and -10 < scores[1] < 0


@pytest.mark.parametrize("frequent_words", [0, 10])
def test_unigram_scores_do_not_depend_on_which_words_are_broadcast(
    cramped_spark, frequent_words
):
    rows = [(seed, generate_text(seed)) for seed in range(20)]
    docs_df = create_documents_df(cramped_spark, rows)
    unigrams = count_unigrams(docs_df.where("doc_id >= 5"))
    scores_df = unigrams.finish_scores(
        materialise(unigrams.begin_scores(docs_df, frequent_words)), "doc_id"
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *rest)
            for doc_id, _, *rest in compute_unigram_scores(
                rows, lambda doc_id: doc_id < 5
            )
        ],
    )


@pytest.mark.parametrize("held_out", [(1, 5), range(100)])
def test_edge_case_scores_are_finite_even_without_training_data(spark, held_out):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(1))] * 2,
        *[(None, generate_text(2))] * (50 not in held_out),
    ]
    result = lm_scoring.score_texts(
        create_documents_df(spark, rows), col("doc_id").isin(*held_out), encoder()
    ).toArrow()
    assert_rows_equal(
        result.drop_columns("score"),
        compute_unigram_scores(rows, lambda doc_id: doc_id in held_out),
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_empty_table(spark):
    assert (
        lm_scoring.score_texts(
            create_documents_df(spark, []), lit(False), encoder()
        ).collect()
        == []
    )
