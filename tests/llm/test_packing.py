import math
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from getsuji.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
    packed_pieces,
)
from getsuji.llm.subwords import SubwordEncoder
from getsuji.llm.tables import read_documents, tokenizer_file
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table


@cache
def encoder_and_library(name=VOCABULARY):
    return SubwordEncoder(
        tokenizer_file(name), remembered_words=16
    ), Tokenizer.from_file(str(tokenizer_file(name)))


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [
                *encoder_and_library()[1]
                .encode(text or "", add_special_tokens=False)
                .ids,
                1,
            ],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def count_gapless_sequences(packed, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("ab É's\t\n\x1c\x85 ́Σ.") | st.just("a<|endoftext|> b"),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(name, texts):
    encoder, reference = encoder_and_library(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_swapping_smallest_piece_for_two_reduces_sequence_count():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[piece] for piece in sequence] for sequence in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_packs_each_piece_once_and_leaves_no_mergeable_sequences(lengths):
    sequences = best_two_fit(lengths, 30)
    sizes = sorted(sum(lengths[piece] for piece in sequence) for sequence in sequences)
    assert sorted(piece for sequence in sequences for piece in sequence) == list(
        range(len(lengths))
    )
    assert all(size <= 30 for size in sizes) and (
        len(sizes) < 2 or sizes[0] + sizes[1] > 30
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        best_two_fit([3, length], 10)


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, sample_dir):
    packed = packed_pieces(spark, sample_dir)
    pieces = list(expected_pieces(read_documents(spark, sample_dir).collect(), 4096))
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces],
    )
    assert count_gapless_sequences(packed, 4096) == math.ceil(
        sum(piece[3] for piece in pieces) / 4096
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_packs_edge_case_rows_losslessly_across_groups(request, session):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]),
        (None, generate_text(1)),
        *[(50, generate_text(2))] * 40,
    ]
    docs = create_documents_df(request.getfixturevalue(session), rows)
    packed = pack_pieces(
        split_into_pieces(docs, SubwordEncoder(tokenizer_file(VOCABULARY)), 64),
        64,
        group_pieces=300,
    )
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected_pieces(rows, 64))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(packed, 64)
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)


def test_packing_preserves_extra_columns(spark):
    packed = pack_pieces(table(spark, [(3, 7), (4, 8)], "length long, number long"), 10)
    assert_rows_equal(
        packed.select("length", "number", "row", "offset"),
        [(3, 7, "extra", 4), (4, 8, "extra", 0)],
    )


def test_empty_table(spark):
    pieces = split_into_pieces(
        create_documents_df(spark, []), SubwordEncoder(tokenizer_file(VOCABULARY))
    )
    assert pack_pieces(pieces).collect() == []
