import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from getsuji.llm.lattice import repartition_by_word, segment_words
from getsuji.llm.long_runs import RunSegmenter
from getsuji.llm.piece_table import load_piece_model
from getsuji.llm.sentence_pieces import (
    MODEL_FILE,
    decode_ids,
    encode_texts,
    piece_encodings,
)
from getsuji.llm.tables import read_documents, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    table,
)


@cache
def model_and_library(path=None):
    path = path or tokenizer_file(MODEL_FILE)
    return load_piece_model(path), SentencePieceProcessor(model_file=str(path))


def generate_edge_case_texts():
    rng = random.Random(0)
    alphabets = [
        "ab ",
        "aeinst",
        " \t\n-=",
        "0123.,",
        "日本語のテキスト🙂𠮷é ",
        "theorandings ",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
        for alphabet in alphabets * 40
    ]
    runs = [f"a{char * count}b" for char in " -*l" for count in range(1, 50)]
    return [
        *random_texts,
        *runs,
        " lead",
        "trail ",
        "<s> <0x41> </s>",
        *(generate_text(n, 50, "de") for n in range(20)),
    ]


def write_modified_model(output_dir, modify):
    proto = ModelProto.FromString(tokenizer_file(MODEL_FILE).read_bytes())
    modify(proto)
    (output_dir / "changed.model").write_bytes(proto.SerializeToString())
    return output_dir / "changed.model"


def as_unigram(proto):
    proto.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(1)
    for piece in proto.pieces:
        piece.score = -rng.randint(8, 96) / 8


def test_sample_encodings_match_sentencepiece_and_round_trip(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).collect())
    reference = model_and_library()[1]
    rows = piece_encodings(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.round_trip and row.ids == reference.encode(texts[row.doc_id])
        for row in rows
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_ids_do_not_depend_on_which_words_are_broadcast(spark, common_words):
    (model, reference), texts = model_and_library(), generate_edge_case_texts()
    encoded = encode_texts(
        create_documents_df(spark, enumerate(texts)),
        model,
        common_words=common_words,
        bucket_bytes=2000,
    )
    assert dict(encoded.where("round_trip").select("doc_id", "ids").collect()) == dict(
        enumerate(reference.encode(texts))
    )


def test_long_runs_without_split_points_match_sentencepiece(spark):
    (model, reference), rng = model_and_library(), random.Random(2)
    texts = [
        f"a {char * count} b {char * 700}"
        for char in " -lя"
        for count in (255, 510, 511, 512, 513, 3001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "aeinst", "-=")
    ]
    encoded = encode_texts(create_documents_df(spark, enumerate(texts)), model)
    assert dict(encoded.where("round_trip").select("doc_id", "ids").collect()) == dict(
        enumerate(reference.encode(texts))
    )


@pytest.mark.parametrize("change", [None, as_unigram])
def test_run_segmenter_matches_lattice_segmentation(spark, tmp_path, change):
    model = model_and_library(change and write_modified_model(tmp_path, change))[0]
    words = spark.createDataFrame(
        sorted(set(generate_edge_case_texts())), "string"
    ).toDF("word")
    segmenter = RunSegmenter(model)
    assert all(
        segmenter.segment(word).tolist() == ids
        for word, ids in segment_words(words, model).collect()
    )


def test_unigram_model_selects_best_scoring_path(spark, tmp_path):
    (model, reference), texts = (
        model_and_library(write_modified_model(tmp_path, as_unigram)),
        generate_edge_case_texts(),
    )
    for doc_id, ids, _ in encode_texts(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert reference.decode(ids) == reference.decode(
            reference.encode(texts[doc_id])
        )
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(texts[doc_id]))
        )


def test_edge_case_rows_round_trip(spark):
    model = model_and_library()[0]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ää" * 700]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    decoded = decode_ids(
        encode_texts(create_documents_df(spark, rows), model), model
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in decoded), key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )
    assert [row.ids for row in decoded if not row.text] == [[], []]


def test_flags_text_that_does_not_round_trip(spark):
    encoded = encode_texts(
        create_documents_df(spark, [(1, "a b"), (2, "a\u2581b")]),
        model_and_library()[0],
    )
    assert dict(encoded.select("doc_id", "round_trip").collect()) == {1: True, 2: False}


def test_decoding_handles_null_special_and_invalid_ids(spark):
    model, reference = model_and_library()
    id_lists = [
        None,
        [],
        [1, *reference.encode("hi"), 2],
        [None, -5, 99_999],
        [reference.piece_to_id("<0xFF>")],
    ]
    decoded = decode_ids(
        table(spark, list(enumerate(id_lists)), "n int, ids array<int>"), model
    )
    assert [row.text for row in decoded.orderBy("n").collect()] == [
        "",
        "",
        "hi",
        "�" * 3,
        "�",
    ]


def test_lattice_segmentation_runs_in_jvm_with_one_shuffle(spark):
    words = repartition_by_word(spark.range(9).selectExpr("string(id) AS word"))
    plan = get_physical_plan(segment_words(words, model_and_library()[0]))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "InArrow" not in plan
    )


def test_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="normalisation"):
        load_piece_model(
            write_modified_model(tmp_path, lambda proto: proto.normalizer_spec.Clear())
        )


def test_empty_table(spark):
    model = model_and_library()[0]
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), model), model).collect()
        == []
    )
