import zlib

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from getsuji.llm.byte_network import ByteNetwork
from getsuji.llm.language_id import (
    document_languages,
    identify_languages,
    filter_identified_languages,
    train_language_identifier,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    table,
)
from tests.llm.gradients import assert_gradients


def trained_identifier(spark):
    rows = [
        (generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "xx"), ("123", "xx"), (generate_text(1), None), *[rows[0]] * 100]
    return train_language_identifier(
        table(spark, rows, "text string, lang string"), steps=150
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(3, (2, 3, 5), 4)
    rng = np.random.default_rng(1)
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = rng.integers(3, size=6)
    assert_gradients(
        network.weights,
        lambda: -np.log(network.probabilities(windows)[range(6), labels]).mean(),
        lambda: network.gradients(windows, labels),
    )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    is_held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(is_held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = document_languages(spark, sample_dir).toArrow()
    assert_rows_equal(document_languages(spark, str(tmp_path)), result)
    joined_pdf = docs_pdf.merge(result.to_pandas())
    assert (
        joined_pdf.held_out.equals(is_held_out) and joined_pdf.score.between(0, 1).all()
    )
    assert (joined_pdf.lang == joined_pdf.lang_pred)[joined_pdf.held_out].mean() >= 0.98


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    mostly_german_text = (
        f"{generate_text(500, 2000)} {generate_text(501, 20_000, 'de')}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, mostly_german_text),
        (None, generate_text(502, 30, "es")),
        *[(51, generate_text(503))] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    identifier = trained_identifier(spark)
    predictions = identify_languages(docs_df, identifier).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert [row.lang_pred for row in predictions[-4:]] == ["de", "es", "en", "en"]
    assert (
        filter_identified_languages(docs_df, identifier, min_score=0).collect()
        == docs_df.collect()[4:]
    )


def test_prediction_ignores_ascii_case(spark):
    texts = [generate_text(600, 40, language) for language in SYLLABLES]
    docs_df = create_documents_df(
        spark, enumerate([*texts, *(text.encode().upper().decode() for text in texts)])
    )
    predictions = (
        identify_languages(docs_df, trained_identifier(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES] * 2
    assert np.allclose(*np.reshape([row.score for row in predictions], (2, -1)))


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", lit("en"))
    identifier = train_language_identifier(empty_df)
    assert identify_languages(empty_df, identifier).collect() == []
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), identifier)
        .first()
        .lang_pred
        == "und"
    )
