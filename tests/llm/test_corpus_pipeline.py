"""Test the pipeline on a synthetic corpus with one targeted case per stage."""

import pytest

from corpus_pipeline import STAGES, run
from getsuji.sources.scratch import materialise
from tests.llm.corpus import generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
FOOTER = generate_text(999, 8)
CLEAN_DOCS = {n: generate_text(n, 100, ["en", "de"][n % 2]) for n in range(80)} | {
    80: generate_text(80, 50_000)
}
LOW_QUALITY_DOCS = {
    n: generate_text(n).upper().replace(" ", "!! ") for n in range(100, 160, 2)
}
NO_LANGUAGE_DOCS = {200: None, 202: "", 204: "12 34 !"}
DOCS_WITH_FOOTER = {n: f"{generate_text(n, 100)}\n{FOOTER}" for n in (300, 302, 304)}
NEAR_DUPLICATE_DOCS = {400: CLEAN_DOCS[0], 402: f"{CLEAN_DOCS[2]} the end"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | NO_LANGUAGE_DOCS
        | DOCS_WITH_FOOTER
        | NEAR_DUPLICATE_DOCS
    )
    rows = [
        (doc_id, text, ["en", "de"][doc_id % 2], None) for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, generate_text(500, 100), None, None)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_removed in zip(
        STAGES, [NO_LANGUAGE_DOCS, LOW_QUALITY_DOCS, {}, NEAR_DUPLICATE_DOCS]
    ):
        output_df = materialise(stage(spark, docs_df, data_dir))
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        assert output_df.dtypes == docs_df.dtypes and input_ids - output_ids == set(
            expected_removed
        ), name
        docs_df = output_df
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert len(rows_by_id) == docs_df.count() and all(
        rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items()
    )
    assert [
        rows_by_id[doc_id].text.endswith(FOOTER) for doc_id in DOCS_WITH_FOOTER
    ] == [False, False, True]
    assert all(
        row.n_chars == len(row.text) and set(row[4:]) == {"extra"}
        for row in rows_by_id.values()
    )


def test_run_packs_exactly_the_retained_documents(spark, data_dir):
    packed_ids = [
        row.doc_id for row in run(spark, data_dir).where("piece = 0").collect()
    ]
    assert sorted(packed_ids, key=str) == sorted(
        [*CLEAN_DOCS, *DOCS_WITH_FOOTER, None], key=str
    )


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in STAGES:
        assert (
            stage(spark, table(spark, [], DOCUMENTS_SCHEMA), data_dir).collect() == []
        )
