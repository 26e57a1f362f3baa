import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from getsuji.llm.latent import count_terms
from getsuji.llm.quality import (
    filter_by_quality,
    quality_scores,
    score_quality,
    train_quality_classifier,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed, num_words=80):
    """Generate synthetic low-quality text for tests."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def train_voters(spark, **options):
    docs = create_documents_df(
        spark,
        [
            (n, generate_low_quality_text(n) if n % 3 == 0 else generate_text(n))
            for n in range(90)
        ]
        + [(1, generate_text(1))],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    return train_quality_classifier(
        docs, table(spark, labels, LABELS_SCHEMA), **options
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.assign(quality=labels.quality.mask(is_held_out, 0)).to_parquet(
        tmp_path / "labels.parquet"
    )
    result = quality_scores(spark, sample_dir).toArrow()
    assert_rows_equal(quality_scores(spark, str(tmp_path)), result)
    joined = labels.merge(result.to_pandas())
    assert result.num_rows == len(docs) and joined.held_out.equals(is_held_out)
    assert (joined.quality == joined.predicted)[joined.held_out].groupby(
        joined.quality
    ).mean().min() >= 0.9


def test_blockwise_knn_scores_match_brute_force(spark):
    classifier = train_voters(spark, max_examples=50, neighbours=25)
    texts = pa.array(
        [
            f"{generate_text(seed, 100 - seed)} {generate_low_quality_text(seed, seed)}"
            for seed in range(100)
        ]
    )
    expected = []
    for embedding in classifier.space.embed(count_terms(texts)):
        similarities, labels = np.transpose(
            sorted(zip(classifier.vectors @ embedding, classifier.labels))[-25:]
        )
        expected.append(np.average(labels, weights=np.maximum(similarities, 0)))
    assert len(classifier.labels) == 50 and classifier.score(texts) == pytest.approx(
        expected, abs=1e-5
    )


def test_scores_full_text_and_handles_edge_case_rows(spark):
    mostly_low_quality = (
        f"{generate_text(500, 2000)} {generate_low_quality_text(501, 20_000)}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, mostly_low_quality),
        (None, generate_low_quality_text(502)),
        *[(51, generate_text(503))] * 2,
    ]
    docs = create_documents_df(spark, rows)
    classifier = train_voters(spark)
    scores = [row.score for row in score_quality(docs, classifier).collect()]
    assert len(classifier.labels) == 90 and all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0, 0, 0] and scores[-4:] == [0, 0, 1, 1]
    assert filter_by_quality(docs, classifier).collect() == [
        row for row, score in zip(docs.collect(), scores) if score >= 0.7
    ]


def test_score_includes_all_tied_neighbours(spark):
    docs = create_documents_df(spark, [(n, generate_text(1)) for n in range(4)])
    classifier = train_quality_classifier(
        docs,
        table(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA),
        neighbours=1,
    )
    assert score_quality(docs, classifier).first().score == pytest.approx(0.75)


def test_empty_tables(spark):
    empty_docs = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "text")])
    classifier = train_quality_classifier(empty_docs, table(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_docs, classifier).collect() == []
    assert (
        score_quality(docs, classifier).first().score == 0
        and filter_by_quality(docs, classifier).count() == 1
    )
