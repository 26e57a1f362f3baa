"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from getsuji.llm.arrays import (
    pack_binary,
    broadcast_model,
    text_or_empty,
    unpack_binary,
    with_arrow_columns,
)
from getsuji.llm.latent import NUM_TERMS, LatentSpace, count_terms, fit_latent_space
from getsuji.llm.tables import bounded_sample, is_held_out, read_documents, read_table
from getsuji.sources.scratch import materialise

FOLDS = 4
MIN_QUALITY_SCORE = 0.7
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class KnnQualityClassifier:
    """A k-NN classifier over the unit vectors and labels of training documents, with k = `neighbours`."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        embeddings = self.space.embed(count_terms(texts))
        scores = np.zeros(len(texts))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(embeddings) if k else 0, _BLOCK_ROWS):
            cosines = embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(cosines, -k, axis=1)[:, -k] - 1e-6, 1e-6
            )
            text_idx, train_idx = np.divmod(
                np.flatnonzero(cosines >= thresholds[:, None]), len(self.labels)
            )
            weights = cosines[text_idx, train_idx]
            positive, total = (
                np.bincount(text_idx, w, len(cosines))
                for w in (weights * self.labels[train_idx], weights)
            )
            np.divide(
                positive, total, scores[start : start + _BLOCK_ROWS], where=total > 0
            )
        return scores


def _packed_term_counts(texts: pa.Array) -> list[pa.Array]:
    return [
        pack_binary(count_terms(texts).ravel(), NUM_TERMS * np.arange(len(texts) + 1))
    ]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
) -> KnnQualityClassifier:
    """Train a classifier on at most `max_examples` documents that have a `quality` of 0 or 1 in `labels`.

    Other label values and labels with no matching document are ignored. Multiple labels for a document are averaged,
    and examples are deduplicated by `doc_id`. `max_examples` bounds the data that is collected and later broadcast.
    """
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = materialise(doc_labels.join(docs.select("doc_id"), "doc_id", "semi"))
    sampled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(doc_labels, max_examples, "doc_id")), "doc_id"
    )
    features = with_arrow_columns(
        sampled, _packed_term_counts, "terms binary", text_or_empty()
    )
    examples = (
        features.groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = unpack_binary(examples["terms"].combine_chunks(), np.float32)[0].reshape(
        -1, NUM_TERMS
    )
    space = fit_latent_space(counts, dimensions)
    return KnnQualityClassifier(
        space, space.embed(counts), examples["label"].to_numpy(), neighbours
    )


def score_quality(docs: DataFrame, model: KnnQualityClassifier) -> DataFrame:
    """Add a `score` from 0 to 1, using exact cosine similarity between the full text and every training example.

    All examples tied with the k-th nearest neighbour are included. The score is 0 for null or empty text, for text
    with no similar example, and for all rows if the model has no examples. Rows are scored independently, including
    duplicates. Empty input yields an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        lambda texts: [model_bc.value.score(texts)],
        "score double",
        text_or_empty(),
    )


def filter_by_quality(
    docs: DataFrame, model: KnnQualityClassifier, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. All rows pass if the model has no training examples."""
    if not len(model.labels):
        return docs
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") >= min_score).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on three quarters of the labels and score every document."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(FOLDS))
    model = train_quality_classifier(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = score_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        is_held_out(FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
