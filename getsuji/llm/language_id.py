"""Language identification with a byte-level CNN applied to fixed-length windows of each text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    length,
    lit,
    struct,
    substring,
    when,
)

from getsuji.llm.arrays import (
    extract_windows,
    lengths_to_offsets,
    run_sums,
    run_indices,
    text_or_empty,
    unpack_binary,
    with_arrow_columns,
)
from getsuji.llm.byte_network import ByteNetwork
from getsuji.llm.tables import uniform_hash, is_held_out, read_documents, read_table

UNDETERMINED = "und"
FOLDS = 4
_LETTER = r"\p{L}"
_PADDING = ord(" ")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _input_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Build the network's input windows. A-Z are lower-cased because all-caps texts are too rare to learn separately."""
    return extract_windows(_LOWER_CASE.take(data), starts, ends, width, _PADDING)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network, the language label of each class, and the window size in bytes."""

    network: ByteNetwork
    languages: list[str]
    window_bytes: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, as a length-weighted average over windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        # Overlap the windows just enough for the widest filter to cover every byte n-gram.
        stride, (data, offsets) = (
            self.window_bytes - self.network.reach + 1,
            unpack_binary(texts),
        )
        window_counts = -(-np.diff(offsets) // stride)
        text_idx, window_idx = run_indices(window_counts)
        starts = offsets[text_idx] + window_idx * stride
        ends = offsets[text_idx + 1]
        window_probs = self.network.probabilities(
            _input_windows(data, starts, ends, self.window_bytes)
        )
        scores = run_sums(
            window_probs * np.minimum(ends - starts, stride)[:, None],
            lengths_to_offsets(window_counts),
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return languages, np.divide(
            scores.max(axis=1),
            scores.sum(axis=1),
            np.zeros(len(texts)),
            where=has_letter,
        )


def _sample_training_windows(
    docs: DataFrame, max_examples: int, window_bytes: int
) -> pa.Table:
    """Sample one random `window` from each of at most `max_examples` texts, with an equal quota per `lang`."""
    labelled = docs.select("lang", "text").where(col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(max_examples + 1).toArrow()
    if lang_counts.num_rows > max_examples:
        raise ValueError(f"{max_examples} examples cannot cover all values of lang")
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    is_sampled = (
        uniform_hash("text") * col("count") * lang_counts.num_rows < max_examples
    )
    sampled = with_counts.where(when(is_sampled, col("text").rlike(_LETTER)))
    content = col("text").cast("binary")
    window_idx = floor(
        uniform_hash("text", lit("window")) * length(content) / window_bytes
    ).cast("int")
    windows = sampled.select(
        "lang",
        substring(content, window_idx * window_bytes + 1, window_bytes).alias("window"),
    )
    return (
        windows.distinct()
        .orderBy(uniform_hash("lang", "window"))
        .limit(max_examples)
        .toArrow()
    )


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = 32_768,
    window_bytes: int = 128,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageIdentifier:
    """Train a language identifier on the `text` and `lang` of at most `max_examples` documents.

    Rows with a null `lang` or no letters are skipped, and duplicates count once. The model does not depend on
    row order or partitioning. With no training examples, it predicts `und` for every text.
    """
    examples = _sample_training_windows(docs, max_examples, window_bytes)
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), str), return_inverse=True
    )
    network = ByteNetwork(len(languages), widths, filters_per_width)
    if examples.num_rows:
        data, offsets = unpack_binary(examples["window"].combine_chunks())
        network.fit(
            _input_windows(data, offsets[:-1], offsets[1:], window_bytes), labels, steps
        )
    return LanguageIdentifier(network, languages.tolist(), window_bytes)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to `docs`, both computed from the full text only.

    A text that is null, empty or has no letters gets `und` and 0. Ties are broken alphabetically by language.
    Every row is scored independently, including duplicates, and empty input returns an empty result.
    """
    return with_arrow_columns(
        docs, identifier.predict, "lang_pred string, score double", text_or_empty()
    )


def filter_identified_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.65
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), identifier
    )
    return predictions.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language of every document."""
    identifier = train_language_identifier(
        read_table(spark, data_dir, "documents").where(~is_held_out(FOLDS))
    )
    predictions = identify_languages(read_documents(spark, data_dir), identifier)
    return predictions.select(
        "doc_id", is_held_out(FOLDS).alias("held_out"), "lang_pred", "score"
    )
