"""A word-level unigram model with add-one smoothing, used as a baseline for language model scores.

Tokens are 64-bit hashes of the ASCII-lowercased words, plus one end-of-sequence (EOS) token per text. Counts cover the
whole training set. Counts of the most frequent words are broadcast, so the join for the remaining ones has no hot keys.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10

from getsuji.llm.arrays import (
    Blocks,
    map_blocks,
    lengths_to_offsets,
    run_sums,
    broadcast_model,
    text_or_empty,
    with_arrow_columns,
)
from getsuji.llm.words import split_words
from getsuji.sources.scratch import materialise

_EOS_TOKEN = 0
_BLOCKS_PER_COUNT = 32
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_frequent long, frequent_score double, other_tokens array<long>"
)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _EOS_TOKEN
    ), lengths_to_offsets(np.diff(words.offsets) + 1)


@dataclass(frozen=True)
class UnigramCounts:
    """Materialised `token` and `count` rows for the training set, with the total and distinct token counts."""

    counts: DataFrame
    total: int
    distinct: int

    def begin_scores(
        self, docs: DataFrame, max_frequent_words: int = 1 << 19
    ) -> DataFrame:
        """Add each document's partial score from the most frequent words, and an array of its remaining tokens."""
        frequent = self.counts.where(
            col("count") > self._least_count(max_frequent_words)
        ).toArrow()
        frequent_log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)
        model = broadcast_model(
            docs.sparkSession,
            (pd.Index(frequent["token"].to_numpy()), frequent_log_counts),
        )

        def score_frequent_tokens(texts: pa.Array) -> tuple:
            (tokens, offsets), (vocabulary, log_counts) = _tokenize(texts), model.value
            indices = vocabulary.get_indexer(tokens)
            n_other = run_sums(indices < 0, offsets)
            other_tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(n_other), tokens[indices < 0]
            )
            return (
                np.diff(offsets),
                np.diff(offsets) - n_other,
                run_sums(log_counts[indices], offsets),
                other_tokens,
            )

        return with_arrow_columns(
            docs, score_frequent_tokens, _PARTIAL_SCORE_SCHEMA, text_or_empty()
        )

    def finish_scores(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Return `n_tokens`, `n_known`, `train_tokens` and `base_score` for each `key`.

        `partial_scores` must be the materialised output of `begin_scores`, and `key` must be unique in it.
        """
        matched = partial_scores.select(
            key, explode("other_tokens").alias("token")
        ).join(self.counts, "token")
        sums = matched.groupBy(key).agg(
            count("*").alias("n"), F.sum(log10(col("count") + 1)).alias("logs")
        )
        log_count_sum = col("frequent_score") + coalesce("logs", lit(0.0))
        return (
            partial_scores.select(key, "n_tokens", "n_frequent", "frequent_score")
            .join(sums, key, "left")
            .select(
                key,
                "n_tokens",
                (col("n_frequent") + coalesce("n", lit(0))).alias("n_known"),
                lit(self.total).cast("long").alias("train_tokens"),
                (
                    log_count_sum
                    - col("n_tokens") * float(np.log10(self.total + self.distinct + 1))
                ).alias("base_score"),
            )
        )

    def _least_count(self, max_words: int) -> int:
        """Return a count threshold that at most `max_words` words exceed.

        The histogram is safe to collect, because N tokens have fewer than sqrt(2N) distinct counts.
        """
        histogram = (
            self.counts.groupBy("count").agg(count("*").alias("words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        excluded_counts = histogram["count"].to_numpy()[
            histogram["words"].to_numpy().cumsum() > max_words
        ]
        return int(excluded_counts.max(initial=0))


def count_unigrams(docs: DataFrame) -> UnigramCounts:
    """Count tokens across all rows. Null text is treated as empty, so it contributes only an EOS token."""

    def count_tokens(blocks: Blocks) -> Blocks:
        while tokens := [
            _tokenize(block["text"])[0] for block in islice(blocks, _BLOCKS_PER_COUNT)
        ]:
            yield pa.record_batch(
                list(np.unique(np.concatenate(tokens), return_counts=True)),
                ["token", "count"],
            )

    partial_counts = map_blocks(
        docs.select(text_or_empty().alias("text")),
        count_tokens,
        "token long, count long",
    )
    counts = materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = counts.agg(F.sum("count"), count("*")).first()
    return UnigramCounts(counts, total or 0, distinct)
