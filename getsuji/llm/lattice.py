"""Subword segmentation using only relational operators: explode, join, group by and aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from getsuji import settings
from getsuji.llm.piece_table import EDGE_COLUMNS, PieceModel


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Explode words into one `edge` per in-vocabulary substring, plus one with a null piece per unknown character."""
    start = col("start")
    end = col("end")
    vocab = words.sparkSession.createDataFrame(model.pieces)
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - model.longest, lit(0)), end - 1))
        )
        .withColumn("substring", substring("word", start + 1, end - start))
    )
    # Pack each piece's fields into one struct so they are copied between operators without being unpacked.
    pieces = vocab.select(
        col("piece").alias("substring"),
        struct("id", "score", *EDGE_COLUMNS).alias("piece"),
    )
    edges = substrings.join(broadcast(pieces), "substring", "left").where(
        isnotnull("piece") | (end - start == 1)
    )
    return edges.select(*words.columns, struct("end", "start", "piece").alias("edge"))


def _viterbi(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the token ids on the best path through a word's lattice. `edges` must be sorted by end, then start.

    The accumulator holds the `best` path to each position so far, and the `merges` that could cross the end of such a
    path. Each merge is a position and a range of head indices; no path may continue from that position with a piece
    whose head is in that range.
    """

    def build_path(score: Column, tail: Column, ids: Column) -> Column:
        return struct(score.alias("score"), tail.alias("tail"), ids.alias("ids"))

    def build_state(best_paths: Column, merges: Column) -> Column:
        return struct(best_paths.alias("best"), merges.alias("merges"))

    def get_token_ids(edge: Column) -> Column:
        hex_bytes = regexp_extract_all(
            F.hex(substring(word, edge["end"], 1)), lit(".."), 0
        )
        byte_fallback_ids = transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
        )
        return when(edge["piece"].isNotNull(), array(edge["piece"]["id"])).otherwise(
            byte_fallback_ids
        )

    def relax_edge(acc: Column, edge: Column) -> Column:
        best_paths = acc["best"]
        merges = acc["merges"]
        piece = edge["piece"]

        def blocks_edge(merge: Column) -> Column:
            return (merge[0] == edge["start"]) & piece["head"].between(
                merge[1], merge[2]
            )

        prev_path = best_paths[edge["start"]]
        merge_position = edge["start"] + piece["joint"]
        score = prev_path["score"] + coalesce(piece["score"], lit(model.unknown_score))
        extended_path = build_path(
            score, piece["tail"], concat(prev_path["ids"], get_token_ids(edge))
        )
        is_rejected = (score <= get(best_paths, edge["end"])["score"]) | exists(
            merges, blocks_edge
        )
        may_cross = (piece["joint"] > 0) & best_paths[merge_position]["tail"].between(
            piece["tail_low"], piece["tail_high"]
        )
        merge = array(merge_position, piece["head_low"], piece["head_high"])
        return build_state(
            when(is_rejected, best_paths).otherwise(
                concat(F.slice(best_paths, 1, edge["end"]), array(extended_path))
            ),
            when(may_cross, concat(array(merge), merges)).otherwise(merges),
        )

    empty_path = build_path(lit(0.0), lit(0), array().cast("array<int>"))
    initial_state = build_state(array(empty_path), array().cast("array<array<int>>"))
    return aggregate(
        edges, initial_state, relax_edge, lambda acc: element_at(acc["best"], -1)["ids"]
    )


def repartition_by_word(df: DataFrame) -> DataFrame:
    """Repartition by `word` across all tasks, so that grouping by word needs no further shuffle."""
    # Use extra partitions: a word's edges are many times larger than the word and are grouped in memory.
    return df.repartition(2 * settings.shuffle_partitions(df.sparkSession), "word")


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the distinct rows with a non-empty `word`, adding its token `ids`. Ties favour the longer last piece.

    If the input is already partitioned by word, edges are grouped in the task that builds them and are never shuffled.
    """
    lattices = (
        _build_lattice_edges(words, model)
        .groupBy(words.columns)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    return lattices.select(
        *words.columns, _viterbi(col("word"), col("edges"), model).alias("ids")
    )
