"""Corpus pipeline: language ID, quality filtering, line deduplication, near deduplication and sequence packing.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns, regardless of column names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from getsuji.llm import language_id, quality
from getsuji.llm.line_dedup import drop_shared_lines, build_line_index
from getsuji.llm.near_dedup import drop_near_duplicates
from getsuji.llm.packing import VOCABULARY, split_into_pieces, pack_pieces
from getsuji.llm.subwords import SubwordEncoder
from getsuji.llm.tables import is_held_out, read_table, tokenizer_file
from getsuji.operators.partitions import repartition_small_scan
from getsuji.sources.scratch import scratch_path, temporary_scratch

NEAR_DUPLICATE_PERCENT = 80


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a language in `lang`."""
    identifier = language_id.train_language_identifier(
        docs.where(~is_held_out(language_id.FOLDS))
    )
    return language_id.filter_identified_languages(
        repartition_small_scan(docs), identifier
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using a classifier trained on `labels`. Without labels, keep all rows."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(quality.FOLDS))
    return quality.filter_by_quality(
        repartition_small_scan(docs), quality.train_quality_classifier(docs, labels)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more documents and update `n_chars`. Keeps all rows; null text becomes empty."""
    nested_df = repartition_small_scan(docs).select(
        struct("*").alias("row"), "doc_id", "text"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        drop_shared_lines(nested_df, build_line_index(nested_df))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, per near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(repartition_small_scan(docs), NEAR_DUPLICATE_PERCENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and sequence position. Null text yields one token."""
    pieces = split_into_pieces(
        repartition_small_scan(docs), SubwordEncoder(tokenizer_file(VOCABULARY))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in shared scratch storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
