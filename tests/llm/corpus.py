"""Helpers for building small synthetic test corpora, including edge-case rows."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from getsuji.definitions import build_sql_definition

SYLLABLES = {
    "en": "th he in er an re on at en nd wh ing".split(),
    "de": "sch ung keit ü ö ein ge ich ber tz pf".split(),
    "es": "ción ñ os ar ue mente ado ll í ja".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !?",
    "a",
    "É é 日本語 🙂\x00",
    "x" * 5000,
    "many words " * 60_000,
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row score length word digest count kept n_lines ids label lost id bucket offset component_id a.b".split()


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    """Generate sentences of random pseudo-words from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in words
    ).capitalize()


def tokenize_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a test DataFrame from `(doc_id, text)` rows."""
    return table(spark, list(rows), "doc_id long, text string")


def run_reference_query(query_name: str, docs_df: DataFrame) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the given documents."""
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
