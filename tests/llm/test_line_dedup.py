import numpy as np
import pytest
from pyspark.sql.functions import sha2

from getsuji.llm.line_dedup import (
    drop_shared_lines,
    build_line_index,
    shared_line_removal,
)
from getsuji.llm.perfect_hash import build_perfect_hash
from getsuji.llm.tables import read_documents
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

BANNER = "Subscribe to our letter"


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(keys + 1).max(initial=-1) < max(size, 1)
    assert 8 * (perfect_hash.words.nbytes + perfect_hash.ranks.nbytes) < 6 * size + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_perfect_hash(np.ones((2, 2), np.uint64))


def test_shared_line_removal_matches_reference_on_sample_data(spark, sample_dir):
    expected = run_reference_query(
        "shared_line_removal", read_documents(spark, sample_dir)
    )
    assert_rows_equal(shared_line_removal(spark, sample_dir), expected)


def test_keeps_all_copies_in_max_doc_id_without_shuffling_documents(spark):
    rows = [
        (1, f"a\n {BANNER.upper()}\r\nb"),
        (2, f"{BANNER}\n{BANNER}"),
        (3, f"{BANNER}\n\n{BANNER}"),
        (4, None),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = drop_shared_lines(docs_df, build_line_index(docs_df))
    expected = [(1, "a\nb", 3, 1), (2, "", 2, 2), (3, rows[2][1], 3, 0), (4, "", 1, 0)]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert "Exchange" not in get_physical_plan(
        cleaned_df
    ) and "Join" not in get_physical_plan(cleaned_df)


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_both_lookup_strategies_match_reference_on_edge_cases(request, session):
    lines = [
        BANNER,
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "y" * 100_000,
        *(generate_text(seed, 8) for seed in range(25)),
    ]
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, "\n".join(lines[i] for i in rng.integers(len(lines), size=4)))
        for doc_id in range(30)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 30),
        (None, BANNER),
        *[(50, "only in one repeated row")] * 3,
        rows[3],
    ]
    rows += [(60 + i, "\n".join(lines[:5])) for i in range(3)]
    docs_df = create_documents_df(request.getfixturevalue(session), rows)
    index = build_line_index(docs_df, shard_keys=2)
    cleaned_df = drop_shared_lines(docs_df, index)
    assert index.n_shards > 5
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    result_df = cleaned_df.where("row = 'extra' and lost = 'extra'").select(
        "doc_id", "n_lines", "n_dropped", "text"
    )
    result_df = result_df.withColumn("kept_sha256", sha2("text", 256)).drop("text")
    assert_rows_equal(result_df, run_reference_query("shared_line_removal", docs_df))


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_empty_table(request, session):
    docs_df = create_documents_df(request.getfixturevalue(session), [])
    assert drop_shared_lines(docs_df, build_line_index(docs_df)).collect() == []
