import pytest

from getsuji.llm.exact_dedup import (
    _find_candidate_groups,
    exact_duplicates,
    find_exact_duplicates,
)
from getsuji.llm.tables import read_documents
from tests.comparison import assert_rows_equal
from tests.llm.corpus import run_reference_query, create_documents_df

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_exact_duplicates_match_reference_on_sample_data(spark, sample_dir):
    expected = run_reference_query(
        "exact_duplicates", read_documents(spark, sample_dir)
    )
    assert_rows_equal(exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("session", "bitmap_words"), [("spark", 1 << 20), ("cramped_spark", 1)]
)
def test_distinguishes_texts_at_each_stage_and_handles_edge_cases(
    request, session, bitmap_words
):
    long_prefix = "x" * 1_000_000
    rows = [
        (1, "ab"),
        (2, "ab"),
        (3, "aB"),
        (4, "ab "),
        (5, long_prefix + "a"),
        (6, long_prefix + "b"),
        (7, long_prefix + "a"),
    ]
    rows += [
        (8, None),
        (9, ""),
        (2, "ab"),
        (None, "ab"),
        (None, "alone"),
        (3, "same id"),
    ]
    result_df = find_exact_duplicates(
        create_documents_df(request.getfixturevalue(session), rows),
        bitmap_words=bitmap_words,
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (3, 3, 1, True),
        (3, 3, 1, True),
    ]
    expected += [
        (4, 4, 1, True),
        (5, 7, 2, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 9, 2, False),
    ]
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [*expected, (9, 9, 2, True), (None, None, 1, True)],
    )
    assert set(result_df.select("row", "digest", "`a.b`").collect()) == {("extra",) * 3}


def test_candidate_groups_require_matching_length_and_prefix(spark):
    keys_df = spark.createDataFrame(
        [(5, 1), (5, 1), (5, 2), (6, 1)], "length int, prefix long"
    )
    assert_rows_equal(
        _find_candidate_groups(keys_df).select("length", "prefix"), [(5, 1)]
    )


def test_empty_table(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
