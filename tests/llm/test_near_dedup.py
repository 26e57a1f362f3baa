import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from getsuji.llm.components import contract_edges, find_components
from getsuji.llm.lsh_forest import LSHForest
from getsuji.llm.near_dedup import (
    _compute_sketches,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from getsuji.llm.set_join import find_cross_component_edges
from getsuji.llm.shingles import minhash_signatures, shingle_sets
from getsuji.llm.tables import read_documents
from getsuji.sources.scratch import materialise
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)


def get_shingles(text):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows, threshold_pct=85):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, set(map(hash, shingles)))
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    component_ids = find_connected_components(
        (i, j)
        for (i, a), (j, b) in pairs
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in doc_shingles
    ]


def generate_near_duplicates(seed, num_copies, num_words=150):
    """Generate copies of a text with one to five words changed, so that similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    base_words = generate_text(seed, num_words).split()
    edit_positions = (
        {rng.randrange(num_words) for _ in range(rng.randint(1, 5))}
        for _ in range(num_copies)
    )
    return [
        " ".join(
            f"x{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        near_duplicates(spark, sample_dir),
        brute_force_dedup(read_documents(spark, sample_dir).collect()),
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_components_match_brute_force_on_large_clusters_boilerplate_and_edge_cases(
    request, session
):
    words = [f"w{n}" for n in range(24)]
    threshold_texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    boilerplate = [
        f"{generate_text(9, 60)} {generate_text(seed, 12)}" for seed in range(100, 160)
    ]
    texts = [
        *generate_near_duplicates(1, 250),
        *generate_near_duplicates(2, 5),
        *boilerplate,
        *threshold_texts,
        "Two Words",
        "two\twords",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (3, texts[3]),
        (900, generate_text(5)),
        (900, generate_text(6)),
        (901, generate_text(6)),
    ]
    assert_rows_equal(
        find_near_duplicates(
            create_documents_df(request.getfixturevalue(session), rows)
        ),
        brute_force_dedup(rows),
    )


def test_exact_similarity_join_finds_all_components_across_blocks(spark):
    rows = list(enumerate(generate_near_duplicates(3, 120)))
    doc_shingles = [
        (doc_id, doc_id, list(map(hash, get_shingles(text)))) for doc_id, text in rows
    ]
    doc_shingles = materialise(
        spark.createDataFrame(
            doc_shingles, "doc_id long, component_id long, shingles array<long>"
        )
    )
    components_df = find_components(
        materialise(find_cross_component_edges(doc_shingles, 85, block_shingles=3000))
    )
    assert_rows_equal(
        components_df,
        [
            (doc_id, component_id)
            for doc_id, _, component_id, is_kept in brute_force_dedup(rows)
            if not is_kept
        ],
    )


def test_oversized_bucket_yields_one_neighbour_per_document_per_tree(spark):
    forest = LSHForest(trees=1)
    sketches_df = _compute_sketches(
        create_documents_df(spark, enumerate(generate_near_duplicates(4, 600))).select(
            "doc_id", "text"
        ),
        forest,
        5,
    )
    pairs = forest.neighbours(sketches_df).where("crowd IS NOT NULL").collect()
    assert 200 < len(pairs) == len({pair.doc_id for pair in pairs})
    assert {pair.shared for pair in pairs} <= set(
        range(forest.min_depth, forest.max_depth + 1)
    )


def test_prefix_depth_increases_only_for_oversized_buckets():
    label_strings = "000 110 120 130 211 212 213 221 221 222 222 222 222 900".split()
    labels = [
        np.array([0, *map(int, label)], np.uint16).tobytes() for label in label_strings
    ]
    batch = pa.record_batch(
        {"label": labels, "doc_id": range(14), "n_shingles": [9] * 14}
    )
    pairs = (
        LSHForest(trees=1, min_depth=1, max_depth=3, leaf_size=3)
        ._pair_up(batch)
        .to_pylist()
    )
    assert [(row["doc_id"], row["neighbour"]) for row in pairs if not row["crowd"]] == [
        (2, 1),
        (3, 2),
        (3, 1),
    ]
    assert [row["neighbour"] for row in pairs if row["crowd"]] == [
        0,
        4,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        13,
    ]


def test_minhash_estimates_jaccard_similarity():
    texts = [" ".join(f"w{n}" for n in range(start, start + 404)) for start in (0, 100)]
    left_signature, right_signature = minhash_signatures(
        *shingle_sets(pa.array(texts), 5), 4000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(0.6, abs=0.03)


def test_edge_contraction_preserves_components():
    edges = np.random.default_rng(0).integers(-200, 200, (250, 2))
    star_edges = contract_edges(*edges.T).to_pydict()
    expected = {
        node: root
        for node, root in find_connected_components(edges.tolist()).items()
        if node != root
    }
    assert dict(zip(star_edges["right"], star_edges["left"])) == expected


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, generate_text(1)),
            (1, generate_text(1).upper()),
            (3, generate_text(2)),
            (3, generate_text(2)),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, generate_text(1).upper()), (3, generate_text(2)), (4, None), (5, "")],
    )


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
