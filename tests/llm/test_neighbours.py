import math

import numpy as np
import pytest

from getsuji.llm.learned_partitions import _bisect, build_knn_graph, partition_graph
from getsuji.llm.neighbours import (
    build_index,
    find_neighbours,
    nearest_embeddings,
    recall_by_probes,
    search,
)
from getsuji.llm.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 12))[rng.integers(40, size=count)] + rng.normal(
        0, 0.4, (count, 12)
    )


def brute_force_knn(rows, k=10):
    for query_id, query in (row for row in rows if row[0] % 100 == 0):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def recall(results, rows):
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(rows)
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_partitions_are_balanced_and_cut_fewer_edges_than_initial_bisection():
    points = generate_clustered_vectors(2000)
    graph = build_knn_graph(points, 10)
    initial = _bisect(points, 13)
    labels = partition_graph(points, graph, 13)
    assert np.bincount(labels).max() <= math.ceil(1.1 * 2000 / 13)
    assert (labels[graph] != labels[:, None]).mean() < 0.8 * (
        initial[graph] != initial[:, None]
    ).mean()


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = nearest_embeddings(spark, sample_dir).collect()
    vectors = dict(rows)
    assert recall(results, rows) >= 0.9
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in results
    )


def test_clustered_search_has_high_recall_with_few_probes_and_is_exact_with_all(spark):
    rows = list(enumerate(generate_clustered_vectors(3000).tolist()))
    rows += [(vec_id, rows[0][1]) for vec_id in range(3000, 4500)]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors, max_examples=2000)
    queries = vectors.where("vec_id % 100 = 0")
    assert (
        index.rows.count() == len(rows)
        and index.router.parts > 30
        and recall_by_probes(index)[3] > 0.95
    )
    assert recall(search(index, queries, probes=4).collect(), rows) > 0.95
    assert_rows_equal(
        search(index, queries, index.router.parts, block_values=500),
        brute_force_knn(rows),
    )
    assert search(index, queries, probes=1, k=400).count() == 400 * queries.count()


def test_excludes_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [9.0, 0.0]),
    ]
    rows += [
        (6, [1e30, 0.0]),
        (100, None),
        (200, [0.0, -0.0]),
        (300, [1.0, None]),
        (400, [math.nan, 1.0]),
    ]
    vectors = table(
        spark,
        [*rows, (500, [1.0, -math.inf]), (600, []), (700, [1.0]), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    expected = [(0, 1, 3, 0.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 6, 1e30)]
    assert_rows_equal(
        find_neighbours(vectors, vectors.where("vec_id % 100 = 0")), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert find_neighbours(vectors, vectors).collect() == []
