"""Compare the generic operators with brute-force results, with and without skew handling."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from getsuji.operators.components import connected_components
from getsuji.operators.joins import lookup_join, split_by_bloom_filter, aggregate_by_key
from getsuji.operators.kmeans import fit_centres
from getsuji.operators.links import find_chain_ends, roll_up
from getsuji.operators.ordered_export import export_in_order
from getsuji.operators.row_counts import count_rows, deduplicate_rows
from getsuji.operators.sequences import OrderedGroups
from tests.comparison import assert_rows_equal
from tests.effort import create_baseline_session


@pytest.fixture(params=["spark", "cramped_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_ordered_groups_match_window_function_semantics(session):
    rng = Random(1)
    rows = sorted(
        (rng.choice(["hot"] * 20 + list("abcdefghijklmnop")), i, i % 7)
        for i in range(300)
    )
    expected = []
    for _, members in groupby(rows, key=lambda row: row[0]):
        group = list(members)
        amounts = [None, *(row[2] for row in group), None]
        for position, row in enumerate(group, 1):
            running_total = sum(amounts[1 : position + 1])
            expected.append(
                (
                    *row,
                    amounts[position - 1],
                    amounts[position + 1],
                    running_total,
                    position,
                    len(group),
                )
            )

    input_df = session.createDataFrame(rows, "key string, turn int, amount int")
    amount = col("amount")
    ordered_groups = OrderedGroups.of(input_df, ["key"], ["turn"])
    with_lag_and_lead = ordered_groups.with_previous("previous", amount).with_next(
        "next", amount
    )
    assert_rows_equal(
        with_lag_and_lead.with_running_total("sum", amount)
        .with_position("no")
        .with_group_size("of")
        .rows,
        expected,
    )


def test_large_group_is_split_across_partitions(cramped_spark):
    df = cramped_spark.range(8000).withColumn("key", lit(1))
    partition_counts_df = (
        OrderedGroups.of(df, ["key"], ["id"]).rows.groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 2000


def test_lookup_join_matches_left_join(session):
    keys = ["hot"] * 90 + [None] * 40 + ["twice", "missing", "rare"]
    df = session.createDataFrame(
        [(key, i % 50) for i, key in enumerate(keys)], "key string, number int"
    )
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("twice", "c"),
        ("twice", "c"),
        ("rare", None),
        (None, "d"),
        ("spare", "e"),
    ]
    lookup_df = session.createDataFrame(lookup_rows, "key string, name string")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(session):
    keys = [None, None, 3, *range(-200, 200)]
    filter_keys = [None, 3, 3, *range(-200, 200, 7), 2**40]
    df = session.createDataFrame([(key,) for key in keys], "key int")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df,
        session.createDataFrame([(key,) for key in filter_keys], "key bigint"),
        ["key"],
    )
    assert_rows_equal(candidates_df.union(unmatched_df), df)
    assert not {row.key for row in unmatched_df.collect()} & set(filter_keys)


def test_aqe_skew_join_applies_when_aggregates_are_joined_back(cramped_spark, capsys):
    session = cramped_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for size_setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{size_setting}", 1000)
    skewed_df = session.range(0, 20_000, 1, 8).withColumn(
        "key", when(col("id") % 50 > 0, -1).otherwise(col("id"))
    )
    joined_df = skewed_df.join(
        aggregate_by_key(skewed_df, "key", F.min("id").alias("first")), "key"
    )
    assert Counter(row["first"] for row in joined_df.collect()).most_common(2)[0] == (
        1,
        19_600,
    )
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_counts_and_removes_duplicates_across_full_bigint_id_range(session):
    ids = [*range(-70, 300), -(2**63), 2**63 - 1, 2**63 - 65]
    duplicate_ids = [-1, 0, 63, 63, 63, 2**63 - 1]
    df = session.createDataFrame(
        [(row_id, None) for row_id in ids + duplicate_ids], "row_id bigint, key string"
    )
    assert_rows_equal(
        count_rows(df, "key"), [(None, len(ids) + len(duplicate_ids), len(ids))]
    )
    assert_rows_equal(deduplicate_rows(df), [(row_id, None) for row_id in ids])


def simulate_executor_loss(spark):
    """Simulate executor loss by removing its cached blocks and unregistering its shuffle output."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    cached_rdd_ids = list(spark._jsc.getPersistentRDDs())
    assert cached_rdd_ids
    for rdd_id in cached_rdd_ids:
        env.blockManager().master().removeRdd(rdd_id, True)
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())


@pytest.mark.parametrize("with_loss", [False, True])
def test_export_is_globally_sorted_when_read_in_filename_order(
    spark, tmp_path, monkeypatch, with_loss
):
    def write_after_executor_loss(writer, path, original_write=DataFrameWriter.parquet):
        if path == str(tmp_path / "out"):
            simulate_executor_loss(spark)
        original_write(writer, path)

    if with_loss:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    rng = Random(2)
    rows = [
        (rng.choice([None, "", "a", "Z", "ｱ", "𠮷"]), rng.randrange(99))
        for _ in range(600)
    ]
    rows += [("a", 1)] * 600
    export_in_order(
        spark.createDataFrame(rows, "name string, size int"),
        ["name", "size"],
        str(tmp_path / "out"),
    )

    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "out").glob("*.parquet"))
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    actual = [tuple(row.values()) for file_rows in rows_by_file for row in file_rows]
    assert actual == [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    assert max(map(len, rows_by_file)) < 600


def test_export_merges_adjacent_ranges_to_stay_within_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("getsuji.operators.ordered_export._MOST_FILES", 3)
    export_in_order(
        create_baseline_session(spark, 100).range(1000, 0, -1),
        ["id"],
        str(tmp_path / "out"),
    )

    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "out").glob("*.parquet"))
    ]
    assert [row for file_rows in rows_by_file for row in file_rows] == [
        {"position": i, "id": i} for i in range(1, 1001)
    ]
    assert len(rows_by_file) == 3


def test_connected_components_on_long_path_star_and_random_graphs(spark):
    rng = Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in range(len(component_ids)):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )

    result_df = connected_components(
        spark.createDataFrame(edges, "left int, right int")
    )
    assert_rows_equal(
        result_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )


@pytest.fixture
def links():
    """Return a 100-edge chain, a 70-node cycle with a tail, and random links with cycles, roots and dangling references."""
    rng = Random(4)
    chain = {node: node + 1 for node in range(100)} | {100: None}
    cycle = {200 + step: 201 + step % 70 for step in range(71)}
    return (
        chain
        | cycle
        | {node: rng.choice([None, 999, *range(300, 360)]) for node in range(300, 360)}
        | {400: 400}
    )


def get_reachable_nodes(links, node):
    path = [node]
    while links.get(path[-1]) in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def test_find_chain_ends_matches_brute_force(spark, links):
    paths = [get_reachable_nodes(links, node) for node in links]
    expected = [
        (path[0], path[-1], len(path) - 1) for path in paths if links[path[-1]] is None
    ]
    assert_rows_equal(
        find_chain_ends(
            spark.createDataFrame(list(links.items()), "node int, next int")
        ),
        expected,
    )


@pytest.mark.parametrize("length", [7, 8, 64])
def test_find_chain_ends_handles_lengths_at_iteration_boundaries(spark, length):
    chain_df = spark.createDataFrame(
        [(0, None), *((node + 1, node) for node in range(length))], "node int, next int"
    )
    assert_rows_equal(
        find_chain_ends(chain_df), [(node, 0, node) for node in range(length + 1)]
    )


def test_roll_up_counts_each_amount_once_per_reachable_node(spark, links):
    amounts = [(node, node % 2, node + 1) for node in [*links, 777]]
    expected = defaultdict(Counter)
    for node, key, amount in amounts:
        for reachable_node in get_reachable_nodes(links, node):
            expected[reachable_node][key] += amount

    amounts_df = spark.createDataFrame(amounts, "node int, key int, amount int")
    result_df = roll_up(
        amounts_df,
        spark.createDataFrame(list(links.items()), "node int, next int"),
        ["key"],
        ["amount"],
    )
    assert_rows_equal(
        result_df,
        [
            (node, *total)
            for node, totals in expected.items()
            for total in totals.items()
        ],
    )


def create_points_df(spark, points):
    return spark.createDataFrame(
        [(point,) for point in np.asarray(points, float).tolist()],
        "point array<double>",
    )


def test_kmeans_recovers_known_centroids(spark):
    true_centroids = np.array([[0, 0], [1, 10], [10, 0], [11, 10], [30, 5]])
    points = np.repeat(
        true_centroids, [900, 50, 50, 50, 50], axis=0
    ) + np.random.default_rng(5).normal(0, 0.3, (1100, 2))
    assert np.allclose(
        fit_centres(create_points_df(spark, points), "point", 5),
        true_centroids,
        atol=0.2,
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_kmeans_returns_one_centroid_per_point_with_at_most_k_distinct_points(
    spark, distinct
):
    centroids = [[float(i), 1.0] for i in range(distinct)]
    assert (
        fit_centres(
            create_points_df(spark, centroids + centroids[:1] * 2000), "point", 5
        )
        == centroids
    )


def test_kmeans_can_seed_from_any_point_and_raises_on_non_convergence(spark):
    points_df = create_points_df(
        spark,
        np.vstack([np.random.default_rng(6).random((20_000, 2)), [[900.0, 900.0]]]),
    )
    assert fit_centres(points_df, "point", 2)[1] == [900, 900]
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_centres(points_df, "point", 5, most_passes=2)
