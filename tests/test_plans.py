"""Tests for physical plan structure, which determines how the jobs scale far beyond test data sizes."""

import re

import pytest

from getsuji.plans.mart import transform
from getsuji.queries import QUERIES
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def build_mart(spark, data_dir):
    staged_df = transform.stage(read_table(spark, data_dir, "observations"))
    return transform.join_category_names(
        transform.categorise(staged_df),
        materialise(transform.build_category_dimension(staged_df)),
    )


def test_mart_plan_has_no_shuffles_or_python_udfs(spark, awkward_dir, explain):
    expected = {
        "Scan",
        "Filter",
        "Project",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }
    assert set(operators(explain(build_mart(spark, awkward_dir)))) == expected


def test_dimension_too_large_to_broadcast_uses_salted_join(
    cramped_spark, awkward_dir, explain
):
    plan = explain(build_mart(cramped_spark, awkward_dir))
    assert "SortMergeJoin" in operators(plan) and re.search(
        r"hashpartitioning\(letter_no#\d+, _salt", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, explain):
    plan = explain(QUERIES["moving_and_fiscal_totals"](spark, awkward_dir))
    assert "EqualTo(tab_code,001)" in plan and "GreaterThanOrEqual(industry,0)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "row_id",
        "tab_code",
        "industry",
        "area_code",
        "period_label",
        "value",
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("row_flow_by_load", 1),
        ("facts_as_of", 1),
        ("reconcile_grand_totals", 1),
        ("reconcile_major_totals", 2),
        ("reconcile_period_totals", 2),
        ("balance_to_published_totals", 2),
        ("category_rollup", 2),
        ("decline_streaks", 2),
        ("seasonal_adjustment", 2),
        ("slump_and_recovery", 2),
        ("forecast_series", 2),
        ("model_based_seasonal_adjustment", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_codegen_within_jit_limit(
    spark, awkward_dir, explain, name, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    result_df = QUERIES[name](session, awkward_dir)
    plan_operators = operators(explain(result_df))
    assert (plan_operators.count("Scan"), plan_operators.count("Exchange")) == (
        1,
        shuffles,
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen")),
            )
        )
        < MAX_JIT_METHOD_BYTES
    )
