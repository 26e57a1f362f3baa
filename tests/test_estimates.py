"""Test sketches, sampling, balancing and clustering against exact counts and brute-force results."""

import unicodedata
from datetime import UTC, date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, lit, substring

from getsuji.plans.facts import get_current_facts
from getsuji.plans.models import balancing, clusters, sampling, sketches
from getsuji.plans.quality.spellings import group_label_spellings, group_spellings
from tests.comparison import assert_rows_equal, run_reference_query
from tests.rows import create_input_df, month, observation, make_monthly_series


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    rows = pd.read_parquet(f"{data_dir}/observations.parquet")
    load_month = rows.loaded_at.dt.tz_convert("Asia/Tokyo").dt.date.map(
        lambda day: day.replace(day=1)
    )
    cell_keys = rows[["tab_code", "area_code", "industry", "period_label"]]
    estimates = sketches.approx_distinct_series(spark, data_dir).collect()
    assert sorted(row.load_month for row in estimates) == sorted(set(load_month))
    for row in estimates:
        monthly, cumulative = (
            cell_keys[load_month == row.load_month],
            cell_keys[load_month <= row.load_month],
        )
        exact_counts = [
            len(keys.drop_duplicates())
            for keys in (monthly.iloc[:, :3], monthly, cumulative)
        ]
        assert row.row_count == len(monthly)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cardinality_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    literals = {
        "tab_code": "001",
        "industry": "37",
        "period_label": "x",
        "loaded_at": datetime(2022, 1, 5, tzinfo=UTC),
    }
    df = (
        spark.range(100_000)
        .toDF("area_code")
        .withColumns({name: lit(value) for name, value in literals.items()})
    )
    baseline, duplicated = (
        sketches.estimate_monthly_cardinality(input_df).first()
        for input_df in (df.coalesce(1), df.union(df))
    )
    assert baseline[2:] == duplicated[2:] == pytest.approx([100_000] * 3, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimates = sketches.approx_value_quantiles(spark, data_dir).collect()
    facts = (
        run_reference_query("facts", data_dir).to_pandas().query("area_code != '00000'")
    )
    groups = facts.groupby(["tab_code", "middle_category", "year"]).value
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group(row[:3])
        assert row.fact_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= quantile + 0.01 and (
                values <= row[name]
            ).mean() >= quantile - 0.01


@pytest.fixture
def staffed_series():
    """Build series from (middle category, latest headcount, series count) strata; all were large a month earlier."""
    strata = [
        (37, 999.0, 31),
        (37, 1000.0, 10),
        (37, 100_000.0, 4),
        (42, -5.0, 12),
        (38, 99_999.0, 1),
    ]
    return [
        row
        for code, headcount, stratum_size in strata
        for i in range(stratum_size)
        for row in make_monthly_series(
            [1e6, headcount],
            tab_code="002",
            industry=f"{code}業",
            area_code=f"{headcount}/{i}",
        )
    ]


def test_sample_draws_exact_fraction_of_each_stratum(
    spark, cramped_spark, staffed_series
):
    def run_sampling(session, **options):
        return sampling.draw_sample(
            get_current_facts(create_input_df(session, "observations", staffed_series)),
            **options,
        )

    strata = (
        run_sampling(spark)
        .groupBy("middle_category", "size_class", "stratum_size", "weight")
        .agg(count_if("selected"))
    )
    expected = [
        (37, "small", 31, 7.75, 4),
        (37, "medium", 10, 10.0, 1),
        (37, "large", 4, 1.0, 4),
    ]
    assert_rows_equal(
        strata, [*expected, (42, "small", 12, 1.0, 12), (38, "medium", 1, 1.0, 1)]
    )
    assert_rows_equal(run_sampling(cramped_spark), run_sampling(spark))
    assert not run_sampling(spark, seed=1).exceptAll(run_sampling(spark)).isEmpty()


def test_sample_is_uniform_within_stratum(spark):
    literals = {
        "tab_code": "002",
        "middle_category": 37,
        "month": month(0),
        "value": 5.0,
    }
    facts = spark.range(10_000, 20_000).select(
        col("id").cast("string").alias("area_code")
    )
    stratum = facts.withColumns({name: lit(value) for name, value in literals.items()})
    sampled = sampling.draw_sample(stratum).where("selected")
    for position in (2, 5):
        counts = [
            row["count"]
            for row in sampled.groupBy(substring("area_code", position, 1))
            .count()
            .collect()
        ]
        assert counts == pytest.approx([100] * 10, abs=35)


def test_sampling_frame_covers_every_headcount_series(spark, data_dir):
    facts = (
        run_reference_query("facts", data_dir)
        .to_pandas()
        .query("tab_code == '002'")
        .sort_values("month")
    )
    latest = facts.drop_duplicates(["area_code", "middle_category"], keep="last")
    expected = latest.assign(
        size=np.select(
            [latest.value < 1000, latest.value < 100_000], ["small", "medium"], "large"
        )
    )
    result = sampling.stratified_audit_sample(spark, data_dir).toArrow()
    assert_rows_equal(
        result.select([0, 1, 2]),
        expected[["area_code", "middle_category", "size"]].itertuples(index=False),
    )
    for _, stratum in result.to_pandas().groupby(["middle_category", "size_class"]):
        assert set(stratum.stratum_size) == {len(stratum)}
        assert stratum.weight[stratum.selected].sum() == pytest.approx(len(stratum))


def make_annual_sales_rows(area_code, values, annual_totals, monthly_totals):
    rows = make_monthly_series(
        monthly_totals, industry="サービス産業計", area_code=area_code
    )
    for code, (monthly_values, annual_total) in enumerate(
        zip(values, annual_totals, strict=True), 37
    ):
        rows += make_monthly_series(
            monthly_values, industry=f"{code}業", area_code=area_code
        )
        rows += [
            observation(f"{code}業", "2019年", reported, area_code=area_code)
            for reported in (1.0, annual_total)
        ]
    return rows


def test_balancing_scales_rows_and_columns_to_match_marginal_totals(spark):
    rng = np.random.default_rng(0)
    values = rng.lognormal(5, 3, (4, 12))
    annual_totals = rng.lognormal(8, 1, 4)
    monthly_totals = rng.lognormal(6, 1, 12)
    ones = [1.0] * 12
    rows = [
        *make_annual_sales_rows("wild", values, annual_totals, monthly_totals),
        observation("99業", "2019年", 1e9, area_code="wild"),
        *make_monthly_series([None], industry="98業", area_code="wild"),
        *make_annual_sales_rows("single", [ones], [24.0], ones),
        *make_annual_sales_rows(
            "zero month", [ones, [0.0, *ones[1:]]], [9.0, 9.0], ones
        ),
        *make_annual_sales_rows("short series", [ones, ones[1:]], [9.0, 9.0], ones),
        *make_annual_sales_rows("no yearly figure", [ones, ones], [9.0, None], ones),
        *make_annual_sales_rows("short totals", [ones], [9.0], ones[1:]),
        *make_annual_sales_rows("no totals", [ones], [9.0], []),
        *make_annual_sales_rows("only totals", [], [], ones),
    ]
    result = (
        balancing.balance_sales(create_input_df(spark, "observations", rows))
        .orderBy("middle_category", "month")
        .toPandas()
    )
    assert set(result.area_code) == {"wild", "single"}
    assert result[result.area_code == "single"].balanced.tolist() == pytest.approx(
        [2.0] * 12
    )
    balanced = result[result.area_code == "wild"].balanced.to_numpy().reshape(4, 12)
    assert np.allclose(balanced.sum(axis=1), annual_totals, rtol=1e-8)
    assert np.allclose(
        balanced.sum(axis=0),
        monthly_totals * annual_totals.sum() / monthly_totals.sum(),
        rtol=1e-8,
    )
    factors = balanced / values
    assert np.allclose(factors / factors[:, :1], factors[0] / factors[0, 0], rtol=1e-8)


def test_balances_all_complete_years_and_skips_incomplete_years(spark, data_dir):
    sales = (
        run_reference_query("labelled", data_dir)
        .to_pandas()
        .query("tab_code == '001'")
        .sort_values("row_id")
    )
    annual_totals = {
        (row.area_code, row.middle_category, row.period_label): row.value
        for row in sales.itertuples()
    }
    monthly_totals = {
        (row.area_code, row.month): row.value
        for row in sales[sales.industry == "サービス産業計"].itertuples()
    }
    result = balancing.balance_to_published_totals(spark, data_dir).toPandas()
    balanced_years = dict(
        list(result.groupby(["area_code", result.month.map(lambda day: day.year)]))
    )
    assert balanced_years

    facts = (
        run_reference_query("facts", data_dir).to_pandas().query("tab_code == '001'")
    )
    for (area, year), rows in facts.groupby(["area_code", "year"]):
        row_totals = np.array(
            [
                annual_totals.get((area, code, f"{year}年"), 0)
                for code in sorted(set(rows.middle_category))
            ]
        )
        column_totals = np.array(
            [
                monthly_totals.get((area, date(year, month_num, 1)), 0)
                for month_num in range(1, 13)
            ]
        )
        if (
            len(rows) == 12 * len(row_totals)
            and (np.concatenate([rows.value, row_totals, column_totals]) > 0).all()
        ):
            table = balanced_years.pop((area, year)).pivot(
                index="middle_category", columns="month", values="balanced"
            )
            assert np.allclose(table.sum(axis=1), row_totals, rtol=1e-6)
            assert np.allclose(
                table.sum(axis=0),
                column_totals * row_totals.sum() / column_totals.sum(),
                rtol=1e-6,
            )
    assert not balanced_years


def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    facts = (
        run_reference_query("facts", sample_dir)
        .to_pandas()
        .query("tab_code == '001' and value > 0")
    )
    month_of_year = facts.month.map(lambda day: day.month)
    medians = (
        facts.groupby(["area_code", "middle_category", month_of_year])
        .value.median()
        .unstack()
        .dropna()
    )
    profiles = medians.div(medians.mean(axis=1), axis=0)
    result = clusters.cluster_seasonal_profiles(spark, sample_dir).toPandas()
    result = result.set_index(["area_code", "middle_category"]).sort_index()

    assert result.index.tolist() == profiles.index.tolist()
    assert result.peak_month.tolist() == medians.idxmax(axis=1).tolist()
    assert set(result.cluster) == set(range(5))
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return (
            sum(left != right for left, right in zip(shorter, longer, strict=True)) == 1
        )
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_spelling_groups_match_brute_force_pairwise_comparison(spark, data_dir):
    tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("observations", "label_reviews")
    )
    texts = pd.concat(table.industry for table in tables)
    labels = {
        unicodedata.normalize("NFKC", text).replace(" ", "")
        for text in set(texts.dropna())
    } - {""}
    groups = {label: {label} for label in labels}
    for left, right in combinations([label for label in labels if len(label) >= 6], 2):
        if groups[left] is not groups[right] and is_one_edit_apart(left, right):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    expected = [(label, min(group), len(group)) for label, group in groups.items()]
    assert_rows_equal(group_label_spellings(spark, data_dir), expected)


def test_detects_typo_at_any_position_in_long_label(spark):
    label = "".join(np.random.default_rng(1).choice(list("あいうえお𠮷"), 30_000))
    texts = [
        label,
        label[1:],
        label + "x",
        label[:9000] + "x" + label[9001:],
        "yy" + label[2:],
    ]
    groups = group_spellings(
        spark.createDataFrame([(text,) for text in texts], "industry string")
    )
    assert sorted(row.group_size for row in groups.collect()) == [1, 4, 4, 4, 4]
