"""Tests for fitted models: holdout accuracy, absence of data leakage, and recovery of synthetic effects."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit

from getsuji.functions.holidays import monthly_day_counts
from getsuji.plans.facts import SERIES_KEYS, get_current_facts
from getsuji.plans.models import (
    decomposition,
    forecasts,
    linking,
    nowcasts,
    suggestions,
)
from getsuji.sources.archive import read_table
from tests.comparison import assert_rows_equal, run_reference_query
from tests.rows import (
    create_input_df,
    month,
    observation,
    make_monthly_series,
    write_tables,
)

MONTHS = np.arange(60)
SEASONALITY = np.exp(0.3 * np.sin(MONTHS * np.pi / 6))
TREND = 1000 * 1.004**MONTHS


def generate_noise(seed, sigma=0.005):
    return np.random.default_rng(seed).lognormal(0, sigma, len(MONTHS))


def create_facts_df(spark, *row_lists):
    return get_current_facts(
        create_input_df(
            spark, "observations", [row for rows in row_lists for row in rows]
        ),
        "unit",
    )


def group_by_area(df):
    return dict(list(df.orderBy("month").toPandas().groupby("area_code")))


def get_non_null_months(pdf, column):
    """Return the non-null values of `column`, keyed by month offset from January 2019."""
    non_null_values = pdf.set_index("month")[column].dropna()
    return {
        (month_start.year - 2019) * 12 + month_start.month - 1: value
        for month_start, value in non_null_values.items()
    }


def median_relative_error(predicted, actual):
    return ((predicted - actual).abs() / actual)[actual > 0].median()


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir):
    last_year_pdf = (
        run_reference_query("facts", sample_dir).to_pandas().query("year == 2021")
    )
    complete_pdf = last_year_pdf[
        last_year_pdf.groupby(SERIES_KEYS).value.transform("size") == 12
    ]
    baseline_pdf = complete_pdf.assign(
        month=complete_pdf.month.map(lambda month_start: month_start.replace(year=2022))
    )
    result_pdf = forecasts.forecast_series(spark, sample_dir).toPandas()
    joined_pdf = result_pdf.merge(baseline_pdf, on=[*SERIES_KEYS, "month"])
    assert len(result_pdf) == len(baseline_pdf) == len(joined_pdf) > 1000
    assert median_relative_error(
        joined_pdf.forecast, joined_pdf.actual
    ) <= 0.9 * median_relative_error(joined_pdf.value, joined_pdf.actual)


def test_forecasts_are_finite_non_negative_and_do_not_leak_future_data(
    spark, awkward_dir
):
    facts_df = get_current_facts(read_table(spark, awkward_dir, "observations"), "unit")
    full_result_df, history_only_result_df = (
        forecasts.forecast_next_year(df, 2021)
        for df in (facts_df, facts_df.where("year(month) <= 2021"))
    )
    assert sorted(full_result_df.drop("actual").collect()) == sorted(
        history_only_result_df.drop("actual").collect()
    )
    assert all(0 <= row.forecast < float("inf") for row in full_result_df.collect())


def test_forecasts_are_robust_to_outliers_and_unit_changes(spark):
    true_values = TREND * SEASONALITY
    with_outliers = true_values * np.select([MONTHS == 35, MONTHS == 29], [10, 0], 1)
    facts_df = create_facts_df(
        spark,
        make_monthly_series(with_outliers[:20] * 1000, unit="千円"),
        make_monthly_series(with_outliers[20:40], first=20),
        make_monthly_series([0.0] * 12, first=24, area_code="stopped"),
        make_monthly_series([5.0] * 35, area_code="incomplete"),
    )
    results_by_area = group_by_area(forecasts.forecast_next_year(facts_df, 2021))
    assert (
        set(results_by_area) == {"01", "stopped"}
        and (results_by_area["stopped"].forecast == 0).all()
    )
    assert np.allclose(results_by_area["01"].forecast, true_values[36:48], rtol=0.01)
    assert results_by_area["01"].actual.dropna().tolist() == true_values[36:40].tolist()


def test_nowcasts_outperform_provisional_values(spark, sample_dir):
    statements_pdf = (
        run_reference_query("statements", sample_dir).to_pandas().sort_values("row_id")
    )
    earliest_pdf = statements_pdf[statements_pdf.month >= month(36)].drop_duplicates(
        [*SERIES_KEYS, "month", "provisional"]
    )
    expected_pdf = earliest_pdf[
        earliest_pdf.provisional & (earliest_pdf.value > 0)
    ].merge(earliest_pdf[~earliest_pdf.provisional], "left", [*SERIES_KEYS, "month"])
    result_pdf = nowcasts.predict_final_values(spark, sample_dir).toPandas()
    joined_pdf = result_pdf.merge(expected_pdf, on=[*SERIES_KEYS, "month"])
    assert len(result_pdf) == len(expected_pdf) == len(joined_pdf) > 1000
    assert joined_pdf.provisional_value.equals(
        joined_pdf.value_x
    ) and joined_pdf.final_value.equals(joined_pdf.value_y)
    baseline_error = median_relative_error(
        joined_pdf.provisional_value, joined_pdf.final_value
    )
    assert (
        median_relative_error(joined_pdf.predicted, joined_pdf.final_value)
        <= 0.75 * baseline_error
    )


def test_nowcasts_are_finite_positive_and_do_not_leak_target_values(spark, awkward_dir):
    observations_df = read_table(spark, awkward_dir, "observations")
    without_finals_df = observations_df.where(
        ~col("period_label").rlike("^20(2[2-9]|[3-9].)年.*月$")
    )
    full_result_df, without_finals_result_df = (
        nowcasts.predict_finals(df, month(36))
        for df in (observations_df, without_finals_df)
    )
    assert_rows_equal(
        full_result_df.drop("final_value"), without_finals_result_df.drop("final_value")
    )
    assert all(0 < row.predicted < float("inf") for row in full_result_df.collect())


def test_suggestions_are_accurate_on_holdout_reviews(spark, sample_dir):
    holdout_pdf = (
        pd.read_parquet(f"{sample_dir}/label_reviews.parquet")
        .query("review_id % 5 == 0")
        .dropna()
    )
    joined_pdf = holdout_pdf.merge(
        suggestions.suggest_label_categories(spark, sample_dir).toPandas(),
        on="industry",
    )
    is_correct = joined_pdf.suggested == joined_pdf.middle_category
    assert len(joined_pdf) == len(holdout_pdf) and is_correct.mean() >= 0.75
    assert (
        joined_pdf.confidence.between(0, 1).all()
        and joined_pdf.confidence[is_correct].mean()
        > joined_pdf.confidence[~is_correct].mean()
    )


def test_suggestions_ignore_character_width_and_holdout_categories(spark, tmp_path):
    training_reviews = [
        (1, "ホテル業", 75),
        (2, "駅前ホテル", 75),
        (3, "バス運行", 43),
        (4, None, 1),
        (6, "未定", None),
    ]
    holdout_reviews = [(5, "ﾊﾞｽ 運行", 99), (10, "", 99), (15, None, 99)]
    archived_labels = [
        "バス運行",
        "温泉ホテル",
        "g",
        "合計",
        "37通信業",
        "Ｇ情報",
        "G情報",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        label_reviews=training_reviews + holdout_reviews,
        observations=map(observation, archived_labels),
    )
    results_by_label = {
        row.industry: row[1:]
        for row in suggestions.suggest_label_categories(spark, data_dir).collect()
    }
    assert {label: row[0] for label, row in results_by_label.items()} == {
        "ﾊﾞｽ 運行": 43,
        "バス運行": 43,
        "温泉ホテル": 75,
        "g": 75,
        "": 75,
    }
    assert results_by_label["ﾊﾞｽ 運行"] == results_by_label["バス運行"]


def test_suggestions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, label_reviews=[(5, "ホテル", 75)], observations=[]
    )
    assert_rows_equal(
        suggestions.suggest_label_categories(spark, data_dir), [("ホテル", None, 0.0)]
    )


def test_seasonal_model_recovers_seasonality_holiday_effects_and_shocks(spark):
    shocks = np.where(MONTHS == 8, 10, 1) * np.exp(
        -0.6 * (MONTHS >= 15) * 0.7 ** np.abs(MONTHS - 15)
    )
    level = TREND * np.where(MONTHS >= 40, 1.5, 1)
    holiday_counts = np.array(
        [counts[2] for year in range(2019, 2024) for counts in monthly_day_counts(year)]
    )
    facts_df = create_facts_df(
        spark,
        make_monthly_series(
            level * SEASONALITY * shocks * generate_noise(1), area_code="shocked"
        ),
        make_monthly_series(
            TREND * SEASONALITY * 0.96**holiday_counts * generate_noise(2),
            area_code="closed on holidays",
        ),
        make_monthly_series(
            (TREND * SEASONALITY * 1000)[:30], area_code="patchy", unit="千円"
        ),
        make_monthly_series(
            [0.0, None, -4.0, *(TREND * SEASONALITY)[33:]], first=30, area_code="patchy"
        ),
        make_monthly_series([7.0] * 24, area_code="constant"),
        make_monthly_series(SEASONALITY[:23], area_code="short"),
    )
    results_by_area = group_by_area(decomposition.adjust_by_model(facts_df))
    shocked_pdf = results_by_area["shocked"]
    incomplete_pdf = results_by_area["patchy"]
    assert get_non_null_months(shocked_pdf, "shock") == {
        8: "outlier",
        15: "temporary_change",
        40: "level_shift",
    }
    assert np.allclose(
        shocked_pdf.seasonal_factor, SEASONALITY, rtol=0.01
    ) and np.allclose(shocked_pdf.trend, level, rtol=0.02)
    assert np.allclose(shocked_pdf.adjusted, level * shocks, rtol=0.02)
    assert np.log(results_by_area["closed on holidays"].adjusted / TREND).std() < 0.007
    assert not get_non_null_months(incomplete_pdf, "shock") and np.allclose(
        incomplete_pdf.seasonal_factor, np.delete(SEASONALITY, 31)
    )
    assert results_by_area["constant"].modelled.all() and np.allclose(
        results_by_area["constant"].adjusted, 7
    )
    assert not results_by_area["short"].modelled.any() and results_by_area[
        "short"
    ].adjusted.equals(results_by_area["short"].value)


def test_seasonal_model_adjusts_every_fact_in_edge_case_data(spark, awkward_dir):
    result = decomposition.model_based_seasonal_adjustment(spark, awkward_dir).toArrow()
    columns = [*SERIES_KEYS, "month", "value"]
    assert_rows_equal(
        result.select(columns),
        run_reference_query("facts", awkward_dir).select(columns),
    )
    assert np.isfinite(result["adjusted"].to_numpy()).all()


def test_linking_corrects_series_breaks_and_preserves_real_changes(spark):
    true_values = TREND * SEASONALITY * generate_noise(3)
    with_shocks = true_values * np.exp(
        -0.6 * (MONTHS >= 15) * 0.8 ** np.abs(MONTHS - 15)
    )
    with_shocks *= np.select(
        [MONTHS == 3, MONTHS == 33, MONTHS == 44, MONTHS == 59], [10, 0, 10, 10], 1
    )
    with_outlier = true_values * np.where(MONTHS == 40, 10, 1)
    with_downturn = true_values * np.where((MONTHS >= 15) & (MONTHS < 31), 0.5, 1)
    facts_df = create_facts_df(
        spark,
        make_monthly_series(true_values[:25] * 1000, area_code="unit", unit="千円"),
        make_monthly_series(true_values[25:], first=25, area_code="unit"),
        make_monthly_series(
            true_values * np.where(MONTHS < 7, 1000, 1),
            area_code="unstated unit",
            unit=None,
        ),
        make_monthly_series(
            true_values * np.where(MONTHS < 30, 0.7, 1), area_code="rebased"
        ),
        make_monthly_series(with_shocks, area_code="eventful"),
        make_monthly_series(with_downturn, area_code="long slump"),
        make_monthly_series(
            [*true_values[:9] / 4, None, *true_values[10:20] / 4], area_code="absorbed"
        ),
        make_monthly_series(
            true_values * np.where(MONTHS < 20, 0.75, 1), area_code="absorbing"
        ),
        make_monthly_series(true_values[:40], area_code="vanished"),
        make_monthly_series(true_values, area_code="unmoved"),
        make_monthly_series(true_values[:40] / 2, area_code="recoded"),
        make_monthly_series(with_outlier[40:], first=40, area_code="slipped"),
    )
    mergers = {"absorbed": "absorbing", "vanished": "unmoved", "recoded": "slipped"}
    mergers |= dict.fromkeys(mergers.values())
    areas_df = create_input_df(
        spark,
        "areas",
        [
            {"area_code": code, "merged_into": successor}
            for code, successor in mergers.items()
        ],
    )
    results_by_area = group_by_area(linking.link_series(facts_df, areas_df))

    assert {
        area: get_non_null_months(area_pdf, "break_kind")
        for area, area_pdf in results_by_area.items()
    } == {
        "unit": {25: "unit"},
        "unstated unit": {7: "rebasing"},
        "rebased": {30: "rebasing"},
        "eventful": {},
        "long slump": {},
        "absorbing": {20: "merger"},
        "unmoved": {40: "merger"},
        "slipped": {40: "merger"},
    }
    assert np.allclose(results_by_area.pop("slipped").linked, with_outlier, rtol=0.03)
    assert np.allclose(results_by_area.pop("eventful").linked, with_shocks)
    assert np.allclose(results_by_area.pop("long slump").linked, with_downturn)
    gap_row = results_by_area["absorbing"].iloc[9]
    assert (gap_row.source_areas, gap_row.missing_areas) == (1, 1) and np.isclose(
        gap_row.value, 0.75 * true_values[9]
    )
    for area, area_pdf in results_by_area.items():
        expected = true_values * np.where(area_pdf.missing_areas, 0.75, 1)
        assert np.allclose(
            area_pdf.linked, expected, rtol=1e-9 if "unit" in area else 0.03
        ), area
        assert area_pdf.link_factor.iloc[-1] == 1


def test_linking_covers_every_edge_case_series_on_current_area_boundaries(
    spark, awkward_dir
):
    result = linking.link_series_over_breaks(spark, awkward_dir).toArrow()
    key_columns = [*SERIES_KEYS, "month"]
    assert_rows_equal(
        result.select(key_columns),
        run_reference_query("restate_merged_areas", awkward_dir).select(key_columns),
    )
    assert np.isfinite(result["linked"].to_numpy()).all()


def test_linked_series_values_match_sums_of_published_values(spark, sample_dir):
    facts_df = get_current_facts(
        read_table(spark, sample_dir, "observations")
    ).withColumn("unit", lit("人"))
    linked_df = linking.link_series(facts_df, read_table(spark, sample_dir, "areas"))
    expected = run_reference_query("restate_merged_areas", sample_dir).drop_columns(
        "longest_chain"
    )
    assert_rows_equal(
        linked_df.withColumnRenamed("value", "total").select(expected.column_names),
        expected,
    )
