"""Predict final values from provisional ones.

Industries with large late respondents are consistently revised upwards, and some offices systematically over- or
under-report. The log revision is therefore modelled as the sum of an industry effect and an area effect.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exp, lit, log

from getsuji.operators.joins import lookup_join
from getsuji.plans.facts import CELL_KEYS
from getsuji.plans.history.revisions import get_first_releases
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise

FIRST_PREDICTED_MONTH = date(2022, 1, 1)
# A larger log difference indicates a digit error or a unit change rather than a revision.
_MAX_REVISION = 0.5
# Pseudo-count of unrevised values added to each effect, which shrinks effects with little data towards zero.
_PRIOR_PAIRS = 5


def _shrunk_mean_residual(fitted_effect: Column) -> Column:
    """Return an aggregate expression for the shrunk mean of the log revisions after subtracting `fitted_effect`."""
    residual_sum = F.sum(col("revisions") - col("pairs") * fitted_effect)
    # Round away floating-point noise that depends on task completion order.
    return F.round(residual_sum / (F.sum("pairs") + _PRIOR_PAIRS), 6)


def fit_revision_effects(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate the `industry_effect` per middle category and the `area_effect` per area by backfitting.

    The industry effects have at most 100 rows and can be broadcast.
    """
    revision = log("final_value") - log("provisional_value")
    inlier_groups = releases.where(F.abs(revision) < _MAX_REVISION).groupBy(
        "area_code", "middle_category"
    )
    totals = materialise(
        inlier_groups.agg(F.sum(revision).alias("revisions"), count("*").alias("pairs"))
    )

    initial_effects = totals.groupBy("middle_category").agg(
        _shrunk_mean_residual(lit(0.0)).alias("industry_effect")
    )
    by_area = totals.join(broadcast(initial_effects), "middle_category").groupBy(
        "area_code"
    )
    area_effects = materialise(
        by_area.agg(_shrunk_mean_residual(col("industry_effect")).alias("area_effect"))
    )
    by_industry = totals.join(area_effects, "area_code").groupBy("middle_category")
    return (
        by_industry.agg(
            _shrunk_mean_residual(col("area_effect")).alias("industry_effect")
        ),
        area_effects,
    )


def predict_finals(observations: DataFrame, first_month: date) -> DataFrame:
    """Predict final values for positive provisional values from `first_month` on, training only on earlier months."""
    releases = materialise(
        get_first_releases(observations).where(col("provisional_value") > 0)
    )
    industry_effects, area_effects = fit_revision_effects(
        releases.where(col("month") < first_month)
    )
    to_predict = releases.where(col("month") >= first_month).join(
        broadcast(industry_effects), "middle_category", "left"
    )
    with_effects = lookup_join(to_predict, area_effects, ["area_code"]).fillna(
        0.0, ["industry_effect", "area_effect"]
    )
    predicted = col("provisional_value") * exp(
        col("industry_effect") + col("area_effect")
    )
    return with_effects.select(
        *CELL_KEYS, "provisional_value", "final_value", predicted.alias("predicted")
    )


def predict_final_values(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_PREDICTED_MONTH
) -> DataFrame:
    """Return bias-corrected provisional values (from 2022 on by default), with final values where available."""
    return predict_finals(read_table(spark, data_dir, "observations"), first_month)
