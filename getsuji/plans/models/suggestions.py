"""Suggest a middle category for a description, using a classifier trained on manually labelled descriptions.

Japanese has no spaces between words, so text is tokenised into character bigrams and trigrams. Each n-gram votes
for the category that reviewers assigned it most often, weighted by how consistently they did so. A typo affects only
a few n-grams, and generic terms such as `サービス` occur across categories and get almost no weight.
The model is an ordinary DataFrame, so it can scale beyond one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
)

from getsuji.functions.industries import NAMED_HEADINGS
from getsuji.functions.text import normalise_text
from getsuji.operators.joins import lookup_join
from getsuji.sources.archive import read_table
from getsuji.sources.scratch import materialise

# Reviews whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_INTERVAL = 5
_NGRAM_SIZES = (2, 3)
# Vote weights are integers so that totals do not depend on summation order.
_FULL_VOTE_WEIGHT = 1_000_000


def _extract_ngrams(text: Column) -> Column:
    """Return the distinct n-grams of normalised text, plus an empty n-gram that votes for the most common category."""
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in _NGRAM_SIZES
    )
    return array_distinct(concat(array(lit("")), *ngrams))


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    return texts.withColumn("folded", normalise_text(col("industry"))).withColumn(
        "run", explode(_extract_ngrams(col("folded")))
    )


def _top_category(score_col: str) -> Column:
    """Return an aggregate expression for the highest-scoring category, breaking ties by the lowest code."""
    return min_by("middle_category", struct(-col(score_col), "middle_category"))


def fit_ngram_weights(reviews: DataFrame) -> DataFrame:
    """Compute the top `middle_category` and vote `weight` for each n-gram (`run`) in the reviewed descriptions."""
    examples = (
        reviews.dropna(subset=["industry", "middle_category"])
        .groupBy("industry", "middle_category")
        .count()
    )
    ngram_counts = (
        _explode_ngrams(examples)
        .groupBy("run", "middle_category")
        .agg(F.sum("count").alias("uses"))
    )
    # Smooth with a pseudo-count of one so that an n-gram seen once weighs less than a well-supported one.
    consistency = F.max("uses") / (F.sum("uses") + 1)
    weight = ceil(consistency * consistency * _FULL_VOTE_WEIGHT)
    return ngram_counts.groupBy("run").agg(
        _top_category("uses").alias("middle_category"), weight.alias("weight")
    )


def suggest_categories(texts: DataFrame, ngram_weights: DataFrame) -> DataFrame:
    """Return each distinct `industry` text with its `suggested` category and a `confidence` between 0 and 1.

    Confidence is the top category's share of the total vote weight, including one full vote for "none of these".
    """
    distinct_texts = texts.select("industry").dropna().distinct()
    # Use a surrogate key, because copying the text to every n-gram row would be quadratic in the text length.
    keyed_texts = materialise(
        distinct_texts.withColumn("id", monotonically_increasing_id())
    )
    votes = lookup_join(
        _explode_ngrams(keyed_texts).select("id", "run"), ngram_weights, ["run"]
    ).dropna(subset="weight")
    scores = votes.groupBy("id", "middle_category").agg(F.sum("weight").alias("weight"))
    confidence = F.max("weight") / (F.sum("weight") + _FULL_VOTE_WEIGHT)
    predictions = scores.groupBy("id").agg(
        _top_category("weight").alias("suggested"), confidence.alias("confidence")
    )
    return (
        keyed_texts.join(predictions, "id", "left").drop("id").fillna(0.0, "confidence")
    )


def suggest_label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each archived description without a code or letter, and for the holdout set."""
    reviews = read_table(spark, data_dir, "label_reviews")
    industry = col("industry")
    is_holdout = col("review_id") % HOLDOUT_INTERVAL == 0
    labels = read_table(spark, data_dir, "observations").select(industry)
    uncoded = labels.where(
        ~industry.isin(NAMED_HEADINGS) & ~industry.rlike(r"\A[0-9A-ZＡ-Ｚ]")
    )
    ngram_weights = materialise(fit_ngram_weights(reviews.where(~is_holdout)))
    return suggest_categories(
        uncoded.union(reviews.where(is_holdout).select(industry)), ngram_weights
    )
