"""Predict review helpfulness with logistic regression on review length, summary length and star rating."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.reviews import rating, parse_votes
from shelfwise.functions.text import null_safe_review_length
from shelfwise.models import UNLIMITED_ITERATIONS
from shelfwise.operators.ranking import with_average_ranks


def build_examples(reviews: DataFrame) -> DataFrame:
    """Build ``features`` and the ``was_helpful`` label for each review. Votes are excluded from the features.

    The label is true if a majority of voters found the review helpful, and null if there are no valid votes.
    """
    helpful_votes, total_votes = parse_votes()
    features = (
        F.log(null_safe_review_length()),
        F.log(null_safe_review_length("summary")),
        F.coalesce(rating(), F.lit(0)),
        rating().isNull(),
    )
    return reviews.select(
        "review_id",
        F.when(total_votes >= 1, helpful_votes > total_votes / 2).alias("was_helpful"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit on labelled rows from :func:`build_examples`. Empty input gives a model with no stages that predicts 0.5."""
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=UNLIMITED_ITERATIONS, tol=1e-4
    )
    training = _vectorize_features(labelled).withColumn(
        "label", F.col("was_helpful").cast("double")
    )
    return Pipeline(stages=[] if labelled.isEmpty() else [regression]).fit(training)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score rows from :func:`build_examples`, replacing ``features`` with the ``probability`` of being helpful."""
    if not model.stages:
        return examples.select(
            "review_id", "was_helpful", F.lit(0.5).alias("probability")
        )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_vectorize_features(examples)).select(
        "review_id", "was_helpful", probability.alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the labelled predictions, computed with the rank-sum formula."""
    ranked = with_average_ranks(
        predictions.select("was_helpful", "probability").dropna(), ["probability"]
    )
    num_positive = F.count_if("was_helpful")
    num_negative = F.count_if(~F.col("was_helpful"))
    mean_rank = F.avg(F.when(F.col("was_helpful"), F.col("probability_rank")))
    return ranked.agg(
        F.count("*").alias("held_out"),
        F.try_divide(mean_rank - (num_positive + 1) / 2, num_negative).alias(
            "area_under_roc"
        ),
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))
