"""Predict star ratings from review text with ridge regression on L2-normalised hashed TF-IDF vectors of all terms."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    SQLTransformer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.reviews import STAR_RATINGS
from shelfwise.functions.text import terms
from shelfwise.models import ridge
from shelfwise.models.hashed_tfidf import LARGE_NUM_FEATURES
from shelfwise.storage import materialize_with_metric


def fit(
    training: DataFrame, width: int = LARGE_NUM_FEATURES, penalty: float = 2.0
) -> PipelineModel:
    """Fit on ``review_text`` and ``rating``. Empty input gives a model that predicts the midpoint of the scale.

    The model adds the ``mean`` rating and an ``effects`` vector with each term's contribution to the prediction.
    """
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=width)
    term_counts = hashing_tf.transform(_with_terms(training)).select("counts", "rating")
    examples, mean = materialize_with_metric(term_counts, F.avg("rating"))
    if mean is None:
        scaler = PipelineModel([Normalizer(inputCol="counts", outputCol="features")])
        weights = np.zeros(width)
        mean = np.mean(STAR_RATINGS)
    else:
        stages = [
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
        scaler = Pipeline(stages=stages).fit(examples)
        weights = ridge.solve(
            scaler.transform(examples).withColumn("target", F.col("rating") - mean),
            width,
            penalty,
        )
    effects_stage = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="effects"
    )
    mean_stage = SQLTransformer(statement=f"SELECT *, {mean}D AS mean FROM __THIS__")
    return PipelineModel([hashing_tf, *scaler.stages, effects_stage, mean_stage])


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating, clipped to the rating scale, to reviews that have text."""
    raw_prediction = F.aggregate(
        F.unwrap_udt("effects")["values"],
        F.col("mean"),
        lambda acc, effect: acc + effect,
    )
    predicted = F.least(
        F.greatest(raw_prediction, F.lit(STAR_RATINGS[0])), F.lit(STAR_RATINGS[-1])
    )
    return model.transform(_with_terms(reviews)).select(
        *reviews.columns, predicted.alias("predicted")
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the model and training-mean baseline RMSE on reviews that have a rating."""
    prediction_cols = {
        "rmse": F.col("predicted"),
        "baseline_rmse": F.col("training_mean"),
    }
    return predictions.withColumn(
        "training_mean", training.agg(F.avg("rating")).scalar()
    ).agg(
        F.count("rating").alias("held_out"),
        *(
            F.sqrt(F.avg((F.col("rating") - column) ** 2)).alias(metric)
            for metric, column in prediction_cols.items()
        ),
    )


def _with_terms(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("terms", terms())
