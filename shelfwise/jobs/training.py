"""Model training jobs. Each job publishes its model, predictions and holdout metrics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import reviews as review_values
from shelfwise.jobs.report import publish_report
from shelfwise.models import genre, helpfulness, rating, recommend
from shelfwise.models.holdout import is_held_out
from shelfwise.operators import books, prepare
from shelfwise.operators.tfidf import Corpus
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize


def train_rating(reviews: DataFrame, output: str) -> Warehouse:
    """Train a rating model on review text. ``rating_predictions`` covers held-out and unrated reviews."""
    examples = prepare.filter_reviews_with_text(reviews).select(
        "review_id", "review_text", review_values.rating().alias("rating")
    )
    is_train = F.col("rating").isNotNull() & ~is_held_out()
    model = rating.fit(examples.filter(is_train))
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        model.save(warehouse.new_folder("rating_model"))
        predictions = rating.predict(model, examples.filter(~is_train)).drop(
            "review_text"
        )
        saved_predictions = warehouse.replace("rating_predictions", predictions)
        publish_report(
            warehouse,
            "rating_quality",
            rating.evaluate(saved_predictions, examples.filter(is_train)),
        )
    return warehouse


def train_helpfulness(reviews: DataFrame, output: str) -> Warehouse:
    """Train a helpfulness model. ``helpfulness_predictions`` covers held-out reviews and those without votes."""
    examples = materialize(helpfulness.build_examples(reviews))
    is_train = F.col("was_helpful").isNotNull() & ~is_held_out()
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        helpfulness.fit(examples.filter(is_train)).save(
            warehouse.new_folder("helpfulness_model")
        )
        # Reload the model to drop its training summary, which references the session and is not serializable.
        model = PipelineModel.load(warehouse.folder("helpfulness_model"))
        predictions = warehouse.replace(
            "helpfulness_predictions",
            helpfulness.predict(model, examples.filter(~is_train)),
        )
        publish_report(
            warehouse, "helpfulness_quality", helpfulness.evaluate(predictions)
        )
    return warehouse


def train_genre(reviews: DataFrame, products: DataFrame, output: str) -> Warehouse:
    """Train a genre classifier on reviews. ``genre_predictions`` covers held-out books and those without a genre."""
    corpus = Corpus.of(reviews)
    candidates = materialize(
        reviews.groupBy("asin")
        .agg(F.min("review_id").alias("first_review_id"))
        .join(corpus.lengths(), "asin", "left_semi")
        .join(books.listed_genres(products), "asin", "left")
    )
    is_train = F.col("genre").isNotNull() & ~is_held_out("first_review_id")
    labels = candidates.filter(is_train).select("asin", "genre")
    books_to_score = candidates.filter(~is_train).select(
        "asin", F.col("genre").alias("listed_genre")
    )
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        model = warehouse.replace("genre_model", genre.fit(corpus.counts, labels))
        predictions = warehouse.replace(
            "genre_predictions", genre.predict(model, corpus.counts, books_to_score)
        )
        publish_report(warehouse, "genre_quality", genre.evaluate(model, predictions))
    return warehouse


def train_recommender(reviews: DataFrame, output: str, k: int = 10) -> Warehouse:
    """Publish the top ``k`` ``recommendations`` per reviewer and evaluate them against held-out reviews."""
    interactions = reviews.dropna(subset=recommend.READING)
    history = recommend.ReviewHistory.of(interactions.filter(~is_held_out()))
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        recommendations = warehouse.replace("recommendations", history.recommend(k))
        metrics = recommend.evaluate(
            recommendations, history.most_popular(k), interactions.filter(is_held_out())
        )
        publish_report(warehouse, "recommendation_quality", metrics)
    return warehouse
