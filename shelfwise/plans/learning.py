"""Prediction, clustering and topic modeling queries on the ingested reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import training
from shelfwise.models import shelves, topics
from shelfwise.operators.tfidf import Corpus
from shelfwise.sources.tables import products, reviews, reviews_for_tokenization
from shelfwise.storage import scratch_dir


def predict_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from the text of held-out and unrated reviews."""
    warehouse = training.train_rating(
        reviews_for_tokenization(spark, data_dir), scratch_dir(spark, "rating")
    )
    return warehouse.read("rating_predictions")


def predict_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being voted helpful for held-out reviews and reviews with no votes."""
    warehouse = training.train_helpfulness(
        reviews_for_tokenization(spark, data_dir), scratch_dir(spark, "helpfulness")
    )
    return warehouse.read("helpfulness_predictions")


def classify_book_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of held-out and unlabeled books from their reviews."""
    reviews_df = reviews(spark, data_dir)
    products_df = products(spark, data_dir)
    return training.train_genre(
        reviews_df, products_df, scratch_dir(spark, "genre")
    ).read("genre_predictions")


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten books per reviewer, excluding books they have already reviewed."""
    warehouse = training.train_recommender(
        reviews(spark, data_dir), scratch_dir(spark, "recommendations")
    )
    return warehouse.read("recommendations")


def cluster_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into twelve clusters based on their review text."""
    return shelves.cluster(Corpus.of(reviews(spark, data_dir)))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve topics with their top terms, and each book's topic distribution."""
    return topics.discover_topics(Corpus.of(reviews(spark, data_dir)))
