"""Predict a book's genre from its review text.

The model is a table of ``genre``, ``term`` and ``weight``. It contains every term that is more frequent in a genre
than across all books, with weights L2-normalised per genre. Each book is assigned its highest-scoring genre. One
row with a null term stores the majority genre, the fallback for books with no matching terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import descending_score_key
from shelfwise.storage import materialize, materialize_with_metric


def fit(term_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model from term counts per ``asin`` and the ``genre`` labels of the training books."""
    genre_sizes, num_books = materialize_with_metric(
        labels.groupBy("genre").agg(F.count("*").alias("size")), F.sum("size")
    )
    doc_freqs = materialize(
        lookup(term_counts.select("asin", "term"), labels, "asin")
        .groupBy("genre", "term")
        .count()
    )
    overall_shares = doc_freqs.groupBy("term").agg(
        (F.sum("count") / F.lit(num_books or 1)).alias("overall_share")
    )

    # Weight each term by its contribution to the genre's KL divergence from all books. This favours terms that
    # are both frequent in the genre and more frequent there than elsewhere.
    genre_share = F.col("count") / F.col("size")
    weighted = materialize(
        lookup(lookup(doc_freqs, genre_sizes, "genre"), overall_shares, "term")
        .withColumn("weight", genre_share * F.log(genre_share / F.col("overall_share")))
        .filter(F.col("weight") > 0)
    )
    norms = weighted.groupBy("genre").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    )
    normalised_weight = (F.col("weight") / F.col("norm")).alias("weight")
    term_weights = lookup(weighted, norms, "genre").select(
        "genre", "term", normalised_weight
    )
    majority_genre = (
        genre_sizes.orderBy(F.desc("size"), "genre").limit(1).select("genre")
    )
    return term_weights.unionByName(majority_genre, allowMissingColumns=True)


def predict(model: DataFrame, term_counts: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to ``books``, using only their term counts."""
    book_term_counts = lookup(term_counts, books.select("asin"), "asin", "left_semi")
    top_genres = (
        lookup(book_term_counts, model, "term")
        .groupBy("asin", "genre")
        .agg(F.sum(F.log1p("occurrences") * F.col("weight")).alias("score"))
        .groupBy("asin")
        .agg(
            F.min_by("genre", F.struct(descending_score_key("score"), "genre")).alias(
                "best"
            )
        )
    )
    predicted = F.coalesce("best", _get_majority_genre(model).scalar())
    return books.join(top_genres, "asin", "left").select(
        *books.columns, predicted.alias("predicted_genre")
    )


def evaluate(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the model and majority-class baseline accuracy on books with a ``listed_genre``."""
    prediction_cols = {"accuracy": "predicted_genre", "baseline_accuracy": "commonest"}
    return predictions.withColumn("commonest", _get_majority_genre(model).scalar()).agg(
        F.count("listed_genre").alias("held_out"),
        *(
            F.avg((F.col("listed_genre") == F.col(column)).cast("int")).alias(metric)
            for metric, column in prediction_cols.items()
        ),
    )


def _get_majority_genre(model: DataFrame) -> DataFrame:
    return model.filter(F.col("term").isNull()).select("genre")
