"""Vocabulary statistics, updated incrementally as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import text
from shelfwise.operators import tfidf
from shelfwise.operators.books import filter_with_asin
from shelfwise.operators.portions import aggregate_per_document
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize
from shelfwise.streaming import runtime

# Sentinel appended to every text that has terms, so its document frequency equals the number of books.
_ANY_TERM = ""

_TERMS_PER_ROW = 4096


def start_vocabulary(
    reviews: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each term's occurrence count and document frequency, counting a book on its first use of the term.

    The terms seen for each book are stored in chunks in ``book_terms`` and committed together with the counts.
    Each batch shuffles only the rows for its own books and adds only the terms that are new to those books.
    """
    return runtime.commit_each_batch(
        filter_with_asin(reviews).select("asin", "review_text"),
        output,
        _upsert_batch,
        interval,
    )


def read_vocabulary(warehouse: Warehouse) -> DataFrame:
    """Read the current vocabulary. ``idf`` is computed on read because each new book changes it for every term."""
    counts = warehouse.read("vocabulary")
    n_docs = counts.filter(F.col("term") == _ANY_TERM).select("docs_with_term").scalar()
    return counts.filter(F.col("term") != _ANY_TERM).withColumn(
        "idf", tfidf.idf(n_docs, F.col("docs_with_term"))
    )


def _upsert_batch(warehouse: Warehouse, reviews: DataFrame) -> None:
    texts = reviews.filter(text.has_terms()).withColumn("known", F.lit(False))
    if "vocabulary" in warehouse:
        known_terms = warehouse.read_matching("book_terms", texts.select("asin"))
        texts = texts.union(
            materialize(known_terms.select("asin", "terms", F.lit(True).alias("known")))
        )
    book_term_counts = materialize(
        aggregate_per_document(
            texts, "asin", F.octet_length("review_text"), _count_book_terms
        )
    )

    doc_freq_delta = F.count_if("is_new").alias("docs_with_term")
    counts = book_term_counts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), doc_freq_delta
    )
    if "vocabulary" in warehouse:
        counts = materialize(counts)
        combined_counts = counts.union(
            warehouse.read_matching("vocabulary", counts.select("term"))
        )
        counts = (
            combined_counts.groupBy("term")
            .agg(F.sum("occurrences"), F.sum("docs_with_term"))
            .toDF(*counts.columns)
        )
    warehouse.upsert("vocabulary", counts, ["term"])

    new_terms = (
        book_term_counts.filter(F.col("is_new") & (F.col("term") != _ANY_TERM))
        .withColumn(
            "row",
            F.call_function(
                "div", F.monotonically_increasing_id(), F.lit(_TERMS_PER_ROW)
            ),
        )
        .groupBy("row", "asin")
        .agg(F.collect_list("term").alias("terms"))
        .select(
            "asin",
            F.array_min("terms").alias("first_term"),
            F.array_join("terms", " ").alias("terms"),
        )
    )
    warehouse.upsert("book_terms", new_terms, ["asin", "first_term"])


def _count_book_terms(texts: DataFrame) -> DataFrame:
    """Count ``occurrences`` per book and term in texts not marked ``known``. ``is_new`` flags terms new to the book."""
    tokens = texts.select(
        "asin",
        "known",
        F.explode(F.array_append(text.extract_case_sensitive_terms(), _ANY_TERM)).alias(
            "term"
        ),
    )
    return (
        tokens.groupBy("asin", F.lower("term").alias("term"))
        .agg(
            F.count_if(~F.col("known")).alias("occurrences"),
            (~F.max("known")).alias("is_new"),
        )
        .filter(F.col("occurrences") > 0)
    )
