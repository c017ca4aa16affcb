"""Topic modelling of reviews: find the terms that distinguish clusters of similar books.

Books are unit TF-IDF vectors over all terms. A few steps of subspace iteration (Halko, Martinsson and Tropp,
"Finding Structure with Randomness", 2011) embed each book in the dominant subspace, and k-means clusters the
embeddings. A topic weights each term by its contribution to the cluster's divergence from the corpus, and a book's
topic mixture reflects its similarity to each topic. Terms and books stay distributed; only a topics-by-topics matrix
is collected to the driver.

Each entry of a book's vector is log(1 + occurrences) * IDF / norm. The IDF and norm are applied to the term and book
vectors, so the large table holds only counts and is not shuffled during the iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stats import uniform
from shelfwise.models.vectors import assign_kmeans_clusters
from shelfwise.operators.joins import lookup, repeated_lookup
from shelfwise.operators.portions import pack_rows, unpack_rows
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.tfidf import Corpus, join_term_stats
from shelfwise.storage import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metric,
    create_small_dataframe,
    spread,
)

NUM_TOP_TERMS = 10

# A book's self-similarity is 1, mostly from terms unique to it. Discounting it speeds convergence to shared components.
_SELF_SIMILARITY = 0.8


def discover_topics(
    corpus: Corpus, num_topics: int = 12, iterations: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each book's ``share`` of each ``topic``, with the topic's top ``terms``. Shares sum to 1 per book.

    Every book with terms gets a topic mixture; a book that matches no topic gets equal shares.
    """
    spark = corpus.counts.sparkSession
    vocabulary, n_docs = materialize_with_metric(
        corpus.vocabulary().drop("idf"), F.max("n_docs")
    )
    if not n_docs:
        columns = dict.fromkeys(("asin", "topic", "share", "terms"), [])
        return create_small_dataframe(
            spark, columns, "asin string, topic int, share double, terms array<string>"
        )

    # The IDF is smoothed, so that no book with terms has a zero vector.
    idf = F.log((n_docs + 1) / F.col("docs_with_term"))
    entries = join_term_stats(corpus.counts, vocabulary).withColumn(
        "value", F.log1p("occurrences") * idf
    )
    norms = materialize(_compute_book_norms(entries))
    shared = materialize(
        entries.filter(F.col("docs_with_term") > 1).select(
            "asin", "term", "occurrences"
        )
    )

    initial_vector = F.array(
        *(uniform("asin", F.lit(axis)) - 0.5 for axis in range(num_topics))
    )
    books = materialize(norms.withColumn("vector", initial_vector))
    with repeated_lookup(
        materialize(pack_rows(shared, "asin")), "asin", books, iterations
    ) as with_terms:
        for _ in range(iterations):
            books = materialize_and_clean_up(
                spark,
                partial(
                    _subspace_iteration_step, shared, with_terms, books, idf, num_topics
                ),
            )
    books = books.select("asin", "vector")
    embeddings = (
        spread(books, "asin")
        .sortWithinPartitions("asin")
        .withColumn("vector", array_to_vector("vector"))
    )
    clusters = assign_kmeans_clusters(
        Normalizer(inputCol="vector", outputCol="unit").transform(embeddings),
        "unit",
        num_topics,
        num_runs,
    )
    assignments = clusters.select("asin", F.col("cluster_id").alias("topic")).join(
        norms.drop("unshared"), "asin"
    )
    topic_vectors = materialize(_build_topic_vectors(entries, assignments))

    topic_weights = F.array(
        *(
            F.sum(F.when(F.col("topic") == n, F.col("value")).otherwise(0))
            for n in range(num_topics)
        )
    )
    term_vectors = (
        topic_vectors.groupBy("term")
        .agg(topic_weights.alias("vector"))
        .join(vocabulary, "term")
    )
    book_vectors = _aggregate_book_vectors(
        corpus.counts, term_vectors, idf, num_topics
    ).join(norms, "asin")
    similarities = book_vectors.withColumn(
        "vector", F.transform("vector", lambda score: score / F.col("norm"))
    )
    # Square the similarities so the best match outweighs the baseline from terms common to all books.
    weights = F.transform("vector", lambda score: score * score + 1e-18)
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    mixtures = similarities.select(
        "asin", total.alias("total"), F.posexplode(weights).alias("topic", "weight")
    )
    top_terms = top_per_group(
        topic_vectors, "topic", NUM_TOP_TERMS, F.desc("value"), "term"
    )
    terms = top_terms.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("terms")
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    mixtures_with_terms = mixtures.join(F.broadcast(terms), "topic", "left")
    return mixtures_with_terms.select(
        "asin", "topic", share, F.coalesce("terms", F.array()).alias("terms")
    )


def _compute_book_norms(entries: DataFrame) -> DataFrame:
    """Compute each book's L2 ``norm`` and ``unshared``, the fraction of its squared norm from terms unique to it."""
    square = F.col("value") * F.col("value")
    unshared = F.sum(F.when(F.col("docs_with_term") == 1, square).otherwise(0)) / F.sum(
        square
    )
    return entries.groupBy("asin").agg(
        F.sqrt(F.sum(square)).alias("norm"), unshared.alias("unshared")
    )


def _l2_normalise(entries: DataFrame, key: str) -> DataFrame:
    entries = materialize(entries)
    norms = entries.groupBy(key).agg(
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")
    )
    return lookup(entries, norms, key).select(
        key, "term", (F.col("value") / F.col("norm")).alias("value")
    )


def _weighted_vector_sum(weight: Column, size: int) -> Column:
    return F.array(
        *(F.sum(weight * F.col("vector")[axis]) for axis in range(size))
    ).alias("vector")


def _aggregate_book_vectors(
    counts: DataFrame, term_vectors: DataFrame, scale: Column, size: int
) -> DataFrame:
    """Compute the weighted sum of the scaled term vectors for each book."""
    scaled = term_vectors.select(
        "term",
        "docs_with_term",
        F.transform("vector", lambda x: x * scale).alias("vector"),
    )
    return (
        join_term_stats(counts, scaled)
        .groupBy("asin")
        .agg(_weighted_vector_sum(F.log1p("occurrences"), size))
    )


def _subspace_iteration_step(
    shared: DataFrame,
    with_terms: Callable[[DataFrame], DataFrame],
    books: DataFrame,
    rarity: Column,
    size: int,
) -> DataFrame:
    """Project the book vectors into term space and back, then re-orthonormalise the basis.

    A term unique to one book only rescales that book's vector, so the ``unshared`` part is applied directly.
    """
    # Each task emits a partial vector for every term it sees, so coalesce to one task per core.
    packed_rows = with_terms(books).coalesce(
        books.sparkSession.sparkContext.defaultParallelism
    )
    term_vectors = (
        unpack_rows(packed_rows, "term", "occurrences")
        .groupBy("term")
        .agg(
            F.count("*").alias("docs_with_term"),
            _weighted_vector_sum(F.log1p("occurrences") / F.col("norm"), size),
        )
    )
    projections = _aggregate_book_vectors(
        shared, materialize(term_vectors), rarity * rarity, size
    ).toDF("asin", "echo")
    shifted = F.zip_with(
        F.coalesce("echo", F.array_repeat(F.lit(0.0), size)),
        "vector",
        lambda projected, current: projected / F.col("norm")
        + (F.col("unshared") - _SELF_SIMILARITY) * current,
    )
    gram_sql = ", ".join(
        f"sum(vector[{row}] * vector[{column}])"
        for row in range(size)
        for column in range(size)
    )
    updated = materialize(
        books.join(projections, "asin", "left")
        .withColumn("vector", shifted)
        .drop("echo")
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.reshape(updated.selectExpr(f"array({gram_sql})").first()[0], (size, size))
    )
    whitening_matrix = (
        eigvecs
        * (eigvals > 1e-12 * eigvals.max())
        / np.sqrt(np.maximum(eigvals, 1e-300))
    )

    def project_onto(axis: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", axis, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return updated.withColumn(
        "vector", F.transform(F.array(*map(F.lit, whitening_matrix.T)), project_onto)
    )


def _build_topic_vectors(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build a unit vector per ``topic`` from the terms whose mean weight in its books exceeds the corpus mean."""
    assignments, num_books = materialize_with_metric(assignments, F.count("*"))
    total = F.sum(F.col("value") / F.col("norm")).alias("total")
    sums = materialize(
        lookup(entries, assignments, "asin").groupBy("topic", "term").agg(total)
    )
    corpus_means = sums.groupBy("term").agg(
        (F.sum("total") / num_books).alias("overall")
    )
    topic_mean = F.col("total") / F.col("count")
    joined = lookup(
        lookup(sums, assignments.groupBy("topic").count(), "topic"),
        corpus_means,
        "term",
        like=sums,
    )
    weighted = joined.select(
        "topic",
        "term",
        (topic_mean * F.log(topic_mean / F.col("overall"))).alias("value"),
    )
    return _l2_normalise(weighted.filter(F.col("value") > 0), "topic")
