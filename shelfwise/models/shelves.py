"""Cluster books whose reviews use similar language, using k-means on L2-normalised TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.models.vectors import (
    build_book_vectors,
    assign_kmeans_clusters,
    index_vocabulary,
)
from shelfwise.operators.joins import lookup
from shelfwise.operators.tfidf import Corpus
from shelfwise.storage import materialize, create_small_dataframe

# A term must appear in at least MIN_BOOKS books and at least 1 / MIN_DOC_FREQUENCY_DIVISOR of all books.
# The second threshold bounds the vector dimension by a multiple of the average book's vocabulary size.
MIN_BOOKS = 10
MIN_DOC_FREQUENCY_DIVISOR = 100


def cluster(corpus: Corpus, num_clusters: int = 12, num_runs: int = 2) -> DataFrame:
    """Return each book's ``cluster_id`` and its ``distance`` to the cluster centroid.

    Books with a zero vector are excluded.
    """
    doc_frequency = F.col("docs_with_term")
    is_frequent = (doc_frequency >= MIN_BOOKS) & (
        doc_frequency * MIN_DOC_FREQUENCY_DIVISOR >= F.col("n_docs")
    )
    vocabulary, size = index_vocabulary(
        corpus.vocabulary()
        .filter(is_frequent & (F.col("idf") > 0))
        .select("term", "idf")
    )
    if not size:
        columns = dict.fromkeys(("asin", "cluster_id", "distance"), [])
        return create_small_dataframe(
            vocabulary.sparkSession,
            columns,
            "asin string, cluster_id int, distance double",
        )

    entries = lookup(corpus.counts, vocabulary, "term").withColumn(
        "value", F.col("occurrences") * F.col("idf")
    )
    vectors = Normalizer(inputCol="features", outputCol="unit").transform(
        build_book_vectors(entries, size)
    )
    return _compute_centroid_distances(
        assign_kmeans_clusters(vectors.drop("features"), "unit", num_clusters, num_runs)
    )


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute distances to the centroids of the final assignments, as the fitted centres lag by one iteration."""
    unit = F.unwrap_udt("unit")
    entries = assignments.select(
        "asin",
        "cluster_id",
        F.inline(
            F.arrays_zip(unit["indices"].alias("index"), unit["values"].alias("value"))
        ),
    )
    feature_sums = entries.groupBy("cluster_id", "index").agg(
        F.sum("value").alias("total")
    )
    centroids = materialize(
        lookup(
            feature_sums, assignments.groupBy("cluster_id").count(), "cluster_id"
        ).select("cluster_id", "index", (F.col("total") / F.col("count")).alias("mean"))
    )
    partial_sums = (
        lookup(entries, centroids, ["cluster_id", "index"])
        .groupBy("asin", "cluster_id")
        .agg(
            F.sum(F.col("value") * (F.col("value") - 2 * F.col("mean"))).alias(
                "own_part"
            )
        )
    )
    centroid_sq_norms = centroids.groupBy("cluster_id").agg(
        F.sum(F.col("mean") * F.col("mean")).alias("mean_part")
    )
    distance = F.sqrt(F.greatest(F.col("own_part") + F.col("mean_part"), F.lit(0.0)))
    return lookup(partial_sums, centroid_sq_norms, "cluster_id").select(
        "asin", "cluster_id", distance.alias("distance")
    )
