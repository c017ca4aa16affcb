"""Convert long-format weights to MLlib sparse vectors and cluster them."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfwise.models import UNLIMITED_ITERATIONS
from shelfwise.operators.portions import pack_rows
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.session import run_concurrently
from shelfwise.storage import checkpoint, materialize_with_metric, scratch_dir, spread


def index_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Return the vocabulary with a zero-based ``index`` in alphabetical order, and its size."""
    indexed = with_exclusive_prefix_sum(vocabulary, ["term"]).withColumn(
        "index", F.col("before").cast("int")
    )
    return materialize_with_metric(indexed.drop("before"), F.count("*"))


def build_book_vectors(entries: DataFrame, num_features: int) -> DataFrame:
    """Build one sparse ``features`` vector per book from rows of ``asin``, ``index`` and ``value``.

    A vector has at most ``num_features`` entries. It is written using MLlib's Parquet layout for vectors
    and read back as a ``VectorUDT``, which avoids creating Python objects.
    """
    spark = entries.sparkSession
    entries_by_book = (
        pack_rows(entries.select("asin", "index", "value"), "asin")
        .groupBy("asin")
        .agg(F.collect_list(F.struct("index", "value")).alias("parts"))
        .select(
            "asin",
            F.flatten("parts.index").alias("index"),
            F.flatten("parts.value").alias("value"),
        )
        .select("asin", F.sort_array(F.arrays_zip("index", "value")).alias("entries"))
    )
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.value").cast("array<double>").alias("values"),
    )
    path = f"{scratch_dir(spark, 'vectors')}/rows"
    entries_by_book.select("asin", sparse_vector.alias("features")).write.parquet(path)
    schema = StructType().add("asin", StringType()).add("features", VectorUDT())
    # Seeded sampling in MLlib is reproducible only if the row order is deterministic.
    return spread(spark.read.schema(schema).parquet(path), "asin").sortWithinPartitions(
        "asin"
    )


def assign_kmeans_clusters(
    vectors: DataFrame, features_col: str, num_clusters: int, num_runs: int
) -> DataFrame:
    """Add a ``cluster_id`` to each unit vector, running k-means until no centroid moves by more than 1e-3.

    K-means is sensitive to initialisation, so ``num_runs`` models are fitted concurrently and the one with the
    lowest training cost is used.
    """
    # Checkpoint to avoid repeating the shuffle and sort for every fit and summary. Unlike a table, it keeps row order.
    vectors = checkpoint(vectors)
    # In high dimensions, the default k-means|| initialisation favours outliers and produces singleton clusters.
    estimator = KMeans(
        k=num_clusters,
        initMode="random",
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-3,
        featuresCol=features_col,
        predictionCol="cluster_id",
    )
    fit_tasks = [
        partial(estimator.copy().setSeed(seed).fit, vectors) for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(vectors.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors)
