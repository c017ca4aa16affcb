"""Hashed TF-IDF: a fixed-width vector per review, with no vocabulary to build or distribute.

Text is lowercased and split on every whitespace character, keeping punctuation. Each token is counted in the
bucket given by its MurmurHash3. Bucket counts are weighted by ln((m + 1) / (d + 1)), where m is the number of
training reviews and d is the bucket's document frequency. The model stores one weight per bucket regardless
of corpus size, and applying it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.storage import create_small_dataframe

DEFAULT_NUM_FEATURES = 20
LARGE_NUM_FEATURES = 2**18


def tokenize(reviews: DataFrame) -> DataFrame:
    """Add a ``tokens`` column. ``review_text`` must not be null."""
    return Tokenizer(inputCol="review_text", outputCol="tokens").transform(reviews)


def count_tokens(reviews: DataFrame, width: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add ``tokens`` and the sparse term-frequency vector ``counts``."""
    return HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=width
    ).transform(tokenize(reviews))


@dataclass(frozen=True)
class HashedTfidf:
    """A fitted TF-IDF model with one IDF weight per hash bucket."""

    idf: IDFModel

    @classmethod
    def fit(cls, reviews: DataFrame, width: int = DEFAULT_NUM_FEATURES) -> HashedTfidf:
        """Fit the IDF weights in one pass over the reviews."""
        return cls.fit_counts(count_tokens(reviews, width), width)

    @classmethod
    def fit_counts(cls, reviews: DataFrame, width: int) -> HashedTfidf:
        """Like :meth:`fit`, for reviews that already have a ``counts`` column."""
        estimator = IDF(inputCol="counts", outputCol="weights")
        try:
            return cls(estimator.fit(reviews))
        except Py4JJavaError:
            if not reviews.isEmpty():
                raise
        # MLlib fails on an empty corpus, whose weights should all be ln(1) = 0. Fitting one text with no tokens
        # and minDocFreq=1 gives the same weights, and the nonzero minDocFreq flags the corpus as empty.
        placeholder = create_small_dataframe(
            reviews.sparkSession, {"review_text": [" "]}, "review_text string"
        )
        return cls(estimator.setMinDocFreq(1).fit(count_tokens(placeholder, width)))

    @classmethod
    def load(cls, path: str) -> HashedTfidf:
        """Load a model written by :meth:`save`."""
        return cls(IDFModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.idf.save(path)

    def transform(self, reviews: DataFrame) -> DataFrame:
        """Add ``tokens`` and the ``counts`` and ``weights`` vectors. Supports streaming DataFrames."""
        return self.idf.transform(count_tokens(reviews, self.idf.idf.size))

    def bucket_weights(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``bucket`` with ``doc_freq``, ``corpus_size`` and ``idf``."""
        weights = self.idf.idf.toArray()
        corpus_size = 0 if self.idf.getMinDocFreq() else self.idf.numDocs
        columns = {
            "bucket": range(len(weights)),
            "doc_freq": list(self.idf.docFreq),
            "corpus_size": [corpus_size] * len(weights),
            "idf": weights,
        }
        return create_small_dataframe(
            spark,
            columns,
            "bucket int, doc_freq bigint, corpus_size bigint, idf double",
        )


def explode_buckets(vectors: DataFrame, *keys: str) -> DataFrame:
    """Return one row per non-empty ``bucket`` with ``token_count`` and, if fitted, ``weight``, without densifying."""
    counts = F.unwrap_udt("counts")
    array_cols = [
        counts["indices"].alias("bucket"),
        counts["values"].cast("array<bigint>").alias("token_count"),
    ]
    if "weights" in vectors.columns:
        array_cols.append(F.unwrap_udt("weights")["values"].alias("weight"))
    return vectors.select(*keys, F.inline(F.arrays_zip(*array_cols)))


def collision_report(
    reviews: DataFrame,
    widths: Sequence[int] = (DEFAULT_NUM_FEATURES, 1024, LARGE_NUM_FEATURES),
) -> DataFrame:
    """Report hash collisions between distinct tokens at each vector width."""
    # Exploding the column directly would make the optimizer infer a size filter that tokenizes two more times.
    tokens = (
        tokenize(reviews)
        .select(F.explode(F.array_distinct("tokens")).alias("token"))
        .distinct()
    )
    hashed = tokens.select(F.array("token").alias("tokens"))
    for width in widths:
        hashed = HashingTF(
            inputCol="tokens", outputCol=f"at_{width}", numFeatures=width
        ).transform(hashed)
    bucket_assignments = (
        F.struct(
            F.lit(width).alias("width"),
            F.unwrap_udt(f"at_{width}")["indices"][0].alias("bucket"),
        )
        for width in widths
    )
    bucket_counts = (
        hashed.select(F.inline(F.array(*bucket_assignments)))
        .groupBy("width", "bucket")
        .count()
    )
    report = bucket_counts.groupBy("width").agg(
        F.sum("count").alias("tokens"),
        F.count("*").alias("used_buckets"),
        F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("colliding_tokens"),
        F.max("count").alias("fullest_bucket"),
    )
    all_widths = create_small_dataframe(
        reviews.sparkSession, {"width": list(widths)}, "width int"
    )
    return all_widths.join(report, "width", "left").fillna(0)
