"""Tables maintained through change data capture (CDC) of review inserts, updates and deletes.

Each stored review carries the version of the change that produced it, and only newer changes are applied.
Changes can therefore arrive late, duplicated or in arbitrary batches. A merge writes only the changed rows
and commits them atomically with any derived tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.reviews import rating
from shelfwise.functions.text import null_safe_review_length, terms
from shelfwise.operators import changes
from shelfwise.operators.books import filter_with_asin
from shelfwise.operators.portions import aggregate_per_document
from shelfwise.operators.tfidf import Corpus, count_terms
from shelfwise.sources.schemas import REVIEW_FIELDS
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize, materialize_with_metric

# Approximate bytes of text per term count row, so that counts are partitioned like their source text.
_BYTES_PER_COUNT = 16


class ReviewReplica:
    """Replica of the reviews table. Subclasses store fewer columns and maintain aggregates over them."""

    def __init__(self, spark: SparkSession, path: str):
        self.warehouse = Warehouse(spark, path)

    def initialize(self, reviews: DataFrame) -> None:
        """Store the initial snapshot of the reviews. Does nothing if already initialized."""
        if "versions" in self.warehouse:
            return
        with self.warehouse.commit():
            snapshot = self.warehouse.replace(
                "versions", changes.build_initial_versions(reviews, self._kept_values())
            )
            self._update_totals(snapshot.withColumn("sign", F.lit(1)))

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch of changes atomically. If interrupted, readers still see the previous state."""
        incoming = materialize(changes.get_latest_versions(batch, self._kept_values()))
        existing = self.warehouse.read_matching(
            "versions", incoming.select("review_id")
        )
        transitions = materialize(changes.compute_transitions(existing, incoming))
        with self.warehouse.commit():
            self.warehouse.upsert(
                "versions", transitions.select("after.*"), ["review_id"]
            )
            self._update_totals(changes.to_signed_deltas(transitions))

    def reviews(self) -> DataFrame:
        """Return the stored columns of all active (non-deleted) reviews."""
        return changes.get_active_records(self.warehouse.read("versions"))

    def _kept_values(self) -> list[Column | str]:
        return [name for name in REVIEW_FIELDS if name != "review_id"]

    def _update_totals(self, deltas: DataFrame) -> None:
        """Update aggregates for added (``sign`` 1) and retracted (``sign`` -1) rows within the open commit."""

    def _add_to(
        self, table: str, deltas: DataFrame, key_cols: list[str], count_col: str
    ) -> None:
        """Add deltas to the stored totals for each key, and delete keys whose ``count_col`` drops to 0."""
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in key_cols
        ]
        totals = deltas.groupBy(*key_cols).agg(*sum_exprs)
        if table in self.warehouse:
            totals = materialize(totals)
            existing = self.warehouse.read_matching(table, totals.select(*key_cols))
            totals = totals.unionByName(existing).groupBy(*key_cols).agg(*sum_exprs)
        self.warehouse.upsert(table, totals, key_cols, removed_when=f"{count_col} = 0")


class BookRatings(ReviewReplica):
    """Incrementally maintained review count, mean rating and mean review length per book."""

    def read(self) -> DataFrame:
        """Return statistics for books with at least one active review."""
        return self.warehouse.read("book_totals").select(
            "asin",
            "reviews",
            F.try_divide("stars", "ratings").alias("mean_rating"),
            F.try_divide("total_length", "reviews").alias("avg_length"),
        )

    def _kept_values(self) -> list[Column | str]:
        return [
            "asin",
            rating().alias("rating"),
            null_safe_review_length().alias("length"),
        ]

    def _update_totals(self, deltas: DataFrame) -> None:
        measures = {
            "reviews": F.lit(1),
            "ratings": F.col("rating").isNotNull().cast("int"),
            "stars": F.col("rating"),
            "total_length": F.col("length"),
        }
        signed_measures = (
            (F.col("sign") * measure).alias(name) for name, measure in measures.items()
        )
        self._add_to(
            "book_totals",
            filter_with_asin(deltas).select("asin", *signed_measures),
            ["asin"],
            "reviews",
        )


class TermIndex(ReviewReplica):
    """Incrementally maintained term counts per book. Stores each review's terms to avoid rereading its text."""

    def refresh_scores(self) -> DataFrame:
        """Recompute and publish ``tfidf`` from the current counts. Every score depends on the number of books."""
        scores = (
            self._current_corpus()
            .scores()
            .select("asin", "term", "occurrences", "docs_with_term", "tfidf")
        )
        with self.warehouse.commit():
            return self.warehouse.replace("tfidf", scores)

    def _current_corpus(self) -> Corpus:
        """Materialize the current term counts and count the books in the same pass."""
        counts = self.warehouse.read("term_counts")
        if "doc_length" not in counts.columns:
            return Corpus(materialize(counts))
        # Observed metrics do not support distinct counts, but each book's term frequencies sum to 1.
        counts, tf_sum = materialize_with_metric(
            counts, F.sum(F.col("occurrences") / F.col("doc_length"))
        )
        return Corpus(counts, n_docs=round(tf_sum or 0))

    def _kept_values(self) -> list[Column | str]:
        return ["asin", terms().alias("terms")]

    def _update_totals(self, deltas: DataFrame) -> None:
        """Upsert term counts by book, so that resolving the latest version compares books rather than terms."""
        texts = deltas.select(
            "asin", F.array_join("terms", " ").alias("review_text"), "sign"
        )
        doc_length = F.sum("occurrences")
        counts = count_terms(texts, weight="sign", doc_length=doc_length)
        if "term_counts" in self.warehouse:
            count_deltas = materialize(
                counts.drop("doc_length").filter(F.col("occurrences") != 0)
            )
            existing = self.warehouse.read_matching(
                "term_counts", count_deltas.select("asin")
            )
            # Preserve the schema of an index that was created without doc_length.
            doc_aggs = (
                {"doc_length": doc_length} if "doc_length" in existing.columns else {}
            )
            combined = count_deltas.unionByName(
                materialize(existing.drop("doc_length"))
            )
            counts = aggregate_per_document(
                combined, "asin", F.lit(_BYTES_PER_COUNT), _sum_term_counts, **doc_aggs
            )
        self.warehouse.upsert(
            "term_counts",
            counts,
            ["asin"],
            removed_when="occurrences = 0",
            unique=False,
        )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("asin", "term").agg(F.sum("occurrences").alias("occurrences"))
