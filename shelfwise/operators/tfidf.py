"""Exact TF-IDF, in long form: one row per document and term.

``tf`` is a term's count divided by the document's length, and ``idf`` is the unsmoothed
ln(documents / documents with the term). A document is usually all the reviews of one book. Documents
without terms are excluded. No stop word removal, stemming or vector normalization is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import has_terms, extract_case_sensitive_terms
from shelfwise.operators.joins import lookup, lookup_long_tail
from shelfwise.operators.portions import aggregate_per_document
from shelfwise.operators.ranking import descending_score_key, top_rows
from shelfwise.storage import materialize, create_small_dataframe


def tokenize(
    df: DataFrame, *keep_cols: Column | str, text: str = "review_text"
) -> DataFrame:
    """Return one row per occurrence of a lowercased ``term``, along with ``keep_cols``."""
    return df.select(
        *keep_cols, F.explode(extract_case_sensitive_terms(text)).alias("term")
    ).withColumn("term", F.lower("term"))


def count_terms(
    reviews: DataFrame,
    document: str = "asin",
    weight: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Count the ``occurrences`` of each term per document, optionally weighted by the review's ``weight`` column.

    Reviews with a null document key are skipped. ``reviews`` is read more than once, so it should be materialized.
    ``aggregates`` are computed over each document's counts and added as columns to each of its rows.
    """
    occurrence_weight = (F.col(weight) if weight else F.lit(1)).alias("each")

    def count_occurrences(texts: DataFrame) -> DataFrame:
        return (
            tokenize(texts, document, "each")
            .groupBy(document, "term")
            .agg(F.sum("each").alias("occurrences"))
        )

    texts = reviews.select(document, "review_text", occurrence_weight)
    return aggregate_per_document(
        texts, document, F.octet_length("review_text"), count_occurrences, **aggregates
    )


def count_documents(
    reviews: DataFrame, document: str = "asin", **aggregates: Column
) -> DataFrame:
    """Return one row with ``n_docs`` and any ``aggregates`` over the reviews that have terms, without tokenizing."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return reviews.filter(has_terms()).agg(
        F.count_distinct(document).alias("n_docs"), *agg_exprs
    )


def idf(n_docs: Column, docs_with_term: Column) -> Column:
    """Return the inverse document frequency."""
    return F.log(n_docs / docs_with_term)


def join_term_stats(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join materialized counts to a table of ``docs_with_term`` per ``term``. Only rare terms are shuffled."""
    return lookup_long_tail(counts, vocabulary, "term", "docs_with_term")


@dataclass(frozen=True)
class Corpus:
    """TF-IDF statistics derived from materialized term counts, which are read multiple times.

    Per-term totals are aggregated and joined back. A window would be more concise, but would send every book containing
    "the" to one task. Counts should include ``doc_length``: joining it later shuffles all counts once there are
    too many documents to broadcast. Providing ``n_docs`` saves a pass over the counts.
    """

    counts: DataFrame
    document: str = "asin"
    n_docs: int | None = None

    @classmethod
    def of(cls, reviews: DataFrame, document: str = "asin") -> Corpus:
        """Tokenize the reviews once and materialize their term counts with ``doc_length``."""
        return cls(
            materialize(
                count_terms(reviews, document, doc_length=F.sum("occurrences"))
            ),
            document,
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_length``, the number of term occurrences, per document."""
        return self.counts.groupBy(self.document).agg(
            F.sum("occurrences").alias("doc_length")
        )

    def size(self) -> DataFrame:
        """Return one row with the document count, ``n_docs``."""
        if self.n_docs is not None:
            return create_small_dataframe(
                self.counts.sparkSession, {"n_docs": [self.n_docs]}, "n_docs long"
            )
        return self.counts.agg(F.count_distinct(self.document).alias("n_docs"))

    def vocabulary(self, counts: DataFrame | None = None) -> DataFrame:
        """Return ``docs_with_term``, ``n_docs`` and ``idf`` per term.

        ``counts`` restricts the result to a subset of terms and must include every row for those terms.
        """
        return (
            (self.counts if counts is None else counts)
            .groupBy("term")
            .agg(F.count("*").alias("docs_with_term"))
            .withColumn("n_docs", self.size().scalar())
            .withColumn("idf", idf(F.col("n_docs"), F.col("docs_with_term")))
        )

    def counts_of(self, terms: DataFrame) -> DataFrame:
        """Filter the counts to the given terms."""
        return lookup(self.counts, terms.select("term").distinct(), "term", "left_semi")

    def with_tf(self, counts: DataFrame) -> DataFrame:
        """Add ``doc_length`` and ``tf`` to any subset of the corpus's counts."""
        columns = counts.drop("doc_length").columns
        if "doc_length" not in counts.columns:
            counts = lookup(counts, self.lengths(), self.document, like=self.counts)
        return counts.select(
            *columns,
            "doc_length",
            (F.col("occurrences") / F.col("doc_length")).alias("tf"),
        )

    def with_idf(self, counts: DataFrame) -> DataFrame:
        """Add ``docs_with_term`` and ``idf`` to the corpus's counts, or to a subset from :meth:`counts_of`."""
        joined = join_term_stats(counts, self.vocabulary(counts).drop("n_docs"))
        return joined.select(*counts.columns, "docs_with_term", "idf")

    def scores(self, terms: DataFrame | None = None) -> DataFrame:
        """Return the counts with ``tf``, ``idf`` and their product ``tfidf``, optionally filtered to ``terms``."""
        weighted = self.with_tf(
            self.with_idf(self.counts if terms is None else self.counts_of(terms))
        )
        return weighted.withColumn("tfidf", F.col("tf") * F.col("idf"))

    def largest_counts(self, k: int = 20) -> DataFrame:
        """Return :func:`top_by_occurrences`, computing ``tf`` for the top ``k`` rows only."""
        top_counts = self.counts.orderBy(F.desc("occurrences"), "asin", "term").limit(k)
        return top_by_occurrences(self.with_tf(top_counts), k)

    def rarest_terms(self, k: int = 20) -> DataFrame:
        """Return :func:`top_by_idf`, joining books to the ``k`` rarest terms only."""
        top_terms = self.vocabulary().orderBy("docs_with_term", "term").limit(k)
        return top_by_idf(lookup(self.counts, top_terms, "term"), k)


def top_by_occurrences(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` (book, term) pairs with the most occurrences."""
    df = frequencies.select("asin", "term", "occurrences", "tf")
    return top_rows(df, k, -F.col("occurrences"), "asin", "term")


def top_by_idf(weights: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` (term, book) pairs with the highest IDF."""
    return top_rows(
        weights.select("term", "asin", "docs_with_term", "idf"),
        k,
        "docs_with_term",
        "term",
        "asin",
    )


def top_by_tfidf(scores: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` (book, term) pairs with the highest TF-IDF scores."""
    df = scores.select("asin", "term", "tf", "docs_with_term", "idf", "tfidf")
    return top_rows(df, k, descending_score_key("tfidf"), "asin", "term")
