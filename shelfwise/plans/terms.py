"""Exact TF-IDF and other term analyses over the ingested reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import books, catalog, keywords, similarity, vocabulary
from shelfwise.operators.tfidf import (
    Corpus,
    count_documents,
    count_terms,
    tokenize,
    top_by_tfidf,
)
from shelfwise.sources.tables import (
    products,
    reviews,
    reviews_for_tokenization,
    search_phrases,
)


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize reviews into one row per term occurrence."""
    return tokenize(reviews_for_tokenization(spark, data_dir), "review_id", "asin")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each book's reviews."""
    return count_terms(reviews(spark, data_dir))


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books whose reviews contain at least one term."""
    return count_documents(reviews(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (term, book) pair with the term's document frequency and IDF."""
    corpus = _load_corpus(spark, data_dir)
    return corpus.with_idf(corpus.counts.select("term", "asin"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term-document matrix: each term's count and relative frequency per book."""
    corpus = _load_corpus(spark, data_dir)
    return corpus.with_tf(corpus.counts)


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with each term's document frequency and IDF."""
    return _load_corpus(spark, data_dir).vocabulary()


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of every term in every book."""
    return (
        _load_corpus(spark, data_dir)
        .scores()
        .select("asin", "term", "tf", "docs_with_term", "idf", "tfidf")
    )


def top_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 (book, term) pairs with the most occurrences."""
    return _load_corpus(spark, data_dir).largest_counts()


def top_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 (term, book) pairs with the highest IDF."""
    return _load_corpus(spark, data_dir).rarest_terms()


def top_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest TF-IDF scores."""
    return top_by_tfidf(tfidf(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten terms by TF-IDF, for use as tags on its page."""
    return keywords.book_keywords(_load_corpus(spark, data_dir))


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top three terms by TF-IDF."""
    return keywords.review_keywords(reviews(spark, data_dir))


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 20 terms by mean TF-IDF across its books."""
    return keywords.category_keywords(
        _load_corpus(spark, data_dir), books.categories(products(spark, data_dir))
    )


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books whose reviews best match each search query."""
    return keywords.search(
        _load_corpus(spark, data_dir), search_phrases(spark, data_dir)
    )


def linked_book_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF cosine similarity of the two books in each also-bought link."""
    links = catalog.links(products(spark, data_dir), "also_bought")
    return similarity.compute_link_similarity(_load_corpus(spark, data_dir), links)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all book pairs with a TF-IDF cosine similarity of at least 0.5."""
    return similarity.find_similar_pairs(_load_corpus(spark, data_dir))


def praise_and_blame_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's lift in positive versus negative reviews."""
    return vocabulary.compute_sentiment_lift(reviews_for_tokenization(spark, data_dir))


def frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur at least five times, with their lift."""
    return vocabulary.compute_bigram_lift(reviews(spark, data_dir))


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 terms by year-over-year growth."""
    return vocabulary.find_trending_terms(reviews_for_tokenization(spark, data_dir))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates: terms that account for at least 0.1% of all term occurrences."""
    return vocabulary.find_frequent_terms(reviews_for_tokenization(spark, data_dir))


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.of(reviews(spark, data_dir))
