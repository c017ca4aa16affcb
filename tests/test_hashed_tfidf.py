"""Test hashed TF-IDF against known vectors and a pure Python MurmurHash3 implementation."""

import math
from collections import Counter

import pytest

from shelfwise.models.hashed_tfidf import HashedTfidf, explode_buckets
from shelfwise.plans import hashed
from tests import brute_force, made_up
from tests.compare import assert_same_rows

# Example sentences from MLlib's TF-IDF guide, with their token counts in 20 hash buckets.
KNOWN_COUNTS = {
    "Hi I heard about Spark": {6: 1, 8: 1, 13: 1, 16: 2},
    "I wish Java could use case classes": {0: 1, 2: 1, 7: 2, 13: 1, 15: 1, 16: 1},
    "Logistic regression models are neat": {3: 1, 4: 1, 6: 1, 11: 1, 19: 1},
}


@pytest.fixture
def corpus(data_dir):
    return brute_force.catalogued(
        brute_force.table(data_dir, "reviews"), brute_force.table(data_dir, "products")
    )


def test_matches_mllib_guide_example(spark):
    sentences_df = made_up.create_table_df(
        spark, "reviews", [{"review_text": text} for text in KNOWN_COUNTS]
    )
    expected = [
        (text, bucket, count, count * math.log(4 / 3 if bucket in (6, 13, 16) else 2))
        for text, counts in KNOWN_COUNTS.items()
        for bucket, count in counts.items()
    ]
    assert_same_rows(
        explode_buckets(
            HashedTfidf.fit(sentences_df).transform(sentences_df), "review_text"
        ),
        expected,
    )


def test_fit_on_empty_input_gives_zero_weights(spark):
    model = HashedTfidf.fit(made_up.create_table_df(spark, "reviews", []), width=3)
    assert_same_rows(
        model.bucket_weights(spark), [(bucket, 0, 0, 0.0) for bucket in range(3)]
    )


def test_low_dimensional_vectors(spark, data_dir, corpus):
    expected = brute_force.compute_hashed_tfidf(corpus, corpus, ("review_id", "asin"))
    assert_same_rows(hashed.hashed_tfidf(spark, data_dir), expected)
    assert_same_rows(hashed.hashing_tf(spark, data_dir), [row[:-1] for row in expected])


def test_high_dimensional_vectors(spark, data_dir, corpus):
    expected = brute_force.compute_hashed_tfidf(
        corpus, corpus, ("review_id", "asin"), 262_144
    )
    assert_same_rows(hashed.hashed_tfidf_wide(spark, data_dir), expected)


def test_saved_model_idf_weights(spark, data_dir, corpus):
    doc_freq = Counter(
        bucket
        for review in corpus
        for bucket in brute_force.buckets(review["review_text"], 20)
    )
    n_docs = len(corpus)
    expected = [
        (b, doc_freq[b], n_docs, math.log((n_docs + 1) / (doc_freq[b] + 1)))
        for b in range(20)
    ]
    assert_same_rows(hashed.idf_weights(spark, data_dir), expected)


def test_collision_report(spark, data_dir, corpus):
    tokens = {
        token
        for review in corpus
        for token in brute_force.tokens(review["review_text"])
    }
    expected = []
    for num_buckets in (20, 1024, 262_144):
        bucket_sizes = Counter(
            brute_force.murmur3(token) % num_buckets for token in tokens
        ).values()
        num_colliding_tokens = sum(size for size in bucket_sizes if size > 1)
        expected.append(
            (
                num_buckets,
                len(tokens),
                len(bucket_sizes),
                num_colliding_tokens,
                max(bucket_sizes, default=0),
            )
        )
    assert_same_rows(hashed.hash_collision_report(spark, data_dir), expected)
