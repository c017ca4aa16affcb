"""Small test cases with expected results obtained independently of this codebase."""

import math

import pytest

from shelfwise.models.hashed_tfidf import count_tokens
from shelfwise.plans import correlation, terms
from tests import made_up
from tests.compare import assert_same_rows

# Two reviews with their token counts in each of 20 hash buckets.
KNOWN_VECTORS = [
    (
        "simply stated and translated, this copy is easily understood. the review says it has to have eleven "
        "more words to be accepted, so here they are.",
        [2, 0, 2, 1, 1, 0, 2, 0, 3, 2, 1, 1, 1, 1, 0, 3, 2, 1, 2, 1],
    ),
    (
        "i have several translations of the yoga sutras and did find this one a fairly understandable one. "
        "it has a decent layout and you can move through it fairly fast.",
        [1, 0, 3, 0, 1, 1, 4, 3, 0, 1, 1, 3, 0, 3, 0, 2, 1, 1, 3, 2],
    ),
]


def make_reviews(*asin_text_pairs):
    return [
        {"review_id": n, "asin": asin, "review_text": text}
        for n, (asin, text) in enumerate(asin_text_pairs)
    ]


def test_correlations_handle_missing_texts_and_zero_prices_differently(spark, tmp_path):
    reviews = make_reviews(
        ("A", "good book"),
        ("A", None),
        ("B", "a  b "),
        ("C", "one two three"),
        ("D", "free"),
        ("E", ""),
        ("Z", "a b"),
    )
    prices = {"A": 1.0, "B": 2.0, "C": 4.0, "D": 0.0, "E": None, "F": 9.0}
    products = [{"asin": asin, "price": price} for asin, price in prices.items()]
    input_dir = made_up.write_tables(tmp_path, reviews=reviews, products=products)
    assert tuple(
        correlation.corr_price_length(spark, input_dir).first()
    ) == pytest.approx((3, 0.433555), abs=1e-6)
    assert tuple(
        correlation.corr_complete_reviews(spark, input_dir).first()
    ) == pytest.approx((4, 0.680336), abs=1e-6)


def test_tfidf_excludes_books_without_terms(spark, tmp_path):
    reviews = make_reviews(
        ("A", "Good, good book"),
        ("A", "it's_OK"),
        ("B", "bad book"),
        ("C", "!!!"),
        ("D", None),
    )
    scores_df = terms.tfidf(spark, made_up.write_tables(tmp_path, reviews=reviews))
    expected = [
        ("A", "good", math.log(2) / 3),
        *(("A", term, math.log(2) / 6) for term in ("it", "s", "ok")),
        ("A", "book", 0.0),
        ("B", "bad", math.log(2) / 2),
        ("B", "book", 0.0),
    ]
    assert_same_rows(scores_df.select("asin", "term", "tfidf"), expected)


@pytest.mark.parametrize("text, counts", KNOWN_VECTORS, ids=["first", "second"])
def test_hashed_counts(spark, text, counts):
    review_df = made_up.create_table_df(spark, "reviews", make_reviews(("A", text)))
    assert list(count_tokens(review_df).first().counts.toArray()) == counts
