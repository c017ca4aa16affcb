"""Check that the models score the expected rows and outperform their baselines on held-out data."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shelfwise.functions.reviews import STAR_RATINGS
from shelfwise.jobs import training
from shelfwise.models import genre, rating, recommend
from shelfwise.operators.tfidf import count_terms
from shelfwise.plans import learning
from shelfwise.plans.shared_sql import HELPFUL_VOTES
from shelfwise.sources import tables
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows, run_sql


def get_books_with_terms(data_dir):
    return {
        r["asin"]
        for r in brute_force.table(data_dir, "reviews")
        if brute_force.terms(r["review_text"])
    } - {None}


def test_rating_predictions_cover_held_out_and_unrated_reviews(spark, data_dir):
    texts, expected = {}, []
    for review in brute_force.table(data_dir, "reviews"):
        stars = review["overall"] if review["overall"] in range(1, 6) else None
        if review["review_text"] is not None and (
            stars is None or review["review_id"] % 5 == 0
        ):
            expected.append((review["review_id"], stars))
            texts[review["review_id"]] = review["review_text"]
    result = collect_rows(learning.predict_rating_from_text(spark, data_dir))
    assert_same_rows([row[:2] for row in result], expected)
    assert all(1 <= predicted <= 5 for _, _, predicted in result)
    assert len(
        {(texts[review_id], predicted) for review_id, _, predicted in result}
    ) == len(set(texts.values()))


def test_rating_model_beats_mean_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    warehouse = training.train_rating(tables.reviews(spark, sample_dir), str(tmp_path))
    errors = [
        stars - predicted
        for _, stars, predicted in collect_rows(warehouse.read("rating_predictions"))
        if stars
    ]
    metrics = warehouse.read("rating_quality").first()
    assert metrics.rmse == pytest.approx(math.sqrt(fmean(error**2 for error in errors)))
    reviews_with_text = [
        review
        for review in brute_force.table(sample_dir, "reviews")
        if review["review_text"] is not None
    ]
    rated = [
        review for review in reviews_with_text if review["overall"] in STAR_RATINGS
    ]
    train_mean = fmean(review["overall"] for review in rated if review["review_id"] % 5)
    baseline = math.sqrt(
        fmean(
            (review["overall"] - train_mean) ** 2
            for review in rated
            if review["review_id"] % 5 == 0
        )
    )
    assert (
        metrics.baseline_rmse == pytest.approx(baseline)
        and metrics.rmse < 0.9 * baseline
    )

    texts = ["wonderful, loved it", "dull and boring"]
    unseen_df = made_up.create_table_df(
        spark, "reviews", [{"review_text": text} for text in texts]
    )
    positive, negative = rating.predict(
        PipelineModel.load(warehouse.folder("rating_model")), unseen_df
    ).collect()
    assert positive.predicted > negative.predicted + 1


def test_models_learn_from_single_rare_term(spark):
    common_text = " ".join(f"word{number}" for number in range(600))
    rows = [
        {
            "review_text": f"{common_text} rare" if n < 4 else common_text,
            "overall": 1 if n < 4 else 5,
        }
        for n in range(40)
    ]
    model = rating.fit(
        made_up.create_table_df(spark, "reviews", rows).withColumnRenamed(
            "overall", "rating"
        )
    )
    with_rare, without_rare = rating.predict(
        model, made_up.create_table_df(spark, "reviews", [rows[0], rows[-1]])
    ).collect()
    assert with_rare.predicted < without_rare.predicted

    texts = {
        "a": f"{common_text} rare",
        "b": common_text,
        "c": "other",
        "d": "other",
        "e": "other",
        "new": "rare",
    }
    counts_df = count_terms(
        made_up.create_table_df(
            spark, "reviews", [{"asin": a, "review_text": t} for a, t in texts.items()]
        )
    )
    books_df = counts_df.selectExpr(
        "asin", "if(asin < 'c', 'Poetry', 'Travel') AS genre"
    ).distinct()
    predictions_df = genre.predict(
        genre.fit(counts_df, books_df.filter("asin != 'new'")),
        counts_df,
        books_df.filter("asin = 'new'"),
    )
    assert predictions_df.first().predicted_genre == "Poetry"


def test_helpfulness_predictions_cover_held_out_and_unvoted_reviews(spark, data_dir):
    labels_sql = (
        "SELECT review_id, CASE WHEN b >= 1 THEN a > b / 2 END AS label FROM voted"
    )
    _, expected = run_sql(
        f"WITH {HELPFUL_VOTES} {labels_sql} WHERE label IS NULL OR review_id % 5 = 0",
        data_dir,
    )
    result = collect_rows(learning.predict_helpfulness(spark, data_dir))
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= probability <= 1 for _, _, probability in result)


def test_helpfulness_model_auc_beats_random_baseline(spark, sample_dir, tmp_path):
    warehouse = training.train_helpfulness(
        tables.reviews(spark, sample_dir), str(tmp_path)
    )
    scores_by_label = brute_force.group_by_key(
        row[1:] for row in collect_rows(warehouse.read("helpfulness_predictions"))
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    )
    assert auc > 0.63
    assert warehouse.read(
        "helpfulness_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_genre_predictions_cover_held_out_and_unlabelled_books(spark, data_dir):
    genres = brute_force.get_genres_by_asin(brute_force.table(data_dir, "products"))
    train_genres, expected = set(), []
    for asin, reviews in brute_force.group_by_key(
        (r["asin"], r) for r in brute_force.table(data_dir, "reviews")
    ).items():
        if asin is None or not any(
            brute_force.terms(review["review_text"]) for review in reviews
        ):
            continue
        if (
            genres.get(asin) is not None
            and min(review["review_id"] for review in reviews) % 5
        ):
            train_genres.add(genres[asin])
        else:
            expected.append((asin, genres.get(asin)))
    result = collect_rows(learning.classify_book_genre(spark, data_dir))
    assert_same_rows([row[:2] for row in result], expected)
    assert {row[2] for row in result} <= train_genres


def test_genre_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    reviews_df = tables.reviews(spark, sample_dir)
    products_df = tables.products(spark, sample_dir)
    warehouse = training.train_genre(reviews_df, products_df, str(tmp_path))
    accuracy = fmean(
        label == predicted
        for _, label, predicted in collect_rows(warehouse.read("genre_predictions"))
        if label
    )
    metrics = warehouse.read("genre_quality").first()
    assert metrics.accuracy == pytest.approx(accuracy)
    held_out = {
        asin: label
        for asin, label, _ in collect_rows(warehouse.read("genre_predictions"))
        if label
    }
    genres = brute_force.get_genres_by_asin(brute_force.table(sample_dir, "products"))
    train_counts = Counter(
        genres[asin]
        for asin in get_books_with_terms(sample_dir) - set(held_out)
        if genres.get(asin)
    )
    majority_class = min(train_counts, key=lambda name: (-train_counts[name], name))
    baseline = fmean(label == majority_class for label in held_out.values())
    assert (
        metrics.baseline_accuracy == pytest.approx(baseline)
        and accuracy > baseline + 0.4
    )


def test_recommends_up_to_ten_unread_books_per_reviewer(spark, data_dir):
    interactions = {
        (review["reviewer_id"], review["asin"])
        for review in brute_force.table(data_dir, "reviews")
        if review["review_id"] % 5
        and None not in (review["reviewer_id"], review["asin"])
    }
    books = {asin for _, asin in interactions}
    recs_by_reviewer = brute_force.group_by_key(
        (row[0], row[1:])
        for row in sorted(collect_rows(learning.recommend_books(spark, data_dir)))
    )
    for reviewer, history in brute_force.group_by_key(interactions).items():
        recs = recs_by_reviewer.pop(reviewer, [])
        ranks, asins, scores = ([entry[field] for entry in recs] for field in range(3))
        assert ranks == list(range(1, min(10, len(books) - len(history)) + 1))
        assert len((set(asins) & books) - set(history)) == len(asins)
        assert scores == sorted(scores, reverse=True)
    assert not recs_by_reviewer


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    warehouse = training.train_recommender(
        tables.reviews(spark, sample_dir), str(tmp_path)
    )
    reviews = brute_force.table(sample_dir, "reviews")
    held_out = {
        (r["reviewer_id"], r["asin"]) for r in reviews if r["review_id"] % 5 == 0
    }
    metrics = warehouse.read("recommendation_quality").first()
    assert metrics.hits == len(
        held_out
        & set(
            collect_rows(
                warehouse.read("recommendations").select("reviewer_id", "asin")
            )
        )
    )

    interactions = [
        (review["reviewer_id"], review["asin"])
        for review in reviews
        if review["review_id"] % 5
    ]
    train_interactions = [
        interaction for interaction in interactions if None not in interaction
    ]
    popularity = Counter(asin for _, asin in train_interactions)
    baseline = 0
    ranked_asins = sorted(popularity, key=lambda asin: (-popularity[asin], asin))
    for reviewer, history in brute_force.group_by_key(train_interactions).items():
        baseline += sum(
            (reviewer, asin) in held_out
            for asin in [asin for asin in ranked_asins if asin not in history][:10]
        )
    assert metrics.baseline_hits == baseline and metrics.hits > 1.15 * baseline > 0


def test_recommendations_count_all_cooccurrences_across_history_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "_STRETCH", 7)
    monkeypatch.setattr(recommend, "_PAGE", 4)
    rng = random.Random(1)
    histories = {
        f"R{n}": rng.sample(
            [f"B{book}" for book in range(90)], rng.choice([1, 3, 12, 70])
        )
        for n in range(60)
    }
    cooccurrences = defaultdict(Counter)
    popularity = Counter(asin for history in histories.values() for asin in history)
    for history in histories.values():
        for i, asin in enumerate(history):
            cooccurrences[asin].update(
                history[max(i - 5, 0) : i] + history[i + 1 : i + 6]
            )

    expected, reviews = [], []
    for reviewer, history in histories.items():
        scores = (
            max(
                cooccurrences[source][asin] / (cooccurrences[source].total() + 10)
                for source in history
            )
            + 0.5 * count / popularity.total()
            for asin, count in popularity.items()
            if asin not in history
        )
        expected += [
            (reviewer, *entry)
            for entry in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]
        reviews += [
            {"reviewer_id": reviewer, "asin": asin, "unix_review_time": n}
            for n, asin in enumerate(history)
        ]
    assert_same_rows(
        recommend.ReviewHistory.of(made_up.create_table_df(spark, "reviews", reviews))
        .recommend()
        .drop("asin"),
        expected,
    )


def check_clusters(spark, data_dir):
    """Verify centroid distances and return the fraction of variance unexplained by the clusters, adjusted for chance."""
    scores = brute_force.tfidf(brute_force.table(data_dir, "reviews"))
    min_doc_freq = max(10, len({score[0] for score in scores}) / 100)
    weights = {
        (asin, term): tfidf
        for asin, term, _, doc_freq, _, tfidf in scores
        if doc_freq >= min_doc_freq and tfidf
    }
    result = sorted(collect_rows(learning.cluster_books(spark, data_dir)))
    assert [row[0] for row in result] == sorted({asin for asin, _ in weights})
    if not result:
        return None

    terms = sorted({term for _, term in weights})
    vectors = np.array(
        [[weights.get((row[0], term), 0.0) for term in terms] for row in result]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cluster_ids, assignments = np.unique(
        [row[1] for row in result], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(12))
    centroids = [
        vectors[assignments == cluster].mean(axis=0)
        for cluster in range(len(cluster_ids))
    ]
    distances = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[assignments, np.arange(len(result))]
    assert [row[2] for row in result] == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.97
    return (assigned_distances**2).sum() / (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum() + 11 / (len(result) - 1)


def test_clusters_report_correct_centroid_distances(spark, data_dir):
    check_clusters(spark, data_dir)


def test_clusters_explain_more_variance_than_random_assignment(spark, sample_dir):
    assert check_clusters(spark, sample_dir) < 0.96


def test_every_book_with_terms_has_topic_shares_that_sum_to_one(spark, data_dir):
    distributions = brute_force.group_by_key(
        (row[0], row[2])
        for row in collect_rows(learning.review_topics(spark, data_dir))
    )
    assert set(distributions) == get_books_with_terms(data_dir)
    assert all(
        len(shares) == 12 and sum(shares) == pytest.approx(1)
        for shares in distributions.values()
    )


def test_dominant_topics_have_high_genre_purity(spark, sample_dir):
    genres = brute_force.get_genres_by_asin(brute_force.table(sample_dir, "products"))
    result = collect_rows(learning.review_topics(spark, sample_dir))
    assert all(len(terms) == 10 for *_, terms in result)
    distributions = brute_force.group_by_key(
        (asin, (share, topic)) for asin, topic, share, _ in result if genres.get(asin)
    )
    genres_by_topic = brute_force.group_by_key(
        (max(distribution)[1], genres[asin])
        for asin, distribution in distributions.items()
    )
    purity = sum(
        max(Counter(labels).values()) for labels in genres_by_topic.values()
    ) / len(distributions)
    assert purity > 0.8
