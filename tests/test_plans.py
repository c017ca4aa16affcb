"""Tests that physical query plans are suitable for large inputs."""

import re

import pytest

from shelfwise.plans import correlation, end_to_end, hashed, preparation, reviews, terms


@pytest.fixture
def plan_of(spark, made_up_dir, capsys):
    def explain(query):
        query(spark, made_up_dir).explain()
        return capsys.readouterr().out

    return explain


def test_correlation_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(correlation.corr_price_length)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "asin:string,price:double",
        "asin:string,review_text:string",
    }
    assert "PushedFilters: [IsNotNull(" in plan and "partial_avg" in plan


@pytest.mark.parametrize("query", [terms.tfidf, terms.top_tfidf])
def test_tfidf_uses_no_window_functions(plan_of, query):
    assert "Window" not in plan_of(query)


@pytest.mark.parametrize("query", [terms.book_keywords, reviews.most_helpful_reviews])
def test_top_k_per_book_applies_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(query))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query, spread_by",
    [
        (terms.tfidf, "_salt"),
        (reviews.reviewer_profiles, "_salt"),
        (preparation.join_reviews_products, "_column"),
    ],
)
def test_tables_above_threshold_are_not_broadcast(plan_of, query, spread_by):
    plan = plan_of(query)
    assert "Broadcast" not in plan and re.search(
        rf"hashpartitioning\(.*{spread_by}", plan
    )


@pytest.mark.parametrize(
    "query, costly_call, times",
    [
        (terms.term_counts, "regexp_extract_all(", 1),
        (hashed.hash_collision_report, "UDF(review_text", 1),
    ],
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    plan_of, query, costly_call, times
):
    assert plan_of(query).count(costly_call) == times


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query, costly_steps",
    [
        (hashed.hashed_tfidf_wide, [r"UDF\(review_text"]),
        (
            end_to_end.price_length_correlation_job,
            [r"from_json\(", r"fields#\d+\[layout#\d+\.places\.review_id"],
        ),
        (
            end_to_end.hashed_tfidf_job,
            [r"from_json\(", r"fields#\d+\[layout#\d+\.places\.review_id"],
        ),
        (terms.linked_book_similarity, [r"Join \[shorter#\d+L, _row"]),
    ],
)
def test_hot_key_detection_does_not_recompute_expensive_steps(
    spark, made_up_dir, plans_run, query, costly_steps
):
    query(spark, made_up_dir).collect()
    for pattern in costly_steps:
        assert sum(bool(re.search(pattern, plan)) for plan in plans_run()) == 1, pattern
