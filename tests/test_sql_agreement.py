"""Tests that every query with reference SQL returns the same columns and rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from shelfwise.cli import get_named_queries
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()


def statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def compare(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_core_and_merge_queries_match_sql_with_salting(spark, data_dir):
    names = [
        "corr_price_length",
        "corr_complete_reviews",
        "term_frequency",
        "inverse_document_frequency",
        "tfidf",
    ]
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                partial(compare, spark, data_dir),
                ["incremental_tfidf", "apply_review_changes", *names],
            )
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""
    selected = {
        item.callspec.params["name"]: 0
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, spark, data_dir, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
