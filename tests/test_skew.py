"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import coreviews, prepare, ranking, similarity
from shelfwise.operators.joins import lookup, lookup_sparse, filter_by_keys, tiled_join
from shelfwise.operators.tfidf import Corpus
from shelfwise.plans import preparation_sql, reviews_sql, terms_sql
from shelfwise.sources import tables
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where 75% of rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.nullif(F.col("id") % 97, F.lit(1)))
    return spark.range(num_rows).withColumn("key", key)


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = create_skewed_df(spark, 400)
    lookup_df = spark.range(70).selectExpr("int(id % 60) AS key", "id AS fact")
    assert_same_rows(
        lookup(df, lookup_df, "key", how), collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(spark, 4000)
    lookup_df = spark.range(100).toDF("key")
    assert get_largest_partition_share(df.join(lookup_df, "key")) > 0.75
    assert get_largest_partition_share(lookup(df, lookup_df, "key")) < 0.45


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join(spark, how):
    df = create_skewed_df(spark, 400)
    lookup_df = spark.range(1, 30).selectExpr("int(id) AS key", "id AS fact")
    result = lookup_sparse(df, lookup_df, ["key"], how)
    # A plain join moves the join key to the front; a sparse lookup preserves column order.
    assert result.columns == (
        ["id", "key", "fact"] if how in ("inner", "left") else ["id", "key"]
    )
    assert_same_rows(
        result, collect_rows(df.join(lookup_df, "key", how).select(result.columns))
    )


@pytest.mark.usefixtures("as_if_large")
def test_sparse_lookup_preserves_columns_with_special_names(spark):
    df = spark.range(3).selectExpr("id", "'a' AS _word", "'b' AS _bits", "'c' AS `d.e`")
    result = lookup_sparse(
        df, spark.range(1).selectExpr("id", "7 AS fact"), ["id"], "left"
    )
    assert_same_rows(
        result,
        [(0, "a", "b", "c", 7), (1, "a", "b", "c", None), (2, "a", "b", "c", None)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_selective_key_filter_shuffles_few_rows(spark, event_log):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    event_log.read()
    assert filter_by_keys(spark.range(100_000), spark.range(50)).count() == 50
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    assert (
        0
        < sum(
            map(int, re.findall(r'"Shuffle Records Written":(\d+)', event_log.read()))
        )
        < 1000
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = create_skewed_df(spark, 80)
    right_df = create_skewed_df(spark, 60).withColumnRenamed("id", "other")
    joined_df = tiled_join(left_df, right_df, "key", tile_side=8)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert get_largest_partition_share(joined_df) < 0.45


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sum_carries_across_range_partitions(spark):
    df = create_skewed_df(spark, 900)
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected = df.withColumn("before", F.sum("id").over(window) - F.col("id"))
    assert_same_rows(
        ranking.with_exclusive_prefix_sum(df, [F.desc("id")], ["key"], F.col("id")),
        collect_rows(expected),
    )


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact_across_range_partitions(spark):
    df = (
        create_skewed_df(spark, 900)
        .dropna()
        .withColumn("value", F.col("id") * F.col("id") % 101)
    )
    assert_same_rows(
        ranking.exact_medians(df, "key", "value"),
        collect_rows(df.groupBy("key").agg(F.median("value"))),
    )


@pytest.mark.usefixtures("as_if_large")
def test_concat_reviews_handles_hot_key(spark, tmp_path):
    ids = random.Random(2).sample(range(10**12), 3100)
    reviews = [
        {"review_id": id_, "asin": "AB"[n < 1000], "review_text": str(n)}
        for n, id_ in enumerate(ids)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        reviews=reviews,
        products=[{"asin": "A"}, {"asin": "A"}, {"asin": "B"}],
    )
    result = prepare.concat_reviews(
        tables.reviews(spark, data_dir), tables.products(spark, data_dir)
    )
    assert_matches_sql(result, preparation_sql.CONCAT_REVIEWS, data_dir)


@pytest.mark.parametrize("prolific_above", [1, 20])
def test_prolific_reviewer_pruning_preserves_top_co_reviewed_books(
    spark, tmp_path, prolific_above
):
    rng = random.Random(3)
    review_counts = [150, 140, 100, 60, 30, *(rng.randint(1, 8) for _ in range(80))]
    reviews = [
        {"reviewer_id": f"R{reviewer}", "asin": f"B{book}"}
        for reviewer, review_count in enumerate(review_counts)
        for book in rng.sample(range(150), review_count)
    ]
    data_dir = made_up.write_tables(tmp_path, reviews=reviews)
    result = coreviews.top_co_reviewed_books(
        tables.reviews(spark, data_dir), prolific_above=prolific_above
    )
    assert_matches_sql(result, reviews_sql.CO_REVIEWED_BOOKS, data_dir)


def test_candidate_pairs_scale_linearly_for_overlapping_prolific_reviewers(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    monkeypatch.setattr(coreviews, "_BLOCK_BOOKS", 200)
    reviews = [
        {"reviewer_id": f"R{n}", "asin": f"B{book}"}
        for n in range(40)
        for book in rng.sample(range(900), 300)
    ]
    data_dir = made_up.write_tables(tmp_path, reviews=reviews)
    reviews_df = tables.reviews(spark, data_dir).select("asin", "reviewer_id")
    # A full self-join on reviewer_id would produce 3,588,000 pairs of distinct books.
    assert (
        coreviews.find_candidate_pairs(reviews_df, k=5, prolific_above=256).count()
        <= 6 * 900
    )
    assert_matches_sql(
        coreviews.top_co_reviewed_books(reviews_df),
        reviews_sql.CO_REVIEWED_BOOKS,
        data_dir,
    )


def test_pruning_preserves_pairs_similar_through_common_terms(spark, tmp_path):
    rng = random.Random(4)
    words = [f"w{rank}" for rank in range(40)]
    weights = [1 / (rank + 3) for rank in range(40)]
    reviews = [
        {
            "asin": f"B{book}",
            "review_text": " ".join(
                ["always", *rng.choices(words, weights, k=rng.randrange(60))]
            ),
        }
        for book in range(120)
    ]
    data_dir = made_up.write_tables(tmp_path, reviews=reviews)
    result = similarity.find_similar_pairs(Corpus.of(tables.reviews(spark, data_dir)))
    assert_matches_sql(result, terms_sql.SIMILAR_BOOKS, data_dir)
