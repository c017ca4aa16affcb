"""Tests that streaming results match batch results, including after a restart that replays a micro-batch."""

import math
import re

import pytest

from shelfwise.jobs.replicas import BookRatings
from shelfwise.models.hashed_tfidf import HashedTfidf
from shelfwise.plans import streams, streams_sql
from shelfwise.session import session_settings
from shelfwise.sources import delivery, tables
from shelfwise.sources.review_csv import HEADER
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import books, health, ingest, streaks, vocabulary
from shelfwise.streaming.runtime import replay
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def delete_first_batch_commit(output_dir):
    """Simulate a crash after the first micro-batch is written but before it is committed to the checkpoint."""
    for marker in ("0", ".0.crc"):
        (output_dir / "_checkpoint" / "commits" / marker).unlink()


def run_stream_with_restart(
    spark, base_dir, table_name, first_batch, second_batch, start_query
):
    """Stream ``first_batch``, simulate a crash before its checkpoint commit, then add ``second_batch`` and restart."""
    input_dir = str(base_dir / "inbox")
    output_dir = base_dir / "output"
    for rows in (first_batch, second_batch):
        batch_df = made_up.create_table_df(spark, table_name, rows)
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            spark.readStream.schema(batch_df.schema).parquet(input_dir), str(output_dir)
        ).awaitTermination()
        if rows is first_batch:
            delete_first_batch_commit(output_dir)
    return Warehouse(spark, str(output_dir))


def test_review_ingest(spark, data_dir):
    expected = {
        tuple(review.values())
        for review in brute_force.read_delivered_reviews(data_dir)
    }
    assert_same_rows(streams.stream_review_ingest(spark, data_dir), expected)


def test_review_ingest_resumes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    # Synthetic records, one of them intentionally malformed.
    (input_dir / "1.csv").write_text(f"{HEADER}\n1,A,,5,first,,,,,\n2,broken\n")
    ingest.start_ingest(spark, str(input_dir), str(output_dir)).awaitTermination()
    delete_first_batch_commit(output_dir)
    delete_first_batch_commit(output_dir / "staged")
    (input_dir / "2.csv").write_text(
        f"{HEADER}\n1,A,,5,first,,,,,\n1,A,,5,edited,,,,,\n"
    )
    ingest.start_ingest(spark, str(input_dir), str(output_dir)).awaitTermination()

    df = ingest.read_ingested_records(spark, str(output_dir))
    assert_same_rows(
        delivery.sound_reviews(df).select("review_id", "review_text"),
        [(1, "first"), (1, "edited")],
    )
    [(file_name, raw_text)] = delivery.select_rejected_records(df).collect()
    assert file_name.endswith("1.csv") and raw_text == "2,broken"


def test_hashed_scoring(spark, data_dir):
    corpus = brute_force.catalogued(
        brute_force.table(data_dir, "reviews"), brute_force.table(data_dir, "products")
    )
    changes = {
        c["change_id"]: c
        for c in brute_force.table(data_dir, "review_changes")
        if c["review_text"] is not None
    }
    expected = brute_force.compute_hashed_tfidf(
        corpus, list(changes.values()), ("change_id", "review_id")
    )
    assert_same_rows(streams.stream_hashed_scoring(spark, data_dir), expected)


def test_hashed_scoring_resumes(spark, tmp_path):
    corpus = [{"review_text": "good book"}, {"review_text": "bad book"}]
    model = HashedTfidf.fit(made_up.create_table_df(spark, "reviews", corpus))
    changes = [
        {"change_id": n, "review_id": 7, "review_text": text}
        for n, text in enumerate(["good", "new"])
    ]
    warehouse = run_stream_with_restart(
        spark,
        tmp_path,
        "review_changes",
        changes[:1],
        changes,
        lambda df, path: ingest.start_scoring(df, model, path),
    )
    expected = brute_force.compute_hashed_tfidf(
        corpus, changes, ("change_id", "review_id")
    )
    assert_same_rows(ingest.read_scored_changes(spark, warehouse.path), expected)


def test_vocabulary_resumes_and_tokenizes_once_in_jvm(
    spark, made_up_dir, tmp_path, plans_run
):
    reviews = brute_force.table(made_up_dir, "reviews")
    warehouse = run_stream_with_restart(
        spark,
        tmp_path,
        "reviews",
        reviews[200:],
        reviews[:200],
        vocabulary.start_vocabulary,
    )
    assert_matches_sql(
        vocabulary.read_vocabulary(warehouse),
        streams_sql.STREAM_DOCUMENT_FREQUENCY,
        made_up_dir,
    )
    assert max(plan.count("regexp_extract_all(") for plan in plans_run()) == 1
    assert not re.search("Python|Arrow|Pandas", "".join(plans_run()))


def test_weekly_activity_resumes_with_rocksdb_state_store(spark, made_up_dir, tmp_path):
    reviews = brute_force.table(made_up_dir, "reviews")
    warehouse = run_stream_with_restart(
        spark,
        tmp_path,
        "reviews",
        reviews[200:],
        reviews[:200],
        books.start_weekly_activity,
    )
    assert_matches_sql(
        warehouse.read("weekly_activity"),
        streams_sql.STREAM_WEEKLY_BOOK_ACTIVITY,
        made_up_dir,
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/_checkpoint/offsets/1").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_correlation_is_published_after_every_batch_and_resumes(
    spark, made_up_dir, tmp_path, caplog
):
    def start_query(reviews_df, output_dir):
        return books.start_correlation(
            reviews_df, tables.products(spark, made_up_dir), output_dir
        )

    reviews = brute_force.table(made_up_dir, "reviews")
    with caplog.at_level("INFO", "shelfwise"):
        warehouse = run_stream_with_restart(
            spark, tmp_path, "reviews", reviews[:200], reviews[200:], start_query
        )
    assert re.findall(r"reviews_seen=(\d+), n=\d+, r=-?0\.", caplog.text) == [
        "200",
        str(len(reviews)),
    ]
    assert_matches_sql(
        warehouse.read("correlation"),
        streams_sql.STREAM_PRICE_LENGTH_CORRELATION,
        made_up_dir,
    )


def test_correlation_is_null_when_mean_lengths_become_equal(spark, tmp_path):
    def create_reviews(asin, *lengths):
        return [{"asin": asin, "review_text": " " * (length - 1)} for length in lengths]

    products_df = made_up.create_table_df(
        spark, "products", [{"asin": "A", "price": 0.99}, {"asin": "B", "price": 7.1}]
    )
    first = create_reviews("A", 98) + create_reviews("B", 1, 1)
    second = create_reviews("A", 1, 1) + create_reviews("B", 98)
    warehouse = run_stream_with_restart(
        spark,
        tmp_path,
        "reviews",
        first,
        second,
        lambda df, path: books.start_correlation(df, products_df, path),
    )
    assert_same_rows(warehouse.read("correlation"), [(6, 2, None)])


def check_site_health(result, data_dir):
    events = {
        event["event_id"]: event
        for event in brute_force.table(data_dir, "site_log")
        if event["logged_at"]
    }
    events_by_hour = brute_force.group_by_key(
        (event["logged_at"].timestamp() // 3600, event) for event in events.values()
    )
    for hour_start, requests, errors, *estimates in collect_rows(result):
        hour_events = events_by_hour.pop(hour_start.timestamp() / 3600)
        assert (requests, errors) == (
            len(hour_events),
            sum(event["status"] in range(500, 600) for event in hour_events),
        )
        latencies = sorted(
            event["millis"]
            for event in hour_events
            if event["millis"] is not None and event["millis"] >= 0
        )
        exact_percentiles = [
            latencies[math.ceil(len(latencies) * p / 100) - 1]
            for p in (50, 95)
            if latencies
        ]
        assert estimates == (
            pytest.approx(exact_percentiles, rel=0.02, abs=1)
            if latencies
            else [None, None]
        )
    assert not events_by_hour


def test_site_health(spark, data_dir):
    check_site_health(streams.stream_site_health(spark, data_dir), data_dir)


def test_site_health_resumes_and_updates_past_hours(spark, made_up_dir, tmp_path):
    events = brute_force.table(made_up_dir, "site_log")
    warehouse = run_stream_with_restart(
        spark, tmp_path, "site_log", events[::2], events[1::2], health.start_site_health
    )
    check_site_health(warehouse.read("site_health"), made_up_dir)


def test_book_ratings_resume(spark, made_up_dir, tmp_path):
    def start_query(changes_df, output_dir):
        ratings = BookRatings(spark, output_dir)
        ratings.initialize(
            made_up.create_table_df(
                spark, "reviews", brute_force.table(made_up_dir, "reviews")
            )
        )
        return books.start_replication(changes_df, ratings)

    changes = brute_force.table(made_up_dir, "review_changes")
    warehouse = run_stream_with_restart(
        spark, tmp_path, "review_changes", changes[80:], changes[:80], start_query
    )
    assert_matches_sql(
        BookRatings(spark, warehouse.path).read(),
        streams_sql.STREAM_BOOK_RATINGS,
        made_up_dir,
    )


def test_late_review_merges_two_streaks_after_restart(spark, tmp_path):
    def create_reviews(*timestamps):
        return [
            {"reviewer_id": "R", "asin": "A", "unix_review_time": timestamp}
            for timestamp in timestamps
        ]

    week = streaks.SECONDS_PER_WEEK
    first_batch = create_reviews(-1, 2 * week - 3, 3 * week - 3)
    late_batch = create_reviews(week - 2)
    warehouse = run_stream_with_restart(
        spark, tmp_path, "reviews", first_batch, late_batch, streaks.start_streaks
    )
    assert_same_rows(
        warehouse.read("streaks"),
        [("R", -1, 2 * week - 3, 3, 1), ("R", 3 * week - 3, 3 * week - 3, 1, 1)],
    )


def test_small_replay_reduces_state_partitions_without_modifying_original_session(
    spark,
):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        replay_conf = replay(spark.range(10), "id").sparkSession.conf
        assert replay_conf.get("spark.sql.shuffle.partitions") == str(
            spark.sparkContext.defaultParallelism
        )
        assert replay_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
