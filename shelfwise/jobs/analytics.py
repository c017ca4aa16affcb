"""End-to-end price correlation and TF-IDF jobs over a raw delivery. Malformed records are skipped."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import storage
from shelfwise.jobs.landing import land_datasets
from shelfwise.jobs.report import publish_report
from shelfwise.models.hashed_tfidf import DEFAULT_NUM_FEATURES, HashedTfidf
from shelfwise.operators import books, correlation, prepare, tfidf
from shelfwise.session import run_concurrently
from shelfwise.sources import delivery, review_csv
from shelfwise.sources.delivery import Source
from shelfwise.sources.warehouse import Warehouse

AGREEMENT_TOLERANCE = 1e-9


def price_length_correlation(
    spark: SparkSession, source: Source, output: str
) -> Warehouse:
    """Publish the ``correlation`` between price and mean review length for listings with a positive price."""
    reviews, products = _load_valid_rows(spark, source)
    with Warehouse(spark, output).commit() as warehouse:
        publish_report(
            warehouse, "correlation", _compute_listing_correlation(reviews, products)
        )
    return warehouse


def complete_review_correlation(
    spark: SparkSession, source: Source, output: str
) -> Warehouse:
    """Publish ``complete_correlation``: price vs. mean length of reviews with text, including free books.

    The report includes the underlying sums. ``agrees`` indicates whether the coefficient derived from them
    matches the directly computed one within tolerance.
    """
    moments = correlation.moments(
        books.text_review_observations(*_load_valid_rows(spark, source))
    )
    within_tolerance = F.abs(F.col("r") - F.col("r_from_sums")) <= AGREEMENT_TOLERANCE
    agrees = F.coalesce(within_tolerance, F.col("r").eqNullSafe(F.col("r_from_sums")))
    with Warehouse(spark, output).commit() as warehouse:
        publish_report(
            warehouse, "complete_correlation", moments.withColumn("agrees", agrees)
        )
    return warehouse


def book_tfidf(spark: SparkSession, source: Source, output: str) -> Warehouse:
    """Publish ``tfidf`` scores per book and term, plus the top 20 by term count, IDF and TF-IDF."""
    texts = delivery.sound_reviews(delivery.parse_reviews(spark, source)).select(
        "asin", "review_text"
    )
    corpus = tfidf.Corpus.of(storage.materialize(texts))
    with Warehouse(spark, output).commit() as warehouse:
        scores = warehouse.replace("tfidf", corpus.scores())
        run_concurrently(
            spark,
            lambda: publish_report(
                warehouse, "top_term_counts", tfidf.top_by_occurrences(scores)
            ),
            lambda: publish_report(warehouse, "top_idf", tfidf.top_by_idf(scores)),
            lambda: publish_report(warehouse, "top_tfidf", tfidf.top_by_tfidf(scores)),
        )
    return warehouse


def hashed_tfidf(
    spark: SparkSession, source: Source, output: str, width: int = DEFAULT_NUM_FEATURES
) -> Warehouse:
    """Fit ``hashed_model`` on reviews of books in the catalog, and publish it with their ``review_vectors``."""
    reviews, products = _load_valid_rows(spark, source)
    texts = storage.materialize(prepare.select_review_texts(reviews))
    corpus = storage.materialize(prepare.filter_catalog_reviews(texts, products))
    model = HashedTfidf.fit(corpus, width)
    with Warehouse(spark, output).commit() as warehouse:
        model.save(warehouse.new_folder("hashed_model"))
        warehouse.replace("review_vectors", model.transform(corpus).drop("review_text"))
    return warehouse


def score_delivery(
    spark: SparkSession, model_path: str, source: Source, output: str
) -> Warehouse:
    """Publish ``review_vectors`` for a delivery's reviews with text, using a saved hashed TF-IDF model."""
    model = HashedTfidf.load(model_path)
    texts = prepare.select_review_texts(
        prepare.filter_reviews_with_text(
            delivery.sound_reviews(delivery.parse_reviews(spark, source))
        )
    )
    with Warehouse(spark, output).commit() as warehouse:
        warehouse.replace("review_vectors", model.transform(texts).drop("review_text"))
    return warehouse


def run_sample_trial(
    reviews: DataFrame, products: DataFrame, output: str, sample_size: int = 100
) -> Warehouse:
    """Smoke-test the hashed TF-IDF model: round-trip a sample through CSV and publish its ``sample_vectors``."""
    sample = export_sample(reviews, products, output, sample_size)
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        warehouse.replace(
            "sample_vectors",
            HashedTfidf.fit(sample).transform(sample).drop("review_text"),
        )
    return warehouse


def export_sample(
    reviews: DataFrame, products: DataFrame, output: str, sample_size: int = 100
) -> DataFrame:
    """Publish a sample as ``sample_csv`` and return the rows read back from it.

    The sample is the first ``sample_size`` reviews of books in the catalog, ordered by ``review_id``.
    """
    spark = reviews.sparkSession
    sample = (
        prepare.filter_catalog_reviews(reviews, products)
        .orderBy("review_id")
        .limit(sample_size)
    )
    with Warehouse(spark, output).commit() as warehouse:
        review_csv.write_export(sample, warehouse.new_folder("sample_csv"))
    return review_csv.read_export(
        spark, warehouse.folder("sample_csv"), sample.schema.toDDL()
    )


def run_all(spark: SparkSession, source: Source, output: str) -> Warehouse:
    """Ingest a delivery, then publish ``correlation``, ``tfidf`` and ``summary``. Resumes interrupted runs.

    Each stage is a single commit. A restart skips stages whose output table exists; a partially written stage
    was never committed and is rerun. Each new delivery requires a new ``output``.
    """
    _register_run_source(spark, source, output)
    warehouse = Warehouse(spark, output)
    if "ledger" not in warehouse:
        warehouse = land_datasets(spark, source, output)
    reviews = books.filter_with_asin(warehouse.read("reviews"))
    products = warehouse.read("products")

    if "correlation" not in warehouse:
        with warehouse.commit():
            publish_report(
                warehouse,
                "correlation",
                _compute_listing_correlation(reviews, products),
            )
    if "tfidf" not in warehouse:
        with warehouse.commit():
            warehouse.replace("tfidf", tfidf.Corpus.of(reviews).scores())
    if "summary" not in warehouse:
        with warehouse.commit():
            publish_report(warehouse, "summary", _build_summary(warehouse))
    return warehouse


def _register_run_source(spark: SparkSession, source: Source, output: str) -> None:
    """Record the run's source in a marker file so that ``output`` cannot be reused for a different delivery."""
    paths = [source] if isinstance(source, str) else astuple(source)
    marker_path = f"{output}/_source"
    source = " and ".join(storage.qualify_path(spark, path) for path in paths)
    if not storage.exists(spark, marker_path):
        storage.create_text(spark, marker_path, source)
    elif (previous_source := storage.read_text(spark, marker_path)) != source:
        raise ValueError(
            f"{output} holds a run over {previous_source}; choose another output for {source}."
        )


def _load_valid_rows(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Load the valid reviews and the ASIN and price of each valid listing.

    To avoid parsing any line twice, the prices are materialized and the reviews should be read only once.
    """

    def load_prices() -> DataFrame:
        products = delivery.select_valid_products(
            delivery.parse_products(spark, source)
        )
        return storage.materialize(products.select("asin", "price"))

    return run_concurrently(
        spark,
        lambda: delivery.sound_reviews(delivery.parse_reviews(spark, source)),
        load_prices,
    )


def _compute_listing_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return correlation.correlate(
        books.listing_observations(books.average_lengths(reviews), products)
    )


def _build_summary(warehouse: Warehouse) -> DataFrame:
    tfidf_stats = warehouse.read("tfidf").agg(
        F.count_distinct("asin").alias("books"),
        F.count("*").alias("scores"),
        F.coalesce(F.sum("tfidf"), F.lit(0.0)).alias("tfidf_sum"),
    )
    return tfidf_stats.select(
        *(
            warehouse.read(name).agg(F.count("*")).scalar().alias(name)
            for name in ("reviews", "products")
        ),
        *(
            warehouse.read("correlation").select(name).scalar().alias(name)
            for name in ("n", "r")
        ),
        *tfidf_stats.columns,
    )
