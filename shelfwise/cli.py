"""Command-line interface. See ``python -m shelfwise --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise import plans
from shelfwise.jobs import analytics, landing, serving, training, upkeep
from shelfwise.jobs.report import logger
from shelfwise.session import build_session
from shelfwise.sources import delivery, tables
from shelfwise.sources.relational import Database
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import ingest

DELIVERY_JOBS = {
    "archive": landing.archive_delivery,
    "land": landing.land_datasets,
    "correlate": analytics.price_length_correlation,
    "correlate-complete": analytics.complete_review_correlation,
    "tfidf": analytics.book_tfidf,
    "hashed-tfidf": analytics.hashed_tfidf,
    "run": analytics.run_all,
}
TRAINING_JOBS = {
    "rating": training.train_rating,
    "helpfulness": training.train_helpfulness,
    "genre": training.train_genre,
    "recommender": training.train_recommender,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`shelfwise.plans`, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:33} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.run(build_session(arguments.master, dict(arguments.conf)), arguments)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SystemExit(f"shelfwise: {error}") from None
        raise


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a directory of tables, and show or write the result."""
    result = get_named_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.printSchema()
        result.show(arguments.rows, truncate=60, vertical=arguments.vertical)


def _run_delivery_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _log_published_folders(
        DELIVERY_JOBS[arguments.command](
            spark, _resolve_source(arguments), arguments.output
        )
    )


def _load_by_header(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a review CSV file or directory as one table, matching columns by header and rejecting invalid files."""
    _log_published_folders(
        landing.load_reviews_by_header(spark, arguments.files, arguments.output)
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a review CSV file or directory using a saved hashed TF-IDF model or the output of `hashed-tfidf`."""
    model_warehouse = Warehouse(spark, arguments.model)
    model_path = (
        model_warehouse.folder("hashed_model")
        if "hashed_model" in model_warehouse
        else arguments.model
    )
    _log_published_folders(
        analytics.score_delivery(spark, model_path, arguments.files, arguments.output)
    )


def _publish_pages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish each ingested book's review statistics and keywords to a relational table over JDBC."""
    reviews = tables.reviews_for_tokenization(spark, arguments.data)
    products = tables.products(spark, arguments.data)
    book_pages = serving.publish_book_pages(
        reviews, products, Database(spark, arguments.url), arguments.table
    )
    logger.info("%s holds %d books", arguments.table, book_pages.count())


def _load_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a catalog delivery into a named table with a nested schema."""
    products = serving.load_product_collection(
        spark, _resolve_source(arguments), arguments.output, arguments.table
    )
    logger.info("%s holds %d listings", arguments.table, products.count())


def _load_reviews(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a review delivery into a relational table over JDBC."""
    reviews = serving.load_reviews_relational(
        spark, arguments.files, Database(spark, arguments.url), arguments.table
    )
    logger.info("%s holds %d reviews", arguments.table, reviews.count())


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert an incremental delivery into the ingested tables."""
    warehouse = Warehouse(spark, arguments.output)
    upkeep.merge_review_delivery(
        warehouse, delivery.review_records(spark, _resolve_source(arguments))
    )
    upkeep.merge_catalog_delivery(
        warehouse, delivery.product_lines(spark, _resolve_source(arguments))
    )
    _log_published_folders(warehouse)


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Split ingested reviews into valid and invalid records."""
    reviews = tables.reviews_for_tokenization(spark, arguments.data)
    products = tables.products(spark, arguments.data)
    _log_published_folders(upkeep.validate_reviews(reviews, products, arguments.output))


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a model on ingested reviews, and publish it with its predictions and holdout metrics."""
    inputs = [tables.reviews_for_tokenization(spark, arguments.data)]
    if arguments.model == "genre":
        inputs.append(tables.products(spark, arguments.data))
    _log_published_folders(TRAINING_JOBS[arguments.model](*inputs, arguments.output))


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a published table and its upserts into one Parquet directory."""
    warehouse = Warehouse(spark, arguments.output)
    warehouse.compact(arguments.table)
    _log_published_folders(warehouse)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export ingested reviews as CSV with a header row."""
    _log_published_folders(
        serving.export_reviews(tables.reviews(spark, arguments.data), arguments.output)
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest review CSV files as they arrive in a directory, resuming from the previous run."""
    ingest.start_ingest(
        spark, arguments.inbox, arguments.output, interval=arguments.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Ingestion and analytics for book reviews."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="SPARK_SETTING=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, run: Callable, *positionals: str, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(job or run)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        if "source" in positionals:
            command.add_argument(
                "--products",
                help="catalog file or folder; `source` then names the review files",
            )
        return command

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", type=_query_name)
    query_parser.add_argument(
        "data", help="folder of Parquet tables, or the output of `land`"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    query_parser.add_argument(
        "--vertical", action="store_true", help="show one value per line"
    )

    for name, job in DELIVERY_JOBS.items():
        add_command(name, _run_delivery_job, "source", "output", job=job)
    add_command("merge", _merge, "source", "output")
    add_command("load-catalog", _load_catalog, "source", "output", "table")
    add_command("load-reviews", _load_reviews, "files", "url", "table")
    add_command("load-by-header", _load_by_header, "files", "output")
    add_command("score", _score, "model", "files", "output")
    add_command("publish-pages", _publish_pages, "data", "url", "table")
    add_command("validate", _validate, "data", "output")
    add_command("train", _train, "data", "output").add_argument(
        "--model", choices=TRAINING_JOBS, required=True
    )
    add_command("compact", _compact, "output", "table")
    add_command("export", _export, "data", "output")
    watch_parser = add_command("watch", _watch, "inbox", "output")
    watch_parser.add_argument(
        "--every",
        help='keep running, and look for files this often, such as "1 minute"',
    )
    return parser


def _resolve_source(arguments: argparse.Namespace) -> delivery.Source:
    return (
        delivery.Files(arguments.source, arguments.products)
        if arguments.products
        else arguments.source
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _query_name(text: str) -> str:
    if text not in get_named_queries():
        raise argparse.ArgumentTypeError(
            f"no query named {text!r}; see `shelfwise list`"
        )
    return text


def _get_docstring_summary(function: Callable) -> str:
    return (
        inspect.getdoc(function).splitlines()[0].replace(":func:", "").replace("`", "")
    )


def _log_published_folders(warehouse: Warehouse) -> None:
    for folder in warehouse.live_folders():
        logger.info("published %s", folder)
