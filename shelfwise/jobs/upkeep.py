"""Table maintenance jobs: validation and merging of incremental deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import changes, quality
from shelfwise.sources import catalog_json, delivery, review_csv
from shelfwise.sources.schemas import OK, PRODUCT_FIELDS, REJECTED, REVIEW_FIELDS
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize


def validate_reviews(reviews: DataFrame, products: DataFrame, output: str) -> Warehouse:
    """Write valid reviews to ``sound_reviews`` and invalid ones to ``faulty_reviews``, with errors in ``faults``."""
    validation_status = F.when(F.size("faults") == 0, "sound").otherwise("faulty")
    with Warehouse(reviews.sparkSession, output).commit() as warehouse:
        warehouse.split(
            quality.with_validation_errors(reviews, products).withColumn(
                "verdict", validation_status
            ),
            "verdict",
            {
                "sound": ("sound_reviews", reviews.columns),
                "faulty": ("faulty_reviews", [*reviews.columns, "faults"]),
            },
        )
    return warehouse


def merge_review_delivery(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert numbered CSV records into ``reviews``, keeping the latest valid record per review ID.

    Rejected records go to ``review_rejects``. Only the incoming rows are written. Returns the merged table
    with each review's ``outcome``.
    """
    parsed = materialize(review_csv.parse_records(records))
    latest_reviews = changes.get_latest_per_key(
        delivery.sound_reviews(parsed, "record_no"), "review_id", "record_no"
    )
    existing = warehouse.read("reviews")
    with warehouse.commit():
        incoming = warehouse.upsert(
            "reviews", latest_reviews.select(*REVIEW_FIELDS), ["review_id"]
        )
        warehouse.upsert(
            "review_rejects",
            delivery.select_rejected_records(parsed, "record_no"),
            ["file_name", "record_no"],
        )
    return changes.with_merge_outcomes(
        warehouse.read("reviews"), existing, incoming, "review_id"
    )


def merge_catalog_delivery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert numbered JSON lines into ``products``. The latest valid line per ASIN replaces all of its listings.

    Corrupt lines and lines without an ASIN go to ``product_rejects``, with the reason in ``fault``. Returns the
    merged table with each listing's ``outcome``.
    """
    parsed = materialize(catalog_json.parse_lines(lines))
    valid_products = delivery.select_valid_products(parsed, "line_no").filter(
        F.col("asin").isNotNull()
    )
    reason = F.when(F.col("status") == REJECTED, "corrupt").when(
        (F.col("status") == OK) & F.isnull("asin"), "no_asin"
    )
    rejects = parsed.select(
        "line_no", "file_name", "raw_text", reason.alias("fault")
    ).dropna(subset=["fault"])
    latest_products = changes.get_latest_per_key(valid_products, "asin", "line_no")
    existing = warehouse.read("products")
    with warehouse.commit():
        incoming = warehouse.upsert(
            "products", latest_products.select(*PRODUCT_FIELDS), ["asin"], unique=False
        )
        warehouse.upsert("product_rejects", rejects, ["file_name", "line_no"])
    return changes.with_merge_outcomes(
        warehouse.read("products"), existing, incoming, "asin"
    )
