"""Cosine similarity between books' TF-IDF vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import portions
from shelfwise.operators.joins import (
    lookup,
    lookup_sparse,
    lookup_unique,
    many_to_many_join,
)
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.operators.tfidf import Corpus, join_term_stats
from shelfwise.storage import materialize, materialize_with_metric

# Prevents rounding error from pruning a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9

# Size of one vector entry: a term ID and its occurrence count.
_ENTRY_BYTES = 12

# Aggregating one term match between two books takes about as much memory as counting terms in this many bytes of text.
_TERM_MATCH_BYTES = 4


def compute_link_similarity(corpus: Corpus, links: DataFrame) -> DataFrame:
    """Compute ``shared_terms`` and ``cosine`` for each ``asin`` to ``other_asin`` link where both books have terms."""
    return _compute_cosine_similarities(materialize(links), _weights(corpus))


def find_similar_pairs(corpus: Corpus, threshold: float = 0.5) -> DataFrame:
    """Find all pairs of books with a ``cosine`` of at least ``threshold``, without a full cross join.

    Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). A book's most
    frequent terms cannot produce a match on their own while their norm is below the threshold, so candidate
    pairs are generated only from the remaining rare terms. Most candidates are pruned by an upper bound on the
    frequent terms' contribution, and the rest are scored exactly. There are no false negatives.
    """
    weights = _weights(corpus)
    prefix_terms = materialize(
        _select_prefix_terms(weights, threshold - _FLOAT_TOLERANCE)
    )
    scored = _compute_cosine_similarities(
        materialize(
            _generate_candidate_pairs(prefix_terms, threshold - _FLOAT_TOLERANCE)
        ),
        weights,
    )
    return scored.filter(F.col("cosine") >= threshold).drop("shared_terms")


def _weights(corpus: Corpus) -> DataFrame:
    """Compute occurrences * idf per book and ``term`` ID. Length normalization would not change the cosine."""
    # Frequent terms get small IDs, which compress well.
    ranked = with_exclusive_prefix_sum(
        materialize(corpus.vocabulary().drop("n_docs")),
        [F.desc("docs_with_term"), "term"],
    )
    vocabulary = materialize(ranked.withColumn("before", F.col("before").cast("int")))
    weight = (F.col("occurrences") * F.col("idf")).alias("weight")
    weighted = join_term_stats(corpus.counts, vocabulary)
    return weighted.select(
        "asin",
        F.col("before").alias("term"),
        "docs_with_term",
        "occurrences",
        "idf",
        weight,
    )


def _select_prefix_terms(weights: DataFrame, threshold: float) -> DataFrame:
    """Return each unit vector's prefix, dropping its most frequent terms while their norm is below ``threshold``.

    ``rest`` is the norm of an entry's level and all higher levels; ``tail`` is the norm of those above ``last_level``.
    Levels are log-scale buckets of document frequency, four per doubling, so a book's window has at most 256 rows.
    """
    bucketed = weights.filter(F.col("weight") > 0).withColumn(
        "level", F.floor(4 * F.log2("docs_with_term"))
    )
    book_window = Window.partitionBy("asin")
    suffix_window = book_window.orderBy(F.desc("level"))
    higher_levels_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_levels = (
        bucketed.groupBy("asin", "level")
        .agg(F.sum(F.col("weight") * F.col("weight")).alias("mass"))
        .withColumn("norm", F.sqrt(F.sum("mass").over(book_window)))
        .withColumn("rest", F.sqrt(F.sum("mass").over(suffix_window)) / F.col("norm"))
        .withColumn(
            "after",
            F.sqrt(F.coalesce(F.sum("mass").over(higher_levels_window), F.lit(0.0)))
            / F.col("norm"),
        )
        .filter(F.col("rest") >= threshold)
        .withColumns(
            {
                "last_level": F.max("level").over(book_window),
                "tail": F.min("after").over(book_window),
            }
        )
        .drop("mass", "after")
    )
    # Level 0 contains terms that occur in only one book.
    is_shared = F.col("level") > 0
    entries = bucketed.filter(is_shared).select("asin", "level", "term", "weight")
    prefix_terms = lookup_sparse(
        entries, materialize(prefix_levels.filter(is_shared)), ["asin", "level"]
    )
    return prefix_terms.select(
        "term",
        "asin",
        (F.col("weight") / F.col("norm")).alias("weight"),
        "rest",
        "last_level",
        "tail",
    )


def _generate_candidate_pairs(prefix_terms: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of books that share a prefix term and whose cosine upper bound reaches ``threshold``.

    Incidental term matches grow quadratically with the corpus, so they are never shuffled. Books are hashed into
    blocks and partitioned by block pair, so all matches of two books are aggregated and filtered in one partition.
    """
    num_matches = (
        prefix_terms.groupBy("term").count().agg(F.sum(F.pow("count", 2))).first()[0]
        or 0
    )
    num_blocks = math.ceil(
        math.sqrt(
            portions.estimate_num_partitions(
                prefix_terms.sparkSession, int(num_matches) * _TERM_MATCH_BYTES
            )
        )
    )
    block = F.pmod(F.xxhash64("asin"), num_blocks)
    other_block = F.col("facing")
    fields = [name for name in prefix_terms.columns if name != "term"]
    entry = F.struct(*fields)
    other_entry = F.struct(*(F.col(name).alias(f"other_{name}") for name in fields))

    # Beyond the end of either book's prefix, Cauchy-Schwarz bounds the rest of the dot product.
    suffix_bound = F.when(
        F.col("last_level") <= F.col("other_last_level"),
        F.col("tail") * F.col("other_rest"),
    ).otherwise(F.col("other_tail") * F.col("rest"))
    pair_key = [
        F.least("asin", "other_asin").alias("asin"),
        F.greatest("asin", "other_asin").alias("other_asin"),
    ]
    return (
        prefix_terms.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .select(
            "term",
            *fields,
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        )
        .repartition(num_blocks * num_blocks, "low", "high")
        .groupBy("low", "high", "term")
        .agg(
            F.collect_list(F.when(block == F.col("low"), entry)).alias("entries"),
            F.collect_list(F.when(block == F.col("high"), other_entry)).alias(
                "other_entries"
            ),
        )
        .select("low", "high", "other_entries", F.inline("entries"))
        .select("low", "high", *fields, F.inline("other_entries"))
        .filter((F.col("low") < F.col("high")) | (F.col("asin") < F.col("other_asin")))
        .groupBy("low", "high", *pair_key)
        .agg(
            (
                F.sum(F.col("weight") * F.col("other_weight")) + F.min(suffix_bound)
            ).alias("at_most")
        )
        .filter(F.col("at_most") >= threshold)
        .select("asin", "other_asin")
    )


def _compute_cosine_similarities(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Score materialized, distinct pairs of books by looking up the shorter vector's terms in the longer one.

    Pairs are hashed into blocks by their longer vector, so a popular book's vector is replicated once per block
    rather than once per pair. The shorter vectors dominate the data volume and are shuffled as integer arrays.
    """
    vectors = _materialize_vectors(pairs, weights)
    weight = F.col("occurrences") * F.col("idf")
    book_stats = materialize(
        portions.unpack_rows(vectors, "occurrences", "idf")
        .groupBy("asin", "book")
        .agg(F.count("*").alias("terms"), F.sqrt(F.sum(weight * weight)).alias("norm"))
    )
    other_book_stats = book_stats.toDF(
        *(f"other_{name}" for name in book_stats.columns)
    )
    is_shorter = F.struct("terms", "book") < F.struct("other_terms", "other_book")
    ordered_pairs = materialize(
        lookup(
            lookup(pairs, book_stats, "asin"),
            other_book_stats,
            "other_asin",
            like=pairs,
        ).select(
            "asin",
            "other_asin",
            F.when(is_shorter, F.col("book"))
            .otherwise(F.col("other_book"))
            .alias("shorter"),
            F.when(is_shorter, F.col("other_book"))
            .otherwise(F.col("book"))
            .alias("longer"),
            F.least("terms", "other_terms").alias("shorter_terms"),
            F.greatest("terms", "other_terms").alias("longer_terms"),
            (F.col("norm") * F.col("other_norm")).alias("norms"),
        )
    )

    distinct_pairs = ordered_pairs.select(
        "shorter", "longer", "shorter_terms", "longer_terms"
    ).distinct()
    dot_products = _compute_dot_products(
        materialize(distinct_pairs),
        vectors.filter("shareable").drop("asin", "shareable"),
    )
    return (
        ordered_pairs.join(dot_products, ["shorter", "longer"], "left")
        .fillna(0, ["shared_terms", "product"])
        .select(
            "asin",
            "other_asin",
            "shared_terms",
            F.try_divide("product", "norms").alias("cosine"),
        )
    )


def _materialize_vectors(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Materialize the weights of the books in ``pairs`` as packed rows, with a numeric ID for each ``book``.

    A packed row is ``shareable`` if any of its terms occurs in another book. Other rows only contribute to the norm.
    """
    book_ids = _materialize_with_ids(
        pairs.select(F.explode(F.array("asin", "other_asin")).alias("asin")).distinct(),
        "book",
    )
    entries = weights.select(
        "asin",
        "term",
        "occurrences",
        "idf",
        (F.col("docs_with_term") > 1).alias("shareable"),
    )
    packed = portions.pack_rows(entries, "asin").withColumn(
        "shareable", F.array_contains("shareable", True)
    )
    return materialize(lookup_unique(packed, book_ids, "asin"))


def _compute_dot_products(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each pair's ``shared_terms`` and dot ``product``, in blocks of roughly ``PORTION_BYTES`` of entries."""
    num_probes = F.sum("shorter_terms")
    num_salts = F.ceil(
        num_probes
        / F.greatest(
            F.max("longer_terms"), F.lit(portions.PORTION_BYTES / _ENTRY_BYTES / 4)
        )
    )
    loads = pairs.groupBy("longer").agg(
        num_salts.alias("ways"),
        (num_probes + num_salts * F.max("longer_terms")).alias("load"),
    )
    loads, total_bytes = materialize_with_metric(loads, F.sum("load") * _ENTRY_BYTES)
    num_partitions = portions.estimate_num_partitions(pairs.sparkSession, total_bytes)
    # Use several blocks per partition to balance the load across tasks.
    block = F.pmod(F.xxhash64("longer", "way"), 4 * num_partitions).alias("block")

    salted_pairs = lookup(pairs, loads, "longer").withColumn(
        "way", F.pmod(F.xxhash64("shorter"), F.col("ways"))
    )
    shorter = many_to_many_join(
        vectors.select(F.col("book").alias("shorter"), "term", "occurrences"),
        materialize(salted_pairs.select("shorter", "longer", block)),
        "shorter",
    )
    replicas = loads.withColumn(
        "way", F.explode(F.sequence(F.lit(0), F.col("ways") - 1))
    )
    longer = lookup(
        vectors.withColumnRenamed("book", "longer"),
        replicas.select("longer", block).distinct(),
        "longer",
    )

    def compute_block_products(shorter: pa.Table, longer: pa.Table) -> pa.Table:
        def flatten(packed: pa.Table, name: str) -> np.ndarray:
            return pc.list_flatten(packed[name]).to_numpy()

        def build_join_keys(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            row_indices = np.repeat(
                np.arange(len(packed)), pc.list_value_length(packed["term"]).to_numpy()
            )
            return row_indices, np.searchsorted(book_ids, packed["longer"].to_numpy())[
                row_indices
            ] << 32 | flatten(packed, "term")

        shared_terms = np.zeros(len(shorter), np.int64)
        dot_products = np.zeros(len(shorter))
        if len(shorter) and len(longer):
            book_ids = np.union1d(
                shorter["longer"].to_numpy(), longer["longer"].to_numpy()
            )
            (row_indices, probe_keys), (_, lookup_keys) = build_join_keys(
                shorter
            ), build_join_keys(longer)
            match_indices = (
                pc.index_in(probe_keys, value_set=pa.array(lookup_keys))
                .fill_null(-1)
                .to_numpy()
            )
            is_match = match_indices >= 0
            row_indices, match_indices = row_indices[is_match], match_indices[is_match]
            weights = (
                flatten(longer, "idf")[match_indices] ** 2
                * flatten(longer, "occurrences")[match_indices]
            )
            shared_terms += np.bincount(row_indices, minlength=len(shorter))
            dot_products += np.bincount(
                row_indices,
                weights * flatten(shorter, "occurrences")[is_match],
                len(shorter),
            )
        partials = pa.table(
            [shorter["shorter"], shorter["longer"], shared_terms, dot_products],
            output_cols,
        )
        sums = partials.group_by(output_cols[:2], use_threads=False).aggregate(
            [(name, "sum") for name in output_cols[2:]]
        )
        return sums.rename_columns(
            [name.removesuffix("_sum") for name in sums.column_names]
        )

    output_cols = ["shorter", "longer", "shared_terms", "product"]
    # Both sides derive from the same table, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).repartition(num_partitions, "block").groupBy("block")
        for side in (shorter, longer)
    )
    return left.cogroup(right).applyInArrow(
        compute_block_products,
        "shorter long, longer long, shared_terms long, product double",
    )


def _materialize_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID to each row and materialize the result so that the IDs are stable."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
