"""Recommend unread books to each reviewer using item-to-item co-occurrence in review histories.

A book's neighbours are the books reviewed shortly before or after it by the same reviewers. Each interaction is
paired with a fixed number of others, so the pair count stays linear even for very active reviewers and no pairs
are pruned. A candidate's score is its maximum weight as a neighbour of the reviewer's books, plus a small
popularity term. Neighbours are sorted by score and fetched only while they can still enter the reviewer's top k,
so results are exact without scoring any reviewer against the whole catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import top_per_group, with_exclusive_prefix_sum
from shelfwise.session import run_concurrently
from shelfwise.storage import materialize, materialize_with_metric

READING = ["reviewer_id", "asin"]

# Longer histories are split into overlapping chunks of this many books so they can be processed in parallel.
_STRETCH = 10_000

# Page size for fetching a book's neighbours.
_PAGE = 16


@dataclass(frozen=True)
class ReviewHistory:
    """Reviewer-book interactions with their chronological ``position``, and each book's ``popularity`` and ``rank``."""

    readings: DataFrame
    charts: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame) -> ReviewHistory:
        """Build and materialize the history from reviews that have both an ``asin`` and a ``reviewer_id``."""
        pairs, total_reviews = materialize_with_metric(
            reviews.groupBy(*READING).agg(
                F.min("unix_review_time").alias("time"), F.count("*").alias("reviews")
            ),
            F.sum("reviews"),
        )

        def build_interactions() -> DataFrame:
            ordered = with_exclusive_prefix_sum(
                pairs, ["time", "asin"], ["reviewer_id"]
            )
            return materialize(
                ordered.select(*READING, F.col("before").alias("position"))
            )

        def rank_by_popularity() -> DataFrame:
            books = pairs.groupBy("asin").agg(
                (F.sum("reviews") / F.lit(total_reviews or 1)).alias("popularity")
            )
            return materialize(
                with_exclusive_prefix_sum(
                    books, [F.desc("popularity"), "asin"]
                ).withColumnRenamed("before", "rank")
            )

        return cls(
            *run_concurrently(
                reviews.sparkSession, build_interactions, rank_by_popularity
            )
        )

    def recommend(self, k: int = 10, popularity_weight: float = 0.5) -> DataFrame:
        """Return each reviewer's top ``k`` unread books (or all, if fewer), with ``place`` and ``score``."""
        neighbours = self.neighbours()
        score = (F.col("weight") + popularity_weight * F.col("popularity")).alias(
            "score"
        )
        scored = neighbours.select("asin", "other_asin", score)
        ranked = with_exclusive_prefix_sum(
            materialize(scored), [F.desc("score"), "other_asin"], ["asin"]
        )
        pages = materialize(ranked.withColumn("page", F.floor(F.col("before") / _PAGE)))

        def merge_top_k(candidates: DataFrame, page_requests: DataFrame) -> DataFrame:
            new_candidates = lookup(page_requests, pages, ["asin", "page"]).select(
                "reviewer_id", "other_asin", "score"
            )
            scores = (
                candidates.select(*READING, "score")
                .union(new_candidates)
                .groupBy(*READING)
                .agg(F.max("score").alias("score"))
            )
            return self._best_unread(scores, k)

        popular_candidates = self._chart_candidates(k).withColumn(
            "score", popularity_weight * F.col("popularity")
        )
        initial_top_k = materialize(
            merge_top_k(
                popular_candidates, self.readings.select(*READING, F.expr("0L AS page"))
            )
        )

        # Fetch later pages only if their best score reaches the reviewer's lowest top-k score, and only as many
        # as are needed to guarantee k unread books.
        thresholds = initial_top_k.groupBy("reviewer_id").agg(
            F.min("score").alias("bar")
        )
        thresholds = thresholds.join(
            self.readings.groupBy("reviewer_id").agg(F.count("*").alias("read")),
            "reviewer_id",
        )
        page_bounds = (
            pages.filter("page > 0")
            .groupBy("asin")
            .max("score", "page")
            .toDF("asin", "best", "last_page")
        )
        last_page = F.least("last_page", F.floor((F.col("read") + k) / _PAGE))
        seed_books = lookup(
            lookup(self.readings, page_bounds, "asin"),
            thresholds,
            "reviewer_id",
            like=self.readings,
        )
        seed_books = seed_books.filter(
            (F.col("best") >= F.col("bar")) & (last_page > 0)
        )
        page = F.explode(F.sequence(F.lit(1), last_page)).alias("page")
        return merge_top_k(
            initial_top_k, materialize(seed_books.select(*READING, page))
        )

    def most_popular(self, k: int = 10) -> DataFrame:
        """Return the popularity baseline: the ``k`` most-reviewed books each reviewer has not read."""
        return self._best_unread(
            self._chart_candidates(k).withColumnRenamed("popularity", "score"), k
        )

    def neighbours(self, max_distance: int = 5, shrinkage: float = 10.0) -> DataFrame:
        """Return all neighbours of each book, with the co-occurrence ``weight`` and the neighbour's ``popularity``."""
        first_chunk, own_chunk, last_chunk = (
            F.floor((F.col("position") + offset) / _STRETCH)
            for offset in (-max_distance, 0, max_distance)
        )
        chunk_window = Window.partitionBy("reviewer_id", "stretch").orderBy("position")
        nearby_asins = F.array(
            *(
                F.lead("asin", offset).over(chunk_window)
                for offset in range(-max_distance, max_distance + 1)
                if offset
            )
        )
        cooccurrences = materialize(
            self.readings.withColumn(
                "stretch",
                F.explode(F.sequence(F.greatest(first_chunk, F.lit(0)), last_chunk)),
            )
            .withColumn("nearby", nearby_asins)
            .filter(F.col("stretch") == own_chunk)
            .select("asin", F.explode("nearby").alias("other_asin"))
            .dropna()
            .groupBy("asin", "other_asin")
            .count()
        )
        totals = cooccurrences.groupBy("asin").agg(F.sum("count").alias("total"))
        popularity = self.charts.select(F.col("asin").alias("other_asin"), "popularity")
        weight = F.col("count") / (F.col("total") + shrinkage)
        joined = lookup(
            lookup(cooccurrences, totals, "asin"),
            popularity,
            "other_asin",
            like=cooccurrences,
        )
        return joined.select("asin", "other_asin", "popularity", weight.alias("weight"))

    def _chart_candidates(self, k: int) -> DataFrame:
        """Return the ``k`` most popular books per reviewer, plus one per book read, so at least ``k`` are unread."""
        first_rank = F.when(F.col("position") == 0, 0).otherwise(F.col("position") + k)
        rank = F.explode(F.sequence(first_rank, F.col("position") + k)).alias("rank")
        return lookup(
            self.readings.select("reviewer_id", rank), self.charts, "rank"
        ).select(*READING, "popularity")

    def _best_unread(self, scored: DataFrame, k: int) -> DataFrame:
        unread = scored.join(self.readings, READING, "left_anti")
        top_k = top_per_group(unread, "reviewer_id", k, F.desc("score"), "asin")
        return top_k.select("reviewer_id", "place", "asin", "score")


def evaluate(
    recommendations: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return one row with the hit counts of the recommendations and the baseline on ``held_out`` interactions."""
    interactions = held_out.select(*READING).distinct()
    predictions_by_metric = {"hits": recommendations, "baseline_hits": baseline}
    for metric, predictions in predictions_by_metric.items():
        interactions = interactions.join(
            predictions.select(*READING, F.lit(True).alias(metric)), READING, "left"
        )
    return interactions.agg(
        F.count("*").alias("held_out"),
        *(F.count(metric).alias(metric) for metric in predictions_by_metric),
    )
