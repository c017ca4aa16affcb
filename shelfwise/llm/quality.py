"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is represented as a bag of hashed terms: its words and their word shapes. Shapes distinguish prose from
all-caps text, markup and repeated words in any language. Terms are weighted by corpus-wide IDF and reduced by
a truncated SVD (latent semantic analysis). The training vectors are broadcast, and each task computes exact cosine
similarities between a block of documents and all training examples, so scoring does not shuffle the documents.

A score depends only on the full text, so duplicate rows get the same score. All neighbours tied for k-th place
are included. A text with no similar neighbour, such as a null or empty one, gets the positive rate of the training
examples. If there are no training examples, every text gets 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import arrays, examples
from shelfwise.llm.batches import Columns, map_texts, make_text_udf
from shelfwise.llm.words import TokenizedBatch

# Character classes, numbered from 1; class 0 covers all other symbols. Non-ASCII bytes count as lower-case letters.
_CHAR_CLASSES = (
    bytes(range(97, 123)) + bytes(range(128, 256)),
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:?",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_CHAR_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)

# Word shape: the classes of the first, middle and last byte, and whether the word is long or repeats the previous one.
_WORD_SHAPE_DIMS = (5, 5, 5, 2, 2)
_WORD_BUCKETS = 1024
_NUM_TERMS = _WORD_BUCKETS + int(np.prod(_WORD_SHAPE_DIMS))

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: IDF weights, the SVD basis, and the unit vectors and labels of the training examples."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        num_components: int = 48,
        max_neighbours: int = 15,
    ) -> QualityModel:
        """Fit on ``labels`` (``doc_id``, ``label``), sampling at most ``max_examples`` to bound the model size.

        Small training sets use fewer than ``max_neighbours`` neighbours, so that rare types of text are not outvoted.
        """
        idf = _compute_idf(documents)

        def vectorise(batch: pa.RecordBatch) -> Columns:
            tfidf = _compute_tfidf(batch["text"], idf).astype(np.float32)
            return [
                batch["doc_id"],
                batch["label"],
                arrays.to_list_array(
                    tfidf.ravel(), np.arange(len(tfidf) + 1) * _NUM_TERMS
                ),
            ]

        train_df = examples.join_texts(
            examples.sample(examples.clean_labels(labels), max_examples), documents
        )
        table = map_texts(
            train_df, vectorise, "doc_id bigint, label int, terms array<float>"
        ).toArrow()
        order = np.argsort(table["doc_id"].to_numpy())
        blocks = [
            terms.flatten().to_numpy().reshape(-1, _NUM_TERMS)
            for terms in table["terms"].chunks
        ]
        basis = _top_singular_vectors(blocks, num_components)
        vectors = _l2_normalise(
            np.vstack(
                [np.empty((0, basis.shape[1])), *(block @ basis for block in blocks)]
            )
        )
        num_neighbours = max(1, min(max_neighbours, round(len(order) ** 0.5 / 3)))
        return cls(
            idf,
            basis,
            vectors[order],
            table["label"].to_numpy()[order].astype(float),
            num_neighbours,
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the similarity-weighted fraction of a text's neighbours with label 1, between 0 and 1."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: pa.array(broadcast_model.value.vote(texts)), "double"
        )(text)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised latent vector of each text, or a zero vector if it has no words."""
        return _l2_normalise(_compute_tfidf(texts, self.idf) @ self.basis)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts by a similarity-weighted vote of their nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = self.embed(texts)
        scores = np.full(len(texts), self.labels.mean())
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = embeddings[block] @ self.vectors.T
            kth_best = np.partition(similarities, -self.neighbours, axis=1)[
                :, [-self.neighbours]
            ]
            text_idx, example_idx = np.nonzero(
                similarities >= np.maximum(kth_best - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            weights = similarities[text_idx, example_idx]
            total_weight = np.bincount(text_idx, weights, len(similarities))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.round(9)


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Build the document-term count matrix. Each word counts towards both its hash bucket and its word shape."""
    words = TokenizedBatch(texts)
    data = np.frombuffer(words.raw, np.uint8)
    lengths = words.ends - words.starts
    is_repeat = np.zeros(len(words), bool)
    is_repeat[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)
    classes = [
        _BYTE_TO_CHAR_CLASS[data[pos]]
        for pos in (words.starts, words.starts + lengths // 2, words.ends - 1)
    ]
    shapes = _WORD_BUCKETS + np.ravel_multi_index(
        [*classes, lengths > 3, is_repeat], _WORD_SHAPE_DIMS
    )
    terms = (
        np.stack([words.hashes.view(np.int64) & (_WORD_BUCKETS - 1), shapes])
        + words.text_of * _NUM_TERMS
    )
    return np.bincount(terms.ravel(), minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )


def _compute_tfidf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root TF, normalising word and shape features separately to weight them equally."""
    tfidf = np.sqrt(_count_terms(texts)) * idf
    return np.hstack(
        [
            _l2_normalise(tfidf[:, :_WORD_BUCKETS]),
            _l2_normalise(tfidf[:, _WORD_BUCKETS:]),
        ]
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over the corpus. A sentinel term in every document gives the total count in the same pass."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        return [
            np.arange(_NUM_TERMS + 1),
            np.append(
                np.count_nonzero(_count_terms(batch["text"]), axis=0), len(batch)
            ),
        ]

    doc_frequencies = np.zeros(_NUM_TERMS + 1)
    partial_counts = map_texts(
        documents.select("text"), count_doc_frequencies, "term int, documents bigint"
    )
    for term, count in partial_counts.groupBy("term").agg(F.sum("documents")).collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _top_singular_vectors(blocks: list[np.ndarray], num_components: int) -> np.ndarray:
    """Compute the top right singular vectors of the stacked blocks by subspace iteration with a fixed seed."""
    subspace = np.random.default_rng(0).normal(size=(_NUM_TERMS, num_components + 16))
    for _ in range(6):
        basis = np.linalg.qr(subspace).Q
        subspace = sum(
            (block.T @ (block @ basis) for block in blocks), np.zeros_like(basis)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
    return basis @ eigenvectors[:, eigenvalues > 1e-9][:, -num_components:]


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
