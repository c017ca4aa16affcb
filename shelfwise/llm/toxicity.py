"""Toxicity scoring with a bidirectional GRU and attention pooling over word and character inputs.

Each word is represented by the sum of its word and character n-gram embeddings, so unseen inflections of a slur
are also detected. A text is split into overlapping windows that cover all of it and takes the maximum window
score, so an insult at the end of a long document counts as much as one in a short document. Labels are per
document, so training also uses each example's highest-scoring window. Scoring requires no shuffle.

Scores depend only on the text, so duplicate rows get the same score. Texts with no words, including null and
empty ones, score 0. If the training data has no toxic examples, every text scores 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import arrays, examples, recurrent
from shelfwise.llm.batches import SLICE_BYTES, make_text_udf
from shelfwise.llm.expressions import sanitize_text
from shelfwise.llm.words import ALPHANUMERIC, TokenizedBatch
from shelfwise.session import distribute_package

WINDOW_WORDS = 128
STRIDE_WORDS = 96

# Byte lengths of the prefix and suffix n-grams extracted from each word.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (4, 6)

_NUM_BUCKETS = 1 << 19
_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 12
_BLOCK_WINDOWS = 512

# Number of (clean, toxic) texts per mini-batch, and the network and embedding learning rates.
_BATCH_SIZES = (32, 16)
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 1.0

# collect() copies each row in full several times, so the serialized model is returned in chunks of this size.
_PIECE_BYTES = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier consisting of hashed word and character n-gram embeddings and network weights."""

    embeddings: np.ndarray
    weights: recurrent.Weights

    def __reduce__(self) -> tuple:
        """Pickle the model without its all-zero embedding rows."""
        used = np.flatnonzero(self.embeddings.any(axis=1)).astype(np.int32)
        return _model_from_sparse_embeddings, (
            used,
            self.embeddings[used],
            self.weights,
        )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 6_000,
        max_text_bytes: int = 24 << 20,
        steps: int = 120,
    ) -> ToxicityModel:
        """Fit a model using ``labels`` (``doc_id``, ``label``), where 1 means toxic.

        The training sample is capped at ``max_examples`` untruncated texts and ``max_text_bytes`` in total. Texts
        larger than a tenth of the byte budget are skipped. Toxic texts are rare, so a third of each limit is
        reserved for them.
        """
        valid_labels = examples.clean_labels(labels)
        is_toxic = F.col("label") == 1
        toxic = examples.sample(valid_labels.filter(is_toxic), max_examples // 3)
        clean = examples.sample(
            valid_labels.filter(~is_toxic), max_examples - max_examples // 3
        )
        sampled = examples.join_texts(toxic.union(clean), documents).withColumn(
            "text", sanitize_text()
        )
        sampled = sampled.filter(F.octet_length("text") <= max_text_bytes / 10)
        # Deduplicate so that neutral words in a repeated toxic text are not learned as toxicity signals.
        sampled = sampled.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id"))
        cumulative_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("label").orderBy(*examples.sample_order())
        )
        flagged = sampled.withColumn(
            "fits",
            cumulative_bytes
            <= F.when(is_toxic, 1 / 3).otherwise(2 / 3) * max_text_bytes,
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                payload = pickle.dumps(
                    cls.train(
                        table["text"].combine_chunks(), table["label"].to_numpy(), steps
                    )
                )
                for start in range(0, len(payload), _PIECE_BYTES):
                    yield pa.record_batch(
                        {"piece": [payload[start : start + _PIECE_BYTES]]}
                    )

        # The sample size is bounded, so train in a single task and collect only the model.
        distribute_package(documents.sparkSession)
        training = flagged.filter("fits").repartition(1).sortWithinPartitions("doc_id")
        model_bytes = b"".join(
            row.piece
            for row in training.mapInArrow(train_partition, "piece binary").collect()
        )
        return (
            pickle.loads(model_bytes)
            if model_bytes
            else cls.train(pa.array([], pa.string()), np.empty(0), steps)
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> ToxicityModel:
        """Train on in-memory texts by minimising cross-entropy over mini-batches that are one-third toxic."""
        rng = np.random.default_rng(seed)
        windows = _SlidingWindows(texts)
        model = cls(
            np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32),
            recurrent.init_weights(_EMBEDDING_DIM, _HIDDEN_SIZE, rng),
        )
        class_indices = [
            np.flatnonzero((labels == label) & (windows.per_text > 0))
            for label in (0, 1)
        ]
        if not len(class_indices[1]):
            model.weights["output_bias"][:] = -np.inf
            return model

        model.embeddings[:, 0] = _compute_salience(windows, labels)
        optimizer = recurrent.Adam(model.weights)
        for step in range(steps):
            batch = np.concatenate(
                [
                    rng.permutation(indices)[:size]
                    for indices, size in zip(class_indices, _BATCH_SIZES)
                ]
            )
            model._learn(
                windows, batch, labels[batch], optimizer, pace=1 - step / steps
            )
        return model

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column with the probability that the text is toxic."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark,
            lambda texts: pa.array(broadcast_model.value.predict(texts)),
            "double",
        )(text)

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents with a toxicity score below ``threshold``."""
        return documents.filter(self.score(documents.sparkSession) < threshold)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity scores for a batch of texts."""
        windows = _SlidingWindows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            arrays.parent_indices(windows.per_text),
            self._logits(windows, np.arange(windows.count)),
        )
        return recurrent.sigmoid(max_logits)

    def _logits(
        self, windows: _SlidingWindows, window_indices: np.ndarray
    ) -> np.ndarray:
        logits = np.empty(len(window_indices))
        for start in range(0, len(window_indices), _BLOCK_WINDOWS):
            block = slice(start, start + _BLOCK_WINDOWS)
            buckets, word_ids, mask = windows.read(window_indices[block])
            logits[block] = recurrent.ForwardPass(
                self.weights, self._inputs(buckets, word_ids), mask
            ).logits
        return logits

    def _inputs(self, buckets: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(bucket_ids, axis=0) for bucket_ids in buckets.T
        ).take(word_ids, axis=0)

    def _learn(
        self,
        windows: _SlidingWindows,
        text_indices: np.ndarray,
        labels: np.ndarray,
        optimizer: recurrent.Adam,
        pace: float,
    ) -> None:
        """Take one gradient step on each text's highest-scoring window. ``pace`` scales the learning rates."""
        counts = windows.per_text[text_indices]
        window_indices = arrays.concat_ranges(windows.firsts[text_indices], counts)
        sort_order = np.lexsort(
            (-self._logits(windows, window_indices), arrays.parent_indices(counts))
        )
        buckets, word_ids, mask = windows.read(
            window_indices[sort_order[arrays.lengths_to_offsets(counts)[:-1]]]
        )

        forward = recurrent.ForwardPass(
            self.weights, self._inputs(buckets, word_ids), mask, for_training=True
        )
        gradients, d_inputs = forward.gradients(
            (recurrent.sigmoid(forward.logits) - labels.astype(np.float32))
            / len(text_indices)
        )
        optimizer.step(gradients, _NETWORK_LEARNING_RATE * pace)

        # Plain SGD keeps rare n-gram embeddings near zero; an adaptive learning rate would let them overfit.
        d_words = np.column_stack(
            [
                np.bincount(word_ids.ravel(), d)
                for d in d_inputs.reshape(-1, _EMBEDDING_DIM).T
            ]
        )
        updates = np.repeat(
            (_EMBEDDING_LEARNING_RATE * pace * d_words).astype(np.float32),
            buckets.shape[1],
            axis=0,
        )
        flat_indices = buckets.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(self.embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        self.embeddings[0] = 0


class _SlidingWindows:
    """Overlapping word windows over a batch of texts. Each text's last window ends at its last word."""

    def __init__(self, texts: pa.Array):
        word_ids = [np.empty(0, np.int32)]
        buckets = []
        counts = [np.empty(0, np.int64)]
        for text_slice in arrays.cut(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            words = TokenizedBatch(pc.utf8_lower(texts[text_slice]), ALPHANUMERIC)
            encoded = pa.array(words.hashes).dictionary_encode()
            unique_indices = np.empty(len(encoded.dictionary), np.int64)
            unique_indices[encoded.indices.to_numpy()] = np.arange(len(words))
            word_ids.append(encoded.indices.to_numpy() + sum(map(len, buckets)))
            buckets.append(_hash_to_buckets(words, unique_indices))
            counts.append(words.counts)
        # The extra last row is the padding entry for texts shorter than a window.
        self.buckets = np.vstack(
            [
                *buckets,
                np.zeros(1 + len(_PREFIX_LENGTHS) + len(_SUFFIX_LENGTHS), np.int32),
            ]
        )
        self.word_ids = np.concatenate(word_ids)
        counts = np.concatenate(counts)
        self.first_words = arrays.lengths_to_offsets(counts)

        max_offsets = np.maximum(counts - WINDOW_WORDS, 0)
        self.per_text = np.where(counts > 0, 1 - max_offsets // -STRIDE_WORDS, 0)
        self.firsts, text_indices = arrays.lengths_to_offsets(
            self.per_text
        ), arrays.parent_indices(self.per_text)
        self.count = len(text_indices)
        offsets = np.minimum(
            STRIDE_WORDS * arrays.concat_ranges(0, self.per_text),
            max_offsets[text_indices],
        )
        self._starts, self._ends = (
            self.first_words[text_indices] + offsets,
            self.first_words[text_indices + 1],
        )

    def read(
        self, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the buckets of the windows' distinct words, the word ids, and a mask that is false for padding.

        The word ids and mask are indexed by (time step, window).
        """
        positions = self._starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self._ends[window_indices]
        encoded = pa.array(
            np.where(mask, self.word_ids.take(positions, mode="clip"), -1).ravel()
        ).dictionary_encode()
        return (
            self.buckets[encoded.dictionary.to_numpy()],
            encoded.indices.to_numpy().reshape(positions.shape),
            mask,
        )


def _model_from_sparse_embeddings(
    used: np.ndarray, rows: np.ndarray, weights: recurrent.Weights
) -> ToxicityModel:
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    embeddings[used] = rows
    return ToxicityModel(embeddings, weights)


def _hash_to_buckets(words: TokenizedBatch, word_indices: np.ndarray) -> np.ndarray:
    """Hash each selected word and its n-grams to embedding rows. Missing n-grams map to row 0, which is always zero."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    feature_hashes = [words.hashes[word_indices] >> np.uint64(40)]
    for size in _PREFIX_LENGTHS:
        feature_hashes.append(
            words.hash_bytes(starts, np.array([size])) * (ends - starts >= size)
        )
    for size in _SUFFIX_LENGTHS:
        hashes = words.hash_bytes(np.maximum(ends - size, starts), np.array([size]))
        feature_hashes.append((hashes >> np.uint64(20)) * (ends - starts >= size))
    return (np.column_stack(feature_hashes) & np.uint64(_NUM_BUCKETS - 1)).astype(
        np.int32
    )


def _compute_salience(windows: _SlidingWindows, labels: np.ndarray) -> np.ndarray:
    """Compute a scaled lower bound on each embedding row's toxic-to-clean log rate ratio, floored at 0.

    Only a few words in hundreds make a text toxic. Initialising the embeddings with these values means attention
    does not have to find those words by chance.
    """
    counts = np.zeros((2, _NUM_BUCKETS))
    for label, word_ids in zip(
        labels, np.split(windows.word_ids, windows.first_words[1:-1])
    ):
        counts[label, windows.buckets[word_ids]] += 1
    clean_rate, toxic_rate = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
    standard_error = np.sqrt(1 / (counts[1] + 0.5) + 1 / (counts[0] + 2.5))
    salience = np.maximum(np.log(toxic_rate / clean_rate) - 3.2 * standard_error, 0)
    salience[0] = 0
    return salience / 5
