"""Tests for the quality and toxicity classifiers. All toxic and low-quality examples are synthetic."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import queries, recurrent, tables
from shelfwise.llm.quality import QualityModel
from shelfwise.llm.toxicity import STRIDE_WORDS, WINDOW_WORDS, ToxicityModel
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm import made_up

EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 7), (10**9, 1)]


def scores(spark, model, texts):
    documents = made_up.documents(spark, enumerate(texts))
    return [
        score
        for _, score in sorted(
            collect_rows(documents.select("doc_id", model.score(spark)))
        )
    ]


def test_training_labels_exclude_holdout_set(spark, sample_dir):
    all_labels = [
        (row["doc_id"], row["toxic"]) for row in brute_force.table(sample_dir, "labels")
    ]
    training_labels = tables.load_training_labels(spark, sample_dir, "toxic")
    assert_same_rows(
        training_labels, [row for row in all_labels if not made_up.is_held_out(row[0])]
    )


def test_quality_model_meets_holdout_targets(spark, sample_dir):
    fpr, tpr = made_up.check_holdout_rates(
        collect_rows(queries.quality_scores(spark, sample_dir)),
        sample_dir,
        "quality",
        0.3,
    )
    assert fpr < 0.15 and tpr > 0.97


def test_toxicity_model_meets_holdout_targets(spark, sample_dir):
    fpr, tpr = made_up.check_holdout_rates(
        collect_rows(queries.toxicity_scores(spark, sample_dir)),
        sample_dir,
        "toxic",
        0.5,
    )
    assert fpr < 0.05 and tpr > 0.7


def test_knn_scores_match_brute_force_including_ties(spark):
    rng = random.Random(1)
    texts = [
        (" | " if doc_id % 3 else " ").join(made_up.generate_words(rng, 30))
        for doc_id in range(90)
    ]
    texts += ["the very same text"] * 40
    labels = [
        (doc_id, int(doc_id % 3 == 0 if doc_id < 90 else doc_id % 4 == 0))
        for doc_id in range(130)
    ]
    documents = made_up.documents(spark, [*enumerate(texts), (0, texts[0])])
    model = QualityModel.fit(
        documents, made_up.labels(spark, [*labels, *labels[:5], *EDGE_CASE_LABELS])
    )
    assert model.labels.tolist() == [label for _, label in labels]

    query_texts = [
        texts[-1],
        *(" ".join(made_up.generate_words(rng, size)) for size in (5, 200_000)),
        "a | b c",
        *made_up.EDGE_CASE_TEXTS,
    ]
    expected = []
    for vector in model.embed(pa.array([text or "" for text in query_texts])):
        cosines = np.array([vector @ example for example in model.vectors]).round(12)
        weights = cosines * (cosines >= max(sorted(cosines)[-model.neighbours], 1e-9))
        expected.append(
            np.average(model.labels, weights=weights if weights.any() else None)
        )
    assert scores(spark, model, query_texts) == pytest.approx(expected) and expected[
        0
    ] == pytest.approx(0.25)


def test_quality_model_respects_max_examples(spark):
    documents = made_up.documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(900)]
    )
    labels = made_up.labels(spark, [(doc_id, doc_id % 2) for doc_id in range(900)])
    assert len(QualityModel.fit(documents, labels, max_examples=25).vectors) == 25


def test_detects_toxic_words_regardless_of_position_or_inflection(spark):
    rng = random.Random(2)

    def generate_text(num_words, insults=(), position=None):
        words = made_up.generate_words(rng, num_words)
        for insult in insults:
            words.insert(
                rng.randrange(num_words) if position is None else position, insult
            )
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    rows = [
        (
            n,
            generate_text(
                rng.randint(5, 300),
                rng.choices(["blorgish", "blorgs", "blorged"], k=3 * y),
            ),
        )
        for n, y in labels
    ]
    documents = made_up.documents(spark, [*rows, rows[0], (160, None), (161, "")])
    model = ToxicityModel.fit(
        documents,
        made_up.labels(spark, [*labels, (160, 1), (161, 0), *EDGE_CASE_LABELS]),
    )

    positions = [0, STRIDE_WORDS - 1, WINDOW_WORDS - 1, 54_321, 100_000]
    toxic = [
        generate_text(100_000, ["BLORGING!", "blorgy", "blorgs"], position)
        for position in positions
    ]
    clean = [
        *made_up.EDGE_CASE_TEXTS,
        generate_text(100_000),
        generate_text(WINDOW_WORDS),
        generate_text(WINDOW_WORDS + 1),
    ]
    filtered_df = model.keep_clean(made_up.documents(spark, enumerate(clean + toxic)))
    assert_same_rows(
        filtered_df, collect_rows(made_up.documents(spark, enumerate(clean)))
    )
    assert scores(spark, model, [None, "", "!!!"]) == [0, 0, 0]


@pytest.mark.parametrize("kind, score", [(QualityModel, 0.5), (ToxicityModel, 0)])
def test_empty_training_set_gives_default_score(spark, kind, score):
    model = kind.fit(made_up.documents(spark, []), made_up.labels(spark, []))
    assert (
        scores(spark, model, ["a text", None]) == [score, score]
        and scores(spark, model, []) == []
    )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_fits_single_class_training_set(spark, kind):
    model = kind.fit(
        made_up.documents(spark, [(1, "some words"), (2, None)]),
        made_up.labels(spark, [(1, 1), (2, 1)]),
    )
    assert scores(spark, model, ["some words"])[0] > 0.5


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 2, 3))
    mask = np.arange(6)[:, None] < [6, 4]
    d_logits = np.array([1.0, -0.5])
    gradients, d_inputs = recurrent.ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            values += step
            losses.append(
                recurrent.ForwardPass(weights, inputs, mask).logits @ d_logits
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_pickled_toxicity_model_omits_unused_embeddings():
    model = ToxicityModel.train(
        pa.array(["you blorgish blorg", "a kind word"]), np.array([1, 0]), steps=3
    )
    pickled = pickle.dumps(model)
    restored = pickle.loads(pickled)
    assert len(pickled) < model.embeddings.nbytes / 100
    assert model.embeddings.any() and np.array_equal(
        restored.embeddings, model.embeddings
    )
    np.testing.assert_equal(restored.weights, model.weights)
