"""Finding and masking personal data by weak supervision, with built-in functions only and no labelled data.

Patterns propose candidates, and regex, gazetteer and context labelers vote on each. One aggregation counts the
corpus's candidates by kind, votes and traits; the table has a fixed greatest size, whatever the corpus. On it,
expectation-maximisation estimates from the labelers' agreement how reliable each is (Dawid and Skene, 1979), and
the resulting soft labels train a logistic span classifier (Ratner et al., "Data Programming", 2016). The classifier
runs as a column expression, so documents are never shuffled.

Valid emails, IP addresses, cards and international phone numbers are *base* spans and always count, also where
they overlap. The classifier adds spans of other kinds, unless they lie inside another span. Each row is judged
alone, so repeated rows and null ids come back as they are. A null or empty text has no spans, and masking leaves
it as it is. Fitted on an empty table, the classifier is a vote of equally reliable labelers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import (
    let,
    merge_spans,
    replace_spans,
    prefix_scan,
    sanitize_text,
)
from shelfwise.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    CANDIDATE_FEATURES,
    extract_candidates,
)

# What is assumed before the corpus is seen: a labeler's accuracy, worth so many votes, and the chance that a
# candidate is personal if no labeler votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_NO_VOTE_PROBABILITY = 0.02

# Keeps a tie of votes from counting as personal data.
_DOUBT = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's estimated accuracy, and the classifier's weights of the evidence and of the kinds."""

    reliabilities: dict[str, float]
    evidence_weights: list[float]
    kind_weights: list[float]

    @classmethod
    def fit(cls, documents: DataFrame) -> PiiModel:
        """Learn from the candidates of all documents."""
        found = documents.select(
            F.explode_outer(extract_candidates(sanitize_text())).alias("candidate")
        ).dropna()
        table = (
            found.groupBy(
                "candidate.kind", _evidence(F.col("candidate")).alias("evidence")
            )
            .count()
            .collect()
        )
        rows = np.array(
            sorted([count, kind, *evidence] for kind, evidence, count in table), float
        )
        rows = rows.reshape(-1, 3 + len(LABELERS) + len(CANDIDATE_FEATURES))
        counts = rows[:, 0]
        kinds = np.eye(len(ENTITY_TYPES))[rows[:, 1].astype(int)]
        evidence = rows[:, 2:]

        votes = evidence[:, : len(LABELERS)]
        accuracies = estimate_accuracies(votes, counts)
        labels = np.where(
            votes.any(axis=1),
            _sigmoid(votes @ _logit(accuracies) - _DOUBT),
            _NO_VOTE_PROBABILITY,
        )
        expected = [
            *_logit(accuracies),
            _logit(_NO_VOTE_PROBABILITY),
            *[0] * len(CANDIDATE_FEATURES),
            *[-_DOUBT] * len(ENTITY_TYPES),
        ]
        weights = _fit_logistic_regression(
            np.hstack([evidence, kinds]), labels, counts, np.array(expected)
        ).tolist()
        return cls(
            dict(zip(LABELERS, accuracies.tolist())),
            weights[: -len(ENTITY_TYPES)],
            weights[-len(ENTITY_TYPES) :],
        )

    def spans(self, text: Column | str = "text") -> Column:
        """A text's spans by position: ``start``, ``end`` (exclusive, in code points), ``kind``, ``base``, ``score``."""
        names = F.lit([kind.name for kind in ENTITY_TYPES])
        is_base = F.lit([kind.base for kind in ENTITY_TYPES])

        def judged(candidate: Column, evidence: Column) -> Column:
            terms = F.zip_with(
                evidence,
                F.lit(self.evidence_weights),
                lambda value, weight: value * weight,
            )
            logit = F.aggregate(
                terms,
                F.lit(self.kind_weights)[candidate.kind],
                lambda total, term: total + term,
            )
            is_valid = evidence[list(LABELERS).index("format")] > 0
            score = F.when(is_base[candidate.kind], is_valid.cast("double")).otherwise(
                1 / (1 + F.exp(-logit))
            )
            span = F.struct(
                candidate.start.alias("start"),
                candidate.end.alias("end"),
                names[candidate.kind].alias("kind"),
                is_base[candidate.kind].alias("base"),
                score.alias("score"),
            )
            return F.struct(
                F.array(candidate.start, -candidate.end, candidate.kind).alias("order"),
                span.alias("span"),
            )

        def outermost(ordered: Column) -> Column:
            def stays(reach: Column) -> Column:
                return F.filter(
                    ordered,
                    lambda span, i: span.base
                    | (i == 0)
                    | (span.end > F.get(reach, i - 1)),
                )

            return let(prefix_scan(ordered.end, F.greatest), stays)

        scored = F.transform(
            extract_candidates(sanitize_text(text)),
            lambda c: let(_evidence(c), lambda e: judged(c, e)),
        )
        return let(
            F.sort_array(F.filter(scored, lambda entry: entry.span.score >= 0.5)).span,
            outermost,
        )

    def masked(self, text: Column | str = "text") -> Column:
        """The text with each span, or run of overlapping spans, replaced by its kind, as in ``[EMAIL]``."""

        def tag(span: Column) -> Column:
            return F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))

        return replace_spans(
            F.make_valid_utf8(text), merge_spans(self.spans(text)), tag
        )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's accuracy, by expectation-maximisation over distinct rows of votes and how often they occur.

    Only candidates with two votes or more say anything about it. Labelers are taken to beat chance.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        personal = _sigmoid(votes @ _logit(accuracies))[:, None]
        right = counts @ ((votes > 0) * personal + (votes < 0) * (1 - personal))
        updated = (right + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = updated.clip(0.55, 0.99)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-7):
            return accuracies


def _evidence(candidate: Column) -> Column:
    """The votes, whether there are none, and the traits, as one array of integers."""
    traits = [trait(candidate).cast("int") for trait in CANDIDATE_FEATURES.values()]

    def with_traits(votes: Column) -> Column:
        return F.concat(
            votes, F.array(F.forall(votes, lambda vote: vote == 0).cast("int"), *traits)
        )

    return let(
        F.array(*(labeler(candidate) for labeler in LABELERS.values())), with_traits
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Weights for soft labels by damped Newton steps, with a unit ridge around ``prior``."""
    weights = prior
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        curvature = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(curvature, gradient)
        # While no logit moves by more than 1, the curvature changes too little for a step to overshoot.
        weights = weights - step / (1 + np.abs(features @ step).max(initial=0))
        if step @ gradient < 1e-6:
            return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(chances: np.ndarray | float) -> np.ndarray:
    return np.log(chances / (1 - chances))
