"""Tests for rule-based and weakly supervised PII detection. All names, numbers and secrets are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.pii import PiiModel, estimate_accuracies
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm import made_up


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

MASKING_CASES = {
    "書\U0001f4da jo@mail.example.com, 10.0.0.1": "書\U0001f4da [EMAIL], [IP]",
    "Call +1 (212) 555-0143 or phone 212-555-0198.": "Call [PHONE] or phone [LOCAL_PHONE].",
    "4111111111111111@a.example and 4111 1111 1111 1111": "[EMAIL] and [CARD]",
    "write to jo [at] example [dot] org": "write to [SPELLED_EMAIL]",
    "Dear Maria Quill, born 12.03.1980, lives at 12 Elm Road.": "Dear [NAME], born [BIRTH_DATE], lives at [ADDRESS].",
    'SSN 078-05-1120; token = "04dbebab91ab85687d33eeaaf9ac699e"': 'SSN [ID_NUMBER]; token = "[SECRET]"',
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
}
PII_FREE_TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    "Licensed under the Apache License, Version 2.0.",
    "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 of 2021-03-04, order 212-555-0198",
    "300.1.2.3 and 4111 1111 1111 1112 are neither; Thomas Hospital is no person, nor is Anna Anna Anna",
]


def test_base_spans_match_reference_rules_and_prefix_all_spans(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"a.@+- ()0179é\U0001f4da\n_%",
        "255",
        "256",
        "0001",
        "1.2.",
        "@b.c",
        "+44 20 79",
        "4" + "1" * 15,
        "059",
    ]
    texts = (
        [row["text"] for row in brute_force.table(sample_dir, "documents")]
        + made_up.EDGE_CASE_TEXTS
        + list(MASKING_CASES)
    )
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    made_up.documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = sorted(collect_rows(queries.personal_data(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip(texts, result, strict=True):
        spans_by_rule = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in BASE_RULES.items()
        ]
        base_spans = ",".join(sum(spans_by_rule, []))
        assert (
            counts == list(map(len, spans_by_rule))
            and digest == sha256(base_spans.encode()).hexdigest()
        ), text
        assert spans.startswith(base_spans)


@pytest.mark.parametrize("fitted_on", ["these texts", "nothing"])
def test_masks_pii_and_preserves_clean_texts(spark, fitted_on):
    expected = [*MASKING_CASES.items(), *zip(PII_FREE_TEXTS, PII_FREE_TEXTS)] * 2
    documents = made_up.documents(spark, [(None, text) for text, _ in expected])
    model = PiiModel.fit(
        documents if fitted_on == "these texts" else made_up.documents(spark, [])
    )
    assert_same_rows(documents.select("text", model.masked().alias("masked")), expected)


def test_masking_handles_long_texts_and_many_spans(spark):
    long_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 100_000,
        "+1" + "-" * 200_000,
        "Ab " * 20_000,
    ]
    expected = [
        *zip(long_texts, long_texts),
        ("a@b" + ".c" * 100_000, "[EMAIL]"),
        ("é 1.2.3.4 " * 20_000, "é [IP] " * 20_000),
    ]
    documents = made_up.documents(spark, enumerate(text for text, _ in expected))
    assert_same_rows(
        documents.select("text", PiiModel.fit(documents).masked().alias("masked")),
        expected,
    )


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_conflicting_labeler_is_downweighted(spark):
    conflicting_documents = made_up.documents(
        spark, [(1, "card order 4539 1488 0343 6467")] * 200
    )
    reliabilities = PiiModel.fit(conflicting_documents).reliabilities
    assert (
        reliabilities["impersonal"] < 0.6
        and min(reliabilities[name] for name in ("format", "cue")) > 0.95
    )


def test_report_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    queries.personal_data(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_masks_card_adjacent_to_other_numbers(spark):
    # Synthetic cases based on test card numbers published by payment providers.
    cases = {
        "pay with 4242 4242 4242 4242 12/29 today": "pay with [ADJOINED_CARD] 12/29 today",
        "from 10.1.2.3 378282246310005 came": "from [IP] [ADJOINED_CARD] came",
        "4242-4242-4242-4242 5105-1051-0510-5100": "[ADJOINED_CARD] [ADJOINED_CARD]",
        "alone 4242 4242 4242 4242 here": "alone [CARD] here",
        "wrong 4242 4242 4242 4241 12/29": "wrong 4242 4242 4242 4241 12/29",
    }
    documents = made_up.documents(spark, enumerate(cases))
    assert_same_rows(
        documents.select("text", PiiModel.fit(documents).masked()), list(cases.items())
    )
