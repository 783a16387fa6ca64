"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from caremart.llm.personal_data.detection import find_personal_data
from caremart.llm.personal_data.label_model import fit_label_model, fit_span_classifier
from caremart.llm.personal_data.labelers import BASE_PII_TYPES, PII_TYPE_NAMES
from caremart.llm.spans import redact, summarize_spans
from caremart.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)

EXTENDED_PII_CASES = {
    "Please call (212) 555-0187 today.": ("local_phone", "(212) 555-0187"),
    "Her SSN is 078-05-1120.": ("national_id", "078-05-1120"),
    "Pay to DE89 3704 0044 0532 0130 00 soon.": ("iban", "DE89 3704 0044 0532 0130 00"),
    "He was born on 1984-03-09.": ("birth_date", "1984-03-09"),
    "It is at 221 Invented Street, upstairs.": ("address", "221 Invented Street"),
    "try jo [at] example [dot] org now": ("masked_email", "jo [at] example [dot] org"),
    "a letter from Maria Schneider arrived": ("name", "Maria Schneider"),
    "ask Dr. Zorvath Quillon about it": ("name", "Zorvath Quillon"),
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "The meeting is on 2021-04-05 in Hall Seven, room 12.",
    "See invoice 555-0187 and order 1234567890123456.",
    "Buy Buy Buy now",
    generate_text(1, 30_000),
]
TEXT_FRAGMENTS = [
    *"0123456789....  --+()@@ab_é",
    "255",
    "256",
    "007",
    "😀",
    "4111111111111111",
]
TEXTS = (
    EDGE_CASE_TEXTS
    | dict(enumerate(EXTENDED_PII_CASES, 10))
    | dict(enumerate(NON_PII_TEXTS, 30))
    | {
        1: "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 +1 (555) 555-0123\N{ZERO WIDTH NO-BREAK SPACE}é",
        2: "+3782 822463 10005 and 10.0.0.1@example.org end",
        3: "x" * 200_000 + " @ a@" + "b." * 50_000 + "c " + "1 " * 100_000,
        4: "10.0.0.1 " * 5000,
    }
    | {
        100 + n: "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=400))
        for n in range(60)
    }
)


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.sub("[^0-9]", "", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(extract_digits(value)))
        )
        return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    # Blank out the one very long word to avoid quadratic runtime in the naive email regex.
    text = (text or "").replace("x" * 1000, " " * 1000)
    spans = [
        (pii_type, *match.span())
        for pii_type, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def spans(spark):
    return materialize(find_personal_data(create_dirty_docs_df(spark, TEXTS)))


def test_base_spans_match_reference_regexes(spark, spans):
    doc_ids_df = create_docs_df(spark, TEXTS).select("doc_id")
    rows = index_by_id(
        summarize_spans(doc_ids_df, spans, BASE_PII_TYPES, PII_TYPE_NAMES)
    )
    assert rows.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        expected = find_base_pii_spans(text)
        labels = [":".join(map(str, span)) for span in expected]
        counts = [
            [pii_type for pii_type, _, _ in expected].count(pii_type)
            for pii_type in BASE_PII_TYPES
        ]
        assert list(rows[doc_id][1:6]) == [
            *counts,
            sha256(",".join(labels).encode()).hexdigest(),
        ]
        assert set(labels) <= set(rows[doc_id].spans.split(","))


def test_classifier_detects_extended_pii_without_false_positives(spans):
    rows = spans.filter("doc_id BETWEEN 10 AND 99").collect()
    actual = [
        (TEXTS[doc_id], (pii_type, TEXTS[doc_id][start:end]))
        for doc_id, pii_type, start, end, *_ in rows
    ]
    assert sorted(actual) == sorted(EXTENDED_PII_CASES.items())


def test_redaction_replaces_only_detected_spans(spark, spans):
    docs_df = create_dirty_docs_df(spark, TEXTS)
    redacted_df = redact(docs_df, spans)
    texts = {doc_id: row.text for doc_id, row in index_by_id(redacted_df).items()}
    assert redacted_df.columns == docs_df.columns
    assert texts[1] == "😀 [EMAIL][EMAIL] [IP].[IP] [PHONE]" + TEXTS[1][-2:]
    assert texts[2] == "[PHONE] and [EMAIL] end"
    assert texts[4] == "[IP] " * 5000
    assert all(texts[doc_id] == TEXTS[doc_id] for doc_id in (*EDGE_CASE_TEXTS, 30, 34))


def test_empty_input_returns_no_rows(spark):
    empty_df = create_docs_df(spark, {})
    assert redact(empty_df, find_personal_data(empty_df)).count() == 0


def test_learns_labeler_reliabilities_and_feature_weights_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(
        np.hstack([votes, true_labels > 0]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, :4], counts)
    assert model.reliability == pytest.approx(reliabilities, abs=0.02)
    assert model.prevalence == pytest.approx(0.3, abs=0.02)
    _, *labeler_weights, feature_weight = fit_span_classifier(
        model, patterns[:, :4], patterns[:, 4:], counts
    )
    assert labeler_weights == sorted(labeler_weights, reverse=True)
    assert feature_weight > 0.05
