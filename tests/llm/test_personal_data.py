"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from eralens.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from eralens.llm.queries import personal_data_spans
from eralens.llm.weak_supervision import fit_classifier, fit_label_model
from tests.llm.support import EDGE_CASE_ROWS, assert_rows, create_input_df


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}

EXTRA_PII_CASES = {
    "Dear Maria Garcia, thank you.": [("name", "Maria Garcia")],
    "signed: Zorblat Quenwick": [("name", "Zorblat Quenwick")],
    "phone (415) 555-0132 today": [("local_phone", "(415) 555-0132")],
    "her ssn is 219-09-9998": [("social_security", "219-09-9998")],
    "pay to GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "née le 03/04/1985": [("birth_date", "03/04/1985")],
    "at 12 Quenwick Street now": [("address", "12 Quenwick Street")],
    "released on 2020-01-02 under the General Public License": [],
    "order 415-555-0132 and 000-00-0000": [],
    "at the Thomas Miller Institute": [],
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        create_input_df(spark, [*enumerate(EXTRA_PII_CASES), *EDGE_CASE_ROWS])
    )


def test_high_confidence_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"ab_%@@..  --+()19é😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0255",
        "+49 30 1234567",
    ]
    fragments += ["4111 1111 1111 1111", "version "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = [*enumerate([*texts, "a@b.c_d@e.f", "é a@b.cd " * 20_000]), *EDGE_CASE_ROWS]
    actual = find_personal_data(create_input_df(spark, rows), classifier).collect()
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert row.doc_id == doc_id
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_high_confidence_spans(text)


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(
    spark, classifier
):
    units = ["1", "1 ", "a", "1.", "+1(", "Aa ", "a@"]
    texts = [
        unit * (300_000 if len(unit) == 1 else 30_000) + "\nx@y.z" for unit in units
    ]
    texts.append("x@y" + ".z" * 100_000)
    actual = find_personal_data(
        create_input_df(spark, list(enumerate(texts))), classifier
    ).collect()
    assert [(row.spans[0].kind, row.spans[0].end) for row in actual] == [
        ("email", len(text)) for text in texts
    ]


def test_classifier_adds_spans_supported_by_labeling_functions(spark, classifier):
    actual = find_personal_data(
        create_input_df(spark, list(enumerate(EXTRA_PII_CASES))), classifier
    ).collect()
    spans = [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(actual, EXTRA_PII_CASES)
    ]
    assert dict(zip(EXTRA_PII_CASES, spans)) == EXTRA_PII_CASES


def test_masking(spark, classifier):
    cases = {
        "é😀 a@b.cd, 10.0.0.1": "é😀 [EMAIL], [IP]",
        "+1 (415) 555-0132 or x@10.0.0.1.org é": "[PHONE] or [EMAIL] é",
        "Dear Maria Garcia": "Dear [NAME]",
    }
    docs_df = create_input_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    masked_df = mask_personal_data(docs_df, classifier)
    assert masked_df.columns == docs_df.columns
    assert_rows(
        masked_df.select("doc_id", "text"),
        [*enumerate(cases.values()), *EDGE_CASE_ROWS],
    )


def test_sample_documents(spark, sample_tables, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_tables).collect()
    }
    for doc_id, text in sample_rows:
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id[doc_id] == (doc_id, *counts, digest, serialized_spans)


def test_empty_table(spark):
    docs_df = create_input_df(spark, [])
    assert find_personal_data(docs_df, fit_span_classifier(docs_df)).count() == 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(votes), int), votes, counts, 1)
    assert np.concatenate(model) == pytest.approx([*accuracies, 0.3], abs=0.015)


def test_classifier_fits_observed_features_and_keeps_prior_for_unobserved():
    features = np.array([[1, 0, 0], [1, 1, 0], [1, -1, 0]])
    labels = 1 / (1 + np.exp(-features @ [-1, 2, 0]))
    weights = fit_classifier(
        features, labels, np.full(3, 1e7), np.array([9.0, -9.0, 3.0])
    )
    assert weights == pytest.approx([-1, 2, 3], abs=1e-3)
