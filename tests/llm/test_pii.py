"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from signtally.llm.pii import detect_pii, fit_span_model, redact, format_spans
from signtally.llm.pii_examples import generate_training_examples
from signtally.llm.queries import personal_data
from tests.llm.corpora import documents, edge_case_docs, get_physical_plan, sample_rows
from tests.support import sort_rows, collect_sorted, sample_dir


def is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def detect_with_reference_rules(text: str | None) -> str:
    matches = [
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(matches))


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_training_examples(spark))


def redact_texts(texts: list[str | None], model) -> list[str | None]:
    result = redact(documents(enumerate(texts)), model)
    return [text for _, text in collect_sorted(result.select("doc_id", "text"))]


def test_sample_matches_reference_rules_without_python_udfs_or_shuffle(spark, capsys):
    result = personal_data(spark, sample_dir("sf0.01"))

    texts = dict(sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    for (doc_id, *counts, digest, spans), expected_id in zip(
        collect_sorted(result), texts, strict=True
    ):
        base_spans = detect_with_reference_rules(texts[doc_id])
        assert (doc_id, counts) == (
            expected_id,
            [base_spans.count(pii_type) for pii_type in REFERENCE_RULES],
        )
        assert digest == hashlib.sha256(base_spans.encode()).hexdigest()
        assert set(base_spans.split(",")) - {""} <= set(spans.split(","))
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(result, capsys)
    )


def test_base_spans_match_reference_rules_on_fuzzed_and_edge_case_texts(model):
    rng = random.Random(0)
    fragments = [*"..@+- _(😀é\n", "a", "b.c", "1", "00", "255", "256", "1.2.3"]
    fragments += ["+1 555", "4111111111111111"]
    fuzzed_docs = [(n, "".join(rng.choices(fragments, k=40))) for n in range(100, 2100)]
    docs = [*edge_case_docs(), (99, "a@b.c_d@e.f 0000255.0.0.0256.1.1.1"), *fuzzed_docs]

    detected_df = detect_pii(documents(docs), model)

    expected = sort_rows(
        (doc_id, detect_with_reference_rules(text)) for doc_id, text in docs
    )
    assert (
        collect_sorted(
            detected_df.select("row.doc_id", format_spans(detected_df["base"]))
        )
        == expected
    )


def test_model_has_high_precision_and_recall_on_held_out_examples(spark, model):
    detected_df = detect_pii(generate_training_examples(spark, 1500, seed=1), model)

    spans_df = detected_df.select(
        *(format_spans(detected_df[name]) for name in ("row.spans", "base", "spans"))
    )
    rows = [
        [set(spans.split(",")) - {""} for spans in row]
        for row in collect_sorted(spans_df)
    ]
    true_positives = sum(
        len(labeled & predicted - base) for labeled, base, predicted in rows
    )
    assert true_positives >= 0.95 * sum(
        len(predicted - base) for _, base, predicted in rows
    )
    assert true_positives >= 0.95 * sum(
        len(labeled - base) for labeled, base, _ in rows
    )


def test_model_detects_additional_spans_from_format_and_context(model):
    cases = {
        "Please call me on 6175550142 tonight.": "Please call me on [PHONE] tonight.",
        "Our desk: (617) 555-0142.": "Our desk: [PHONE].",
        "Ask zoë.roy@exemple.example or kim [at] example [dot] org": "Ask [EMAIL] or [EMAIL]",
        "SSN 123-45-6789": "SSN [SSN]",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        "It came from 2001:db8:85a3::8a2e:370:7334 today": "It came from [IP] today",
        "Both 4111111111111111 5555555555554444 work": "Both [CARD] [CARD] work",
        "My Visa: 4111 1111 1111 1112": "My Visa: [CARD]",
    }
    non_pii_texts = [
        "Your order 6175550142 has shipped.",
        "From 1939-1945, and again on 2024-03-09 at 12:30:45.",
        "Install parser@latest; pi is 3.14159265; std::vector is fine.",
        "ISBN 978-3-16-148410-0 costs 1 250 000 EUR.",
    ]

    assert redact_texts([*cases, *non_pii_texts], model) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_redaction_preserves_non_pii_text_and_other_columns(model):
    docs_df = documents(edge_case_docs())

    assert collect_sorted(redact(docs_df, model)) == collect_sorted(docs_df)
    assert redact_texts([], model) == []
    assert redact_texts(
        ["😀 a@b.example\ufeff長 10.0.0.1@c.example", "+1 555 010 0199"], model
    ) == [
        "😀 [EMAIL]\ufeff長 [EMAIL]",
        "[PHONE]",
    ]


def test_redaction_handles_long_repetitive_text_and_many_spans(model):
    long_texts = ["7" * 200_000, "1 " * 50_000, "a." * 100_000, "x" * 300_000 + " @"]

    *unchanged, redacted = redact_texts(
        [*long_texts, "é a@b.example, " * 20_000], model
    )

    assert unchanged == long_texts
    assert redacted == "é [EMAIL], " * 20_000
