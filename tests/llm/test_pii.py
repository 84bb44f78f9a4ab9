"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re
import time
from collections import Counter

import pytest

from deskmeter.llm.pii import (
    BASE_KINDS,
    find_pii,
    passes_luhn,
    passes_mod_97,
    redact_pii,
)
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows

pytestmark = pytest.mark.overlap

_REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _reference_spans(text):
    for kind, pattern in _REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def _detect_spans(spark, texts):
    spans_by_id = dict(collect_rows(find_pii(documents(spark, list(enumerate(texts))))))
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_checksums():
    assert (
        passes_luhn("4111111111111111")
        and passes_luhn("378282246310005")
        and not passes_luhn("4111111111111112")
    )
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB82WEST12345698765433"
    )


def test_base_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"ab_%+-@@... ()é\U0001f600٣\n",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "a@b.c",
        "1.2",
        "+1 555",
    ]
    fragments.append("4111 1111-1111 1111")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4000)]
    expected = [list(_reference_spans(text)) for text in texts]
    assert {kind for spans in expected for kind, *_ in spans} == set(BASE_KINDS)
    assert [
        [span[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in _detect_spans(spark, texts)
    ] == expected


def test_detects_extended_kinds_using_checksums_and_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "BE68 5390 0754 7034 THEN MORE": [("iban", "BE68 5390 0754 7034")],
        "Pay to GB82WEST12345698765433": [],
        "It is 3782 822463 10005.": [("short_card", "3782 822463 10005")],
        "Order 378282246310005": [],
        "My SSN is 219-09-9999": [("ssn", "219-09-9999")],
        "Part 219-09-9999": [],
        "ssn 000-12-3456": [],
        "Call (212) 555-0147": [("local_phone", "(212) 555-0147")],
        "Call +1 (212) 555-0147": [("phone", "+1 (212) 555-0147")],
        "From 2001:db8::8a2e:370:7334 at 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334")
        ],
    }
    detections = zip(cases, _detect_spans(spark, list(cases)))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in detections
    } == cases


def test_context_adjusts_score_without_dropping_base_span(spark):
    texts = ["version 10.2.3.4", "see 10.2.3.4", "client 10.2.3.4"]
    assert [span.score for (span,) in _detect_spans(spark, texts)] == [0.25, 0.6, 0.95]


def test_long_near_matches_avoid_catastrophic_backtracking(spark):
    start_time = time.monotonic()
    (spans,) = _detect_spans(
        spark, ["@ " + "a" * 1_000_000 + " " + "1" * 1_000_000 + ".1.1.1 x@y.z"]
    )
    assert [span.kind for span in spans] == [
        "email"
    ] and time.monotonic() - start_time < 300


def test_redaction_replaces_only_pii_spans(spark):
    rows = [*edge_case_rows(), (20, "\U0001f600 10.0.0.1@x.org or 10.0.0.2!", "a")]
    docs_df = documents(spark, rows)
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*rows[:-1], (20, "\U0001f600 [EMAIL] or [IP]!", "a")]
    assert Counter(row[:3] for row in collect_rows(redacted_df)) == Counter(expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_returns_one_row_per_input_row(spark, rows):
    actual = collect_rows(find_pii(documents(spark, rows)))
    assert Counter((doc_id, len(spans)) for doc_id, spans in actual) == Counter(
        (row[0], 0) for row in rows
    )
