"""PII detection and redaction: regexes find spans, checksums and range checks validate them, context adjusts scores.

Each document is processed independently during the scan, in time linear in its length.
"""

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, transform, when

from deskmeter.llm.batches import map_values
from deskmeter.llm.corpus import valid_utf8_text

DEFAULT_MIN_SCORE = 0.5

# Context window around a span, in characters, and the amount by which a context word raises or lowers the score.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.35

# Words suggesting that a matched number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum dummy invoice isbn order placeholder release sample serial sku timestamp tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")
_SPAN_TYPE = "struct<kind: string, start: long, end: long, score: double>"


def passes_luhn(digits: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _is_card(span: str, lengths: range) -> bool:
    digits = _extract_digits(span)
    return len(digits) in lengths and passes_luhn(digits)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        return ipaddress.IPv6Address(span).packed[0] != 0
    except ValueError:
        return False


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _valid_iban_length(span: str) -> int:
    """Return the length of the span's valid IBAN prefix, or 0. A space-separated match may include trailing words."""
    groups = span.split(" ")
    for group_count in range(len(groups), 0, -1):
        iban = "".join(groups[:group_count])
        if 15 <= len(iban) <= 34 and passes_mod_97(iban):
            return len(iban) + group_count - 1
    return 0


def _full_match_validator(is_valid: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda span: len(span) if is_valid(span) else 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `needs` is a prefilter: text is searched only if it contains one of these characters. `confirm` returns the length
    of a match's valid prefix, or 0 to reject it. `cues` are the context words that raise the score.
    """

    kind: str
    needs: str
    pattern: regex.Pattern
    confirm: Callable[[str], int]
    score: float
    cues: tuple[str, ...]


_DIGITS = "0123456789"
_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "credit",
    "cvv",
    "debit",
    "mastercard",
    "visa",
    "carte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telephone",
    "telefon",
    "teléfono",
    "téléphone",
)
_IP_CONTEXT_WORDS = ("address", "client", "host", "ip", "login", "remote", "server")

# Recognizers whose validated spans are reported regardless of context. The lookbehinds only stop the search from
# retrying inside a run of characters that already failed to match; they do not change the results.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        len,
        0.8,
        ("contact", "email", "mail", "mailto", "write", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        _DIGITS,
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _full_match_validator(_is_ipv4),
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _DIGITS,
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _full_match_validator(partial(_is_card, lengths=range(16, 20))),
        0.65,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _full_match_validator(lambda span: 8 <= len(_extract_digits(span)) <= 15),
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers whose spans are reported only if they reach the minimum score and are not fully covered by earlier spans.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _DIGITS,
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _valid_iban_length,
        0.9,
        ("account", "bank", "iban", "transfer", "compte", "cuenta", "konto"),
    ),
    Recognizer(
        "short_card",
        _DIGITS,
        regex.compile(r"\b(?<![0-9][ -])[34](?:[ -]?[0-9])++\b"),
        _full_match_validator(partial(_is_card, lengths=range(13, 16))),
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _DIGITS,
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _full_match_validator(_is_ssn),
        0.35,
        ("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        _DIGITS,
        regex.compile(
            r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        len,
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        ":",
        regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        _full_match_validator(_is_ipv6),
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


def find_pii(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Return each row's doc_id and PII `spans`, an array of (kind, start, end, score) ordered by kind and then start.

    Offsets are zero-based code point positions with exclusive ends. Spans of the `BASE_KINDS` are always reported and
    may overlap spans of another kind; other kinds must reach `min_score`. Null or empty text has no spans, and long
    text is searched in full. Rows are processed independently, so null ids and duplicate rows are passed through, and
    empty input yields empty output.
    """
    spans = map_values(
        docs.sparkSession,
        valid_utf8_text(),
        partial(_find_spans, min_score=min_score),
        f"array<{_SPAN_TYPE}>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Replace each PII span with a placeholder such as [EMAIL]. Overlapping spans are merged, and null text stays null."""
    redacted = map_values(
        docs.sparkSession,
        valid_utf8_text(),
        partial(_redact_text, min_score=min_score),
        "string",
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _find_spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    spans = []
    covered_mask = bytearray(len(text))
    for recognizer in BASE_RECOGNIZERS + SCORED_RECOGNIZERS:
        if not any(character in text for character in recognizer.needs):
            continue
        for match in recognizer.pattern.finditer(text):
            start = match.start()
            end = match.start() + recognizer.confirm(match[0])
            if start == end:
                continue
            score = _score_in_context(recognizer, text, start, end)
            if recognizer.kind in BASE_KINDS or (
                score >= min_score and not all(covered_mask[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                covered_mask[start:end] = b"\x01" * (end - start)
    return spans


def _score_in_context(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
    words = set(_WORD.findall(context.lower()))
    context_signal = (not words.isdisjoint(recognizer.cues)) - (
        not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
    )
    return round(min(1.0, recognizer.score + _CONTEXT_WEIGHT * context_signal), 2)


def _redact_text(text: str, min_score: float) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        _find_spans(text, min_score), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
