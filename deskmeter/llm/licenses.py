"""Licence detection using sentence-level pattern matching.

Each text is split into sentences, each normalised sentence is mapped to the identifiers of the patterns it matches, and
ordered rules rewrite the sequence of identifiers into licence names. Everything runs as native Spark expressions during
the scan, with no Python UDFs or shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from deskmeter.llm.corpus import text_or_empty
from deskmeter.llm.license_rules import (
    CATEGORIES,
    DENIED_GRANT,
    UNCERTAIN_IDENTIFIERS,
    KEYWORD_PATTERN,
    NO_GRANT_MARKER,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SPDX_TAG,
    VAGUE_IDENTIFIERS,
)

# Split on terminal punctuation or a line with no words. Other line breaks are ignored because notices are hard-wrapped.
_SENTENCE_BREAK = r"(?<!\bv)[.!?](?=\s)|\n[^a-z0-9\n]*+\n"
_UNMATCHED_TOKEN = "_"

# Matches an SPDX tag or a "License:" line, which is treated as a separate sentence.
_LABELLED_LINE = r"""(?:(?<![^\n.!?])[^a-z0-9\n]{0,40}licen[cs]es?["']? ?[:=]|spdx-license-identifier:)\s*+([^\n]*)"""

# Allow up to three unmatched sentences, such as headings or list numbers, between consecutive sentences of a rule.
_GAP = rf"(?: {_UNMATCHED_TOKEN}){{0,3}}"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, matched `sentences` in order, distinct `licenses` in order, and `category`.

    The category is that of the most restrictive licence. A permissive category becomes 'unknown' if the text also
    denies a grant or has an unresolved licence. If no licence is detected, the category is 'proprietary' when rights
    are reserved, 'unknown' when sentences match but satisfy no rule, and otherwise 'none', including for null and empty
    text. Long texts are scanned in full. Rows are processed independently, so null ids and duplicate rows are preserved
    and empty input returns no rows. Other columns are ignored.
    """
    text = lower(text_or_empty())
    tagged_text = regexp_replace(text, _LABELLED_LINE, f"\n\n{SPDX_TAG}$1\n\n")
    sentences = split(
        when(text.rlike(KEYWORD_PATTERN), tagged_text).otherwise(""), _SENTENCE_BREAK
    )
    identifiers = flatten(
        transform(
            transform(transform(sentences, _normalize_sentence), _match_identifiers),
            _drop_vague_identifiers,
        )
    )
    detections = docs.select("doc_id", identifiers.alias("identifiers")).select(
        "doc_id",
        array_remove("identifiers", _UNMATCHED_TOKEN).alias("sentences"),
        _match_licenses("identifiers").alias("licenses"),
    )
    return detections.withColumn("category", _resolve_category("sentences", "licenses"))


def _normalize_sentence(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line breaks; return null if the sentence has no licence keyword."""
    normalized = trim(regexp_replace(sentence, "[^a-z0-9]+", " "))
    normalized = regexp_replace(
        replace(normalized, lit("licenc"), lit("licens")), DENIED_GRANT, NO_GRANT_MARKER
    )
    return when(sentence.rlike(KEYWORD_PATTERN), normalized)


def _match_identifiers(sentence: Column) -> Column:
    """Return the identifiers of the matching patterns, ordered by match end position.

    A sentence can match several patterns, for example in a header whose lines have no terminal punctuation.
    """

    def find_match_end(phrase: str) -> Column:
        pattern = lit(rf"\b(?:{phrase})\b")
        return length(regexp_substr(sentence, pattern)) + regexp_instr(
            sentence, pattern
        )

    match_ends = (
        struct(find_match_end(phrase).alias("at"), lit(name).alias("id"))
        for name, phrase in SENTENCE_PATTERNS.items()
    )
    matched_ids = sort_array(
        F.filter(array(*match_ends), lambda match: match["at"].isNotNull())
    )["id"]
    joined_ids = when(sentence.isNotNull(), array_join(matched_ids, " ")).otherwise("")
    return split(regexp_replace(joined_ids, "^$", _UNMATCHED_TOKEN), " ")


def _drop_vague_identifiers(identifiers: Column) -> Column:
    has_license_name = exists(
        identifiers, lambda identifier: identifier.endswith("Name")
    )
    return when(
        has_license_name, array_except(identifiers, lit(list(VAGUE_IDENTIFIERS)))
    ).otherwise(identifiers)


def _match_licenses(identifiers: str) -> Column:
    sequence = concat(lit(" "), array_join(identifiers, " "))
    for license_name, _, rule in LICENSE_RULES:
        sequence = regexp_replace(
            sequence, _build_rule_pattern(rule), f" ={license_name}"
        )
    return array_distinct(regexp_extract_all(sequence, lit(r"=(\S+)")))


def _build_rule_pattern(rule: str) -> str:
    first_token, *remaining_tokens = rule.split()
    remaining_patterns = (
        rf"(?:{_GAP} {token.rstrip('?')}\b)" + "?" * token.endswith("?")
        for token in remaining_tokens
    )
    return rf" {first_token}\b" + "".join(remaining_patterns)


def _resolve_category(sentences_col: str, licenses_col: str) -> Column:
    category_cases = [
        when(
            arrays_overlap(
                licenses_col,
                lit(
                    [
                        name
                        for name, rule_category, _ in LICENSE_RULES
                        if rule_category == category
                    ]
                ),
            ),
            category,
        )
        for category in CATEGORIES
    ]
    permissive_index = CATEGORIES.index("permissive")
    return coalesce(
        *category_cases[:permissive_index],
        when(
            (size(licenses_col) > 0)
            & arrays_overlap(sentences_col, lit(list(UNCERTAIN_IDENTIFIERS))),
            "unknown",
        ),
        *category_cases[permissive_index:],
        when(array_contains(sentences_col, "RightsReserved"), "proprietary"),
        when(size(sentences_col) > 0, "unknown").otherwise("none"),
    )
