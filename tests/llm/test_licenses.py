"""Tests for license detection. Test data uses public license notices with fictional names."""

import random
from collections import Counter

import pytest
import regex

from deskmeter.llm.license_rules import (
    CATEGORIES,
    DENIED_GRANT,
    NO_GRANT_MARKER,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    SPDX_TAG,
    VAGUE_IDENTIFIERS,
)
from deskmeter.llm.licenses import scan_licenses
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text

pytestmark = pytest.mark.overlap

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice and this list.\n *\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n *\n"
BSD_NO_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from\n *    this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software.\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in\nall copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify it under the terms of
# the GNU {}General Public License as published by the Free Software Foundation, either version {}
# of the License, or (at your option) any later version."""

CASES = {
    "/* Copyright (c) 2020 Ada Nobody. All rights reserved.\n"
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT: (
        ["BSD-3-Clause"],
        "permissive",
    ),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ([], "unknown"),
    BSD_GRANT + "Far. " * 9 + BSD_SOURCE + BSD_BINARY: ([], "unknown"),
    MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "no stop here\nLicenced under the Apache Licence, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Released under the MIT License. Pictures: licensed under CC BY-NC 4.0. Released under MIT.": (
        ["MIT", "CC-BY-NC"],
        "non_commercial",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "This isn't licensed under the MIT License.": ([], "unknown"),
    "It may not be distributed under the terms of the Apache License 2.0.": (
        [],
        "unknown",
    ),
    "Published by the MIT Press. All rights reserved.": ([], "proprietary"),
    "Funding was provided by MIT. Tuition is covered by MIT. Released under MIT supervision.": (
        [],
        "none",
    ),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (["MIT", "GPL-3.0"], "copyleft"),
    "SPDX-License-Identifier: (Apache-2.0 OR MIT)\nint one and two": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT AND LicenseRef-Own": (["MIT"], "unknown"),
    "Dual licensed under the MIT and LGPLv2 licenses.": (
        ["MIT", "LGPL"],
        "weak_copyleft",
    ),
    "Licensed under the MIT License and the Nobody Research License.": (
        ["MIT"],
        "unknown",
    ),
    "Licensed under the Nobody Research License.": ([], "unknown"),
    "Released under MIT. Some parts are GPLv2.": (["MIT"], "unknown"),
    "License: CC BY-NC 4.0": (["CC-BY-NC"], "non_commercial"),
    "Name: demo\nLicense: MIT\nAuthor: Ada Nobody": (["MIT"], "permissive"),
    "The MIT License (MIT)\n\n" + MIT_GRANT + MIT_CONDITION: (["MIT"], "permissive"),
    "Licensed under the GNU Affero General Public License.": (["AGPL"], "copyleft"),
    "Released under the LGPL.": (["LGPL"], "weak_copyleft"),
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nEveryone is permitted to copy and distribute verbatim "
    "copies\nof this license document, but changing it is not allowed.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Apache License\nVersion 2.0, January 2004\n\nHow to apply the Apache License.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Er kam mit einer Lizenz. A driving licence is no permission.": ([], "none"),
    "All rights reserved.": ([], "proprietary"),
    generate_text(1, 100_000) + "\nReleased under CC0.": (["CC0-1.0"], "public_domain"),
}


def test_rules_reference_only_known_patterns_and_categories():
    assert {
        step.rstrip("?") for *_, steps in LICENSE_RULES for step in steps.split()
    } <= SENTENCE_PATTERNS.keys()
    assert {category for _, category, _ in LICENSE_RULES} == set(CATEGORIES)


def test_detects_licenses_from_ordered_sentence_patterns(spark):
    result_df = scan_licenses(documents(spark, list(enumerate(CASES))))
    rows = sorted(collect_rows(result_df))
    assert [row[2:] for row in rows] == list(CASES.values())
    assert rows[0][1] == [
        "Copyright",
        "RightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
        "BsdEndorsement",
    ]
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def _reference_identifiers(text):
    """Yield each sentence's pattern identifiers, or None if nothing matches, without the keyword prefilter."""
    license_tag_pattern = (
        r"(?m)(?:(?:^|(?<=[.!?]))[^\w\n]*license:|spdx-license-identifier:)\s*(.*)"
    )
    text = regex.sub(license_tag_pattern, rf"\n\n{SPDX_TAG}\1\n\n", text)
    for sentence in regex.split(r"(?<!\bv)[.!?](?=\s)|\n[^a-z0-9\n]*\n", text):
        normalized = " ".join(regex.findall("[a-z0-9]+", sentence)).replace(
            "licenc", "licens"
        )
        normalized = regex.sub(DENIED_GRANT, NO_GRANT_MARKER, normalized)
        matches = {
            name: regex.search(rf"\b(?:{pattern})\b", normalized)
            for name, pattern in SENTENCE_PATTERNS.items()
        }
        identifiers = [
            name
            for _, name in sorted(
                (match.end(), name) for name, match in matches.items() if match
            )
        ]
        has_license_name = any(name.endswith("Name") for name in identifiers)
        yield from [
            name
            for name in identifiers
            if not (has_license_name and name in VAGUE_IDENTIFIERS)
        ] or [None]


def _reference_licenses(identifiers):
    for name, _, rule in LICENSE_RULES:
        first_step, *steps = rule.split()
        for start in range(len(identifiers)):
            end = start + 1 if identifiers[start : start + 1] == [first_step] else None
            for step in steps:
                lookahead = (
                    [
                        (i, identifier)
                        for i, identifier in enumerate(identifiers[end : end + 4])
                        if identifier
                    ]
                    if end
                    else []
                )
                if lookahead and lookahead[0][1] == step.rstrip("?"):
                    end += lookahead[0][0] + 1
                elif not step.endswith("?"):
                    end = None
            if end:
                identifiers[start:end] = [f"={name}"]
    return list(
        dict.fromkeys(
            entry[1:] for entry in identifiers if entry and entry.startswith("=")
        )
    )


def test_random_notice_combinations_match_reference_implementation(spark):
    rng = random.Random(1)
    snippets = [text for text in CASES if len(text) < 2000]
    samples = [rng.choices(snippets, k=rng.randint(2, 4)) for _ in range(150)]
    texts = [
        rng.choice(["\n\n", "\n\nOther words.\n", " "]).join(sample)
        for sample in samples
    ]
    for doc_id, sentences, licenses, category in collect_rows(
        scan_licenses(documents(spark, list(enumerate(texts))))
    ):
        identifiers = list(_reference_identifiers(texts[doc_id].lower()))
        assert (sentences, licenses) == (
            list(filter(None, identifiers)),
            _reference_licenses(identifiers),
        )
        if {CASES[snippet][1] for snippet in samples[doc_id]} & set(CATEGORIES[:4]):
            assert category not in ("permissive", "public_domain", "none")


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_returns_one_row_per_input_row(spark, rows):
    actual = collect_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "category")
    )
    assert Counter(actual) == Counter((row[0], "none") for row in rows)
