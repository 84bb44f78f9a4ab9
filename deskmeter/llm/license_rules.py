"""Sentence patterns for licence notices, and the rules that map sequences of them to licences."""

# Licence categories, ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Markers in normalised sentences: the prefix for an SPDX tag or "License:" line, and the placeholder for a denied grant.
SPDX_TAG = "spdx license identifier "
NO_GRANT_MARKER = "nogrant "

_GRANT_PHRASE = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|shared|this file to you) under"
    r"|(?:covered|governed) by|subject to|under(?= the terms of)) (?:the terms of )?"
)
DENIED_GRANT = (
    rf"\b(?:not|never|no longer|cannot|[a-z]+n t) (?:[a-z]+ ){{0,2}}?{_GRANT_PHRASE}"
)

# A permissive licence name must directly follow the grant phrase, or a later "and" or "or" (strict prefix). Other
# licence names may appear anywhere after the grant phrase (loose prefix).
_LICENSE_NAME_PREFIX = (
    r"(?:.{1,200}? (?:and|or) (?:under )?)?(?:either |both )?(?:the |an? )?"
)
_DATED_TITLE = (
    r"(?=[a-z ]{1,40} version [0-9 ]{1,8}(?:january|february|june|november) [0-9]{4})"
)
_STRICT_GRANT_PREFIX = (
    rf"(?:(?:{_GRANT_PHRASE}|{SPDX_TAG}){_LICENSE_NAME_PREFIX}|{_DATED_TITLE})"
)
_LOOSE_GRANT_PREFIX = rf"(?:(?:{_GRANT_PHRASE}|{SPDX_TAG}).{{0,200}}?\b|{_DATED_TITLE})"

_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:affero general public license|agpl)"
_MPL = r"(?:mozilla public license|mpl)"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv(?:ative)?s?)"
_SA = r" (?:sa|share ?alike)"

# Leading words of known licence names, and of the phrases that can follow "or" in a name (such as "any later").
_KNOWN_TERMS = r"(?:mit|isc|bsd|apache|mozilla|mpl|gnu|[al]?gpl(?:v[0-9])?|cc by|cc0|creative|unlicense|later|any later|at your)\b"


def _ambiguous_name_pattern(name: str) -> str:
    """Build the pattern for a licence name that is also a common word or an institution.

    The name must be followed by "license", appear in an SPDX tag, or end an explicit grant such as "licensed under".
    """
    return (
        rf"{_STRICT_GRANT_PREFIX}{name}(?: open source| software)? licenses?|{SPDX_TAG}{_LICENSE_NAME_PREFIX}{name}"
        rf"|(?:licensed|released|distributed) under {_LICENSE_NAME_PREFIX}{name}(?=$| and | or )"
        rf"|^(?:the )?{name} license(?: {name})?(?=$| copyright)"
    )


# Maps each sentence identifier to a regex for its key phrase in the public licence text or notice. Patterns match
# normalised sentences, which are lowercased with each run of non-alphanumeric characters collapsed to one space.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?[12][0-9]{3}",
    "RightsReserved": r"all rights reserved",
    "MitName": _ambiguous_name_pattern("mit"),
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitCondition": r"the above copyright notice and this permission notice shall be included in all copies",
    "IscName": _ambiguous_name_pattern("isc"),
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "AsIs": r"software is provided (?:by [a-z ]{1,80} )?as is",
    "Bsd2Name": rf"{_STRICT_GRANT_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Name": rf"{_STRICT_GRANT_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Apache2Name": rf"{_STRICT_GRANT_PREFIX}apache(?: software)?(?: license)?{_VERSION}2",
    "ApacheCopy": r"you may obtain a copy of the license at https? www apache org licenses license 2",
    "ApacheAsIs": r"distributed under the license is distributed on an as is basis",
    "Mpl2Name": rf"(?:{_LOOSE_GRANT_PREFIX}|^){_MPL}{_VERSION}2",
    "MplName": rf"{_LOOSE_GRANT_PREFIX}{_MPL}(?!{_VERSION}2)",
    "Gpl2Name": rf"{_LOOSE_GRANT_PREFIX}{_GPL}{_VERSION}2",
    "Gpl3Name": rf"{_LOOSE_GRANT_PREFIX}{_GPL}{_VERSION}3",
    "GplName": rf"{_LOOSE_GRANT_PREFIX}{_GPL}(?!{_VERSION}[23]\b)(?:v[0-9])?",
    "Lgpl21Name": rf"{_LOOSE_GRANT_PREFIX}{_LGPL}{_VERSION}2 1",
    "Lgpl3Name": rf"{_LOOSE_GRANT_PREFIX}{_LGPL}{_VERSION}3",
    "LgplName": rf"{_LOOSE_GRANT_PREFIX}{_LGPL}(?!{_VERSION}(?:2 1|3)\b)(?:v[0-9])?",
    "Agpl3Name": rf"{_LOOSE_GRANT_PREFIX}{_AGPL}{_VERSION}3",
    "AgplName": rf"{_LOOSE_GRANT_PREFIX}{_AGPL}(?!{_VERSION}3\b)(?:v[0-9])?",
    "OrLater": r"or (?:at your option )?any later version|(?:[al]?gpl)?v?[0-3] or later",
    "GnuNoWarranty": r"is distributed in the hope that it will be useful but without any warranty",
    "GnuVerbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "CcByName": rf"{_STRICT_GRANT_PREFIX}{_CC_BY}(?!(?:{_NC}|{_ND}|{_SA})\b)",
    "CcBySaName": rf"{_LOOSE_GRANT_PREFIX}{_CC_BY}{_SA}",
    "CcByNdName": rf"{_LOOSE_GRANT_PREFIX}{_CC_BY}{_ND}",
    "CcByNcName": rf"{_LOOSE_GRANT_PREFIX}{_CC_BY}{_NC}(?!(?:{_ND}|{_SA})\b)",
    "CcByNcSaName": rf"{_LOOSE_GRANT_PREFIX}{_CC_BY}{_NC}{_SA}",
    "CcByNcNdName": rf"{_LOOSE_GRANT_PREFIX}{_CC_BY}{_NC}{_ND}",
    "Cc0Name": rf"{_STRICT_GRANT_PREFIX}(?:cc0|creative commons (?:cc0|zero))",
    "UnlicenseName": rf"{_STRICT_GRANT_PREFIX}unlicense",
    "UnlicenseGrant": r"this is free and unencumbered software released into the public domain",
    "UnlicenseUse": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "Denied": rf"{NO_GRANT_MARKER}.{{0,60}}?\b(?:licenses?|{_KNOWN_TERMS})",
    "UnknownTerm": (
        rf"{SPDX_TAG}(?:.{{1,200}}? (?:and|or) )?(?:the )?+(?!{_KNOWN_TERMS})[a-z0-9]+"
        rf"|licensed under .{{1,200}}? (?:and|or) (?:under )?+(?:the )?+(?!{_KNOWN_TERMS})(?:[a-z0-9]+ ){{1,4}}license"
    ),
    "Unresolved": (
        rf"licensed under|(?:{_GPL}|{_LGPL}|{_AGPL})(?:v[0-9])?|mozilla public license|{_CC_BY}(?:{_NC}|{_ND}|{_SA})"
    ),
    "Mention": (
        rf"{SPDX_TAG.strip()}|{_GRANT_PHRASE}(?:[a-z0-9]+ ){{2,7}}license"
        r"|(?:mit|isc|bsd|apache) licensed?|creative commons|cc by|cc0"
    ),
}

# Vague identifiers apply only to sentences that name no licence. Uncertain identifiers downgrade a permissive or
# public-domain category to 'unknown'.
VAGUE_IDENTIFIERS = ("Unresolved", "Mention")
UNCERTAIN_IDENTIFIERS = ("Denied", "UnknownTerm", "Unresolved", "GnuVerbatim")

# Each rule is (licence, category, sequence of sentence identifiers); "?" marks an optional identifier. Rules are applied
# in order and consume the sentences they match, so a longer rule must precede any shorter rules that it contains.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    ("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?"),
    ("BSD-3-Clause", "permissive", "Bsd3Name"),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs?"),
    ("BSD-2-Clause", "permissive", "Bsd2Name"),
    ("MIT", "permissive", "MitGrant MitCondition AsIs?"),
    ("MIT", "permissive", "MitName"),
    ("MIT-0", "permissive", "MitGrant AsIs"),
    ("ISC", "permissive", "IscGrant AsIs"),
    ("ISC", "permissive", "IscName"),
    ("Apache-2.0", "permissive", "Apache2Name ApacheCopy? ApacheAsIs?"),
    ("Apache-2.0", "permissive", "ApacheCopy ApacheAsIs"),
    ("MPL-2.0", "weak_copyleft", "Mpl2Name"),
    ("MPL", "weak_copyleft", "MplName"),
    ("LGPL-2.1-or-later", "weak_copyleft", "Lgpl21Name OrLater GnuNoWarranty?"),
    ("LGPL-2.1", "weak_copyleft", "Lgpl21Name GnuNoWarranty?"),
    ("LGPL-3.0-or-later", "weak_copyleft", "Lgpl3Name OrLater GnuNoWarranty?"),
    ("LGPL-3.0", "weak_copyleft", "Lgpl3Name GnuNoWarranty?"),
    ("LGPL", "weak_copyleft", "LgplName GnuNoWarranty?"),
    ("GPL-2.0-or-later", "copyleft", "Gpl2Name OrLater GnuNoWarranty?"),
    ("GPL-2.0", "copyleft", "Gpl2Name GnuNoWarranty?"),
    ("GPL-3.0-or-later", "copyleft", "Gpl3Name OrLater GnuNoWarranty?"),
    ("GPL-3.0", "copyleft", "Gpl3Name GnuNoWarranty?"),
    ("GPL", "copyleft", "GplName GnuNoWarranty?"),
    ("AGPL-3.0-or-later", "copyleft", "Agpl3Name OrLater GnuNoWarranty?"),
    ("AGPL-3.0", "copyleft", "Agpl3Name GnuNoWarranty?"),
    ("AGPL", "copyleft", "AgplName GnuNoWarranty?"),
    ("CC-BY", "permissive", "CcByName"),
    ("CC-BY-SA", "copyleft", "CcBySaName"),
    ("CC-BY-ND", "no_derivatives", "CcByNdName"),
    ("CC-BY-NC", "non_commercial", "CcByNcName"),
    ("CC-BY-NC-SA", "non_commercial", "CcByNcSaName"),
    ("CC-BY-NC-ND", "non_commercial", "CcByNcNdName"),
    ("CC0-1.0", "public_domain", "Cc0Name"),
    ("Unlicense", "public_domain", "UnlicenseGrant UnlicenseUse?"),
    ("Unlicense", "public_domain", "UnlicenseName"),
)

# Prefilter: every notice sentence contains one of these keywords, so texts and sentences without any can be skipped.
KEYWORD_PATTERN = (
    r"(?<![a-z])(?:apache|bsd|cc0|cc[^a-z]+by|commons|copyright|[al]?gpl|licen[cs]|mpl|permission|redistribut"
    r"|(?:released|distributed)[^a-z]+under|reserved|software|unlicense|warranty)"
)
