"""Sentence patterns for licence detection, and rules that map sequences of matched sentences to licences.

Sentence patterns are regular expressions over normalised text: lowercased, with "licence" replaced by "license", and
each run of characters outside a-z and 0-9 collapsed to a single space. The patterns follow the wording of the public
licence texts and their standard notices. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category and the ordered sentence ids that identify it. A trailing ``?`` marks an id optional."""

    license: str
    category: str
    sequence: str


class LicenseCatalog(NamedTuple):
    """Patterns keyed by sentence id, rules in priority order, and keywords. Every known sentence contains a keyword."""

    sentences: dict[str, str]
    rules: list[LicenseRule]
    keywords: list[str]


_LICENSED_UNDER_PATTERN = (
    "(?<!not )(?<!n t )(?<!never )(?<!no longer )(?<!not be )"
    "(?:(?:(?:licensed|released|distributed|available|published|provided|offered|shared|modify it|modified)"
    "(?: to you)? under|licenses this file to you under|governed by|covered by|subject to)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?|spdx license identifier|^license)"
    r"(?:(?: \w+){1,8}? (?:or|and)(?: the)?)?"
)
_VERSION_PATTERN = "(?: ?v ?| (?:either )?version | )"
_PUBLISHED_BY_PATTERN = (
    "(?: a?l?gpl)?(?: as published by the free software foundation)?"
)

# Licences referenced by name in a short notice: (licence, category) -> name pattern.
_NAMED_LICENSES = {
    ("MPL-2.0", "weak-copyleft"): f"(?:mozilla public license|mpl){_VERSION_PATTERN}2",
    ("EPL-2.0", "weak-copyleft"): f"(?:eclipse public license|epl){_VERSION_PATTERN}2",
    ("EPL-1.0", "weak-copyleft"): f"(?:eclipse public license|epl){_VERSION_PATTERN}1",
    (
        "Apache-2.0",
        "permissive",
    ): f"apache(?: software)?(?: license)?{_VERSION_PATTERN}2",
    (
        "BSD-3-Clause",
        "permissive",
    ): "(?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified) bsd)",
    (
        "BSD-2-Clause",
        "permissive",
    ): "(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)",
    ("MIT", "permissive"): "(?:mit|expat)(?= license| or | and |$)",
    ("ISC", "permissive"): "isc(?= license| or | and |$)",
    ("Zlib", "permissive"): "zlib(?= license| or | and |$)",
    ("BSL-1.0", "permissive"): "(?:boost software license|bsl 1 0)",
    ("CC0-1.0", "public-domain"): "(?:cc0|creative commons (?:cc0|zero))",
    ("Unlicense", "public-domain"): "unlicense",
}

# GNU licences: family -> (category, name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("copyleft", "(?:gnu )?(?:affero general public license|agpl)", ["3.0"]),
    "GPL": ("copyleft", "(?:gnu general public license|(?:gnu )?gpl)", ["3.0", "2.0"]),
    "LGPL": (
        "weak-copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
}

# Creative Commons licence categories, and the patterns for their elements.
_CC_LICENSES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_ELEMENT_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}

# Patterns for sentences from full licence texts, and for clauses that qualify a notice.
_CLAUSE_PATTERNS = {
    "AllRightsReserved": "all rights reserved",
    "OrLater": r"(?:[23]|v[23]|[al]?gplv?[23])(?: [01])?(?: of the license)? or (?:at your option )?(?:any )?later",
    "CommonsV4": f"(?:{'|'.join(_CC_ELEMENT_PATTERNS.values())})(?: license)?{_VERSION_PATTERN}4 0",
    "CommonsV3": f"(?:{'|'.join(_CC_ELEMENT_PATTERNS.values())})(?: license)?{_VERSION_PATTERN}3 0",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice(?: \\w+){0,4} shall be included",
    "IscGrant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    ),
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "PublicDomainRelease": "free and unencumbered software released into the public domain",
    "PublicDomain": (
        "(?<!not )(?<!unencumbered software )(?:released|dedicated|placed) (?:in|into|to) the public domain"
    ),
    "AsIs": "software is provided(?: \\w+){0,12}? as is",
}

_KEYWORDS = "licen under governed covered subject reserved permi redistribut advertising endorse domain warrant".split()


def _build_catalog() -> LicenseCatalog:
    """Build the catalog, ordering rules from most to least restrictive and sequences before their subsequences."""
    sentences, rules = {}, []
    for elements, category in _CC_LICENSES.items():
        name_pattern = " ".join(
            _CC_ELEMENT_PATTERNS[element] for element in elements.split("-")
        )
        name = f"CC-{elements}"
        sentences[name] = (
            f"{_LICENSED_UNDER_PATTERN} (?:cc|creative commons) {name_pattern}(?! (?:{'|'.join(list(_CC_ELEMENT_PATTERNS.values())[1:])}))"
        )
        rules += [
            LicenseRule(f"{name}-{major}.0", category, f"{name} CommonsV{major}")
            for major in (4, 3)
        ]
        rules.append(LicenseRule(name, category, name))
    for family, (category, name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            name, number_pattern = f"{family}-{version}", version.replace(
                ".0", "(?! 1)"
            ).replace(".", " ")
            sentences[name] = (
                f"{_LICENSED_UNDER_PATTERN} {name_pattern}{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}?{number_pattern}"
            )
            rules += [
                LicenseRule(f"{name}-or-later", category, f"{name} OrLater"),
                LicenseRule(f"{name}-only", category, name),
            ]
        sentences[family] = (
            rf"{_LICENSED_UNDER_PATTERN} {name_pattern}(?!{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}?\d)"
        )
        rules.append(LicenseRule(family, category, family))
    rules += [
        LicenseRule(
            "BSD-4-Clause",
            "permissive",
            "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
        ),
        LicenseRule(
            "BSD-3-Clause",
            "permissive",
            "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?",
        ),
        LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
        LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs?"),
        LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
        LicenseRule("ISC", "permissive", "IscGrant AsIs?"),
    ]
    for (name, category), name_pattern in _NAMED_LICENSES.items():
        sentences[name] = f"{_LICENSED_UNDER_PATTERN} {name_pattern}"
        rules.append(LicenseRule(name, category, name))
    rules += [
        LicenseRule("Unlicense", "public-domain", "PublicDomainRelease"),
        LicenseRule("Public-Domain", "public-domain", "PublicDomain"),
    ]
    # Treat "all rights reserved" as part of the licence that follows it, and as proprietary only when it stands alone.
    rules = [
        rule._replace(sequence=f"AllRightsReserved? {rule.sequence}") for rule in rules
    ]
    rules.append(LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved"))
    return LicenseCatalog(sentences | _CLAUSE_PATTERNS, rules, _KEYWORDS)


CATALOG = _build_catalog()
