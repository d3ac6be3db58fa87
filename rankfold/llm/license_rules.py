"""Sentence patterns and matching rules for licence detection.

Patterns are Java regular expressions over normalized sentences: lowercase words and numbers separated by
single spaces, with the American spelling of "license". For example, "GPL-2.0+" becomes "gpl 2 0 or later".
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence rule that matches when its space-separated sentence ids appear consecutively and in order."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Prefilter: only sentences containing one of these stems are matched. Every known sentence contains one.
KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "advertising",
    "domain",
    "released",
    "distributed",
    "available",
    "published",
)

_GRANT = (
    r"(?:(?<!not |never |no longer |not be |n t )(?:licensed|released|distributed|available|published|modify it) under"
    r"(?: the terms(?: and conditions)? of)?|spdx license identifier|governed by)(?: the| an?)?"
)
_FOUNDATION = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = "(?: of the license)? or(?: at your option any)? later"

# Name patterns by short identifier, for the GNU family and for Creative Commons terms.
_GNU_NAMES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license(?: gpl)?|gpl)",
}
_GNU_VERSIONS = (
    ("AGPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("GPL", "2.0"),
    ("GPL", "3.0"),
)
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VARIANTS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}


def _version(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(?:version |v ?)?{major}" + (
        r"(?: 0|(?! \d\b))" if minor == "0" else f" {minor}"
    )


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (licence, category, pattern) for each licence that a single sentence can grant by name."""
    licenses = [
        (
            "Apache-2.0",
            PERMISSIVE,
            "apache(?: software)?(?: license)?" + _version("2.0"),
        ),
        ("MIT", PERMISSIVE, "(?:mit|expat)"),
        ("ISC", PERMISSIVE, "isc"),
        ("BSD-2-Clause", PERMISSIVE, "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("BSD-3-Clause", PERMISSIVE, "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
        ("BSL-1.0", PERMISSIVE, "(?:boost software license|bsl 1 0)"),
        ("MPL-2.0", WEAK_COPYLEFT, "(?:mozilla public license|mpl)" + _version("2.0")),
        ("EPL-2.0", WEAK_COPYLEFT, "(?:eclipse public license|epl)" + _version("2.0")),
        ("CC0-1.0", PUBLIC_DOMAIN, "(?:creative commons (?:zero|cc0)|cc0)"),
        ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ]
    for family, version in _GNU_VERSIONS:
        category = WEAK_COPYLEFT if family == "LGPL" else COPYLEFT
        pattern = f"(?>{_GNU_NAMES[family]}{_FOUNDATION}{_version(version)})"
        licenses.append((f"{family}-{version}-or-later", category, pattern + _OR_LATER))
        licenses.append(
            (f"{family}-{version}-only", category, f"{pattern}(?!{_OR_LATER})")
        )
    for variant, category in _CC_VARIANTS.items():
        pattern = "(?:cc|creative commons) " + " ".join(
            _CC_TERMS[term] for term in variant.split("-")
        )
        licenses += [
            (f"CC-{variant}-{version}", category, pattern + _version(version))
            for version in ("3.0", "4.0")
        ]
    return licenses


# Patterns by sentence id: distinctive phrases from common licence texts, followed by grants that name a licence.
SENTENCES = {
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd-preamble": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:is|are|been|hereby)(?: released| placed| dedicated)? (?:in|into|to) the public domain",
    "no-warranty": "(?:provided .{0,60}as is|on an as is basis|without any warranty)",
    "rights-reserved": "all rights reserved",
    **{
        f"grant-{name}": f"{_GRANT} {pattern}" for name, _, pattern in _named_licenses()
    },
}

# A rule consumes the sentences it matches, so longer rules must precede the rules they contain.
RULES = (
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-preamble bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause", PERMISSIVE, "bsd-preamble bsd-source bsd-binary bsd-endorsement"
    ),
    Rule("BSD-2-Clause", PERMISSIVE, "bsd-preamble bsd-source bsd-binary"),
    Rule("MIT", PERMISSIVE, "mit-permission mit-notice"),
    Rule("MIT-0", PERMISSIVE, "mit-permission no-warranty"),
    Rule("ISC", PERMISSIVE, "isc-permission no-warranty"),
    Rule("MPL-2.0", WEAK_COPYLEFT, "mpl-notice"),
    Rule("Unlicense", PUBLIC_DOMAIN, "unlicense-release"),
    *(Rule(name, category, f"grant-{name}") for name, category, _ in _named_licenses()),
    Rule("Public-Domain", PUBLIC_DOMAIN, "public-domain"),
    Rule("All-Rights-Reserved", PROPRIETARY, "rights-reserved"),
)
