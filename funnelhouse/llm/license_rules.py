"""Licence sentence patterns, and the rules that map sequences of sentences to licences.

Patterns apply to normalised sentences: words of a-z and 0-9, separated by single spaces.
"""

from typing import NamedTuple

# Licence usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. Ids ending in `?` are optional."""

    license: str
    usage: str
    sentences: str


_LICENSED_UNDER_PATTERN = (
    "(?:under|subject to|governed by|license(?: identifier)?|or) (?:the |an? )?"
    "(?:terms (?:and conditions )?of (?:the )?)?"
)
_VERSION_PREFIX_PATTERN = (
    "(?<=version | v | v|license |gpl |gplv|apache |mpl |epl | by | sa | nc | nd "
    "|attribution |alike |commercial |derivatives |derivs )"
)
_GNU_PREFIX_PATTERN = f"{_LICENSED_UNDER_PATTERN}(?:gnu )?"
_CC_BY_PATTERN = (
    "(?:cc by|creative commons attribution|creativecommons org licenses by)"
)
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licences referenced by name and version: (SPDX prefix, usage category, versions, pattern).
_LICENSE_FAMILIES = (
    (
        "AGPL",
        "copyleft",
        ("3.0",),
        f"{_GNU_PREFIX_PATTERN}(?:affero general public license|agpl(?:v.)?)",
    ),
    (
        "LGPL",
        "copyleft",
        ("2.0", "2.1", "3.0"),
        f"{_GNU_PREFIX_PATTERN}(?:(?:lesser|library) general public license|lgpl(?:v.)?)",
    ),
    (
        "GPL",
        "copyleft",
        ("2.0", "3.0"),
        f"{_GNU_PREFIX_PATTERN}(?:general public license|gpl(?:v.)?)",
    ),
    (
        "Apache",
        "permissive",
        ("1.1", "2.0"),
        f"{_LICENSED_UNDER_PATTERN}apache (?:software )?(?:license|v?[12])",
    ),
    (
        "MPL",
        "copyleft",
        ("1.1", "2.0"),
        f"{_LICENSED_UNDER_PATTERN}(?:mozilla public license|mpl)",
    ),
    (
        "EPL",
        "copyleft",
        ("1.0", "2.0"),
        f"{_LICENSED_UNDER_PATTERN}(?:eclipse public license|epl)",
    ),
    (
        "CC-BY",
        "permissive",
        _CC_VERSIONS,
        f"{_CC_BY_PATTERN}(?! (?:{_NC}|{_SA}|{_ND}) )",
    ),
    ("CC-BY-SA", "copyleft", _CC_VERSIONS, f"{_CC_BY_PATTERN} {_SA}"),
    ("CC-BY-ND", "restricted", _CC_VERSIONS, f"{_CC_BY_PATTERN} {_ND}"),
    (
        "CC-BY-NC",
        "restricted",
        _CC_VERSIONS,
        f"{_CC_BY_PATTERN} {_NC}(?! (?:{_SA}|{_ND}) )",
    ),
    ("CC-BY-NC-SA", "restricted", _CC_VERSIONS, f"{_CC_BY_PATTERN} {_NC} {_SA}"),
    ("CC-BY-NC-ND", "restricted", _CC_VERSIONS, f"{_CC_BY_PATTERN} {_NC} {_ND}"),
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    number_pattern = (
        f"{major}(?: 0|(?! [0-9] ))" if minor == "0" else f"{major} {minor}"
    )
    return f"[a-z]*{_VERSION_PREFIX_PATTERN}{number_pattern}"


# Regex patterns for known sentences and clauses, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software",
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "no_warranty": "without (?:any )?warrant(?:y|ies)|any express or implied warranties",
    "or_later": "any later version|or later",
    "names_MIT": f"{_LICENSED_UNDER_PATTERN}(?:mit|expat)",
    "names_ISC": f"{_LICENSED_UNDER_PATTERN}isc",
    "names_BSD-3-Clause": f"{_LICENSED_UNDER_PATTERN}(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "names_BSD-2-Clause": f"{_LICENSED_UNDER_PATTERN}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "names_BSD": f"{_LICENSED_UNDER_PATTERN}bsd (?:style )?license",
    "names_CC0-1.0": "cc0|creative commons zero|creativecommons org publicdomain zero",
    **{f"names_{family}": pattern for family, _, _, pattern in _LICENSE_FAMILIES},
    **{
        f"version_{v}": _version_pattern(v)
        for _, _, versions, _ in _LICENSE_FAMILIES
        for v in versions
    },
}

# Prefilter: a sentence is matched only if its lowercased or normalised form contains a keyword.
# Spaces keep short names from matching inside other words. Versions and "or later" have no keyword
# of their own, because they don't indicate a licence in a sentence without legal wording.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "right",
        "permission",
        "distribut",
        "warrant",
        "domain",
        "released",
        "available",
    ),
    *(
        "commons",
        "cc0",
        "cc by",
        "cc-by",
        "gpl",
        "endorse",
        "advertising",
        "misrepresent",
    ),
    *(" apache ", " mit ", " expat ", " isc ", " bsd ", " mpl ", " epl "),
)


def _build_family_rules(
    family: str, usage: str, versions: tuple[str, ...]
) -> list[LicenseRule]:
    suffix_clauses = (
        {"-or-later": " or_later", "-only": ""} if family.endswith("GPL") else {"": ""}
    )
    versioned_rules = [
        LicenseRule(
            f"{family}-{version}{suffix}",
            usage,
            f"names_{family} version_{version}{clause}",
        )
        for version in versions
        for suffix, clause in suffix_clauses.items()
    ]
    return [*versioned_rules, LicenseRule(family, usage, f"names_{family}")]


_BSD_BASE_CLAUSES = "all_rights_reserved? bsd_grant bsd_source bsd_binary"

# Rules are applied in order and consume the sentences they match, so longer rules must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} bsd_advertising bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule(
        "MIT", "permissive", "all_rights_reserved? mit_grant mit_notice no_warranty?"
    ),
    LicenseRule("MIT-0", "permissive", "mit_grant no_warranty"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain"),
    *(
        rule
        for family in _LICENSE_FAMILIES
        for rule in _build_family_rules(*family[:3])
    ),
    *(
        LicenseRule(name, "permissive", f"names_{name}")
        for name in ("MIT", "ISC", "BSD-3-Clause", "BSD-2-Clause", "BSD")
    ),
    LicenseRule("CC0-1.0", "public_domain", "public_domain? names_CC0-1.0"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
