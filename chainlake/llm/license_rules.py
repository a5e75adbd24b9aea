"""Sentence patterns and sequence rules for identifying licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A licence, named by its SPDX identifier if it has one, and the sentence ids that identify it.

    The space-separated ids must appear consecutively among a text's legal sentences. A trailing
    ``?`` marks an id as optional.
    """

    name: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# A sentence counts as legal text if it contains any of these patterns (case-insensitive).
LEGAL_WORDS = (
    "licen[cs]",
    "copyright",
    r"rights\W+reserved",
    r"public\W+domain",
    r"creative\W*commons",
    "permission",
    "distribut",
    "released",
    "warrant",
    "liable",
    "advertising",
    "gpl",
    r"cc(?:\Wby|0)",
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|governed by|subject to|covered by|^license|spdx license identifier)"
    r"(?: the terms (?:and conditions )?of)?(?: the| an?)? "
)
_VERSION = r"(?:version |v ?)?"
_FSF_CLAUSE = r"(?: as published by the free software foundation)?(?: either)? ?"
_OR_LATER_CLAUSE = r"(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later"
_GPL = (
    rf"{_GRANT}(?:gnu )?(?:general public license(?: gpl)?|gpl){_FSF_CLAUSE}{_VERSION}"
)
_LGPL = (
    rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
    rf"{_FSF_CLAUSE}{_VERSION}"
)
_CC_BY = rf"(?:(?:{_GRANT}|^)(?:cc by|creative commons attribution)|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

# (sentence id, regex) pairs in priority order: the first match wins. Patterns run on normalised
# text: lowercase words and numbers separated by single spaces, with "licence" spelled "license".
SENTENCE_PATTERNS = (
    (
        "denial",
        "(?:not|never|no longer) (?:licensed|released|distributed|available|in the public)",
    ),
    (
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        "the above copyright notice and this permission notice .{0,40}shall be included",
    ),
    ("mit_warranty", "the software is provided as is without warranty of any kind"),
    (
        "boost_grant",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "isc_grant",
        "permission to use copy modify and (?:or )?distribute this software for any",
    ),
    (
        "isc_warranty",
        "the software is provided as is and .{1,60} disclaims? all warranties",
    ),
    (
        "zlib_grant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    ("bsd_grant", "redistribution and use in source and binary forms with or without"),
    ("bsd_source", "redistributions of source code must retain the"),
    ("bsd_binary", "redistributions in binary form must reproduce the"),
    (
        "bsd_advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd_endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "unlicense_grant",
        "this is free and unencumbered software released into the public domain",
    ),
    ("apache_2", rf"(?:{_GRANT}|^)apache (?:software )?(?:license )?{_VERSION}2"),
    ("apache_copy", "you may obtain a copy of the license at"),
    ("apache_warranty", "unless required by applicable law or agreed to in writing"),
    (
        "apache_limits",
        "see the license for the specific language governing permissions",
    ),
    ("mpl_2", rf"{_GRANT}(?:mozilla public license|mpl) {_VERSION}2"),
    ("epl", rf"{_GRANT}(?:eclipse public license|epl)"),
    ("agpl", rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl(?:v3)?)"),
    ("lgpl_3", f"{_LGPL}3"),
    ("lgpl_21", f"{_LGPL}2 1"),
    ("lgpl", _LGPL),
    ("gpl_3_later", f"{_GPL}3{_OR_LATER_CLAUSE}"),
    ("gpl_2_later", f"{_GPL}2{_OR_LATER_CLAUSE}"),
    ("gpl_3", f"(?:{_GPL}|^gnu general public license version )3"),
    ("gpl_2", f"(?:{_GPL}|^gnu general public license version )2"),
    ("gpl", _GPL),
    ("gnu_warranty", "is distributed in the hope that it will be useful"),
    ("gnu_details", "see the gnu .{0,10}general public license for more details"),
    ("gnu_copy", "you should have received a copy of the gnu"),
    ("mit", rf"{_GRANT}(?:mit|expat)|^(?:the )?mit license(?: mit)?$"),
    ("isc", f"{_GRANT}isc|^isc license$"),
    ("bsd_3", f"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("bsd_2", f"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd", f"{_GRANT}bsd"),
    ("cc_by_nc_sa", _CC_BY + _NC + _SA),
    ("cc_by_nc_nd", _CC_BY + _NC + _ND),
    ("cc_by_nc", _CC_BY + _NC),
    ("cc_by_sa", _CC_BY + _SA),
    ("cc_by_nd", _CC_BY + _ND),
    ("cc_by", _CC_BY),
    ("cc_zero", f"{_GRANT}(?:creative commons )?(?:cc0|zero)"),
    (
        "public_domain",
        "(?:dedicated to|released into|placed in|(?:work|file) is in) the public domain",
    ),
    ("liability", "in no event (?:shall|will) .{1,80} be (?:held )?liable for any"),
    ("rights_reserved", "all rights reserved"),
    ("copyright", r"copyright (?:c )?\d{4}"),
)

_GNU_NOTICE = "gnu_warranty? gnu_details? gnu_copy?"

# Rules are applied in order, and each consumes the sentences it matches. This prevents a
# four-clause BSD licence from also matching the two-clause rule.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_warranty? liability?"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_warranty liability?"),
    LicenseRule("ISC", "permissive", "isc_grant isc_warranty liability?"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "apache_2 apache_copy? apache_warranty? apache_limits?",
    ),
    LicenseRule("BSL-1.0", "permissive", "boost_grant"),
    LicenseRule("Zlib", "permissive", "zlib_grant"),
    LicenseRule("AGPL-3.0", "copyleft", f"agpl {_GNU_NOTICE}"),
    LicenseRule("LGPL-3.0", "copyleft", f"lgpl_3 {_GNU_NOTICE}"),
    LicenseRule("LGPL-2.1", "copyleft", f"lgpl_21 {_GNU_NOTICE}"),
    LicenseRule("LGPL", "copyleft", f"lgpl {_GNU_NOTICE}"),
    LicenseRule("GPL-3.0-or-later", "copyleft", f"gpl_3_later {_GNU_NOTICE}"),
    LicenseRule("GPL-2.0-or-later", "copyleft", f"gpl_2_later {_GNU_NOTICE}"),
    LicenseRule("GPL-3.0", "copyleft", f"gpl_3 {_GNU_NOTICE}"),
    LicenseRule("GPL-2.0", "copyleft", f"gpl_2 {_GNU_NOTICE}"),
    LicenseRule("GPL", "copyleft", f"gpl {_GNU_NOTICE}"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenseRule("EPL", "copyleft", "epl"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("BSD", "permissive", "bsd"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by_nc"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)

# Sentences treated as part of the licence that immediately follows them.
PREAMBLE = ("copyright", "rights_reserved")
