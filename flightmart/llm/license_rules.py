"""Sentence patterns for common license notices, and the rules that map them to licenses.

Sentence patterns are Java regular expressions over normalised sentences: lowercase, American
spelling, punctuation replaced by single spaces, the word "version" removed, and ``2.0`` or ``v2``
reduced to ``2``.
"""

# Matches "released under the ..." or "SPDX-License-Identifier: ...". A bare mention is not a grant.
_GRANT_VERB = (
    r"(?:licensed|released|distributed|published|provided|available|offered|shared|it)"
    r"(?: to you)? under"
)
_GRANT_PREFIX = (
    rf"(?:{_GRANT_VERB}|subject to the terms|governed by|license identifier|^license)"
)
_LONG_WORD_GAP = r"(?: \S+){0,16}?"
_SHORT_WORD_GAP = r"(?: \S+){0,8}?"

_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:affero general public license|agpl)"
_CC_BY = r"(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"


def _grant_pattern(name: str) -> str:
    return rf"{_GRANT_PREFIX}{_LONG_WORD_GAP} (?:{name})"


def _versioned_grant_pattern(name: str, version: str) -> str:
    return _grant_pattern(
        rf"{name}{_SHORT_WORD_GAP} {version}(?!\.)|{version} of the (?:gnu )?{name}"
    )


# Patterns by sentence label. The long ones quote the public MIT, ISC, BSD and Unlicense texts.
SENTENCE_PATTERNS = {
    "Denial": rf"(?:not|never|no longer)(?: been)? {_GRANT_VERB}",
    "Copyright": r"copyright(?: c)? \d{4}",
    "RightsReserved": "all rights reserved",
    "Mit": _grant_pattern("mit"),
    "Isc": _grant_pattern("isc"),
    "Apache2": _versioned_grant_pattern("apache", "2"),
    "Mpl2": _versioned_grant_pattern("(?:mozilla public license|mpl)", "2"),
    "Epl2": _versioned_grant_pattern("(?:eclipse public license|epl)", "2"),
    "Bsd2": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "Bsd3": _grant_pattern("bsd 3 clause|3 clause bsd|new bsd|modified bsd"),
    "Gpl2": _versioned_grant_pattern(_GPL, "2"),
    "Gpl3": _versioned_grant_pattern(_GPL, "3"),
    "Lgpl21": _versioned_grant_pattern(_LGPL, r"2\.1"),
    "Lgpl3": _versioned_grant_pattern(_LGPL, "3"),
    "Agpl3": _versioned_grant_pattern(_AGPL, "3"),
    "OrLater": r"or(?: at your option)?(?: any)? later",
    "Cc0": _grant_pattern("cc0|cc zero|creative commons zero"),
    "CcBy": _grant_pattern(rf"{_CC_BY}(?! {_NC}\b| {_SA}\b| {_ND}\b)"),
    "CcBySa": _grant_pattern(f"{_CC_BY} {_SA}"),
    "CcByNd": _grant_pattern(f"{_CC_BY} {_ND}"),
    "CcByNc": _grant_pattern(rf"{_CC_BY} {_NC}(?! {_SA}\b| {_ND}\b)"),
    "CcByNcSa": _grant_pattern(f"{_CC_BY} {_NC} {_SA}"),
    "CcByNcNd": _grant_pattern(f"{_CC_BY} {_NC} {_ND}"),
    "CcVersion3": rf"{_CC_BY}(?: {_NC}| {_SA}| {_ND})* 3",
    "CcVersion4": rf"{_CC_BY}(?: {_NC}| {_SA}| {_ND})* 4",
    "Unencumbered": "this is free and unencumbered software",
    "PublicDomain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscPermission": "distribute this software for any purpose with or without fee",
    "BsdPermission": "redistribution and use in source and binary forms with or without",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "AsIs": r"software is provided(?: by(?: \S+){1,8})? as is",
}

# Case-insensitive prefilter: a sentence with none of these keywords is treated as plain text.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "software",
    "domain",
    "under",
    "governed",
    "terms",
)

_CREATIVE_COMMONS = (
    ("CC-BY", "CcBy"),
    ("CC-BY-SA", "CcBySa"),
    ("CC-BY-ND", "CcByNd"),
    ("CC-BY-NC", "CcByNc"),
    ("CC-BY-NC-SA", "CcByNcSa"),
    ("CC-BY-NC-ND", "CcByNcNd"),
)

# (license ID, consecutive sentence labels). Rules are applied in order and consume the labels they
# match, so a rule must precede any shorter rule that it extends. License IDs follow SPDX.
LICENSE_RULES = (
    ("BSD-4-Clause", "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement"),
    ("BSD-3-Clause", "BsdPermission BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "BsdPermission BsdSource BsdBinary"),
    ("MIT", "MitPermission MitNotice"),
    ("MIT-0", "MitPermission AsIs"),
    ("ISC", "IscPermission AsIs"),
    ("Unlicense", "Unencumbered PublicDomain"),
    ("GPL-2.0-or-later", "Gpl2 OrLater"),
    ("GPL-3.0-or-later", "Gpl3 OrLater"),
    ("LGPL-2.1-or-later", "Lgpl21 OrLater"),
    ("LGPL-3.0-or-later", "Lgpl3 OrLater"),
    ("AGPL-3.0-or-later", "Agpl3 OrLater"),
    ("GPL-2.0-only", "Gpl2"),
    ("GPL-3.0-only", "Gpl3"),
    ("LGPL-2.1-only", "Lgpl21"),
    ("LGPL-3.0-only", "Lgpl3"),
    ("AGPL-3.0-only", "Agpl3"),
    ("Apache-2.0", "Apache2"),
    ("MPL-2.0", "Mpl2"),
    ("EPL-2.0", "Epl2"),
    ("BSD-2-Clause", "Bsd2"),
    ("BSD-3-Clause", "Bsd3"),
    ("MIT", "Mit"),
    ("ISC", "Isc"),
    ("CC0-1.0", "Cc0"),
    *[(f"{name}-3.0", f"{grant} CcVersion3") for name, grant in _CREATIVE_COMMONS],
    *[(f"{name}-4.0", f"{grant} CcVersion4") for name, grant in _CREATIVE_COMMONS],
    *_CREATIVE_COMMONS,
    ("LicenseRef-Public-Domain", "PublicDomain"),
)

# Reported when "all rights reserved" is not immediately followed by a license.
NO_LICENSE = "LicenseRef-All-Rights-Reserved"
