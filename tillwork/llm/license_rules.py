"""Licence detection rules: sentence patterns, and the sequences of them that identify each licence.

Sentence patterns are regular expressions over normalised text: lower case, single spaces between
runs of letters or digits, "licence" spelt "license", and no "version" or "v" before a number. For
example, "GPL v2.0" normalises to "gpl 2 0".
"""

from typing import NamedTuple

# Prefilter: every known sentence has a word starting with one of these, so other sentences and texts can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "unlicen",
    "under",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "endorse",
    "advertis",
)

# These phrases also apply to laws and contracts, so they only count as a grant if the sentence mentions a licence.
AMBIGUOUS_GRANT_PATTERN = "governed by|subject to the terms of"

# Phrases stating that a work is under a licence, as opposed to merely mentioning one.
_GRANT = (
    "(?:(?<!not )(?<!never )(?<!no longer )"
    "(?:licensed|released|distributed|published|available|provided|offered|shared|modify it) (?:to you )?under"
    "(?: the terms (?:and conditions )?of)?"
    f"|{AMBIGUOUS_GRANT_PATTERN}|spdx license identifier|^license)(?: the| an?)?"
)
_FSF_SUFFIX = (
    "(?: license)?+(?: as published by the free software foundation)?+(?: either)?+"
)
_GPL = f"{_GRANT} (?:gnu )?(?:general public license|gpl){_FSF_SUFFIX}"
_LGPL = (
    f"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl){_FSF_SUFFIX}"
)
_AGPL = f"{_GRANT} (?:gnu )?(?:affero general public license|agpl){_FSF_SUFFIX}"
_GFDL = f"(?:{_GRANT}|modify this document under the terms of the) (?:gnu )?(?:free documentation license|g?fdl)"
_MPL = f"{_GRANT} (?:mozilla public license|mpl)"
_EPL = f"{_GRANT} (?:eclipse public license|epl)"
_CC_BY = f"{_GRANT} (?:cc|creative commons) (?:by|attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"
_SA = "(?:sa|share ?alike)"
_CC_TERMS = f"{_CC_BY}(?: {_NC})?(?: {_ND}| {_SA})?"

# A sentence gets one identifier per pattern match, ordered by match position and then by the order below.
# Patterns must not contain capturing groups.
SENTENCE_PATTERNS = {
    "reserved": "all rights reserved",
    "mit": f"{_GRANT} (?:mit|expat)",
    "apache": f"{_GRANT} apache(?: software)?(?: license)? 2",
    "apache_any": rf"{_GRANT} apache(?: software)? license(?! 2\b)",
    "mpl": f"{_MPL} 2",
    "mpl_any": rf"{_MPL}(?! 2\b)",
    "epl": f"{_EPL} 2",
    "epl_any": rf"{_EPL}(?! 2\b)",
    "eupl": f"{_GRANT} (?:european union public license|eupl)",
    "cddl": f"{_GRANT} (?:common development and distribution license|cddl)",
    "odbl": f"{_GRANT} (?:open data commons )?(?:open database license|odbl)",
    "isc": f"{_GRANT} isc",
    "boost": f"{_GRANT} (?:boost software license|bsl 1 0)",
    "bsd2": f"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3": f"{_GRANT} (?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd_any": f"{_GRANT} bsd(?! [23] clause)",
    "gpl2": f"{_GPL} 2",
    "gpl3": f"{_GPL} 3",
    "gpl_any": rf"{_GPL}(?! [23]\b)",
    "lgpl21": f"{_LGPL} 2 1",
    "lgpl3": f"{_LGPL} 3",
    "lgpl_any": rf"{_LGPL}(?! (?:2 1|3)\b)",
    "agpl3": f"{_AGPL} 3",
    "agpl_any": rf"{_AGPL}(?! 3\b)",
    "gfdl13": f"{_GFDL} 1 3",
    "gfdl_any": rf"{_GFDL}(?! 1 3\b)",
    "later": "[0-9](?: of the license)? or (?:at your option )?(?:any )?later",
    "cc_by": _CC_BY,
    "cc_nc": f"{_CC_BY} {_NC}",
    "cc_nd": f"{_CC_BY}(?: {_NC})? {_ND}",
    "cc_sa": f"{_CC_BY}(?: {_NC})? {_SA}",
    "cc_3": f"{_CC_TERMS} 3 0",
    "cc_4": f"{_CC_TERMS} 4 0",
    "cc0": f"{_GRANT} (?:cc 0|creative commons (?:zero|cc 0))",
    "unlicense": f"{_GRANT} unlicense|free and unencumbered software released into the public domain",
    "dedicated": "(?<!not )(?:is in|dedicated to|placed in|released into) the public domain",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_terms": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_terms": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsing": "be used to endorse or promote products derived from this software",
    "as_is": "provided (?:by .{0,80} )?as is .{0,80}warrant(?:y|ies)",
}

# Fallback identifiers: a grant of an unrecognised licence, and a sentence that matches no pattern.
UNKNOWN_GRANT, PROSE = "grant", "prose"
UNKNOWN_GRANT_PATTERN = "(?<!not )(?<!never )(?<!no longer )licensed (?:to you )?under|spdx license identifier"

# Licence categories, from most to least permissive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "unknown",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence name (SPDX where available), its category, and a regular expression over sentence identifiers.

    The expression is matched against a string in which each identifier is followed by a space.
    """

    name: str
    category: str
    sequence: str


def _build_gnu_rules(name: str, sentence_id: str) -> list[LicenseRule]:
    return [
        LicenseRule(f"{name}-or-later", "copyleft", f"{sentence_id} later "),
        LicenseRule(f"{name}-only", "copyleft", f"{sentence_id} "),
    ]


def _build_creative_commons_rules(
    name: str, category: str, sentence_ids: str
) -> list[LicenseRule]:
    return [
        LicenseRule(f"{name}-4.0", category, f"{sentence_ids} cc_4 "),
        LicenseRule(f"{name}-3.0", category, f"{sentence_ids} cc_3 "),
        LicenseRule(name, category, f"{sentence_ids} "),
    ]


_BSD = "bsd_grant bsd_source bsd_binary"

# Rules are applied in order and each match consumes its sentences, so longer sequences must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising (prose )?bsd_endorsing "
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} (prose )?bsd_endorsing |bsd3 "),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} |bsd2 "),
    LicenseRule("MIT", "permissive", "mit_grant mit_terms |mit "),
    LicenseRule("ISC", "permissive", "isc_grant isc_terms |isc "),
    LicenseRule("0BSD", "permissive", "isc_grant as_is "),
    LicenseRule("Zlib", "permissive", "zlib_grant "),
    LicenseRule("BSL-1.0", "permissive", "boost "),
    LicenseRule("Apache-2.0", "permissive", "apache "),
    LicenseRule("MPL-2.0", "copyleft", "mpl "),
    LicenseRule("EPL-2.0", "copyleft", "epl "),
    *_build_gnu_rules("AGPL-3.0", "agpl3"),
    *_build_gnu_rules("LGPL-3.0", "lgpl3"),
    *_build_gnu_rules("LGPL-2.1", "lgpl21"),
    *_build_gnu_rules("GPL-3.0", "gpl3"),
    *_build_gnu_rules("GPL-2.0", "gpl2"),
    *_build_gnu_rules("GFDL-1.3", "gfdl13"),
    LicenseRule("ODbL-1.0", "copyleft", "odbl "),
    # A bare family name covers grants with no version, or with a version not listed above.
    LicenseRule("AGPL", "copyleft", "agpl_any "),
    LicenseRule("LGPL", "copyleft", "lgpl_any "),
    LicenseRule("GPL", "copyleft", "gpl_any "),
    LicenseRule("GFDL", "copyleft", "gfdl_any "),
    LicenseRule("MPL", "copyleft", "mpl_any "),
    LicenseRule("EPL", "copyleft", "epl_any "),
    LicenseRule("EUPL", "copyleft", "eupl "),
    LicenseRule("CDDL", "copyleft", "cddl "),
    LicenseRule("Apache", "permissive", "apache_any "),
    LicenseRule("BSD", "permissive", "bsd_any "),
    *_build_creative_commons_rules(
        "CC-BY-NC-ND", "non_commercial", "cc_by cc_nc cc_nd"
    ),
    *_build_creative_commons_rules(
        "CC-BY-NC-SA", "non_commercial", "cc_by cc_nc cc_sa"
    ),
    *_build_creative_commons_rules("CC-BY-NC", "non_commercial", "cc_by cc_nc"),
    *_build_creative_commons_rules("CC-BY-ND", "no_derivatives", "cc_by cc_nd"),
    *_build_creative_commons_rules("CC-BY-SA", "copyleft", "cc_by cc_sa"),
    *_build_creative_commons_rules("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "cc0 (dedicated )?"),
    LicenseRule("Unlicense", "public_domain", "unlicense (dedicated )?"),
    LicenseRule("Public-Domain", "public_domain", "dedicated "),
    LicenseRule(
        "Unknown", "unknown", f"({UNKNOWN_GRANT}|mit_grant|isc_grant|bsd_grant) "
    ),
    # Headers often reserve all rights and then grant some, so this rule applies only if no other rule matched.
    LicenseRule("All-Rights-Reserved", "proprietary", "^(?!.*<)(.* )?reserved "),
)
