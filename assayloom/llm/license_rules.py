"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A rule that detects a licence from consecutive sentence identifiers. ``name?`` marks one as optional."""

    license: str
    category: str
    sentences: str


_GRANT = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it|licenses this file to you) under"
    r"|(?:code|file|software|work) is governed by|license(?: identifier)?) "
    r"(?:the terms of )?(?:the |an? )?"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |ver |v ?)?"
_GPL = rf"{_GRANT}(?:gnu )?(?:general public license|gpl)"
_CC_BY = rf"{_GRANT}(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Maps each identifier to a regex that is matched against normalised sentences. The first match wins.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "software is provided (?:by .{1,200} )?as is",
    "unlicense": "free and unencumbered software released into the public domain",
    "mpl_2": rf"(?:subject to the terms of the |{_GRANT})(?:mozilla public license|mpl){_VERSION}2",
    "apache_2": rf"{_GRANT}apache{_VERSION}2",
    "agpl_3": rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl){_VERSION}3",
    "lgpl_3": rf"{_GRANT}(?:gnu )?(?:lesser general public license|lgpl){_VERSION}3",
    "lgpl_2_1": rf"{_GRANT}(?:gnu )?(?:lesser general public license|lgpl){_VERSION}2 1",
    "gpl_3": rf"{_GPL}{_VERSION}3",
    "gpl_2": rf"{_GPL}{_VERSION}2",
    "gpl": _GPL,
    "mit": rf"{_GRANT}mit",
    "isc": rf"{_GRANT}isc",
    "bsd_3": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "cc_by_nc_nd": _CC_BY + _NC + _ND,
    "cc_by_nc_sa": _CC_BY + _NC + _SA,
    "cc_by_nc": _CC_BY + _NC,
    "cc_by_nd": _CC_BY + _ND,
    "cc_by_sa": _CC_BY + _SA,
    "cc_by": _CC_BY,
    "cc0": rf"{_GRANT}(?:cc0|creative commons zero)",
    "rights_reserved": "all rights reserved",
}

# Licences use their common short names. Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_no_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_no_endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_keep_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant as_is?"),
    LicenseRule("Unlicense", "public-domain", "unlicense"),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl_2"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl_3"),
    LicenseRule("LGPL-3.0", "weak-copyleft", "lgpl_3"),
    LicenseRule("LGPL-2.1", "weak-copyleft", "lgpl_2_1"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenseRule("GPL", "copyleft", "gpl"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC", "non-commercial", "cc_by_nc"),
    LicenseRule("CC-BY-ND", "no-derivatives", "cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public-domain", "cc0"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)

# Prefilter: every known sentence contains one of these stems, so other sentences can skip normalisation.
LEGAL_STEMS = (
    "licen",
    "permission",
    "distribut",
    "software",
    "reserved",
    "released",
    "available",
    "published",
    "provided",
    "modify",
    "subject",
    "governed",
)
