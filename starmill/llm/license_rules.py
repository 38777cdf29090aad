"""Patterns for known license sentences, and rules that map sentence sequences to licenses."""

# Prefilter: every known sentence contains one of these keywords. Other sentences are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permi",
    "warrant",
    "redistribut",
    "liab",
    "domain",
    "advertising",
    "commons",
    "misrepresented",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "later version",
)

_VERSION = r"(?:version |v ?)?"
_PUBLISHED = r"(?:as published by the free software foundation )?(?:either )?"
_ANY_VERSION = r"(?! ?(?:license )?(?:[al]?gpl )?" + _PUBLISHED + _VERSION + r"[0-9])"


def _gnu_pattern(name: str, acronym: str, version: str | None) -> str:
    name_pattern = f"(?:{name} public license|{acronym})"
    if version is None:
        return name_pattern + _ANY_VERSION
    version_first = f"version {version} of the (?:gnu )?{name_pattern}"
    return f"{name_pattern} ?(?:license )?(?:{acronym} )?{_PUBLISHED}{_VERSION}{version}|{version_first}"


def _creative_commons_pattern(terms: str) -> str:
    no_extra_terms = r"(?! (?:nc|nd|sa|non ?commercial|no ?deriv\w*|share ?alike) )"
    return f"(?:cc by|creative commons attribution){terms}{no_extra_terms}"


_NC = " (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = " (?:sa|share ?alike)"
_AFTER_CC_TERMS = (
    "(?<= by | nc | nd | sa |attribution |commercial |alike |derivs |derivatives )"
)
_GPL = "(?<!lesser |library |affero )general"
_LGPL = "(?:lesser|library) general"

# Sentence ID -> regex, based on the public license texts and their standard notices. Patterns match
# normalized text: lowercase, with each run of non-alphanumeric characters replaced by one space.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?[0-9]{4}",
    "AllRightsReserved": "all rights reserved",
    "MitName": "mit license|license (?:identifier )?mit|licensed under (?:the )?mit",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "IscName": "isc license|license (?:identifier )?isc",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted",
    "IscNotice": "the above copyright notice and this permission notice appear in all copies",
    "Bsd2Name": "(?:bsd 2 clause|2 clause bsd|simplified bsd) license"
    "|license (?:identifier )?bsd 2 clause",
    "Bsd3Name": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd) license"
    "|license (?:identifier )?bsd 3 clause",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software without"
    " specific prior written permission",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "BoostName": "boost software license|license (?:identifier )?bsl 1 0",
    "Apache2Name": f"apache (?:software )?license {_VERSION}2|apache {_VERSION}2 (?:0 )?license"
    "|license (?:identifier )?apache 2|licensed under (?:the )?apache 2",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheSeeLicense": "see the license for the specific language governing permissions",
    "Mpl2Name": f"mozilla public license {_VERSION}2|license (?:identifier )?mpl 2",
    "Epl1Name": f"eclipse public license {_VERSION}1|license (?:identifier )?epl 1",
    "Epl2Name": f"eclipse public license {_VERSION}2|license (?:identifier )?epl 2",
    "Agpl3Name": _gnu_pattern("affero general", "agpl", "3"),
    "Lgpl21Name": _gnu_pattern(_LGPL, "lgpl", "2 1"),
    "Lgpl3Name": _gnu_pattern(_LGPL, "lgpl", "3"),
    "Gpl2Name": _gnu_pattern(_GPL, "gpl", "2"),
    "Gpl3Name": _gnu_pattern(_GPL, "gpl", "3"),
    "GplGrant": "under (?:the terms of )?(?:the )?(?:gnu )?"
    + _gnu_pattern("general", "gpl", None),
    "LaterVersion": "or (?:at your option )?any later version|[0-9] or later",
    "GnuCopy": "you should have received a copy of the gnu .{0,20}public license",
    "GnuSeeLicense": "see the gnu .{0,20}public license for more details",
    "GfdlName": "gnu free documentation license",
    "CcByNcNd": _creative_commons_pattern(_NC + _ND),
    "CcByNcSa": _creative_commons_pattern(_NC + _SA),
    "CcByNc": _creative_commons_pattern(_NC),
    "CcByNd": _creative_commons_pattern(_ND),
    "CcBySa": _creative_commons_pattern(_SA),
    "CcBy": _creative_commons_pattern(""),
    "CcVersion3": _AFTER_CC_TERMS + "3 0",
    "CcVersion4": _AFTER_CC_TERMS + "4 0",
    "CcZero": "cc0|creative commons zero",
    "Unlicense": "free and unencumbered software released into the public domain"
    "|license (?:identifier )?unlicense",
    "PublicDomain": "(?:is in|placed in|released into|dedicated to) the public domain",
    "NoWarranty": "without (?:any )?warrant(?:y|ies)|disclaims all warranties"
    "|any express or implied warranties",
    "NoLiability": "in no event (?:shall|will) .{0,120}liable",
}

_CREATIVE_COMMONS = {
    "CcByNcNd": ("CC-BY-NC-ND", "non_commercial"),
    "CcByNcSa": ("CC-BY-NC-SA", "non_commercial"),
    "CcByNc": ("CC-BY-NC", "non_commercial"),
    "CcByNd": ("CC-BY-ND", "no_derivatives"),
    "CcBySa": ("CC-BY-SA", "copyleft"),
    "CcBy": ("CC-BY", "permissive"),
}
_GNU = {
    "Agpl3Name": "AGPL-3.0",
    "Lgpl21Name": "LGPL-2.1",
    "Lgpl3Name": "LGPL-3.0",
    "Gpl2Name": "GPL-2.0",
    "Gpl3Name": "GPL-3.0",
}

# (SPDX ID, license category, consecutive sentence IDs). Rules are applied in order and consume the
# sentences they match, so each rule must precede any rule whose sequence is part of its own.
RULES = [
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    ("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    ("BSD-3-Clause", "permissive", "Bsd3Name"),
    ("BSD-2-Clause", "permissive", "Bsd2Name"),
    ("MIT", "permissive", "MitGrant MitNotice"),
    ("MIT-0", "permissive", "MitGrant NoWarranty"),
    ("MIT", "permissive", "MitName"),
    ("ISC", "permissive", "IscGrant IscNotice"),
    ("0BSD", "permissive", "IscGrant NoWarranty"),
    ("ISC", "permissive", "IscName"),
    ("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    ("BSL-1.0", "permissive", "BoostName"),
    ("Apache-2.0", "permissive", "Apache2Name"),
    ("MPL-2.0", "copyleft", "Mpl2Name"),
    ("EPL-1.0", "copyleft", "Epl1Name"),
    ("EPL-2.0", "copyleft", "Epl2Name"),
    *(
        (f"{spdx_id}-or-later", "copyleft", f"{sentence_id} LaterVersion")
        for sentence_id, spdx_id in _GNU.items()
    ),
    *(
        (f"{spdx_id}-only", "copyleft", sentence_id)
        for sentence_id, spdx_id in _GNU.items()
    ),
    ("GPL-1.0-or-later", "copyleft", "GplGrant"),
    ("GFDL", "copyleft", "GfdlName"),
    *(
        (spdx_id + suffix, terms, sentence_id + version)
        for sentence_id, (spdx_id, terms) in _CREATIVE_COMMONS.items()
        for version, suffix in [
            (" CcVersion4", "-4.0"),
            (" CcVersion3", "-3.0"),
            ("", ""),
        ]
    ),
    ("CC0-1.0", "public_domain", "CcZero"),
    ("Unlicense", "public_domain", "Unlicense PublicDomain"),
    ("Unlicense", "public_domain", "Unlicense"),
    ("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
]

# License categories, from most to least restrictive.
TERMS = ("non_commercial", "no_derivatives", "copyleft", "permissive", "public_domain")
