"""Licence detection rules: regexes for sentences in public licences and notices, and their expected order."""

from itertools import product

LICENSED_UNDER_PATTERN = r"(?:licensed|released|distributed|available|published|modify it) under (?:the terms of )?(?:the |an? )?"
NOTICE_PREFIX_PATTERN = rf"(?:{LICENSED_UNDER_PATTERN}|spdx license identifier )"
VERSION_PREFIX_PATTERN = r"(?:version |v ?)?"

# (SPDX prefix, full-name regex, version) for each GNU licence.
GNU_LICENSES = (
    ("GPL", "general public license", "2.0"),
    ("GPL", "general public license", "3.0"),
    ("LGPL", "(?:lesser|library) general public license", "2.1"),
    ("LGPL", "lesser general public license", "3.0"),
    ("AGPL", "affero general public license", "3.0"),
    ("GFDL", "free documentation license", "1.3"),
)

# Creative Commons abbreviations mapped to full-name regexes, followed by the supported versions.
CREATIVE_COMMONS_TERMS = {
    "BY": "attribution",
    "BY-SA": "attribution share ?alike",
    "BY-ND": "attribution no ?deriv(?:ative)?s",
    "BY-NC": "attribution non ?commercial",
    "BY-NC-SA": "attribution non ?commercial share ?alike",
    "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    return (
        VERSION_PREFIX_PATTERN
        + version.replace(".0", r"(?:.0)?").replace(".", r"\.")
        + r"(?!\.)"
    )


def _build_family_notice_patterns() -> dict[str, str]:
    patterns = {}
    for abbrev, name, version in GNU_LICENSES:
        title = rf"(?:gnu )?(?:{name}|{abbrev.lower()}) ?(?:as published by the free software foundation )?(?:either )?"
        or_later = " (?:of the license )?or (?:at your option )?(?:any )?later"
        patterns[f"{abbrev}-{version}-or-later"] = (
            NOTICE_PREFIX_PATTERN + title + _build_version_pattern(version) + or_later
        )
        patterns[f"{abbrev}-{version}-only"] = (
            NOTICE_PREFIX_PATTERN + title + _build_version_pattern(version)
        )
    for (abbrev, name), version in product(
        CREATIVE_COMMONS_TERMS.items(), CREATIVE_COMMONS_VERSIONS
    ):
        title = rf"(?:cc {abbrev.lower().replace('-', ' ')}|creative commons {name}) "
        patterns[f"CC-{abbrev}-{version}"] = (
            NOTICE_PREFIX_PATTERN + title + _build_version_pattern(version)
        )
    return patterns


# Regexes for single-sentence notices, keyed by SPDX identifier.
NOTICE_PATTERNS = {
    "MIT": NOTICE_PREFIX_PATTERN + r"mit(?! \d)",
    "ISC": NOTICE_PREFIX_PATTERN + "isc",
    "Apache-2.0": NOTICE_PREFIX_PATTERN
    + "apache (?:software )?(?:license )?"
    + _build_version_pattern("2.0"),
    "BSD-3-Clause": NOTICE_PREFIX_PATTERN + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": NOTICE_PREFIX_PATTERN
    + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "MPL-2.0": rf"(?:{NOTICE_PREFIX_PATTERN}|subject to the terms of the )(?:mozilla public license|mpl) "
    + _build_version_pattern("2.0"),
    "CC0-1.0": NOTICE_PREFIX_PATTERN + "(?:cc0|creative commons (?:cc0|zero))",
    "Unlicense": NOTICE_PREFIX_PATTERN + "unlicense",
    **_build_family_notice_patterns(),
}

# Regexes for normalised sentences, keyed by sentence id. The first match takes precedence.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice (?:.{1,40} )?shall be included in all",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "mit-liability": "in no event shall the authors (?:or copyright holders )?be liable for any claim",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-warranty": "this software is provided by .{1,120}? as is and any express or implied warranties",
    "bsd-liability": "in no event shall .{1,120}? be liable for any direct indirect incidental",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-warranty": "the software is provided as is and .{1,80}? disclaims? all warranties",
    "isc-liability": "in no event shall .{1,80}? be liable for any special direct indirect",
    "zlib-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-liability": "in no event will the authors be held liable for any damages",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-warranty": "distributed under the license is distributed on an as is basis",
    "apache-details": "see the license for the specific language governing permissions",
    "gnu-warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "public-domain": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "rights-reserved": "all rights reserved",
    **{f"notice-{name}": pattern for name, pattern in NOTICE_PATTERNS.items()},
}

# Case-insensitive prefilter. Every known sentence contains one of these keywords, so other text can be skipped.
KEYWORD_PATTERN = "licen[sc]|under|permi|warrant|liable|distribut|copyright|advertising|endorse|domain|reserved|subject"

# Optional trailing sentences that count as part of a notice, keyed by licence family.
NOTICE_ENDINGS = {
    "Apache": "apache-compliance? apache-copy? apache-warranty? apache-details?",
    **dict.fromkeys(("GPL", "LGPL", "AGPL"), "gnu-warranty? gnu-details? gnu-copy?"),
}
BSD_START = "rights-reserved? bsd-grant bsd-source bsd-binary"
BSD_END = "bsd-warranty bsd-liability?"

# (licence, ordered sentence ids), where "?" marks an optional sentence. Earlier rules consume their matches first.
LICENSE_RULES = (
    ("BSD-4-Clause", f"{BSD_START} bsd-advertising bsd-endorsement {BSD_END}"),
    ("BSD-3-Clause", f"{BSD_START} bsd-endorsement {BSD_END}"),
    ("BSD-2-Clause", f"{BSD_START} {BSD_END}"),
    ("MIT", "rights-reserved? mit-grant mit-condition mit-warranty? mit-liability?"),
    ("ISC", "rights-reserved? isc-grant isc-warranty isc-liability?"),
    ("Zlib", "zlib-warranty zlib-liability zlib-grant"),
    ("Unlicense", "unlicense-grant public-domain? mit-warranty? mit-liability?"),
    *(
        (
            name,
            f"rights-reserved? notice-{name} {NOTICE_ENDINGS.get(name.split('-')[0], '')}",
        )
        for name in NOTICE_PATTERNS
    ),
    ("LicenseRef-Public-Domain", "public-domain"),
    ("LicenseRef-All-Rights-Reserved", "rights-reserved"),
)
