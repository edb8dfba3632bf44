"""Catalog of known licence sentences and the rules that map sentence sequences to licences."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence IDs that identifies a licence. A trailing `?` marks an ID as optional."""

    name: str
    license: str
    sentences: Sequence[str]


class LicenseCatalog(NamedTuple):
    """Licence definitions, with `rules` in priority order and `categories` from least to most restrictive.

    `sentences` maps each sentence ID to its fixed text variants.

    `notices` covers sentences with variable parts that grant a licence by name. It maps each ID to a regex for the
    normalised name: lowercase, punctuation replaced by single spaces, and articles, `license` and `version` removed.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenseRule]
    categories: Mapping[str, Sequence[str]]
    notices: Mapping[str, str] = {}


# Sentence ID for a notice whose licence is not in the catalog.
UNKNOWN_NOTICE = "unknown-notice"

# Sentences from the published licence texts and their recommended file headers.
_SENTENCES = {
    "rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions"
    ],
    "mit-keep-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software"
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        for conjunction in ("and/or", "and")
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-no-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ],
    "apache-see": [
        "See the License for the specific language governing permissions and limitations under the License"
    ],
    "gnu-no-warranty": [
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"
        for work in ("program", "library")
    ],
    "unlicense-release": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# GNU licences: SPDX ID prefix -> (title pattern, versions).
_GNU_LICENSES = {
    "GPL": ("general public", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public", ("2.1", "2.0", "3.0")),
    "AGPL": ("affero general public", ("3.0",)),
    "GFDL": ("free documentation", ("1.2", "1.3")),
}

# Creative Commons licences: variant -> (title pattern, category).
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("attribution", "permissive"),
    "BY-SA": ("attribution share ?alike", "copyleft"),
    "BY-ND": ("attribution noderiv(?:ative)?s", "restricted"),
    "BY-NC": ("attribution non ?commercial", "restricted"),
    "BY-NC-SA": ("attribution non ?commercial share ?alike", "restricted"),
    "BY-NC-ND": ("attribution non ?commercial noderiv(?:ative)?s", "restricted"),
}

# Other licences: SPDX ID -> (category, patterns for the aliases used in notices).
_OTHER_LICENSES = {
    "CC0-1.0": ("public_domain", ["cc0"]),
    "Unlicense": ("public_domain", []),
    "0BSD": ("permissive", []),
    "MIT": ("permissive", []),
    "ISC": ("permissive", []),
    "Zlib": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2 clause bsd", "simplified bsd"]),
    "BSD-3-Clause": ("permissive", ["3 clause bsd", "new bsd"]),
    "BSL-1.0": ("permissive", ["boost software 1 0"]),
    "Apache-2.0": ("permissive", ["apache (?:software )?2(?: 0)?"]),
    "MPL-1.1": ("copyleft", ["mozilla public 1 1"]),
    "MPL-2.0": ("copyleft", ["mozilla public 2 0"]),
    "EPL-1.0": ("copyleft", ["eclipse public 1 0"]),
    "EPL-2.0": ("copyleft", ["eclipse public 2 0"]),
    "CDDL-1.0": ("copyleft", ["common development and distribution(?: 1 0)?"]),
    "EUPL-1.2": ("copyleft", []),
    "BUSL-1.1": ("restricted", ["business source 1 1"]),
    # Fallback for notices that do not specify a BSD variant.
    "BSD": ("permissive", []),
}

_TEXT_RULES = [
    (
        "bsd-3-text",
        "BSD-3-Clause",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-no-endorsement",
    ),
    ("bsd-2-text", "BSD-2-Clause", "rights-reserved? bsd-grant bsd-source bsd-binary"),
    ("mit-text", "MIT", "rights-reserved? mit-grant mit-keep-notice"),
    ("isc-text", "ISC", "rights-reserved? isc-grant"),
    ("apache-header", "Apache-2.0", "rights-reserved? Apache-2.0-notice apache-see"),
    ("unlicense-text", "Unlicense", "unlicense-release"),
]


def build_standard_catalog() -> LicenseCatalog:
    """Build the default catalog: texts, headers and notices of common open licences, plus All-Rights-Reserved."""
    rules = [
        LicenseRule(name, license_id, sequence.split())
        for name, license_id, sequence in _TEXT_RULES
    ]
    categories = {
        "public_domain": [],
        "permissive": [],
        "copyleft": [],
        "restricted": [],
    }
    notices = {}
    for spdx, category, name_pattern in _iter_named_licenses():
        categories[category].append(spdx)
        notices[f"{spdx}-notice"] = name_pattern
        rules.append(
            LicenseRule(
                f"{spdx}-notice",
                spdx,
                ["rights-reserved?", f"{spdx}-notice", "gnu-no-warranty?"],
            )
        )
    rules.append(
        LicenseRule(UNKNOWN_NOTICE, "unknown", ["rights-reserved?", UNKNOWN_NOTICE])
    )
    rules.append(LicenseRule("reservation", "All-Rights-Reserved", ["rights-reserved"]))
    categories |= {"unknown": ["unknown"], "reserved": ["All-Rights-Reserved"]}
    return LicenseCatalog(_SENTENCES, rules, categories, notices)


def _iter_named_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield (SPDX ID, category, name pattern) tuples. When names share a prefix, the longer one comes first."""
    publisher = " as published by free software foundation"
    for prefix, (title, versions) in _GNU_LICENSES.items():
        name = f"(?:gnu )?(?:{title}(?: {prefix.lower()})?|{prefix.lower()})"
        for version in versions:
            versioned = f"{name}(?:{publisher})?(?: either)?[ v]{version.replace('.0', '(?: 0)?').replace('.', ' ')}"
            or_later = f"(?:{publisher}| of)? or (?:at your option )?(?:any )?(?:later|newer|higher)"
            yield f"{prefix}-{version}-or-later", "copyleft", versioned + or_later
            yield f"{prefix}-{version}-only", "copyleft", f"{versioned}(?: only|{publisher}| of)"
            yield f"{prefix}-{version}", "copyleft", versioned
        yield prefix, "copyleft", name
    for variant, (title, category) in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            name = f"(?:cc {_spdx_id_to_name(variant)}|creative commons {title}) {_spdx_id_to_name(version)}"
            yield f"CC-{variant}-{version}", category, name
    for spdx, (category, aliases) in _OTHER_LICENSES.items():
        yield spdx, category, "|".join([_spdx_id_to_name(spdx), *aliases])


def _spdx_id_to_name(identifier: str) -> str:
    return identifier.lower().replace("-", " ").replace(".", " ")
