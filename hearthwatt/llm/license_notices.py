"""Catalogue of common license notice templates, labelled by SPDX identifier.

Covers standard license headers and opening clauses, short declarations such as "licensed under ..." or
"released under ...", and SPDX tags. An identifier without a version, such as GPL, denotes a license family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template whose text, `wording`, declares `license`.

    Related licenses differ by only a word or two, so those phrases must match exactly. A passage must contain
    `name` to match at all. If it does not contain `version`, the match falls back to the license `family`.
    """

    license: str
    wording: str
    name: str = ""
    version: str = ""
    family: str = ""


_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# License family -> (versions, name templates), where {} is the version placeholder.
_FAMILIES = {
    "Apache": (
        "1.0 1.1 2.0",
        [
            "the Apache License {}",
            "the Apache Software License {}",
            "the Apache {} License",
        ],
    ),
    "GPL": (
        "1.0 2.0 3.0",
        ["the GNU General Public License {}", "the GNU GPL {}", "the GPL {}"],
    ),
    "LGPL": (
        "2.0 2.1 3.0",
        [
            "the GNU Lesser General Public License {}",
            "the GNU Library General Public License {}",
            "the GNU LGPL {}",
            "the LGPL {}",
        ],
    ),
    "AGPL": (
        "3.0",
        ["the GNU Affero General Public License {}", "the GNU AGPL {}", "the AGPL {}"],
    ),
    "GFDL": ("1.1 1.2 1.3", ["the GNU Free Documentation License {}"]),
    "MPL": ("1.0 1.1 2.0", ["the Mozilla Public License {}"]),
    "EPL": ("1.0 2.0", ["the Eclipse Public License {}"]),
    "EUPL": ("1.0 1.1 1.2", ["the European Union Public License {}", "the EUPL {}"]),
    "CDDL": ("1.0 1.1", ["the Common Development and Distribution License {}"]),
    "Artistic": ("1.0 2.0", ["the Artistic License {}"]),
    "BSL": ("1.0", ["the Boost Software License {}"]),
    "OFL": ("1.0 1.1", ["the SIL Open Font License {}"]),
    "ODbL": ("1.0", ["the Open Database License {}"]),
    "CC0": ("1.0", ["the CC0 {}"]),
    "CC-BY": (_CC_VERSIONS, ["a Creative Commons Attribution {}"]),
    "CC-BY-SA": (_CC_VERSIONS, ["a Creative Commons Attribution-ShareAlike {}"]),
    "CC-BY-ND": (
        _CC_VERSIONS,
        [
            f"a Creative Commons Attribution-NoDeriv{end} {{}}"
            for end in ("atives", "s")
        ],
    ),
    "CC-BY-NC": (_CC_VERSIONS, ["a Creative Commons Attribution-NonCommercial {}"]),
    "CC-BY-NC-SA": (
        _CC_VERSIONS,
        ["a Creative Commons Attribution-NonCommercial-ShareAlike {}"],
    ),
    "CC-BY-NC-ND": (
        _CC_VERSIONS,
        [
            f"a Creative Commons Attribution-NonCommercial-NoDeriv{end} {{}}"
            for end in ("atives", "s")
        ],
    ),
}
_UNVERSIONED = "MIT MIT-0 ISC 0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause Zlib PostgreSQL Unlicense WTFPL".split()

_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {} as published
    by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_GNU_NAMES = {
    "GPL-1.0": "GNU General Public License",
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.0": "GNU Library General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
    "AGPL-3.0": "GNU Affero General Public License",
}

_MIT_CLAUSE = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_ADVERTISING_CLAUSE = """
    3. All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by"""


def _header_notices() -> Iterator[Notice]:
    yield Notice("MIT", _MIT_CLAUSE)
    yield Notice(
        "Apache-2.0", _APACHE_HEADER, "Apache License", "Apache License 2.0", "Apache"
    )
    yield Notice(
        "MPL-2.0",
        _MOZILLA_HEADER,
        "Mozilla Public License",
        "Mozilla Public License 2.0",
        "MPL",
    )
    yield Notice("0BSD", _ISC_GRANT)
    yield Notice("ISC", _ISC_GRANT + _ISC_CONDITION, "copyright notice")
    yield Notice("BSD-2-Clause", _BSD_CLAUSES)
    yield Notice(
        "BSD-3-Clause", _BSD_CLAUSES + _BSD_ENDORSEMENT_CLAUSE, "endorse or promote"
    )
    yield Notice(
        "BSD-4-Clause", _BSD_CLAUSES + _BSD_ADVERTISING_CLAUSE, "advertising materials"
    )
    for spdx_id, name in _GNU_NAMES.items():
        family, version = spdx_id.split("-")
        yield Notice(
            spdx_id,
            _GNU_HEADER.format(name, version),
            name,
            f"{version} of the License",
            family,
        )
    yield Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    )
    yield Notice("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def _declaration_variants(spdx_id: str, names: list[str]) -> Iterator[tuple[str, str]]:
    """Yield (wording, required name phrase) for each short-form declaration of a license."""
    yield f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}"
    yield f"under {spdx_id}", spdx_id
    for article, name in (name.split(maxsplit=1) for name in names):
        yield from ((f"under {word} {name}", name) for word in sorted({article, "the"}))


def _short_notices() -> Iterator[Notice]:
    for spdx_id in _UNVERSIONED:
        yield from (
            Notice(spdx_id, *variant)
            for variant in _declaration_variants(spdx_id, [f"the {spdx_id} License"])
        )
    yield Notice("BSD", "under the BSD License", family="BSD")
    yield Notice("NOASSERTION", "SPDX-License-Identifier:", family="NOASSERTION")
    for family, (versions, names) in _FAMILIES.items():
        for wording, name in _declaration_variants(f"{family}-{{}}", names):
            name_prefix = name.partition("{}")[0]
            yield Notice(family, wording.format(""), name_prefix, family=family)
            for version in versions.split():
                yield Notice(
                    f"{family}-{version}",
                    wording.format(version),
                    name_prefix,
                    name_prefix + version,
                    family,
                )


# Exclude two-word notices such as "under MIT", which are too ambiguous.
NOTICES = (
    *_header_notices(),
    *(
        notice
        for notice in _short_notices()
        if len(re.findall(r"[\w.]+", notice.wording)) > 2
    ),
)
