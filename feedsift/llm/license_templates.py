"""Templates for detecting license declarations in text."""

from __future__ import annotations

import itertools
import math
import re
from dataclasses import dataclass
from functools import cached_property


def plain_words(text: str) -> tuple[str, ...]:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    return tuple(
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    )


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. Key phrases are marked with square brackets and must match exactly.

    Each occurrence of the first key phrase anchors a window covering the template plus ``slack`` words on either
    side. The window matches if it contains the other key phrases, none of the ``unless`` phrases, and at least
    ``min_share`` of the template's words in order.
    """

    label: str
    wording: str
    min_share: float = 0.8
    slack: int = 8
    unless: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if (
            not (self.key_phrases and all(self.key_phrases))
            or not 0 < self.min_share <= 1
            or self.slack < 0
        ):
            raise ValueError(
                f"{self.label} needs a key phrase, a share above 0 and up to 1, and no negative slack"
            )

    @cached_property
    def words(self) -> tuple[str, ...]:
        return plain_words(self.wording)

    @cached_property
    def key_phrases(self) -> list[tuple[str, ...]]:
        return [
            plain_words(phrase)
            for phrase in re.findall(r"\[(.*?)]", self.wording, re.DOTALL)
        ]

    @cached_property
    def lead(self) -> int:
        """The number of words before the first key phrase."""
        return len(plain_words(self.wording.partition("[")[0]))

    @cached_property
    def spare(self) -> int:
        """The maximum number of template words that may be missing from a match."""
        return len(self.words) - math.ceil(round(self.min_share * len(self.words), 9))


def make_phrase_template(label: str, phrase: str, *exclusions: str) -> LicenseTemplate:
    """Build a template that matches ``phrase`` exactly, unless one of ``exclusions`` appears in the same window."""
    return LicenseTemplate(
        label,
        f"[{phrase}]",
        min_share=1,
        slack=3 if exclusions else 0,
        unless=exclusions,
    )


BASE_PHRASES = (
    make_phrase_template("mit", "under the MIT license"),
    make_phrase_template("apache-2", "Apache License, Version 2"),
    make_phrase_template("cc-by-nc", "CC BY-NC"),
)

# GNU license names and versions, and the conditions that Creative Commons licenses add to attribution.
_GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
    "gfdl": ("GNU Free Documentation License", ("1.2", "1.3")),
}
_CC_CONDITIONS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
# SPDX identifiers of the other supported licenses.
_SPDX_IDENTIFIERS = (
    *("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0"),
    *("EPL-2.0", "ISC", "MIT", "MPL-2.0", "Unlicense", "Zlib"),
)

# Opening text of the licenses, and the standard notices recommended by their stewards.
_BSD_GRANT = (
    "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions [in binary form must reproduce] the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NOTICES = (
    LicenseTemplate(
        "apache-2",
        "Licensed under the [Apache License], Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd-2-clause", _BSD_GRANT, slack=40, unless=("endorse or promote",)
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[endorse or promote] products derived from this software without specific prior written permission.",
        slack=16,
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction], including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        min_share=0.5,
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain.",
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to [alter it and redistribute it freely], subject to the following restrictions",
    ),
    make_phrase_template("all-rights-reserved", "All rights reserved"),
    make_phrase_template("bsl-1", "Boost Software License, Version 1.0"),
    make_phrase_template("cc0-1", "CC0 1.0"),
    make_phrase_template("epl-2", "Eclipse Public License 2.0"),
    make_phrase_template("mit", "under the terms of the MIT license"),
    make_phrase_template("mpl-2", "Mozilla Public License, Version 2.0"),
)


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for family, (name, versions) in _GNU_LICENSES.items():
        templates.append(
            make_phrase_template(
                family,
                f"under the {name}",
                *(f"License, version {version}" for version in versions),
            )
        )
        for version in versions:
            notice = (
                f"you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free "
                f"Software Foundation, either [version {version}] of the License"
            )
            templates.append(LicenseTemplate(f"{family}-{version}", notice))
            templates.append(
                make_phrase_template(
                    f"{family}-{version}", f"{name}, version {version}"
                )
            )
            templates.append(
                make_phrase_template(
                    f"{family}-{version}",
                    f"SPDX-License-Identifier: {family}-{version}",
                )
            )
    return templates


def _build_cc_templates() -> list[LicenseTemplate]:
    name = "Creative Commons Attribution"
    templates = [
        make_phrase_template("cc-by", f"{alias} {version}.0")
        for alias in ("CC BY", name)
        for version in (2, 3, 4)
    ]
    templates.append(
        make_phrase_template(
            "cc-by-nc", f"{name}-NonCommercial", "ShareAlike", "NoDerivatives"
        )
    )
    for conditions in ("sa", "nd", "nc-sa", "nc-nd"):
        long_form = "-".join(
            _CC_CONDITIONS[condition] for condition in conditions.split("-")
        )
        templates += [
            make_phrase_template(f"cc-by-{conditions}", phrase)
            for phrase in (f"CC BY-{conditions}", f"{name}-{long_form}")
        ]
    return templates


def _build_url_templates() -> list[LicenseTemplate]:
    """Build templates for license URLs, since web pages often declare their license with only a link."""
    cc_domain = "creativecommons.org"
    conditions = ("sa", "nd", "nc-sa", "nc-nd")
    templates = [
        make_phrase_template(
            "cc-by",
            f"{cc_domain}/licenses/by",
            *(f"by-{condition}" for condition in _CC_CONDITIONS),
        ),
        make_phrase_template(
            "cc-by-nc", f"{cc_domain}/licenses/by-nc", "nc-sa", "nc-nd"
        ),
        *(
            make_phrase_template(
                f"cc-by-{condition}", f"{cc_domain}/licenses/by-{condition}"
            )
            for condition in conditions
        ),
        make_phrase_template("cc0-1", f"{cc_domain}/publicdomain/zero/1.0"),
        make_phrase_template("apache-2", "apache.org/licenses/LICENSE-2.0"),
        make_phrase_template("mpl-2", "mozilla.org/MPL/2.0"),
    ]
    for family, (_, versions) in _GNU_LICENSES.items():
        for version, directory in itertools.product(
            versions, ("licenses", "licenses/old-licenses")
        ):
            templates.append(
                make_phrase_template(
                    f"{family}-{version}",
                    f"gnu.org/{directory}/{family.replace('gfdl', 'fdl')}-{version}",
                )
            )
    for spdx_id in _SPDX_IDENTIFIERS:
        templates.append(
            make_phrase_template(
                spdx_id.lower().removesuffix(".0"), f"opensource.org/licenses/{spdx_id}"
            )
        )
    return templates


DEFAULT_TEMPLATES = (
    *BASE_PHRASES,
    *_NOTICES,
    *_build_gnu_templates(),
    *_build_cc_templates(),
    *(
        make_phrase_template(
            spdx_id.lower().removesuffix(".0"), f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in _SPDX_IDENTIFIERS
    ),
    *_build_url_templates(),
)
