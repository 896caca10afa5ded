"""Default license notice templates for the license scanner."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. Square brackets mark key phrases, which must match verbatim.

    Unless ``always`` is set, a match is suppressed by one that starts at the same word and has a more specific label
    extending its own. For example, ``cc-by-nc`` takes precedence over ``cc-by``.
    """

    label: str
    notice: str
    always: bool = False


# Phrases that are reported wherever they occur, even if a more specific template also matches.
BASE_TEMPLATES = (
    Template("cc-by", "[CC BY]", always=True),
    Template("gpl", "[General Public License]", always=True),
    Template("reserved", "[All rights reserved]", always=True),
)

# Spellings of the Creative Commons conditions beyond attribution, and the license variants that combine them.
_CC_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
# SPDX identifiers, or their prefixes where all versions share one label.
_SPDX_NAMES = (
    "AGPL Apache-2.0 BSD BSL-1.0 BUSL CDDL EPL EUPL GFDL GPL-2.0 GPL-3.0 ISC LGPL MIT MPL-2.0 SSPL Unlicense Zlib"
).split()


def _build_cc_templates(variant: str) -> list[Template]:
    """Build templates for a Creative Commons variant's abbreviation, its URL and each spelling of its name."""
    spellings = product(
        ["Attribution"],
        *(_CC_CONDITIONS[condition] for condition in variant.split("-")[1:]),
    )
    names = ["[Creative Commons Attribution]"]
    if variant != "by":
        names = [
            f"[CC {variant.upper()}]",
            *(f"Creative Commons [{'-'.join(parts)}]" for parts in spellings),
        ]
    return [
        Template(f"cc-{variant}", notice)
        for notice in (*names, f"[creativecommons.org/licenses/{variant}]")
    ]


# Standard notices for common public licenses, with labels based on their SPDX identifiers.
NOTICE_TEMPLATES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[Apache License] Version [2.0]"),
    Template("apache-2.0", "www.[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in source and [binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    *(
        template
        for variant in _CC_VARIANTS
        for template in _build_cc_templates(variant)
    ),
    Template("cc0-1.0", "[CC0 1.0]"),
    Template("cc0-1.0", "[creativecommons.org/publicdomain/zero]"),
    Template("epl", "[Eclipse Public License - v]"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template("gfdl", "under the terms of the GNU [Free Documentation License]"),
    Template("gpl-2.0", "[GNU General Public License], [version 2]"),
    Template(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-3.0", "[GNU General Public License], [version 3]"),
    Template(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template("mpl-2.0", "[Mozilla Public License] Version [2.0]"),
    Template("mpl-2.0", "[mozilla.org/MPL/2.0]"),
    Template(
        "unlicense",
        "This is free and [unencumbered software] released into the [public domain]",
    ),
    *(
        Template(name.lower(), f"[SPDX-License-Identifier: {name}]")
        for name in _SPDX_NAMES
    ),
)

TEMPLATES = (*BASE_TEMPLATES, *NOTICE_TEMPLATES)
