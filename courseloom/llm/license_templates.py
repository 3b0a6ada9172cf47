"""Licence notice templates used by the licence scanner."""

import re
from dataclasses import dataclass

# A word is a run of ASCII digits, lower-case ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice with required key phrases in [brackets]. The remaining words may match partially."""

    label: str
    text: str

    def __post_init__(self):
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"the template for {self.label} needs key phrases with words in them"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return an (offset in `words`, phrase words) pair for each key phrase."""
        phrases = re.finditer(r"\[(.*?)\]", self.text)
        return [
            (len(_tokenize(self.text[: phrase.start()])), _tokenize(phrase[1]))
            for phrase in phrases
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


# Name-only templates for the three most common licence families.
LICENSE_NAMES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

# Opening text of the published licence notices, common short names, and SPDX tags.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted], free of charge, to any person [obtaining a copy] of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template("mit", "Released [under the MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache", "Licensed under the [Apache License], Version 2.0"),
    Template("apache", "www.[apache.org/licenses/LICENSE]-2.0"),
    Template("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    Template(
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    Template("gpl", "licensed under the [GNU General Public License], version"),
    Template("gpl", "[SPDX-License-Identifier: GPL]"),
    Template("lgpl", "the GNU [Lesser General Public License]"),
    Template("lgpl", "[SPDX-License-Identifier: LGPL]"),
    Template("agpl", "the GNU [Affero General Public License]"),
    Template("agpl", "[SPDX-License-Identifier: AGPL]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0",
    ),
    Template("mpl", "[Mozilla Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc0", "[CC0 1.0]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
