"""Find license notices in texts by MinHash and shingle containment.

A text is cut into overlapping windows about as long as the notices looked for.
Where a window and a notice share a MinHash value the notice is a candidate;
how many of its shingles stand there decides. Notices differ in length from a
line to a paragraph, so windows of several lengths are used, each with as many
hash functions as its least similarity to a contained notice asks for.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.llm.words import ALPHANUMERIC, Words, find_words, gram_hashes, pieces, runs_inside, text_bytes, word_hashes

SHINGLE = 5
#: A notice is found where this share of its shingles stands, those with a number in them always.
MIN_CONTAINMENT = 0.8
#: Chance that the hash functions miss a notice that stands in a text.
MISS = 1e-4

#: Notices by license (SPDX names); any number for each.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    (
        "GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    # Full texts, by their titles and the words that open the terms.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "CC0 1.0 Universal Statement of Purpose"),
]

#: The header that the GNU licenses ask for: names with and without a version.
_GNU_HEADER = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation"
for _short, _long, _versions in [
    ("GPL", "General Public", ["2.0", "3.0"]),
    ("LGPL", "Lesser General Public", ["2.1", "3.0"]),
    ("LGPL", "Library General Public", ["2.0"]),
    ("AGPL", "Affero General Public", ["3.0"]),
]:
    if _short != "GPL":
        NOTICES.append((_short, _GNU_HEADER.format(_long)))
    for _version in _versions:
        _header = f"{_GNU_HEADER.format(_long)}, either version {_version.removesuffix('.0')} of the License, or (at your option) any later version"
        NOTICES.append((f"{_short}-{_version}", _header))


def _wordings() -> Iterator[tuple[str, str]]:
    """One-line notices: "released under the", "available under the terms of the" and so on, with each license's usual names."""
    names = {
        "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
        "Apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0", "Apache 2 License"],
        "BSD": ["BSD License"],
        "ISC": ["ISC License"],
        "Unlicense": ["Unlicense License"],
        "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
        "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
        "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
        "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    }
    for n, word in (2, "two"), (3, "three"):
        names[f"BSD-{n}-Clause"] = [f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word}-clause BSD License"]
    for short, long in ("GPL", "General Public"), ("LGPL", "Lesser General Public"), ("AGPL", "Affero General Public"):
        names[short] = [f"GNU {long} License", f"GNU {short}", f"{short} License"]
        for version in {"GPL": ["2.0", "3.0"], "LGPL": ["2.1", "3.0"], "AGPL": ["3.0"]}[short]:
            forms = {version, version.removesuffix(".0")}
            names[f"{short}-{version}"] = [
                form
                for v in sorted(forms)
                for full in (f"GNU {long} License", f"GNU {short}", short)
                for form in (f"{full} {v}", f"{full} v{v}", f"{full} version {v}")
            ] + [f"{short}v{v} license" for v in sorted(forms)]
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    for kind in "BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND":
        long = "-".join(parts[p] for p in kind.split("-"))
        for version in "2.0", "2.5", "3.0", "4.0":
            names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {long} {version}", f"Creative Commons {kind} {version}"]
    for name, phrases in names.items():
        for phrase in phrases:
            for start in "under", "under the", "under a", "under the terms of the":
                text = f"{start} {phrase}"
                n_words = len(re.findall("[A-Za-z0-9]+", text))
                if n_words >= SHINGLE and re.search("[0-9]", phrase):
                    yield name, text
                elif n_words >= SHINGLE - 1:
                    yield from ((name, f"{verb} {text}") for verb in ("licensed", "released", "distributed", "available", "published"))


#: One-line notices. They must stand whole, as a single word tells versions apart.
WORDINGS = list(dict.fromkeys(_wordings()))

_TAG = "SPDX-License-Identifier:"
_ID = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
_EXPRESSION = re.compile(rf"{_TAG}[ \t(]*({_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_ID})*)")


def tagged(text: str) -> set[str]:
    """The licenses that SPDX lines name, without "-only", "-or-later" and exceptions."""
    found = set()
    for expression in _EXPRESSION.findall(text):
        plain = re.sub(rf"[ \t)]+WITH[ \t(]+{_ID}", "", expression)
        found.update(re.sub(r"(-only|-or-later|\+)?\.*$", "", x, count=1) for x in re.split(r"[ \t)]+(?:AND|OR)[ \t(]+", plain))
    return found


_GAP = rb"(?:[ \t]+|[ \t]*\r?\n[ \t]*)"
#: What stands before a notice that a text denies, as in "is not released under"; two words may come between.
_DENIED = re.compile(rb"(?:\b(?:not|cannot|never|no longer)|n(?:'|\xe2\x80\x99)t)(?! only\b)(?:%b\w+){0,2}%b\Z" % (_GAP, _GAP), re.IGNORECASE)
_DENIAL_BYTES = 80

_NONE = np.iinfo(np.uint64).max


def _shingles(words: Words) -> np.ndarray:
    """The hashes of all shingles; some may cross from one text into the next."""
    return gram_hashes(word_hashes(words), SHINGLE)


def _notice(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A notice's distinct shingles, and which of them hold a number, such as that of a version."""
    words = find_words(pa.array([text]), ALPHANUMERIC)
    shingles = _shingles(words)
    if not len(shingles):
        raise ValueError(f"a notice needs {SHINGLE} words")
    digits = (words.data >= ord("0")) & (words.data <= ord("9"))
    numbers = np.logical_or.reduceat(digits, words.start)
    distinct = np.unique(shingles)
    return distinct, np.isin(distinct, shingles[np.lib.stride_tricks.sliding_window_view(numbers, SHINGLE).any(axis=1)])


class LicenseScanner:
    """Looks for notices of five words or more, given as pairs of a name and a text; ``wordings`` must stand whole."""

    def __init__(self, notices: list[tuple[str, str]], min_containment: float = MIN_CONTAINMENT, wordings: list[tuple[str, str]] = ()):
        self.least_share = [min_containment] * len(notices) + [1.0] * len(wordings)
        notices = [*notices, *wordings]
        self.names = [name for name, _ in notices]
        self.shingles, self.numbered = zip(*(_notice(text) for _, text in notices))
        draw = np.random.default_rng(8)
        by_length = defaultdict(list)
        for i, shingles in enumerate(self.shingles):
            by_length[1 << (len(shingles) - 1).bit_length()].append(i)
        self.classes = []  # (window, step, factors, for each factor {value: notices}, first bits of the values)
        for window, members in sorted(by_length.items()):
            step = max(1, window // 4)
            # The nearest window begins at most half a step off, and so leaves out that much of the notice.
            least = min(
                (math.ceil(min_containment * n) - step // 2) / (window + n - math.ceil(min_containment * n) + step // 2)
                for n in (len(self.shingles[i]) for i in members)
            )
            count = 1 if least >= 1 else math.ceil(math.log(MISS) / math.log(1 - least))
            factors = draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            tables = []
            for factor in factors:
                values = defaultdict(list)
                for i in members:
                    values[int((self.shingles[i] * factor).min())].append(i)
                seen = np.zeros(1 << 16, bool)
                seen[[v >> 48 for v in values]] = True
                tables.append((factor, dict(values), seen))
            self.classes.append((window, step, tables))

    def _candidates(self, shingles: np.ndarray, outside: np.ndarray) -> set[tuple[int, int, int]]:
        """(start, window, notice) wherever a window shares a MinHash value with a notice."""
        found = set()
        for window, step, tables in self.classes:
            padded = np.concatenate([shingles, np.zeros(window + -len(shingles) % step, np.uint64)])
            for factor, values, seen in tables:
                least = padded * factor
                least[outside] = least[len(shingles) :] = _NONE
                least = least.reshape(-1, step).min(axis=1)
                width = 1
                while width < window // step:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                for at in np.flatnonzero(seen[least >> np.uint64(48)]):
                    found.update((int(at) * step, window, i) for i in values.get(int(least[at]), ()))
        return found

    def scan(self, texts: pa.Array) -> list[dict[str, float]]:
        """For each text the licenses found and the greatest share of a notice's shingles that stands there.

        Where notices overlap, that with the greatest share counts, and of equal ones the longest.
        A notice that the words before it deny doesn't count.
        """
        words, (raw, offsets) = find_words(texts, ALPHANUMERIC), text_bytes(texts)
        shingles, first = _shingles(words), words.first
        inside = runs_inside(first, SHINGLE)
        found: list[dict[str, float]] = [{} for _ in range(len(texts))]
        places = set()  # (-share, -length, notice, row, start, end)
        for at, window, i in self._candidates(shingles, np.flatnonzero(~inside)) if len(shingles) else ():
            # A window may begin in the text before that of the notice.
            begin, stop = max(at - window, 0), min(at + 2 * window, len(shingles))
            rows = range(np.searchsorted(first, begin, "right") - 1, np.searchsorted(first, stop - 1, "right"))
            for row in rows:
                part = slice(max(begin, first[row]), min(stop, first[row + 1] - SHINGLE + 1))
                if part.start >= part.stop:
                    continue
                held = np.isin(self.shingles[i], shingles[part])
                share = float(held.mean())
                if share >= self.least_share[i] and held[self.numbered[i]].all():
                    # The notice stands where most of its shingles are close together.
                    hits = part.start + np.flatnonzero(np.isin(shingles[part], self.shingles[i]))
                    ends = np.searchsorted(hits, hits + len(self.shingles[i]))
                    best = int(np.argmax(ends - np.arange(len(hits))))
                    places.add((-share, -len(self.shingles[i]), i, row, int(hits[best]), int(hits[ends[best] - 1]) + 1))
        taken = np.zeros(len(shingles), bool)
        for share, _, i, row, start, end in sorted(places):
            if not taken[start:end].any():
                taken[start:end] = True
                at = words.start[start]
                if not _DENIED.search(raw[max(offsets[row], at - _DENIAL_BYTES) : at].tobytes()):
                    found[row][self.names[i]] = max(-share, found[row].get(self.names[i], 0.0))
        return found


def licenses(text: Column, notices: list[tuple[str, str]] = NOTICES, wordings: list[tuple[str, str]] = WORDINGS) -> Column:
    """The licenses whose notices stand in each whole text, as an array of (license, containment) by name.

    Words are compared without regard to punctuation and the case of A-Z.
    Numbers, as in versions, must agree, and "not released under" and the like
    name no license.
    Licenses in SPDX lines are found whatever the notices. A NULL text has none.
    """

    @F.arrow_udf("array<struct<license string, containment double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(notices, wordings=wordings)
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64())]))
        for texts in batches:
            found = [f for _, piece in pieces(texts) for f in scanner.scan(piece)]
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(texts, _TAG), False).to_numpy(zero_copy_only=False)):
                found[row].update(dict.fromkeys(tagged(texts[row].as_py()), 1.0))
            yield pa.array([[{"license": k, "containment": v} for k, v in sorted(f.items())] for f in found], kind)

    return scan(text)
