"""License notices against plain shingle sets. The texts around the notices are made up."""

import random
import re

from pyspark.sql import functions as F

from stratum.llm.licenses import NOTICES, WORDINGS, licenses


def shingles(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def numbered(found):
    return {s for s in found if re.search("[0-9]", "".join(s))}


def test_notices_are_found_whole_and_changed(spark):
    rng = random.Random(12)
    filler = lambda n: " ".join(rng.choice(["the", "of", "license", "under", "software", "w%d" % rng.randrange(999)]) for _ in range(n))
    texts, want = [], []
    sets = [(n, shingles(t), 0.8) for n, t in NOTICES] + [(n, shingles(t), 1) for n, t in WORDINGS]
    for _ in range(40):
        for name, notice in NOTICES:
            words = notice.upper().split() if rng.random() < 0.3 else notice.split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
            text = f"{filler(rng.randint(0, 300))} {'  '.join(words)}\n{filler(rng.randint(0, 300))}"
            texts.append(text)
            held = shingles(text)
            # All stand in one place, so the greatest share counts, and of equal ones the longest.
            found = [(len(s & held) / len(s), len(s), n) for n, s, least in sets if len(s & held) >= least * len(s) and numbered(s) <= held]
            want.append({max(found)[2]} if found else set())
    texts += [None, "", "MIT", "x " * 300_000 + NOTICES[1][1]]
    want += [set(), set(), set(), {"MIT"}]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", licenses(F.col("t")).alias("l"))
    got = {r.i: {x.license for x in r.l} for r in frame.collect()}
    assert sum(map(len, want)) > 300
    assert got == dict(enumerate(want))


def test_usual_wordings(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    want = {
        "Licensed under the MIT License": {"MIT"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"},
        "# SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": {"GPL-2.0", "MIT"},
        "licensed under a Creative Commons Attribution 4.0 International License": {"CC-BY-4.0"},
        "This file is released under the GPLv3 license.": {"GPL-3.0"},
        gnu.format("Lesser"): {"LGPL"},
        gnu.format("Affero") + ", either version 3 of the License, or (at your option) any later version.": {"AGPL-3.0"},
        gnu.format("Lesser") + " . " + "and " * 50 + gnu.format(""): {"LGPL", "GPL"},
        "under the terms of the GNU General Public License 1": set(),
        "the license of the driver under the terms of the treaty": set(),
    }
    frame = spark.createDataFrame([(t,) for t in want], "t string").select("t", licenses(F.col("t")).alias("l"))
    assert {r.t: {x.license for x in r.l} for r in frame.collect()} == want


def test_other_versions_and_denials(spark):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    want = {
        mpl.format("2.0"): {"MPL-2.0"},
        mpl.format("1.1"): set(),
        "This is not released under the MIT License": set(),
        "It isn\u2019t made available\nunder the Apache License 2.0.": set(),
        "This is no longer licensed under the Apache License 2.0 but released under the MIT License": {"MIT"},
        "Not only released under the MIT License": {"MIT"},
        "Say whether it runs or not. Released under the MIT License": {"MIT"},
        "You need not\n\nReleased under the MIT License": {"MIT"},
    }
    frame = spark.createDataFrame([(t,) for t in want], "t string").select("t", licenses(F.col("t")).alias("l"))
    assert {r.t: {x.license for x in r.l} for r in frame.collect()} == want


def test_empty_table(spark):
    assert spark.createDataFrame([], "t string").select(licenses(F.col("t"))).collect() == []
