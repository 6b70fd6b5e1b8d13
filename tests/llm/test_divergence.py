"""The source divergence audit against the same figures worked out one group and term at a time."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stratum.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, n string"


def plain(docs, least=10):
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = []
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least]
        counts = {s: c for (k, s), c in groups.items() if k == lang}
        whole = sum(counts.values(), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        shares, q = {s: share(c) for s, c in counts.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], r[t]) for t in kept), o.encode()) for o, r in shares.items() if o != s]
            terms = [(-f(p[t], q[t]), t.encode()) for t in kept if counts[s][t] and p[t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(rows, 1)]
    return sorted(out)


def made_up_documents():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ["The", "é", "cat", "ÉO", "x", "Zz"] for b in ["", "a", "B", "ing", "ü"]]
    docs = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "b", "b", "c", "é", "", None])
        weights = [1 + (len(w) * (i % 7)) % 5 for w in words]
        docs.append((" ".join(rng.choices(words, weights, k=rng.randrange(40))) + ".,1x_", lang, source))
    docs += [(None, "en", "silent"), ("", "xx", "p"), ("rare", "xx", "q"), (None, None, None), ("the " * 600_000, "de", "a")]
    return docs + docs[:20]


@pytest.mark.parametrize("blocks", [{}, {"groups_per_block": 2, "terms_per_block": 3}])
def test_equals_plain_figures(spark, blocks):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    found = sorted(map(tuple, source_divergence(frame, **blocks).collect()))
    want = plain(docs)
    assert found == want
    assert ("xx", "p", "pair", "q", 0, 1) in want and len(want) > 200


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
