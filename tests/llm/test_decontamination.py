"""Benchmark search against a plain search for every window of every item."""

import random
import re
from collections import defaultdict

from stratum.llm.decontamination import find_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items, window=10):
    d, hit, found = words(doc), set(), set()
    places = {n: defaultdict(list) for n in range(1, window + 1)}
    for n in places:
        for i in range(len(d) - n + 1):
            places[n][tuple(d[i : i + n])].append(i)
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for s in range(len(w) - n + 1) if n else ():
            for i in places[n].get(tuple(w[s : s + n]), ()):
                hit |= set(range(i, i + n))
                found |= {str(item)} - {"None"}
    return len(d), len(hit), sorted(found)


def test_equals_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "C", "été", "É", "x1", "don't", "漢字"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([2, 4, 7, 9, 10, 11, 30]))) for i in range(25)]
    items += [(3, items[4][1]), (None, text(14)), (90, None), (91, ""), (92, "!!")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)]
    docs += [(i, text(5) + " " + rng.choice(items)[1] + ". " + text(3)) for i in range(25) if items[i][1]]
    docs += [(7, docs[0][1]), (7, docs[0][1]), (None, items[2][1]), (99, None), (98, ""), (97, text(4000) + items[0][1])]
    frame = spark.createDataFrame([(*d, "kept", 5, "a") for d in docs], "id long, text string, items string, n_hit int, _scan string")
    got = find_benchmark(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len({r.row for r in got}) == len(docs)
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"], r.n_items) for r in got) == sorted(
        (str(i), *(p := plain(t, items)), len(p[2])) for i, t in docs
    )


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, none).collect()] == [(3, 0, [])]
    assert find_benchmark(docs.limit(0), none).collect() == []
