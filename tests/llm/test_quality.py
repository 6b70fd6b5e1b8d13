"""Quality rules against plain counts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stratum.llm.quality import measure, without_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_measures_equal_plain_counts(spark):
    rng = random.Random(4)
    parts = ["a", "b", "été", "漢字😀", "#x", "<b>", "$$", "\xa0", "\x1c", "word%d"]
    gaps = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " \x0b"]
    text = lambda n, k: "".join(rng.choice(parts[:k]).replace("%d", str(rng.random())) + rng.choice(gaps) for _ in range(n))
    texts = [text(rng.randint(0, 90), rng.choice([2, 4, 10])) for _ in range(200)]
    texts += [None, "", "\n \n", " lead", "a a a a a a", "a b c " * 30_000, "x", "x y", "x y z"]
    rows = [(i, t, "h", "kept", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None, None)]
    got = measure(spark.createDataFrame(rows, "id long, text string, source string, _row string, n_words int")).collect()
    assert sorted((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == sorted(
        (r[0], *plain(r[1])) for r in rows
    )


def test_documents_of_shared_lines_are_rejected(spark):
    own = lambda i, n: " ".join(f"{i}-{j}".translate({48 + d: 97 + d for d in range(10)}) for j in range(n))
    menu = " ".join(f"Menu{j}" for j in range(60))
    rows = [(i, f"{own(i, 200)}\n{menu} {i}", "a") for i in range(8)]  # half and more is their own
    rows += [(10 + i, f"{own(10 + i, 20)}\n{menu.upper()}  {i}", "a") for i in range(4)]  # little is left
    rows += [(20, f"{own(20, 20)}\n{menu} 1", "b")]  # not shared on this host
    rows += [(30 + i, own(30, 80), "a") for i in range(20)]  # copies count once
    rows += [(60, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = measure(docs, max_documents=5)
    got = {r.doc_id: r for r in out.withColumn("clean", without_lines(F.col("text"), F.col("shared_lines"))).collect()}
    assert {i for i, r in got.items() if not r.kept} == {10, 11, 12, 13, 60}
    assert got[3].clean == own(3, 200) and got[3].n_shared_words == 61
    assert got[20].clean == rows[12][1]
    assert measure(docs.limit(0)).collect() == []


def test_boilerplate_is_a_share_of_the_host(spark):
    own = lambda i, n: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x{chr(97 + j)}" for j in range(n))
    row = lambda host, i, line: (f"{host}{i}", f"{own(i, 20)}\n{own(0, 20)} {line}\n{own(i + 1, 20)}", host)
    rows = [row("small", i, "menu") for i in range(12)]
    rows += [row("large", i, "menu" if i < 12 else own(i, 2)) for i in range(300)]  # as many documents, but a small share
    rows += [row("tiny", i, "menu") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    got = {(r.source, r.n_shared_words) for r in measure(docs).collect()}
    assert got == {("small", 21), ("large", 0), ("tiny", 0)}
