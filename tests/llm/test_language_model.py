"""Text scores against plain counts, and what the network learns."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm.language_model import initial_network, log_normaliser, score_texts

END = object()


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [END]


def check_base(rows, docs, learnt):
    counts = Counter(t for i, text in docs if learnt(i) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (i, len(t := tokens(text)), sum(counts[x] > 0 for x in t), sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in t))
        for i, text in docs
    )
    got = sorted((r.id, r.n_tokens, r.n_known, r.base_score) for r in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert {r.train_tokens for r in rows} == {total}


def test_scores(spark):
    rng = random.Random(6)
    followers = {w: rng.sample(range(40), 3) for w in range(40)}

    def text(n):
        word, out = rng.randrange(40), []
        for _ in range(n):
            out.append(f"W{word}" if rng.random() < 0.95 else f"rare{rng.random()}")
            word = rng.choice(followers[word])
        return " ".join(out)

    docs = [(i, text(rng.randint(1, 400))) for i in range(1500)] + [(1, None), (2, ""), (3, " \n"), (3, "w1 é É"), (4, "w1 " * 50_000)]
    frame = spark.createDataFrame([(*d, "kept", 0.5, "a") for d in docs], "id long, text string, n string, score double, _source string").repartition(3)
    rows = score_texts(frame, F.col("id") % 5 != 1).collect()
    assert {(r.n, r._source) for r in rows} == {("kept", "a")}
    check_base(rows, docs, lambda i: i % 5 != 1)
    held_out = [r for r in rows if r.id % 5 == 1 and r.n_tokens > 50]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.2  # of at most log10(40 / 3)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    rows = score_texts(frame, F.lit(False)).collect()
    check_base(rows, [(1, "a b"), (2, None)], lambda i: False)
    assert score_texts(frame.limit(0), F.lit(True)).collect() == []


def test_network_probabilities_sum_to_one():
    net = initial_network(np.full(9, 1 / 9))
    scores = (net.near * net.context[3] + net.far * net.context[5]) @ net.target.T + net.bias
    assert np.exp(scores - log_normaliser(net)[3, 5]).sum() == pytest.approx(1)


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select(F.col("doc_id").alias("id"), "text")
    rows = score_texts(docs, F.col("id") % 5 != 1).collect()
    check_base(rows, [(r.id, r.text) for r in docs.collect()], lambda i: i % 5 != 1)
    held_out = [r for r in rows if r.id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_gain_does_not_depend_on_the_file_layout(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select(F.col("doc_id").alias("id"), "text")
    gains = []
    for partitions in (1, 64):
        rows = score_texts(docs.repartition(partitions), F.col("id") % 5 != 1).where("id % 5 = 1").collect()
        gains.append(sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows))
    assert min(gains) > 0.9 * max(gains) > 0.1
