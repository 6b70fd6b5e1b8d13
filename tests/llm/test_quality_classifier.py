"""The quality classifier: statistics against plain counts, rules against the trees, and held-out accuracy."""

import math
import os
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm.quality_classifier import STATISTICS, QualityModel, Rule, quality_score, statistics, train, tree_paths


def plain(text):
    """The same statistics, counted one character and word at a time."""
    data, words, lines = text.encode(), text.split(), [x for x in text.split("\n") if x]
    prose = ".,;:!?'\"()-"
    count = lambda chars: sum(text.count(c) for c in chars)
    letters, n, size = count(string.ascii_letters), max(1, len(words)), max(1, len(data))
    same = sum(a.lower() == b.lower() for a, b in zip(words, words[1:]))
    return [
        math.log10(1 + len(words)),
        sum(len(w.encode()) for w in words) / n,
        count(string.ascii_uppercase) / max(1, letters),
        count(string.digits) / size,
        count(prose) / size,
        count(set(string.punctuation) - set(prose)) / size,
        same / n,
        len({w.lower() for w in words}) / n,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        math.log10(1 + len(words) / max(1, len(lines))),
    ]


def test_statistics_equal_plain_counts(spark):
    texts = ["", "\n \n", "The the cat. THE", "a\nb\n\na\n", "12 #$ é ü ü", "x" * 3_000_000, "one two " * 400_000, "!?"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select(statistics(F.col("t")).alias("s")).collect()
    for row, text in zip(rows, [*texts, ""]):
        assert np.allclose(tuple(row.s), plain(text)), text[:20]


def test_paths_of_a_tree():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=10
  If (feature 2 <= 0.5)
   If (feature 0 <= 1.5)
    Predict: 0.0
   Else (feature 0 > 1.5)
    Predict: 1.0
  Else (feature 2 > 0.5)
   Predict: 0.0
"""
    low, high = ("capitals", "<=", 0.5), ("capitals", ">", 0.5)
    assert tree_paths(tree) == [(low,), (low, ("words", "<=", 1.5)), (low, ("words", ">", 1.5)), (high,)]


def test_score_adds_the_weights_of_the_rules_that_hold(spark):
    model = QualityModel([Rule((("words", ">", 1.0), ("digits", "<=", 0.5)), 2.0), Rule((("marks", ">", 0.0),), -1.0)], 0.25)
    stats = lambda **given: F.struct(*[F.lit(float(given.get(name, 0))).alias(name) for name in STATISTICS])
    cases = [stats(), stats(words=2), stats(words=2, digits=1), stats(words=2, marks=1)]
    found = spark.range(1).select(*[quality_score(c, model) for c in cases]).first()
    assert np.allclose(found, [1 / (1 + math.exp(-x)) for x in (0.25, 2.25, 0.25, 1.25)])


@pytest.mark.parametrize("labels, want", [([], 0.5), ([1, 1, None, 7], 0.75), ([0], 1 / 3), ([0, 1], 0.5)])
def test_few_labels(spark, labels, want):
    frame = spark.createDataFrame([(x, "a b") for x in labels], "label int, text string")
    model = train(frame.select("label", statistics(F.col("text")).alias("stats")))
    assert model.rules == []
    row = spark.range(1).select(quality_score(statistics(F.lit("a b")), model)).first()
    assert math.isclose(row[0], want)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("doc_id", F.col("quality").alias("label"), statistics(F.col("text")).alias("stats")).cache()
    model = train(rows.where("doc_id % 4 != 0"))
    found = rows.where("doc_id % 4 = 0").select("label", quality_score(F.col("stats"), model).alias("score")).collect()
    right = Counter((r.label, r.score >= 0.3) for r in found)
    assert right[0, False] > 0.95 * (right[0, True] + right[0, False]) and right[1, True] > 0.99 * (right[1, True] + right[1, False])
    assert 0 < len(model.rules) < 60 and all(0 <= r.score <= 1 for r in found)
