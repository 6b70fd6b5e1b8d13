"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents, and every path from a root to a
node is a rule: a few bounds on statistics that must hold together. A logistic
regression under a lasso penalty keeps the rules that matter and weighs them.
The kept rules become one Spark column expression, so scoring needs no model
file and a reader can see why a text got its score.

Training reads all labelled rows, spread over the cluster.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import written
from stratum.llm.words import SPACED, Words, find_words, pieces, text_bytes, word_hashes

#: What is measured of a text. Shares are of its bytes, words or lines; all are 0 for a text without them.
STATISTICS = (
    "words",  # common logarithm of one more than their number
    "word_bytes",  # mean length of a word
    "capitals",  # share of the ASCII letters
    "digits",
    "marks",  # punctuation of prose
    "symbols",  # all other ASCII punctuation
    "repeated_words",  # words equal to the one before
    "distinct_words",
    "repeated_lines",  # lines equal to an earlier one
    "line_words",  # common logarithm of one more than the mean number of words of a line
)

_PROSE = b".,;:!?'\"()-"
_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digits": bytes(range(48, 58)),
    "marks": _PROSE,
    "symbols": bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _PROSE),
}
_LINES = np.where(np.arange(256) == 10, 0, np.maximum(np.arange(256), 1)).astype(np.uint8)

Condition = tuple[str, str, float]  # statistic, "<=" or ">", bound


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    weight: float


class QualityModel(NamedTuple):
    rules: list[Rule]
    intercept: float


def _distinct(found: Words) -> np.ndarray:
    """Number of distinct words of each row, by 40 bits of their hashes."""
    rows = np.repeat(np.arange(len(found.first) - 1, dtype=np.uint64), np.diff(found.first))
    keys = np.unique(rows << np.uint64(40) | word_hashes(found) >> np.uint64(24))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(found.first) - 1)


def _measure(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text."""
    data, at = text_bytes(texts)

    def count(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[edges])

    n = {name: count(np.isin(data, np.frombuffer(held, np.uint8)), at) for name, held in _CLASSES.items()}
    words, lines = find_words(texts, SPACED), find_words(texts, _LINES)
    hashes, n_words, n_lines = word_hashes(words), np.diff(words.first), np.diff(lines.first)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][n_words > 0]] = False  # a text's first word has none before it
    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = {
        "words": np.log10(1 + n_words),
        "word_bytes": share(count(data > 32, at), n_words),
        "capitals": share(n["upper"], n["upper"] + n["lower"]),
        **{name: share(n[name], np.diff(at)) for name in ("digits", "marks", "symbols")},
        "repeated_words": share(count(same, words.first), n_words),
        "distinct_words": share(_distinct(words), n_words),
        "repeated_lines": share(n_lines - _distinct(lines), n_lines),
        "line_words": np.log10(1 + share(n_words, n_lines)),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def statistics(text: Column) -> Column:
    """A struct of the STATISTICS of each whole text; a NULL text counts as empty."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.empty((0, len(STATISTICS))), *(_measure(part) for _, part in pieces(texts))])
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(STATISTICS))

    return measure(text)


def tree_paths(tree: str) -> list[tuple[Condition, ...]]:
    """The conditions on the way to each node below the root, from the text form of a Spark decision tree."""
    paths, path = [], []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])  # the root's branches are indented by 2, each level by one more
            path = [*path[: depth - 2], (STATISTICS[int(found[2])], found[3], float(found[4]))]
            paths.append(tuple(path))
    return paths


def _holds(stats: Column, conditions: tuple[Condition, ...]) -> Column:
    bound = lambda c: stats[c[0]] <= c[2] if c[1] == "<=" else stats[c[0]] > c[2]
    return reduce(Column.__and__, map(bound, conditions)).cast("double")


def train(labelled: DataFrame, trees: int = 20, depth: int = 4, penalty: float = 3e-4) -> QualityModel:
    """Learn from ``labelled``: its statistics as ``stats``, and ``label``, 1 for good texts and 0 for bad ones.

    Rows with another label or none are left out. Without rows of both kinds
    there are no rules, and every text gets the share of good ones, with one
    more of each kind counted.
    """
    rows = written(labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("double")), "labelled")
    n, good = rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if not 0 < good < n:
        return QualityModel([], math.log((good + 1) / (n - good + 1)))
    vectors = rows.withColumn("features", array_to_vector(F.array(*[F.col("stats")[name] for name in STATISTICS])))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    found = sorted({tuple(sorted(path)) for tree in forest.trees for path in tree_paths(tree.toDebugString)})
    if not found:
        return QualityModel([], math.log(good / (n - good)))
    held = rows.select("label", array_to_vector(F.array(*[_holds(F.col("stats"), path) for path in found])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held)
    weights = fitted.coefficients.toArray().tolist()
    return QualityModel([Rule(path, w) for path, w in zip(found, weights) if w], float(fitted.intercept))


def quality_score(stats: Column, model: QualityModel) -> Column:
    """The probability that a text with these statistics is a good one, as a column expression of the model's rules."""
    total = reduce(Column.__add__, [_holds(stats, r.conditions) * r.weight for r in model.rules], F.lit(model.intercept))
    return 1 / (1 + F.exp(-total))
