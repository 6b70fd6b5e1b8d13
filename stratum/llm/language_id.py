"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is the TF-IDF vector of its hashed n-grams of one to three characters.
The regression is trained with follow-the-regularised-leader (FTRL-proximal)
steps under elastic-net penalties, which leave most weights at zero, and a
temperature fitted on documents kept from training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets the n-grams are hashed into.
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: About so many labelled documents of each language are used for the regression.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: N-grams that so many of the training texts have are common ones of the languages learnt.
COMMON_SHARE = 1 / 2000

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_CHARACTERS_AT_ONCE = 1 << 20


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray  # of each bucket
    weights: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float
    common: np.ndarray  # whether a bucket's n-grams are common


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the lower-cased text; a space stands at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), _CHARACTERS_AT_ONCE):
        block, gram = codes[at : at + _CHARACTERS_AT_ONCE + max(ORDERS) - 1], np.uint32(0)
        for order in ORDERS:
            n = min(len(block) - order + 1, _CHARACTERS_AT_ONCE)
            if n <= 0:
                break
            gram = (gram[:n] if order > 1 else gram) ^ block[order - 1 : order - 1 + n] * _MULTIPLIERS[order - 1]
            gram = (gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(gram >> np.uint32(16), minlength=BUCKETS)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets a text has, and their TF-IDF values, scaled to length 1."""
    buckets = np.flatnonzero(counts)
    values = np.log1p(counts[buckets]) * idf[buckets]
    return buckets, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    languages: int,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by FTRL-proximal; ``rows`` holds (language, buckets, values) in training order."""
    z, n = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def weights(z, n, l1):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for language, buckets, values in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)  # the last one is the bias
            w = weights(z[at], n[at], l1)
            error = _softmax(x @ w)
            error[language] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(z, n, l1)
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which the scores' probabilities fit held-back labels best."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts and, for each bucket, of texts that have it; over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                found += ngram_counts(t.as_py() or "") > 0
                rows += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([*at, BUCKETS], pa.int32()), pa.array([*found[at], rows])], ["at", "n"])

    # One row for each bucket at most, whatever the number of texts.
    rows = texts.select(text).mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def train(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    Document frequencies are taken over all of them. The regression sees a
    sample, drawn by a hash of the text and its place: about ``per_language`` documents of
    each language, never more than twice as many in all as that makes. A tenth
    of the sample fits the temperature only. Without labelled rows the model
    knows no language.
    """
    labelled = docs.select(docs[text].alias("text"), docs[language].alias("language")).dropna()
    sizes = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(sizes)
    total, frequency = document_frequencies(labelled, "text")
    idf = np.log((1 + total) / (1 + frequency)) + 1
    common = frequency >= max(1, COMMON_SHARE * total)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, common)

    @F.arrow_udf("struct<buckets binary, vals binary>")
    def vectors(texts: pa.Array) -> pa.Array:
        found = [_vector(ngram_counts(t.as_py()), idf) for t in texts]
        columns = [pa.array([f[i].astype(k).tobytes() for f in found], pa.binary()) for i, k in enumerate(("<i4", "<f4"))]
        return pa.StructArray.from_arrays(columns, ["buckets", "vals"])

    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
    sample = (
        labelled.where(draw < share[F.col("language")])
        .limit(2 * per_language * len(languages))
        .select("language", vectors("text").alias("v"))
        .select("language", "v.*")
        .toArrow()
        .to_pylist()
    )
    rows = [
        (languages.index(r["language"]), np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["vals"], "<f4"))
        for r in sample
    ]
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    kept = len(rows) // 10
    weights, bias = fit_ftrl(rows[kept:], len(languages))
    scores = np.array([v @ weights[b] + bias for _, b, v in rows[:kept]])
    return LanguageModel(languages, idf, weights, bias, fit_temperature(scores, np.array([r[0] for r in rows[:kept]])), common)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language``, ``score`` (its calibrated probability) and ``familiar`` for each whole text.

    The probabilities are shared out among the languages learnt, so one of them
    is likely whatever the text's language. ``familiar``, the share of the text's
    n-grams that are common in the training texts, tells texts in other
    languages: it is near 1 for a language learnt, and low for another script.

    ``und`` with zeros where the text is NULL or has no letter, or the model
    knows no language. Of equally likely languages the first by name is taken.
    """

    def one(t: str | None) -> tuple[str, float, float]:
        if not t or not model.languages or not any(map(str.isalpha, t)):
            return UNKNOWN, 0.0, 0.0
        counts = ngram_counts(t)
        buckets, values = _vector(counts, model.idf)
        chances = _softmax((values @ model.weights[buckets] + model.bias) / model.temperature)
        best = int(np.argmax(chances))
        return model.languages[best], float(chances[best]), float(counts[buckets] @ model.common[buckets] / counts.sum())

    @F.arrow_udf("struct<language string, score double, familiar double>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [one(t.as_py()) for t in texts]
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["language", "score", "familiar"])

    return scan(text)
