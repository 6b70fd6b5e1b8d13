"""Score texts with a log-bilinear neural language model and a unigram base.

The network predicts the next word's class. Each of the most frequent words is a
class of its own, as is the end of the text; the larger the corpus's vocabulary,
the more words have one. All other words, unseen ones too, are in classes by
their ending, which says much about a word's language and function, and within
its class a word has its smoothed share. So every text has a probability,
whatever its words.

Word counts cover all training texts and stay in a table. The most frequent
words also go to every executor, in a table of fixed size; the others are looked
up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import packed, unpacked, written
from stratum.llm.words import SPACED, Words, find_words, mixed, pieces, word_hashes

#: Least and greatest number of words with a class of their own; in between it is the root of the number of different words.
FEWEST_WORDS, MOST_WORDS = 256, 1024
#: Classes of the other words.
ENDINGS = 256
#: Entries of the table of frequent words: 17 bytes each, however many words there are.
SLOTS = 1 << 19
DIMENSIONS = 16
#: Noise words that the tokens of one training step share.
NOISE = 32
_STEP_TOKENS = 8192
#: Networks are trained side by side, each on about so many tokens, and then averaged.
TOKENS_PER_NETWORK = 4_000_000
MOST_NETWORKS = 10_000
_RATE = 0.05


class Frequent(NamedTuple):
    """In each slot the most frequent of the words whose hash falls into it."""

    word: np.ndarray  # hash
    log_count: np.ndarray  # log10(count + 0.5)
    label: np.ndarray  # the word's own class in the network, or -1
    own: int  # number of words that have one


class Network(NamedTuple):
    """P(w | u, v) is proportional to exp((near * context[u] + far * context[v]) . target[w] + bias[w])."""

    context: np.ndarray
    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def initial_network(shares: np.ndarray, seed: int = 0) -> Network:
    """Small random vectors and the classes' log frequencies as biases: the unigram model."""
    draw = np.random.default_rng(seed)
    vectors = [draw.normal(0, 0.1, (len(shares), DIMENSIONS)) for _ in range(2)]
    return Network(vectors[0], np.ones(DIMENSIONS), np.ones(DIMENSIONS) / 2, vectors[1], np.log(shares))


def contexts(labels: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The labels one and two places before; before a text's first word there are only ends."""
    near = np.concatenate([[end], labels[:-1]])
    return near, np.where(near == end, end, np.concatenate([[end, end], labels[:-2]])[: len(labels)])


def train_step(net: Network, past: Network, labels: np.ndarray, u: np.ndarray, v: np.ndarray, shares: np.ndarray, draw) -> None:
    """One step of noise-contrastive estimation on tokens ``labels`` after ``u`` and ``v``; changes ``net`` and ``past``.

    The network learns to tell the tokens from words drawn by their frequency.
    ``past`` holds the sums of squared gradients that scale the steps (AdaGrad).
    """
    noise = draw.choice(len(shares), NOISE, p=shares)
    reach = net.near * net.context[u] + net.far * net.context[v]
    odds = np.log(NOISE * shares)
    true = np.einsum("ij,ij->i", reach, net.target[labels]) + net.bias[labels] - odds[labels]
    false = reach @ net.target[noise].T + net.bias[noise] - odds[noise]
    up = -1 / (1 + np.exp(np.clip(true, -30, 30)))  # derivative of the loss by the score
    down = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
    back = up[:, None] * net.target[labels] + down @ net.target[noise]

    def summed(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        cells = (at[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
        return np.bincount(cells, rows.ravel(), len(shares) * DIMENSIONS).reshape(-1, DIMENSIONS)

    target, bias = summed(labels, up[:, None] * reach), np.bincount(labels, up, len(shares))
    np.add.at(target, noise, down.T @ reach)
    np.add.at(bias, noise, down.sum(axis=0))
    context = summed(u, back * net.near) + summed(v, back * net.far)
    near, far = (back * net.context[u]).sum(axis=0), (back * net.context[v]).sum(axis=0)
    for value, squares, gradient in zip(net, past, (context, near, far, target, bias)):
        gradient = gradient / len(labels)
        squares += gradient * gradient
        value -= _RATE * gradient / np.sqrt(squares + 1e-12)


def log_normaliser(net: Network) -> np.ndarray:
    """The natural log of the sum over all classes, for each pair of context labels; in blocks of matrix products."""
    rows = []
    for u in range(len(net.bias)):
        scores = (net.near * net.context[u] + net.far * net.context) @ net.target.T + net.bias
        top = scores.max(axis=1)
        rows.append(top + np.log(np.exp(scores - top[:, None]).sum(axis=1)))
    return np.array(rows)


def endings(words: Words) -> np.ndarray:
    """The ending class of each word, by its last three bytes."""
    key = np.zeros(len(words.end), np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        key = key << np.uint64(8) | np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mixed(key) % np.uint64(ENDINGS)).astype(np.int64)


def _labelled(texts: pa.Array, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token, ends included: its hash, its slot (-1: not among the frequent words), its class; and each text's first token."""
    words = find_words(texts, SPACED)
    hashes = word_hashes(words).view(np.int64)
    slots = hashes & (SLOTS - 1)
    slots = np.where(frequent.word[slots] == hashes, slots, -1)
    labels = np.where(slots >= 0, frequent.label[slots], -1)
    labels = np.where(labels >= 0, labels, frequent.own + endings(words))
    at = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(hashes, at, 0), np.insert(slots, at, -1), np.insert(labels, at, frequent.own + ENDINGS), first


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (a 64-bit hash), ``n`` and ``ending`` for every distinct word of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                words = find_words(piece, SPACED)
                found, at, n = np.unique(word_hashes(words).view(np.int64), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(endings(words)[at])], ["word", "n", "ending"])

    counted = docs.select(text).mapInArrow(count, "word long, n long, ending long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.max("ending").alias("ending"))


def _frequent(counts: DataFrame, distinct: int) -> tuple[Frequent, np.ndarray]:
    """The frequent words, and the weight of each class but the end: its words' counts, with 0.5 added to each."""
    slot = F.col("word").bitwiseAND(SLOTS - 1)
    top = F.max(F.struct("n", "word", "ending")).alias("top")
    rows = counts.groupBy(slot.alias("slot")).agg(top).select("slot", "top.*").toArrow()
    slots, n, hashes, ending = (rows[c].to_numpy() for c in ("slot", "n", "word", "ending"))
    own = int(np.clip(np.sqrt(distinct), FEWEST_WORDS, MOST_WORDS))
    frequent = Frequent(~np.arange(SLOTS), np.zeros(SLOTS), np.full(SLOTS, -1, np.int16), own)  # ~slot never falls into the slot
    frequent.word[slots], frequent.log_count[slots] = hashes, np.log10(n + 0.5)
    best = np.lexsort((hashes, -n))[:own]
    frequent.label[slots[best]] = np.arange(len(best))
    weights = np.full(own + ENDINGS, 1e-9)  # a class without words, if there are few, has next to none
    weights[: len(best)] = n[best] + 0.5
    by_ending = np.full(ENDINGS, 0.5)  # for a word not seen before
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("weight")).collect():
        by_ending[row.ending] += row.weight
    weights[own:] = np.maximum(by_ending - np.bincount(ending[best], n[best] + 0.5, ENDINGS), 0.5)
    return frequent, weights


def _train(docs: DataFrame, text: str, frequent, shares: np.ndarray, tokens: int) -> Network:
    """Train on every text: several networks side by side, then their mean, weighted by tokens.

    Texts are dealt out anew, so that the number of networks, and with it the
    result, depends on the corpus and not on how its files are cut.
    """
    networks = min(MOST_NETWORKS, -(-tokens // TOKENS_PER_NETWORK))
    dealt = docs.select(text).repartition(max(1, networks), F.xxhash64(F.monotonically_increasing_id()))
    start = initial_network(shares)
    ends = np.cumsum([x.size for x in start])[:-1]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, draw, tokens = initial_network(shares), np.random.default_rng(1), 0
        past = Network(*map(np.zeros_like, net))
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                labels = _labelled(piece, frequent.value)[2]
                u, v = contexts(labels, len(shares) - 1)
                for i in range(0, len(labels), _STEP_TOKENS):
                    part = slice(i, i + _STEP_TOKENS)
                    train_step(net, past, labels[part], u[part], v[part], shares, draw)
                tokens += len(labels)
        if tokens:
            values = np.concatenate([x.ravel() for x in net])
            columns = [pa.array(np.arange(len(values))), pa.array(values * tokens), pa.array(np.full(len(values), float(tokens)))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "value", "tokens"])

    # As many rows as the network has parameters.
    found = dealt.mapInArrow(fit, "at long, value double, tokens double")
    rows = found.groupBy("at").agg(F.sum("value") / F.sum("tokens")).toArrow()
    values = np.concatenate([x.ravel() for x in start])
    values[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return Network(*(part.reshape(x.shape) for part, x in zip(np.split(values, ends), start)))


def score_texts(docs: DataFrame, learn, text: str = "text") -> DataFrame:
    """Add log10 probabilities of each whole text under models learnt from the rows where ``learn`` holds.

    Words are divided by ASCII white space, with A-Z lowered, and an end
    follows each text; a NULL text has only that. All rows stay, and all columns
    but the text.
    Added, in place of columns of these names: ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (by counts with
    0.5 added to each) and ``score`` (by the network). Without rows to learn
    from, every token is unknown and the network is the base.
    """
    own = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    training = docs.where(learn)
    counts = written(count_words(training, text), "word-counts")
    n_docs = training.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = sums[0] + n_docs, sums[1] + (n_docs > 0)
    found, weights = _frequent(counts, distinct)
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent = broadcast(found)
    whole = tokens + 0.5 * (distinct + 1)
    class_logs = np.concatenate([np.zeros(found.own), np.log10(weights[found.own :]), [0.0]])
    weights = np.append(weights, n_docs + 0.5 if n_docs else 1e-9)
    net = _train(training, text, frequent, weights / weights.sum(), tokens)
    net = Network(*(x.astype(np.float32) for x in net))
    model = broadcast((net, log_normaliser(net)))
    end_log = float(np.log10(n_docs + 0.5))

    @F.arrow_udf(
        "struct<n_tokens long, n_known long, logs double, other_logs double, net double, rest array<struct<word long, n int>>>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (net, normaliser), table = model.value, frequent.value
        names = ["n_tokens", "n_known", "logs", "other_logs", "net", "rest"]
        for texts in batches:
            parts = []
            for _, piece in pieces(texts):
                hashes, slots, labels, first = _labelled(piece, table)
                end = table.own + ENDINGS
                u, v = contexts(labels, end)
                reach = net.near * net.context[u] + net.far * net.context[v]
                chance = np.einsum("ij,ij->i", reach, net.target[labels]) + net.bias[labels] - normaliser[u, v]
                is_end, is_other = labels == end, (labels >= table.own) & (labels < end)
                logs = np.where(slots >= 0, table.log_count[slots], np.where(is_end, end_log, 0.0))
                known = (slots >= 0) | is_end & (n_docs > 0)
                total = lambda x: np.add.reduceat(x, first[:-1])
                rest = np.flatnonzero((slots < 0) & ~is_end)
                row = np.searchsorted(first, rest, "right") - 1
                order = np.lexsort((hashes[rest], row))
                row, word = row[order], hashes[rest][order]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])])[: len(row)])
                repeats = np.diff(np.append(new, len(row))).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(word[new]), pa.array(repeats)], ["word", "n"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(len(piece) + 1)), pa.int32()), pairs)
                sums = [np.diff(first), total(known.astype(np.int64)), total(logs), total(logs * is_other)]
                sums += [total(chance.astype(np.float64)) / np.log(10) - total(class_logs[labels])]
                parts.append(pa.StructArray.from_arrays([*map(pa.array, sums), lists], names))
            yield pa.concat_arrays(parts) if parts else pa.nulls(0, pa.struct([("n_tokens", pa.int64())]))

    columns = [c for c in docs.columns if c not in own and c != text]
    scored = written(
        docs.select(
            packed(docs, columns).alias("_doc"),
            F.monotonically_increasing_id().alias("_row"),
            scan(docs[text]).alias("_s"),
        ),
        "text-scores",
    )
    rare = (
        scored.select(F.col("_row").alias("of"), F.inline("_s.rest").alias("word", "times"))
        .join(counts, "word", "left")
        .groupBy("of")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
        )
    )
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, scored["_row"] == rare["of"], "left").select(
        *unpacked("_doc", columns),
        F.col("_s.n_tokens").alias("n_tokens"),
        (F.col("_s.n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("_s.logs") + logs - F.col("_s.n_tokens") * float(np.log10(whole))).alias("base_score"),
        (F.col("_s.net") + F.col("_s.other_logs") + logs).alias("score"),
    )
