"""Hard-negative mining: rows of another label that score just below an anchor's positives.

Anchors are scored against all rows by integer inner products. Anchors and rows
are dealt into blocks, and a task multiplies one block of each at a time by
Strassen's recursion, so what it holds does not grow with the table. Each pair
of blocks leaves the few best rows of each anchor; Spark keeps the best of those.
A first pass finds the positives, and a second one the negatives in the window
of scores that each positive opens.

Of the rows, those without an id or label take no part, nor do those without a
vector, with a NULL or non-finite component, or longer than about a million
(their products could overflow). Of rows with one id only the greatest takes
part. Shorter vectors count as padded with zeros.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import written

#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 256
#: Rows of a block, of anchors as of candidates.
BLOCK_ROWS = 8192
#: Anchors whose scores are held at once.
_ANCHORS_AT_ONCE = 512
#: Matrices with a side up to this are multiplied directly.
_LEAF = 32
#: Bound on a vector's squared length that keeps a hundred times any inner product within 64 bits.
_LONGEST = float(1 << 56)


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of small matrices; in floating point where no partial sum can exceed what that holds exactly."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of int64 matrices by Strassen's seven products of quarters; odd sides get a zero row or column.

    Additions are exact, and wrap around like the final sums would, so the
    result is right wherever it fits 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _LEAF:
        return _direct(a, b)
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, padded with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=0)) for t in tables)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` greatest scores stand, greatest first; of equal ones those that come first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _scored(anchors: pa.Table, rows: pa.Table, pick: Callable, names: list[str]) -> pa.Table:
    """What ``pick`` chooses for each anchor, given its place, its scores, and the rows' ids and labels in order of id."""
    rows = rows.sort_by("id")
    ids, labels, width = rows["id"].to_numpy(), rows["label"].to_numpy(), _width(anchors, rows)
    right = _matrix(rows["vector"], width).T
    found: list[tuple] = []
    for at in range(0, len(anchors), _ANCHORS_AT_ONCE):
        block = multiply(_matrix(anchors["vector"].slice(at, _ANCHORS_AT_ONCE), width), right)
        for i, scores in enumerate(block):
            found += pick(at + i, scores, ids, labels)
    columns = zip(*found) if found else [[] for _ in names]
    return pa.table({name: pa.array(np.array(c, np.int64)) for name, c in zip(names, columns)})


def _in_blocks(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, best, schema: str) -> DataFrame:
    """Apply ``best`` to every block of anchors with every block of rows."""
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    renamed = [F.col(c).alias(c) for c in anchors.columns]  # both sides come from one table
    left = anchors.select(*renamed, block(anchor_blocks).alias("a"), every(row_blocks).alias("b"))
    right = rows.select("*", every(anchor_blocks).alias("a"), block(row_blocks).alias("b"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(best, schema)


def _best(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    """The first ``k`` of each group by score, then id, with their rank; Spark trims each partition before its shuffle."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def prepared(rows: DataFrame, row_id: Column, label: Column, vector: Column, anchor: Column) -> DataFrame:
    """The rows that take part: id, label, whether an anchor, and the vector in whole numbers."""
    component = lambda x: F.floor(x.cast("double") * SCALE)
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * SCALE, 2.0))
    usable = row_id.isNotNull() & label.isNotNull() & vector.isNotNull() & F.forall(vector, finite)
    kept = rows.where(usable & (length < _LONGEST)).select(
        row_id.cast("long").alias("id"),
        F.struct(
            label.cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.transform(vector, component).alias("vector")
        ).alias("row"),
    )
    return kept.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    row_id: str = "vec_id",
    label: str | Column = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The best negatives below each positive of each anchor.

    An anchor's positives are its ``positives`` best-scoring other rows of its
    label. For each of them come the ``negatives`` best-scoring rows of other
    labels whose score lies between ``least_percent`` percent of the positive's
    score and that score itself. Of equal scores the smaller id comes first.
    Anchors without positives, and positives without such rows, give nothing;
    neither does an empty table.
    """
    label = rows[label] if isinstance(label, str) else label
    rows = written(prepared(rows, rows[row_id], label, rows[vector], anchor), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = [max(1, -(-n // block_rows)) for n in (n_anchors, n_rows)]
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def best_positives(mine: pa.Table, others: pa.Table) -> pa.Table:
        own_ids, own_labels = mine["id"].to_numpy(), mine["label"].to_numpy()

        def pick(i, scores, ids, labels):
            same = np.flatnonzero((labels == own_labels[i]) & (ids != own_ids[i]))
            return [(own_ids[i], ids[at], scores[at]) for at in same[_first(scores[same], positives)]]

        return _scored(mine, others, pick, ["anchor_id", "positive_id", "positive_score"])

    def best_negatives(mine: pa.Table, others: pa.Table) -> pa.Table:
        own_ids, own_labels, windows = mine["id"].to_numpy(), mine["label"].to_numpy(), mine["positives"].to_pylist()

        def pick(i, scores, ids, labels):
            other, found = np.flatnonzero(labels != own_labels[i]), []
            scores = scores[other]
            for p in windows[i]:
                top = p["positive_score"]
                inside = np.flatnonzero((scores <= top) & (100 * scores >= least_percent * top))
                kept = inside[_first(scores[inside], negatives)]
                found += [(own_ids[i], p["positive_id"], top, ids[other[at]], scores[at]) for at in kept]
            return found

        return _scored(mine, others, pick, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = "anchor_id long, positive_id long, positive_score long"
    found = _best(_in_blocks(anchors, rows, *blocks, best_positives, near), ["anchor_id"], "positive_score", "positive_id", positives)
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    opened = anchors.join(written(windows, "positives"), "id")
    found = _in_blocks(opened, rows, *blocks, best_negatives, f"{near}, negative_id long, negative_score long")
    best = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
