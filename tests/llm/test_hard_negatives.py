"""Hard negatives against a plain search over all pairs, and exact matrix products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm.hard_negatives import hard_negatives, multiply

SCHEMA = "vec_id long, embedding array<float>, label int, extra string, id string"


def plain(rows, anchors, least=80):
    """The same search, one pair at a time, in Python's whole numbers."""
    best = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            best[i] = max(best.get(i, (label, [])), (label, [math.floor(256 * x) for x in vector]))
    out = []
    for a in filter(anchors, best):
        label, vector = best[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in best.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if best[i][0] == label and i != a][:5]:
            inside = [i for i in order if best[i][0] != label and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(inside[:5], 1)]
    return sorted(out)


def made_up_rows(n=300):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=40)
    rows = [(i, [float(np.float32(x)) for x in centre + rng.normal(size=40)], int(rng.integers(3))) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3) for i in range(30)]  # copies of one vector, so scores tie
    rows += [rows[5], (6, [1.0, 2.0], 2), (900, None, 1), (901, [1.0, None], 1), (902, [math.inf], 1), (903, [math.nan], 0)]
    return rows + [(904, [0.5] * 40, None), (None, [0.5] * 40, 1), (910, [], 1), (920, [-1.0] * 40, 1)]


@pytest.mark.parametrize("block_rows", [37, 8192])
def test_equals_search_over_all_pairs(spark, block_rows):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found)) == want and len(want) > 100


def test_tables_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(*r, "x", "y") for r in made_up_rows(20)], SCHEMA)
    assert hard_negatives(frame, F.lit(False)).collect() == []
    assert hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(frame.where("vec_id = 3"), F.lit(True)).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 65), (100, 67, 131), (40, 0, 40)])
@pytest.mark.parametrize("size", [300, 1 << 28])
def test_products_are_exact(shape, size):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
    assert np.array_equal(multiply(a, b), a @ b)
