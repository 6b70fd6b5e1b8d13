"""Shards along the Hilbert curve."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.llm.sharding import assign_shards, hilbert_index, write_shards


@pytest.mark.parametrize("axes,levels", [(2, 4), (3, 3)])
def test_the_curve_visits_each_cell_once_by_single_steps(spark, axes, levels):
    side = 1 << levels
    cells = spark.range(side**axes).select(*[F.expr(f"cast(id div {side**i} % {side} as int)").alias(f"c{i}") for i in range(axes)])
    rows = cells.withColumn("h", hilbert_index([F.col(c) for c in cells.columns], levels)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(side**axes))
    assert all(sum(abs(a - b) for a, b in zip(r[:-1], s[:-1])) == 1 for r, s in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless_with_a_hot_cell(spark, tmp_path):
    rows = [(i, "hot" if i % 3 else f"s{i % 40}", i % 7, "kept", "a", "b", "c") for i in range(1001)]
    rows += [(5, "hot", 1, "kept", "a", "b", "c")] * 30 + [(None,) * 7] * 3
    frame = spark.createDataFrame(rows, "id long, host string, size long, slot string, row string, part string, _row string").repartition(5)
    out = assign_shards(frame, ["host", "size"], 7)
    got = out.collect()
    assert Counter((r.id, r.host, r.size) for r in got) == Counter(r[:3] for r in rows)
    assert Counter((r.row, r.part, r._row) for r in got) == Counter(r[4:] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert Counter((r.shard, r.slot) for r in got) == Counter((s, i) for s, n in sizes.items() for i in range(n))
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in got)
    write_shards(out, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_fewer_rows_than_shards_and_none(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "id long, host string")
    assert sorted((r.slot, r.id) for r in assign_shards(frame, ["host"], 5).collect()) == [(0, 1), (0, 2)]
    assert assign_shards(frame.limit(0), ["host"], 5).collect() == []


def test_shards_span_small_ranges_of_each_dimension(spark):
    frame = spark.range(4096).select((F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    spans = assign_shards(frame, ["x", "y"], 16).groupBy("shard").agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect()
    assert all(r.x <= 20 and r.y <= 20 for r in spans)


def test_sources_that_begin_alike_are_told_apart(spark):
    frame = spark.range(4000).select(F.concat(F.lit("https://example.org/a/"), F.col("id") % 4).alias("source"), (F.col("id") % 97).alias("size"))
    found = assign_shards(frame, ["source", "size"], 16).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert sum(r.n == 1 for r in found) >= 8 and max(r.n for r in found) <= 2
