"""Put rows into shards along a Hilbert curve through their metadata.

Rows that are close in several dimensions at once come to lie close on the
curve. A shard, being a run of the curve, therefore spans a small range of
every dimension, and the files' minima and maxima let a reader skip most of
them whichever dimension it filters on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratum.llm.storage import packed, unpacked, written

#: Each dimension is cut into 2 ** LEVELS ranges of about equally many rows.
LEVELS = 5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(coordinates: list[Column], levels: int = LEVELS) -> Column:
    """Position on the Hilbert curve of a cell with whole coordinates below 2 ** levels.

    Skilling's transform: undo the rotations of the curve level by level, take
    the Gray code and interleave its bits.
    """
    n, halves = len(coordinates), [1 << i for i in range(levels - 1, 0, -1)]

    def undo(x: Column, step: Column) -> Column:
        low = step.half - 1
        flip = x[step.axis].bitwiseAND(step.half) != 0
        swap = x[0].bitwiseXOR(x[step.axis]).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, i: F.when(i == 0, v.bitwiseXOR(F.when(flip, low).otherwise(swap)))
            .when((i == step.axis) & ~flip, v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def interleave(x: Column) -> Column:
        gray = [x[0]]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(x[i]))
        turn = F.lit(0)
        for half in halves:
            turn = turn.bitwiseXOR(F.when(gray[-1].bitwiseAND(half) != 0, half - 1).otherwise(0))

        def join(turn: Column) -> Column:
            index = F.lit(0).cast("long")
            for level in range(levels - 1, -1, -1):
                for g in gray:
                    index = index * 2 + F.shiftright(g.bitwiseXOR(turn), level).bitwiseAND(1)
            return index

        return _with(turn, join)

    cell = F.array(*[c.cast("int") for c in coordinates])
    steps = [F.struct(F.lit(half).alias("half"), F.lit(axis).alias("axis")) for half in halves for axis in range(n)]
    return _with(F.aggregate(F.array(*steps), cell, undo) if steps else cell, interleave)


def _numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` written in a global order, and for each partition the ``weight`` of those before it and of all."""
    ordered = written(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id() % (1 << 33)}),
        "in-order",
    )
    # A row for each partition of the sort.
    parts = ordered.groupBy("part").agg(F.sum("weight").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return ordered, parts.select("part", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))


def _text_cuts(df: DataFrame, name: str, ranges: int) -> Counter:
    """The values in whose rows ranges end, when rows ordered by whole values are cut into equal ``ranges``, and how many do."""
    values = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("weight")).dropna()
    ordered, parts = _numbered(values, "value")
    upto = F.col("before") + F.sum("weight").over(Window.partitionBy("part").orderBy("value"))
    counted = ordered.join(F.broadcast(parts), "part").select("value", "weight", "total", upto.alias("upto"))
    ended = F.expr(f"upto * {ranges} div total - (upto - weight) * {ranges} div total").alias("ended")
    # No more rows than ranges.
    return Counter({r.value: r.ended for r in counted.select("value", ended).where("ended > 0").collect()})


def _cuts(df: DataFrame, dimensions: list[str], ranges: int) -> list[Counter]:
    """For each dimension the values that end its ranges; a frequent value may end several."""
    is_text = [isinstance(df.schema[d].dataType, StringType) for d in dimensions]
    shares = [i / ranges for i in range(1, ranges)]
    numbers = [F.percentile_approx(F.col(d).cast("double"), shares, 1000) for d, text in zip(dimensions, is_text) if not text]
    found = iter(df.agg(*numbers).first() if numbers else ())
    return [_text_cuts(df, d, ranges) if text else Counter(next(found) or []) for d, text in zip(dimensions, is_text)]


def assign_shards(df: DataFrame, dimensions: list[str], shards: int, levels: int = LEVELS) -> DataFrame:
    """Add to each row its ``curve`` index, ``shard`` and ``slot`` in the shard.

    Shards are runs of the curve; their numbers of rows differ by one at most,
    and slots count from 0 without gaps. All rows stay, repeated ones too, and
    columns with the names of the added ones are replaced. A NULL lies in its
    dimension's first range. Rows of one cell, though they be most of the table,
    are told apart by a number of their own, so they are sorted by many tasks
    and fill as many shards as they need.
    """
    columns = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    cells = [
        sum((F.when(df[d] > cut, ended).otherwise(0) for cut, ended in cuts.items()), F.lit(0))
        for d, cuts in zip(dimensions, _cuts(df, dimensions, 1 << levels))
    ]
    row = F.monotonically_increasing_id().alias("row")
    placed = df.select(packed(df, columns).alias("doc"), hilbert_index(cells, levels).alias("curve"), row, F.lit(1).alias("weight"))
    ordered, parts = _numbered(placed, "curve", "row")
    return (
        ordered.join(F.broadcast(parts), "part")
        .withColumn("shard", F.expr(f"cast((before + at) * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"before + at - (shard * total + {shards - 1}) div {shards}"))
        .select(*unpacked("doc", columns), "curve", "shard", "slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write what ``assign_shards`` gives as one folder for each shard, its rows in curve order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
