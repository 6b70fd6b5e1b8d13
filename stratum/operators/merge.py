"""Keyed upsert (MERGE) of a deduplicated source into a target table.

A target row whose key equals a source key is replaced in every column, NULLs
included; a match counts as an update even when nothing changes. Source rows
matching nothing are inserted. Target rows without a match stay, and nothing
is deleted. Keys match with plain ``=``, so a NULL key part never matches: a
NULL-key source row is always inserted and NULL-key target rows always stay.
The source must hold each non-NULL key at most once.

Two physical plans give the same rows:

* ``shuffle``: one full outer join of target and source on the keys; target
  rows with a NULL key part go around the join.
* ``broadcast``: for a source of checked, bounded size. The target is joined
  map-side to the broadcast source and never shuffled; the inserted rows are
  the source keys not found by a map-side semi join over the target's key
  columns. This is the plan for a nightly batch against a large table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

ACTION = "_merge_action"
UPDATE, INSERT, KEEP = "update", "insert", "keep"

# Upper bounds on a source for the broadcast plan when the caller gives none:
# its rows, and its size in bytes as measured by ``row_bytes``.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def row_bytes(df: DataFrame):
    """Aggregate-ready size of ``df`` in bytes: text by its UTF-8 length, other values as 8 bytes."""
    parts = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.sum(total.cast("long"))


def broadcastable(rows: int, size: int | None, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                  max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """A measured source may be broadcast when both its rows and its bytes are within bounds."""
    return rows <= max_rows and (size or 0) <= max_bytes


def _align(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    strategy: str = "shuffle",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    keep_previous: bool = False,
) -> DataFrame:
    """The merged table, each row tagged in ``_merge_action`` with update, insert or keep.

    With ``keep_previous`` every column ``c`` also comes as ``_prev_c``: the
    replaced target values on update rows, NULL otherwise. It lets a caller
    retract what an upsert replaced without reading the target again.

    ``strategy`` is ``"shuffle"``, ``"broadcast"`` (for a source whose size the
    caller has checked) or ``"auto"``, which counts the source first (up to
    ``broadcast_max_rows`` + 1 rows) and therefore evaluates it twice; use it
    only for a staged or otherwise cheap source.
    """
    schema = target.schema
    source = _align(source, schema)
    if strategy == "auto":
        strategy = "broadcast" if fits(source, broadcast_max_rows) else "shuffle"
    cols = schema.names
    if strategy == "broadcast":
        s = F.broadcast(source.withColumn("_in_source", F.lit(True)))
        t = target.alias("t").join(s.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "left")
        hit = F.col("s._in_source").isNotNull()
        replaced = t.select(
            *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols],
            F.when(hit, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias(ACTION),
            *_previous(cols, hit, "t", keep_previous),
        )
        source_keys = F.broadcast(source.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])))
        matched = target.select(*keys).join(source_keys, list(keys), "left_semi").distinct()
        inserted = source.join(F.broadcast(matched), list(keys), "left_anti").select(
            *cols, F.lit(INSERT).alias(ACTION), *_previous(cols, F.lit(False), None, keep_previous)
        )
        return replaced.unionByName(inserted)
    if strategy != "shuffle":
        raise ValueError(f"unknown merge strategy {strategy!r}")
    # Target rows with a NULL key part never match; routing them around the
    # join keeps them from all hashing to one reducer (NULL keys can be a large
    # share of a table). A deduplicated source holds few such rows (one per
    # batch at most), so it joins whole and is evaluated once.
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    t = target.where(complete).withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_s = F.col("s._in_source").isNotNull()
    in_t = F.col("t._in_target").isNotNull()
    joined = j.select(
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols],
        F.when(in_s & in_t, F.lit(UPDATE)).when(in_s, F.lit(INSERT)).otherwise(F.lit(KEEP)).alias(ACTION),
        *_previous(cols, in_s & in_t, "t", keep_previous),
    )
    kept = target.where(~complete).select(
        *cols, F.lit(KEEP).alias(ACTION), *_previous(cols, F.lit(False), None, keep_previous)
    )
    return joined.unionByName(kept)


def _previous(cols, updated, alias, keep: bool) -> list:
    """``_prev_c`` columns: the target's values where ``updated``, else NULL (none unless ``keep``)."""
    if not keep:
        return []
    if alias is None:
        return [F.lit(None).alias(f"_prev_{c}") for c in cols]
    return [F.when(updated, F.col(f"{alias}.{c}")).alias(f"_prev_{c}") for c in cols]


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    strategy: str = "shuffle",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The target after the upsert, in the target's schema."""
    return merge_actions(target, source, keys, strategy, broadcast_max_rows).drop(ACTION)


def merge_counts(actions: DataFrame) -> DataFrame:
    """One row: updated, inserted and affected (= updated + inserted) rows."""
    a = F.col(ACTION)
    return actions.agg(
        F.count_if(a == UPDATE).alias("updated"),
        F.count_if(a == INSERT).alias("inserted"),
    ).withColumn("affected", F.col("updated") + F.col("inserted"))
