"""Refining raw batches into typed, keyed rows.

``dedupe_batch`` is the per-batch step of a refine: one survivor per cast key.
``collapse_batches`` gives what refining many batches one after another in
stamp order leaves behind, in a single aggregation: per non-NULL key the
survivor of the newest batch holding it, and one NULL-key survivor per batch.
Applying that to a target with one upsert gives the same rows as applying the
batches one by one, without rewriting the target once per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.feeds import Feed
from stratum.operators.conform import cast_column, conform
from stratum.operators.dedupe import keep_greatest


def _key_exprs(keys: Sequence[str], feed: Feed):
    return [cast_column(k, feed.schema[k].dataType).alias(f"_key{i}") for i, k in enumerate(keys)]


def _complete(keys: Sequence[str], feed: Feed) -> Column:
    """Whether no part of a raw row's cast key is NULL."""
    return reduce(lambda a, b: a & b, [k.isNotNull() for k in _key_exprs(keys, feed)])


def dedupe_batch(
    batch: DataFrame, feed: Feed, keys: Sequence[str] | None = None, strict: bool = False, count_as: str | None = None
) -> DataFrame:
    """One typed row per cast key of one batch.

    Keys are cast to the feed's types, numbers with the whole-number rule, so '7', '07' and ' 7' are one
    key, and all NULL keys form one group. The survivor has the greatest raw
    texts in feed order (key first), compared by code point, NULL last. The
    survivor is then cast to the feed's typed schema. ``count_as`` keeps a
    column with the number of batch rows each survivor stands for.
    """
    keys = list(keys or feed.keys)
    raw = batch.select(*feed.raw_columns)
    survivors = keep_greatest(raw, _key_exprs(keys, feed), feed.raw_columns, count_as=count_as)
    if count_as is None:
        return conform(survivors, feed.schema, strict=strict)
    return survivors.select(*[cast_column(f.name, f.dataType, strict) for f in feed.schema.fields], count_as)


def collapse_batches(
    raw: DataFrame, feed: Feed, keys: Sequence[str] | None = None, null_keys: bool = True
) -> DataFrame:
    """Typed rows left by refining every batch of ``raw`` in stamp order into an empty table.

    For each complete (non-NULL) cast key: the survivor of the newest batch
    holding it. Rows with a NULL key part keep one survivor per batch and key,
    as each batch inserts them again; ``null_keys=False`` leaves them out
    (for lookups, which never match a NULL key).
    """
    keys = list(keys or feed.keys)
    stamp = feed.batch_column
    cols = feed.raw_columns + [stamp]
    keyed = raw.select(*cols, *_key_exprs(keys, feed))
    knames = [f"_key{i}" for i in range(len(keys))]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in knames])
    newest = keep_greatest(keyed.where(complete).drop(*knames), _key_exprs(keys, feed), [stamp] + feed.raw_columns)
    if not null_keys:
        return conform(newest.select(*cols), feed.schema)
    per_batch = keep_greatest(
        keyed.where(~complete).drop(*knames), _key_exprs(keys, feed) + [F.col(stamp)], feed.raw_columns
    )
    return conform(newest.select(*cols).unionByName(per_batch.select(*cols)), feed.schema)


def batch_survivors(
    raw: DataFrame, feed: Feed, keys: Sequence[str] | None = None, null_keys: bool = False, count_as: str | None = None
) -> DataFrame:
    """Typed survivor of every (complete cast key, batch) pair, with its batch stamp.

    ``null_keys=True`` adds the survivors of rows with a NULL key part, which
    every batch inserts anew. ``count_as`` keeps a column with the number of
    raw rows each survivor stands for.
    """
    keys = list(keys or feed.keys)
    stamp = feed.batch_column
    keyed = raw.select(*feed.raw_columns, stamp)
    complete = _complete(keys, feed)
    kept = keyed if null_keys else keyed.where(complete)
    s = keep_greatest(kept, _key_exprs(keys, feed) + [F.col(stamp)], feed.raw_columns, count_as=count_as)
    return s.select(*_typed_exprs(feed), stamp, *([count_as] if count_as else []))


def version_history(raw: DataFrame, feed: Feed) -> DataFrame:
    """Every version of each complete key that refining the batches in stamp order leaves in the typed table.

    ``valid_from`` is the batch that brought the version, ``valid_to`` the one
    that replaced it (NULL: still current). Batches that repeat the values or
    lack the key end nothing. The windows hold at most one row per batch.
    """
    stamp = feed.batch_column
    by_key = Window.partitionBy(*feed.keys)
    values = F.struct(*[c for c in feed.schema.names if c not in feed.keys])
    before = F.lag(values).over(by_key.orderBy(stamp))
    versions = batch_survivors(raw, feed).withColumn("_same", values.eqNullSafe(before)).where(~F.col("_same"))
    valid_to = F.lead(stamp).over(by_key.orderBy(stamp))
    return versions.select(*feed.schema.names, F.col(stamp).alias("valid_from"), valid_to.alias("valid_to"))


def _typed_exprs(feed: Feed):
    return [cast_column(f.name, f.dataType) for f in feed.schema.fields]


def batch_merge_counts(
    raw: DataFrame, target: DataFrame, feed: Feed, keys: Sequence[str] | None = None, null_keys: bool = True
) -> DataFrame:
    """Per batch of ``raw``: the counts refining the batches one by one, in stamp order, would log.

    ``source_rows``: rows of the batch before deduplication. ``updated``: rows
    of the table at that moment whose key equals a survivor's key; a key
    matches every target row holding it, or the one row an earlier batch
    inserted. ``inserted``: survivors whose key neither the target nor an
    earlier batch holds, plus one NULL-key survivor per batch that has one
    (none with ``null_keys=False``).
    Only key columns of the target are read; the window over each key's
    batches holds at most one row per batch.
    """
    keys = list(keys or feed.keys)
    stamp = feed.batch_column
    complete = _complete(keys, feed)
    per_batch = raw.groupBy(stamp).agg(
        F.count(F.lit(1)).alias("source_rows"), F.max((~complete & F.lit(null_keys)).cast("int")).alias("_has_null_key")
    )
    survivors = batch_survivors(raw, feed, keys).select(*keys, stamp)
    in_target = (
        target.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*[F.col(k).cast(feed.schema[k].dataType).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    w = Window.partitionBy(*keys).orderBy(stamp)
    first = F.lag(stamp).over(w).isNull()
    flagged = survivors.join(in_target, keys, "left").select(
        stamp,
        F.when(F.col("_held").isNotNull(), F.col("_held")).when(~first, F.lit(1)).otherwise(F.lit(0)).alias("_u"),
        (F.col("_held").isNull() & first).cast("int").alias("_i"),
    )
    per_key = flagged.groupBy(stamp).agg(F.sum("_u").alias("_u"), F.sum("_i").alias("_i"))
    return per_batch.join(per_key, stamp, "left").select(
        stamp,
        F.col("source_rows").cast("bigint"),
        F.coalesce(F.col("_u"), F.lit(0)).cast("bigint").alias("updated"),
        (F.coalesce(F.col("_i"), F.lit(0)) + F.col("_has_null_key")).cast("bigint").alias("inserted"),
    )
