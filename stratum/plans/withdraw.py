"""Withdraw a faulty raw batch after later ones were refined.

The typed rows of the batch's keys are worked out again from the remaining
batches and replaced in one step; then bronze leaves the batch out. A run that
stops in between can be repeated, and once it is done, repeating it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import get_feed
from stratum.functions.parsing import to_int
from stratum.operators.refine import collapse_batches
from stratum.plans.audit import TaskRun, utc_now
from stratum.sources.warehouse import Warehouse

REMOVED, RESTORED = "removed", "restored"


def _all(conditions) -> Column:
    return reduce(Column.__and__, conditions)


def withdraw(
    spark: SparkSession, wh: Warehouse, feed_name: str, stamp: int | None, task_name: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Take back the batch stamped ``stamp`` (microseconds since the epoch) from bronze and silver.

    Silver must hold what refining bronze gives. Returns the typed rows with a
    complete key that are gone (``action`` removed, other values NULL) or have
    other values again (restored). Without such a batch nothing happens.
    """
    feed = get_feed(feed_name, wh.feeds)
    target, bronze, changed = wh.silver(feed), wh.bronze(feed), wh.staging(f"{feed.name}-withdrawn")
    keys, values = list(feed.keys), [c for c in feed.schema.names if c not in feed.keys]
    if stamp not in bronze.batches():
        nothing = [F.lit(None).cast(target.schema[c].dataType).alias(c) for c in values]
        return spark.createDataFrame([], target.schema).select(*keys, F.lit("").alias("action"), *nothing)
    with TaskRun(spark, wh.log, task_name or f"withdraw_{feed.name}", clock) as run:
        with run.step("Error reading bronze: "):
            is_batch = F.unix_micros(feed.batch_column) == stamp
            path = wh.staging(f"{feed.name}-withdrawn-keys")
            kind = {k: feed.schema[k].dataType.simpleString() for k in keys}
            typed = [to_int(k, kind[k]).cast(target.schema[k].dataType).alias(k) for k in keys]
            bronze.read().where(is_batch).groupBy(*typed).agg(F.count("*").alias("_rows")).write.parquet(path)
            touched = spark.read.parquet(path)
            # All NULL keys count as one, as in a refine.
            same = lambda raw: _all(to_int(raw[k], kind[k]).eqNullSafe(touched[k]) for k in keys)
            rest = bronze.read().where(~is_batch)
            path = wh.staging(f"{feed.name}-restored")
            collapse_batches(rest.join(touched, same(rest), "left_semi"), feed).write.parquet(path)
            restored = spark.read.parquet(path)
        with run.step("Error in Merge: "):
            buckets = target.buckets_of(touched)
            current = target.read(buckets)
            mine = _all(current[k].eqNullSafe(touched[k]) for k in keys)
            after = restored.select([F.col(c).alias(f"_{c}") for c in restored.columns] + [F.lit(True).alias("_found")])
            before = current.join(touched, mine, "left_semi").dropna(subset=keys)
            both = before.join(after, _all(F.col(k) == F.col(f"_{k}") for k in keys), "left")
            differs = F.col("_found").isNull() | ~_all(F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values)
            action = F.when(F.col("_found").isNull(), REMOVED).otherwise(RESTORED).alias("action")
            both.where(differs).select(*keys, action, *[F.col(f"_{c}").alias(c) for c in values]).write.parquet(changed)
            kept = current.join(touched, mine, "left_anti")
            target.overwrite(kept.unionByName(restored), buckets=buckets)
            bronze.withdraw(stamp)
            run.source_count = touched.agg(F.sum("_rows")).first()[0]
            run.target_count = spark.read.parquet(changed).count()
    return spark.read.parquet(changed)
