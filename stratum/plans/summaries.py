"""Small tables kept beside bronze, so that checks needn't read the whole history again.

Each is brought up to date from the loads that it lacks, and made anew if a
batch that it took up was withdrawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.feeds import Feed
from stratum.operators.dedupe import last_record_per_key
from stratum.operators.quality import key_sketch, missing_keys
from stratum.sources.warehouse import Warehouse


def newest_records(wh: Warehouse, feed: Feed) -> DataFrame:
    """The newest raw record of each raw key text, NULL one key.

    Only the buckets that new loads touch are written again.
    """
    table, bronze = wh.newest_records(feed), wh.bronze(feed)
    held, loads = {tuple(x) for x in (table.note() or {}).get("loads", [])}, set(bronze.loads())
    if held != loads:
        withdrawn = held - loads
        new = bronze.read() if withdrawn else bronze.read(loads - held)
        touched = None if withdrawn else table.buckets_of(new)
        rows = new if withdrawn else new.unionByName(table.read(touched))
        newest = last_record_per_key(rows, feed.keys, [feed.batch_column, *feed.value_columns])
        table.overwrite(newest, lambda: {"loads": sorted(loads)}, touched)
    return table.read()


def key_summaries(wh: Warehouse, feed: Feed) -> DataFrame:
    """A sketch of the different ids of each raw batch; only batches with new loads are read."""
    table, bronze = wh.key_sketches(feed), wh.bronze(feed)
    loads: dict[int, list[str]] = {}
    for stamp, load in sorted(bronze.loads()):
        loads.setdefault(stamp, []).append(load)
    known = {r.stamp: r.loads for r in table.read().select(F.unix_micros(feed.batch_column).alias("stamp"), "loads").collect()}
    new = [(stamp, load) for stamp, found in loads.items() if known.get(stamp) != found for load in found]
    if new:
        held = wh.spark.createDataFrame([(s, x) for s, x in loads.items()], "_stamp long, loads array<string>")
        sketches = bronze.read(new).groupBy(feed.batch_column).agg(key_sketch(feed.keys[0]).alias("sketch"))
        table.replace_batches(sketches.join(held, F.unix_micros(feed.batch_column) == F.col("_stamp")))
    return table.read().where(F.unix_micros(feed.batch_column).isin(list(loads)))


def missing_key_estimates(wh: Warehouse, feeds: list[Feed]) -> DataFrame:
    """Per feed: about how many raw ids the typed table lacks, and typed ids the raw history."""
    return reduce(
        DataFrame.unionByName,
        [missing_keys(key_summaries(wh, f), wh.silver(f).read(), f.keys[0]).select(F.lit(f.name).alias("table_name"), "*") for f in feeds],
    )
