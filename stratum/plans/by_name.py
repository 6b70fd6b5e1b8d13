"""Ingest and refine jobs for any feed, between catalog tables that the caller names.

A feed is all there is to configure: its columns, their types and its keys (``stratum.feeds.new_feed``).
The raw table has the feed's raw columns and its batch column, best as the
partition. The typed table has the columns of the feed's typed schema; a large one is
best created ``CLUSTERED BY`` the feed's keys, as merges then never shuffle it. Both exist
before the first run. Each run logs one row to ``log``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import Feed
from stratum.operators.batches import latest_batch
from stratum.operators.merge import ACTION, INSERT, UPDATE, broadcastable, merge_actions, row_bytes
from stratum.operators.refine import dedupe_batch
from stratum.plans.audit import TaskRun, utc_now
from stratum.sources.catalog import append_to, is_bucketed, replace_rows
from stratum.sources.csv_files import read_feed_csv
from stratum.sources.tables import SnapshotTable, fresh_location


def ingest_into(
    spark: SparkSession, path: str, feed: Feed, raw_table: str, log: SnapshotTable, stamp: datetime | None = None, clock=utc_now, **options
) -> TaskRun:
    """Append the CSV file(s) at ``path`` to ``raw_table`` as one batch, stamped ``stamp`` or with the run's start."""
    with TaskRun(spark, log, f"ingest_{feed.name}", clock) as run, run.step("Error reading Source: "):
        counted = Observation("file_rows")
        rows = read_feed_csv(spark, path, feed, **options).withColumn(feed.batch_column, F.lit(stamp or run.start_date).cast("timestamp"))
        append_to(raw_table, rows.observe(counted, F.count("*").alias("n")))
        run.source_count = run.target_count = counted.get["n"]
    return run


def refine_into(spark: SparkSession, feed: Feed, raw_table: str, typed_table: str, log: SnapshotTable, clock=utc_now) -> TaskRun:
    """Merge the newest batch of ``raw_table`` into ``typed_table``: one row per key, the batch's before the table's.

    A row whose key is NULL in part matches nothing and is added. An empty raw
    table changes nothing. The typed table is written anew as a whole.
    """
    with TaskRun(spark, log, f"refine_{feed.name}", clock) as run:
        with run.step("Error applying Transformations: "):
            counted = Observation("source_rows")
            source = dedupe_batch(latest_batch(spark.table(raw_table), feed.batch_column), feed, count_as="_rows")
            staged = fresh_location(spark, f"{feed.name}-source")
            sizes = F.count("*").alias("n"), F.sum("_rows").alias("rows"), row_bytes(source.drop("_rows")).alias("bytes")
            source.observe(counted, *sizes).write.parquet(staged)
            size = counted.get
        if size["n"]:
            with run.step("Error in Merge: "):
                small = broadcastable(size["n"], size["bytes"]) and not is_bucketed(spark, typed_table)
                merged = _merged(spark.table(typed_table), spark.read.parquet(staged), feed, small)
                counts = Observation("merge_counts")
                changed = F.count_if(F.col(ACTION).isin(UPDATE, INSERT)).alias("changed")
                replace_rows(typed_table, merged.observe(counts, changed))
                run.source_count, run.target_count = size["rows"], counts.get["changed"]
    return run


def _merged(target: DataFrame, source: DataFrame, feed: Feed, small: bool) -> DataFrame:
    return merge_actions(target, source.drop("_rows"), list(feed.keys), "broadcast" if small else "shuffle")
