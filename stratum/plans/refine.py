"""Refine job: newest raw batch → cast → one row per key → upsert into silver.

Steps and the run-log prefix of each:

1. resolve the feed (``Error using the mappings: ``),
2. select the batch from bronze (``Error reading bronze: ``),
3. read the silver table (``Error reading columns and schema from silver: ``),
4. cast and deduplicate, staged as an intermediate table
   (``Error applying Transformations: ``); rows whose ids fail to cast are
   also written to the feed's rejects table, replacing that batch's earlier
   rejects, so refining a batch again leaves one copy,
5. upsert and commit a new silver snapshot (``Error in Merge: ``).

The staged source cuts the lineage between reading bronze and writing silver,
and its measured rows and bytes decide the merge plan: a source within
``broadcast_max_rows`` rows and the byte bound is broadcast and silver is
never shuffled.
A failure in any step logs ``ERROR``, raises, and leaves silver as it was.

The silver commit itself records the newest batch applied so far and the
run-log rows that belong to it. A run that stops after the commit therefore
neither loses a later batch nor applies one twice: the next run goes on behind
the recorded batch and adds the log rows that are missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import Feed, InvalidFeed, get_feed
from stratum.functions.parsing import to_int
from stratum.operators.conform import cast_rejects
from stratum.operators.dedupe import keep_greatest
from stratum.operators.merge import (
    ACTION,
    DEFAULT_BROADCAST_MAX_ROWS,
    INSERT,
    UPDATE,
    broadcastable,
    merge_actions,
    row_bytes,
)
from stratum.operators.refine import batch_merge_counts, collapse_batches, dedupe_batch
from stratum.operators.runlog import last_success
from stratum.plans.audit import ALL_OK, SUCCESS, TaskRun, utc_now
from stratum.sources.tables import SnapshotTable
from stratum.sources.warehouse import LOG_SCHEMA, Warehouse

#: Files of a bucket, on average, above which a merge gathers their rows.
MAX_FILES_PER_BUCKET = 2


def refine_batch(
    spark: SparkSession,
    wh: Warehouse,
    feed_name: str,
    task_name: str,
    stamp: datetime | int | None = None,
    clock: Callable[[], datetime] = utc_now,
    strict: bool = False,
    quarantine: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    null_keys: str = "insert",
) -> TaskRun:
    """Refine one batch (the newest, or the one stamped ``stamp``) into silver.

    ``stamp`` is a timestamp or its microseconds since the epoch. A row without
    a usable key matches nothing, so ``null_keys="insert"`` adds one for each
    batch that holds such rows, again when the batch is refined again;
    ``"drop"`` keeps them out of silver and puts them with the rejects.
    """
    with TaskRun(spark, wh.log, task_name, clock) as run:
        with run.step("Error using the mappings: "):
            feed = get_feed(feed_name, wh.feeds)
            restore_log(spark, wh, feed)
        with run.step("Error reading bronze: "):
            bronze = wh.bronze(feed).read()
            micros = F.unix_micros(feed.batch_column)
            if stamp is None:
                stamp = max(wh.bronze(feed).batches(), default=None)
            elif not isinstance(stamp, int):
                stamp = spark.range(1).select(F.unix_micros(F.lit(stamp).cast("timestamp"))).first()[0]
            batch = bronze.where(micros == F.lit(stamp).cast("long"))
        with run.step("Error reading columns and schema from silver: "):
            target = wh.silver(feed)
            missing = [c for c in feed.schema.names if c not in target.schema.names]
            if missing:
                raise ValueError(f"silver lacks columns {missing}")
        with run.step("Error applying Transformations: "):
            # Counts are observed where the staged source is written (the job's result
            # stage, counted once even if a map stage reruns after an executor loss);
            # each survivor carries the number of batch rows it stands for.
            kept = Observation("source_rows")
            # Each bucket's rows lie together, so that those inserted add one file to it, not one for each task.
            source = target.arranged(dedupe_batch(batch, feed, strict=strict, count_as="_rows"))
            staged_path = wh.staging(f"{feed.name}-source")
            source = source.observe(
                kept, F.count(F.lit(1)).alias("n"), F.sum("_rows").alias("rows"),
                row_bytes(source.select(*feed.schema.names)).alias("bytes"),
            )
            with_key = source.dropna(subset=list(feed.keys)) if _drops(null_keys) else source
            with_key.write.parquet(staged_path)
            batch_rows, source_rows, source_bytes = kept.get["rows"] or 0, kept.get["n"], kept.get["bytes"]
            if quarantine:
                wh.rejects(feed).replace_batches(_rejects(batch, feed, null_keys))
        with run.step("Error in Merge: "):
            staged = spark.read.schema(feed.schema).parquet(staged_path)
            plan = "broadcast" if broadcastable(source_rows, source_bytes, broadcast_max_rows) else "shuffle"
            counts = Observation("merge_counts")
            action = F.col(ACTION)
            merged, touched = _merged(target, staged, feed, plan)
            merged = merged.observe(
                counts, F.count_if(action == UPDATE).alias("updated"), F.count_if(action == INSERT).alias("inserted")
            )

            def note() -> dict:
                m = counts.get
                run.source_count, run.target_count = batch_rows, m["updated"] + m["inserted"]
                return _applied(target, stamp, [(task_name, run.start_date, clock(), run.source_count, run.target_count)])

            target.overwrite(merged, note, touched, arranged=True)
    return run


def _merged(target: SnapshotTable, source: DataFrame, feed: Feed, plan: str) -> tuple[DataFrame, list[int] | None]:
    """The buckets of ``target`` that ``source`` touches, with ``source`` merged into them, and their numbers.

    They come arranged to be written by bucket again.
    """
    touched = target.buckets_of(source)
    merged = merge_actions(target.read(touched), source, list(feed.keys), plan)
    return merged if lies_by_bucket(target, touched, plan) else target.arranged(merged), touched


def lies_by_bucket(target: SnapshotTable, touched: list[int] | None, plan: str) -> bool:
    """Whether merged rows can be written by bucket as they lie, without a shuffle.

    The broadcast plan leaves target rows in place, but each such merge adds files
    of inserted rows. Few tasks read many small files, so the rows of buckets in
    more than ``MAX_FILES_PER_BUCKET`` files are gathered anew.
    """
    return plan == "broadcast" and len(target.read(touched).inputFiles()) <= MAX_FILES_PER_BUCKET * len(touched or [])


def _drops(null_keys: str) -> bool:
    if null_keys not in ("insert", "drop"):
        raise ValueError(f"unknown null_keys {null_keys!r}")
    return null_keys == "drop"


def _rejects(raw: DataFrame, feed: Feed, null_keys: str) -> DataFrame:
    return cast_rejects(raw, list(feed.int_columns), required=feed.keys if _drops(null_keys) else ())


def _applied(target: SnapshotTable, stamp: int | None, runs: list[tuple]) -> dict:
    """Commit note: the newest batch applied so far, and the runs (name, start, end, rows read, rows written) of this commit."""
    stamps = [x for x in ((target.note() or {}).get("applied_upto"), stamp) if x is not None]
    runs = [[name, start.isoformat(), end.isoformat(), read, wrote] for name, start, end, read, wrote in runs]
    return {"applied_upto": max(stamps, default=None), "runs": runs}


def restore_log(spark: SparkSession, wh: Warehouse, feed: Feed) -> None:
    """Append the log rows of the newest silver commit that a stopped run did not get to write.

    Commits made through ``wh`` itself were either logged or raised, so this
    looks at a feed once.
    """
    if feed.name in wh.log_restored:
        return
    runs = [
        (name, SUCCESS, ALL_OK, datetime.fromisoformat(start), datetime.fromisoformat(end), read, wrote)
        for name, start, end, read, wrote in (wh.silver(feed).note() or {}).get("runs", [])
    ]
    if runs:
        same = ["task_name", "status", "start_date", "source_count", "target_count"]
        recorded = spark.createDataFrame(runs, LOG_SCHEMA)
        missing = recorded.join(wh.log.read(), same, "left_anti").select(*LOG_SCHEMA.names).collect()
        if missing:
            wh.log.append(spark.createDataFrame(missing, LOG_SCHEMA))
    wh.log_restored.add(feed.name)


def pending_stamps(spark: SparkSession, wh: Warehouse, feed_name: str, task_name: str) -> list[int]:
    """Bronze batch stamps newer than the newest batch applied to silver, oldest first.

    All of them where silver was never written. Where it doesn't say which batch
    that is (a table filled by other means), those newer than the start of the last successful run of ``task_name``.

    Stamps travel as exact microseconds since the epoch (``unix_micros``): a
    timestamp brought to Python and back could shift in an ambiguous local hour.
    """
    feed = get_feed(feed_name, wh.feeds)
    upto = (wh.silver(feed).note() or {}).get("applied_upto")
    if upto is None and wh.silver(feed).exists():
        upto = spark.range(1).select(F.unix_micros(last_success(wh.log.read(), task_name))).first()[0]
    return [stamp for stamp in wh.bronze(feed).batches() if upto is None or stamp > upto]


def refine_pending(
    spark: SparkSession,
    wh: Warehouse,
    feed_name: str,
    task_name: str,
    clock: Callable[[], datetime] = utc_now,
    one_pass: bool = False,
    **options,
):
    """Refine, in stamp order, every batch newer than the newest one applied.

    By default each batch is its own task with its own run-log row, so a stop
    between batches resumes at the first unrefined one and never applies a
    batch twice. With ``one_pass`` all pending batches are applied with one
    upsert (silver is rewritten once, not once per batch) and one run-log row
    per batch records the counts batch-by-batch refining would have logged;
    the batches then succeed or fail together. Rejects and ``strict`` are the
    same in both forms.
    """
    try:
        feed = get_feed(feed_name, wh.feeds)
    except InvalidFeed:  # the task records the failure with its prefix
        return [refine_batch(spark, wh, feed_name, task_name, clock=clock, **options)]
    restore_log(spark, wh, feed)
    stamps = pending_stamps(spark, wh, feed_name, task_name)
    if one_pass:
        return refine_all_pending(spark, wh, feed_name, task_name, stamps, clock, **options)
    return [refine_batch(spark, wh, feed_name, task_name, stamp=s, clock=clock, **options) for s in stamps]


def refine_side_by_side(spark: SparkSession, wh: Warehouse, feed_names: Sequence[str], **options) -> None:
    """:func:`refine_pending` for several feeds at the same time, each a job of its own.

    All of them finish, and log, before the first failure is raised.
    """
    with ThreadPoolExecutor(len(feed_names)) as jobs:
        runs = [jobs.submit(refine_pending, spark, wh, name, f"refine_{name}", **options) for name in feed_names]
    for run in runs:
        run.result()


def refine_all_pending(
    spark: SparkSession,
    wh: Warehouse,
    feed_name: str,
    task_name: str,
    stamps: list[int],
    clock: Callable[[], datetime] = utc_now,
    strict: bool = False,
    quarantine: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    null_keys: str = "insert",
) -> DataFrame | None:
    """Apply the batches stamped ``stamps`` (microseconds) with one upsert; append one log row per batch.

    Returns the appended log rows (None when nothing is pending). A failure
    logs one ERROR row with its step's prefix, raises, and leaves silver as it was.
    """
    if not stamps:
        return None
    with TaskRun(spark, wh.log, task_name, clock) as run:
        with run.step("Error using the mappings: "):
            feed = get_feed(feed_name, wh.feeds)
        with run.step("Error reading bronze: "):
            pending = wh.bronze(feed).read().where(F.unix_micros(feed.batch_column).isin(stamps))
        with run.step("Error reading columns and schema from silver: "):
            target = wh.silver(feed)
            current = target.read()
        with run.step("Error applying Transformations: "):
            if strict:
                per_batch = keep_greatest(
                    pending.select(*feed.raw_columns, feed.batch_column),
                    [F.col(feed.batch_column).alias("_batch"), *[to_int(k).alias(f"_key{i}") for i, k in enumerate(feed.keys)]],
                    feed.raw_columns,
                )
                bad = cast_rejects(per_batch, list(feed.int_columns)).first()
                if bad:
                    raise ValueError(f"not whole numbers: {bad['bad_columns']} of {bad[feed.keys[0]]!r}")
            kept = Observation("pending_source_rows")
            source_path = wh.staging(f"{feed.name}-pending-source")
            source = collapse_batches(pending, feed, null_keys=not _drops(null_keys))
            source.observe(kept, F.count(F.lit(1)).alias("n"), row_bytes(source).alias("bytes")).write.parquet(
                source_path
            )
            counts_path = wh.staging(f"{feed.name}-pending-counts")
            batch_merge_counts(pending, current, feed, null_keys=not _drops(null_keys)).write.parquet(counts_path)
            if quarantine:
                wh.rejects(feed).replace_batches(_rejects(pending, feed, null_keys))
        with run.step("Error in Merge: "):
            staged = spark.read.schema(feed.schema).parquet(source_path)
            plan = "broadcast" if broadcastable(kept.get["n"], kept.get["bytes"], broadcast_max_rows) else "shuffle"
            # A row for each batch.
            counts = spark.read.parquet(counts_path).collect()
            end = clock()
            runs = [(task_name, run.start_date, end, c["source_rows"], c["updated"] + c["inserted"]) for c in counts]
            merged, touched = _merged(target, staged, feed, plan)
            target.overwrite(merged, lambda: _applied(target, max(stamps), runs), touched, arranged=True)
        run.log_success = False  # the per-batch rows below replace the single success row
    rows = spark.createDataFrame(
        [(name, SUCCESS, ALL_OK, start, end, read, wrote) for name, start, end, read, wrote in runs], LOG_SCHEMA
    )
    wh.log.append(rows)
    return rows
