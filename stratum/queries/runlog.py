"""Operations views over the run log and the freshness of each feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import FEEDS, RAW_TABLES
from stratum.operators import runlog as ops
from stratum.queries.hr import raw
from stratum.sources.tables import read_table


def task_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: runs, successes, errors, latest status and latest successful start."""
    return ops.task_run_summary(read_table(spark, folder, "task_log"))


TASK_RUN_SUMMARY_SQL = """
SELECT task_name, count(*) AS runs, count(*) FILTER (WHERE status = 'Success') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors, max(start_date) AS last_start,
       arg_max(status, (start_date, end_date, status = 'ERROR', status)) AS last_status,
       max(start_date) FILTER (WHERE status = 'Success') AS last_success_start
FROM task_log GROUP BY task_name
"""


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: run time in seconds (min, max, mean) and rows read and written."""
    return ops.task_duration_stats(read_table(spark, folder, "task_log"))


_SECS = "(epoch(end_date) - epoch(start_date))"
TASK_DURATION_STATS_SQL = f"""
SELECT task_name, count(*) AS runs, CAST(min({_SECS}) AS BIGINT) AS min_seconds,
       CAST(max({_SECS}) AS BIGINT) AS max_seconds, CAST(avg({_SECS}) AS DOUBLE) AS mean_seconds,
       CAST(sum(source_count) AS BIGINT) AS rows_read, CAST(sum(target_count) AS BIGINT) AS rows_written
FROM task_log GROUP BY task_name
"""


def error_prefix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per stage message prefix."""
    return ops.error_prefix_counts(read_table(spark, folder, "task_log"))


ERROR_PREFIX_COUNTS_SQL = """
SELECT CASE WHEN strpos(error_msg, ': ') > 0 THEN substr(error_msg, 1, strpos(error_msg, ': ') + 1)
            ELSE error_msg END AS prefix,
       count(*) AS errors, count(DISTINCT task_name) AS tasks,
       min(start_date) AS first_seen, max(start_date) AS last_seen
FROM task_log WHERE status = 'ERROR' GROUP BY 1
"""


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: newest raw batch and landed file, last good ingest and refine, batches awaiting refine."""
    log = read_table(spark, folder, "task_log")
    landed = read_table(spark, folder, "landed_lines")
    out = None
    for name in ("hired_employees", "departments", "jobs"):
        stamps = raw(spark, folder, FEEDS[name]).select("process_date")
        refined = ops.last_success(log, f"refine_{name}")
        part = stamps.agg(
            F.max("process_date").alias("latest_batch"),
            F.countDistinct(F.when(refined.isNull() | (F.col("process_date") > refined), F.col("process_date")))
            .alias("pending_batches"),
        ).select(
            F.lit(name).alias("feed"),
            "latest_batch",
            landed.where(F.col("feed") == name).agg(F.max("landed_at")).scalar().alias("latest_landed"),
            ops.last_success(log, f"ingest_{name}").alias("last_ingest_ok"),
            refined.alias("last_refine_ok"),
            "pending_batches",
        )
        out = part if out is None else out.unionByName(part)
    return out


FEED_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, (SELECT max(process_date) FROM {t}) AS latest_batch,
  (SELECT max(landed_at) FROM landed_lines WHERE feed = '{f}') AS latest_landed,
  (SELECT max(start_date) FROM task_log WHERE task_name = 'ingest_{f}' AND status = 'Success') AS last_ingest_ok,
  (SELECT max(start_date) FROM task_log WHERE task_name = 'refine_{f}' AND status = 'Success') AS last_refine_ok,
  (SELECT count(DISTINCT process_date) FROM {t} WHERE process_date > coalesce(
     (SELECT max(start_date) FROM task_log WHERE task_name = 'refine_{f}' AND status = 'Success'),
     TIMESTAMPTZ '0001-01-01 00:00:00+00')) AS pending_batches"""
    for f, t in (("hired_employees", "raw_hires"), ("departments", "raw_departments"), ("jobs", "raw_jobs"))
)


def ingest_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Unlogged, incomplete and lost loads: the rows that ingest runs logged against those their batches hold."""
    batches = reduce(DataFrame.unionByName, [
        raw(spark, folder, feed).groupBy(F.col(feed.batch_column).alias("batch_time"))
        .agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("feed", F.lit(name))
        for name, feed in FEEDS.items()
    ])
    log = read_table(spark, folder, "ingest_log")
    good = log.where((F.col("status") == ops.SUCCESS) & F.col("task_name").isin([f"ingest_{name}" for name in FEEDS]))
    return ops.reconcile_loads(batches, good.withColumn("feed", F.substring("task_name", len("ingest_") + 1, 100)))


_BATCHES = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, process_date AS t, count(*) AS stored FROM {t} GROUP BY process_date" for f, t in RAW_TABLES.items()
)
INGEST_LOG_RECONCILE_SQL = f"""
WITH b AS ({_BATCHES}),
r AS (SELECT row_number() OVER () AS run, substr(task_name, 8) AS feed, start_date, end_date, target_count AS n
      FROM ingest_log WHERE status = 'Success' AND task_name IN ('ingest_jobs', 'ingest_departments', 'ingest_hired_employees')),
m AS (SELECT b.*, r.run, r.n FROM b LEFT JOIN r
      ON r.feed = b.feed AND date_trunc('second', b.t) BETWEEN r.start_date AND r.end_date)
SELECT feed, t AS batch_time, count(run) AS runs, CAST(coalesce(sum(n), 0) AS BIGINT) AS logged_rows, stored AS stored_rows,
       CASE WHEN count(run) = 0 THEN 'unlogged' WHEN sum(n) = stored THEN 'match' ELSE 'differs' END AS verdict
FROM m GROUP BY feed, t, stored
UNION ALL
SELECT feed, start_date, count(*), CAST(sum(n) AS BIGINT), 0, 'lost' FROM r
WHERE n <> 0 AND run NOT IN (SELECT run FROM m WHERE run IS NOT NULL) GROUP BY feed, start_date
"""
