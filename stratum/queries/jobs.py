"""Queries that run the pipeline's jobs and return what they wrote.

Each call builds a fresh warehouse below the session's shared scratch folder
(``spark.checkpoint.dir``), loads it from the given tables (raw history into
bronze, current hires into silver, past runs into the run log), runs a job
and reads back the table the job wrote.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, FEEDS, HIRED_EMPLOYEES, JOBS, Feed
from stratum.functions.sql import hire_survivors_sql, int_sql
from stratum.operators.conform import cast_rejects as conform_rejects
from stratum.operators.quality import duplicate_key_metrics, verdict
from stratum.operators.refine import collapse_batches
from stratum.operators.runlog import last_success
from stratum.plans import check
from stratum.plans.audit import TaskFailed, utc_now
from stratum.plans.ingest import ingest_landed
from stratum.plans.publish import publish
from stratum.plans.refine import refine_batch, refine_pending, refine_side_by_side
from stratum.plans.summaries import missing_key_estimates
from stratum.plans.withdraw import withdraw
from stratum.queries.hr import current_hires, raw
from stratum.queries import ingest as ingest_queries
from stratum.queries import refine as refine_queries
from stratum.queries.refine import _NEWEST_SURVIVORS, _RAW_ORDER, _upsert_sql
from stratum.queries.reports import HIRES_BY_QUARTER_SQL, hires_by_quarter
from stratum.sources.tables import fresh_location, read_table
from stratum.sources.warehouse import LOG_SCHEMA, Warehouse

HIRE_REFINE = "refine_hired_employees"


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new, provisioned warehouse whose silver hires table has current_hires' schema."""
    wh = Warehouse(
        spark, fresh_location(spark, "warehouse"),
        silver_schemas={HIRED_EMPLOYEES.name: current_hires(spark, folder).schema},
        new=True,
    )
    wh.provision()
    return wh


def load_bronze(spark: SparkSession, folder: str, wh: Warehouse, *feeds: Feed) -> None:
    for feed in feeds:
        wh.bronze(feed).append(raw(spark, folder, feed))


def load_silver_hires(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    wh.silver(HIRED_EMPLOYEES).overwrite(current_hires(spark, folder))


def load_log(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    log = read_table(spark, folder, "task_log")
    wh.log.append(log.select([F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]))
    return log


def load_dimensions(spark: SparkSession, folder: str, wh: Warehouse, log: DataFrame | None = None) -> None:
    """Silver dimension tables: raw batches refined in order, up to the last logged refine if a log is given."""
    for feed in (DEPARTMENTS, JOBS):
        r = raw(spark, folder, feed)
        if log is not None:
            until = last_success(log, f"refine_{feed.name}")
            r = r.where(until.isNotNull() & (F.col(feed.batch_column) <= until))
        wh.silver(feed).overwrite(collapse_batches(r, feed))


def _hire_refine_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    load_silver_hires(spark, folder, wh)
    return wh


def refine_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Refine job for hires: newest raw batch cast, deduplicated and upserted into current hires."""
    wh = _hire_refine_warehouse(spark, folder)
    refine_batch(spark, wh, HIRED_EMPLOYEES.name, HIRE_REFINE)
    return wh.silver(HIRED_EMPLOYEES).read()


def run_log_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log row a successful hire refine of the newest batch appends."""
    wh = _hire_refine_warehouse(spark, folder)
    refine_batch(spark, wh, HIRED_EMPLOYEES.name, HIRE_REFINE)
    return wh.log.read()


def run_log_error(spark: SparkSession, folder: str) -> DataFrame:
    """The ERROR row a hire refine with an unknown feed name appends before failing.

    The job raises after logging; silver must keep its previous version.
    """
    wh = _hire_refine_warehouse(spark, folder)
    before = wh.silver(HIRED_EMPLOYEES).version()
    try:
        refine_batch(spark, wh, "hired_employee", HIRE_REFINE)
    except TaskFailed:
        pass
    else:
        raise AssertionError("a refine of an unknown feed must fail")
    if wh.silver(HIRED_EMPLOYEES).version() != before:
        raise AssertionError("a failed refine must leave silver unchanged")
    return wh.log.read()


def refine_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Restart: refine, in stamp order, every hire batch newer than the last successful refine."""
    wh = _hire_refine_warehouse(spark, folder)
    load_log(spark, folder, wh)
    refine_pending(spark, wh, HIRED_EMPLOYEES.name, HIRE_REFINE, one_pass=False)
    return wh.silver(HIRED_EMPLOYEES).read()


def refine_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Restart in one pass: every hire batch after the last successful refine applied with one upsert.

    Leaves the same table as :func:`refine_resume` and logs one row per batch
    with the same counts, but rewrites silver once instead of once per batch.
    """
    wh = _hire_refine_warehouse(spark, folder)
    load_log(spark, folder, wh)
    refine_pending(spark, wh, HIRED_EMPLOYEES.name, HIRE_REFINE, one_pass=True)
    return wh.silver(HIRED_EMPLOYEES).read()


def _replayed(spark: SparkSession, folder: str, feed: Feed, one_pass: bool) -> DataFrame:
    """Every raw batch of ``feed`` refined, in stamp order, into an empty silver table by the refine job."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, feed)
    refine_pending(spark, wh, feed.name, f"refine_{feed.name}", one_pass=one_pass)
    return wh.silver(feed).read()


def replay_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The typed hires table rebuilt from nothing by refining every raw batch in stamp order.

    Runs the one-pass catch-up refine: the run log gets one row per batch, so a
    stopped replay restarts after the last applied batch and never applies one twice.
    """
    return _replayed(spark, folder, HIRED_EMPLOYEES, one_pass=True)


def refine_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The typed departments table after the refine job ran once per raw delivery, from an empty table."""
    return _replayed(spark, folder, DEPARTMENTS, one_pass=False)


def refine_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed jobs table after the refine job ran once per raw delivery, from an empty table."""
    return _replayed(spark, folder, JOBS, one_pass=False)


def refine_feeds_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log rows of three jobs that rebuild the typed tables at the same time, each all batches of its feed."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, *FEEDS.values())
    load_log(spark, folder, wh)
    began = utc_now()
    refine_side_by_side(spark, wh, list(FEEDS), one_pass=True)
    return wh.log.read().where(F.col("start_date") >= F.lit(began))


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The typed hires that vanish or get other values back when the second-newest raw batch is withdrawn."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    refine_pending(spark, wh, HIRED_EMPLOYEES.name, HIRE_REFINE, one_pass=True)
    stamps = wh.bronze(HIRED_EMPLOYEES).batches()
    changes = withdraw(spark, wh, HIRED_EMPLOYEES.name, stamps[-2] if len(stamps) > 1 else None)
    return changes.select(F.col("id").cast("int"), "action", *HIRED_EMPLOYEES.value_columns)


def approx_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: about how many raw ids the typed table lacks, and typed ids the raw history, from a sketch of each batch."""
    wh = _publish_warehouse(spark, folder)
    load_bronze(spark, folder, wh, JOBS, DEPARTMENTS, HIRED_EMPLOYEES)
    return missing_key_estimates(wh, [JOBS, DEPARTMENTS, HIRED_EMPLOYEES])


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hire rows whose ids do not cast, written to the quarantine table beside silver and read back."""
    wh = warehouse(spark, folder)
    wh.rejects(HIRED_EMPLOYEES).append(
        conform_rejects(raw(spark, folder, HIRED_EMPLOYEES), list(HIRED_EMPLOYEES.int_columns))
    )
    return wh.rejects(HIRED_EMPLOYEES).read().select(*HIRED_EMPLOYEES.raw_columns, "process_date", "bad_columns")


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def ingest_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restart for ingest: deliveries landed after each feed's last successful ingest, appended in order."""
    wh = warehouse(spark, folder)
    load_log(spark, folder, wh)
    lines = _landed(spark, folder)
    out = None
    for name in FEEDS:
        part = ingest_landed(spark, wh, lines, name)
        out = part if out is None else out.unionByName(part)
    return out


def _ingest_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    wh = warehouse(spark, folder)
    ingest_landed(spark, wh, _landed(spark, folder), feed.name)
    return wh.bronze(feed).read()


def ingest_hires_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest of the hired_employees feed: each landed delivery appended to bronze as one batch."""
    return _ingest_feed(spark, folder, HIRED_EMPLOYEES)


def ingest_departments_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest of the departments feed: each landed delivery appended to bronze as one batch."""
    return _ingest_feed(spark, folder, DEPARTMENTS)


def ingest_jobs_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest of the jobs feed: each landed delivery appended to bronze as one batch."""
    return _ingest_feed(spark, folder, JOBS)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that the ingest of all feeds padded or cut, kept whole for review."""
    wh = warehouse(spark, folder)
    for name in FEEDS:
        ingest_landed(spark, wh, _landed(spark, folder), name)
    return wh.malformed.read()


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Landed hire files parsed, stamped and appended to the existing raw hire history."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    ingest_landed(spark, wh, _landed(spark, folder), HIRED_EMPLOYEES.name)
    return wh.bronze(HIRED_EMPLOYEES).read()


def gold_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The hires-by-quarter report written twice, each write replacing all content."""
    wh = warehouse(spark, folder)
    report = hires_by_quarter(spark, folder)
    wh.quarter_report.overwrite(report)
    wh.quarter_report.overwrite(report)
    return wh.quarter_report.read()


def _publish_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    wh = warehouse(spark, folder)
    load_silver_hires(spark, folder, wh)
    load_dimensions(spark, folder, wh)
    return wh


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish job: both gold reports rebuilt and overwritten; returns its run-log row."""
    wh = _publish_warehouse(spark, folder)
    publish(spark, wh, "publish_gold")
    return wh.log.read()


def _store_duplicate_check(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    pairs = [(HIRED_EMPLOYEES.name, HIRED_EMPLOYEES, None, current_hires(spark, folder))]
    metrics = duplicate_key_metrics(pairs).select(
        F.lit("hir_count").alias("metric"), F.col("duplicated_keys").alias("value"), "passed"
    )
    wh.qc.append(verdict(metrics, check.DUPLICATES, check.ALL_SILVER))


def qc_report(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate-id check of current hires stored as one QC verdict row."""
    wh = warehouse(spark, folder)
    _store_duplicate_check(spark, folder, wh)
    return wh.qc.read()


def set_up_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set-up of a warehouse in use: all ten tables exist by name and keep their rows; quality results are emptied.

    Returns each table's layer, name, columns and rows, read by name.
    """
    wh = _hire_refine_warehouse(spark, folder)
    load_log(spark, folder, wh)
    _store_duplicate_check(spark, folder, wh)
    wh.provision()
    found = []
    for name in wh.register(f"hr_{uuid.uuid4().hex[:12]}"):
        table, (database, short) = spark.table(name), name.split(".")
        found.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(database.rsplit("_", 1)[1]).alias("layer"), F.lit(short).alias("table_name"),
            F.array(*map(F.lit, table.columns)).alias("columns"), "rows",
        ))
    return reduce(DataFrame.unionByName, found)


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Quality job over bronze and silver: three verdict rows appended to the QC table."""
    wh = _publish_warehouse(spark, folder)
    load_bronze(spark, folder, wh, JOBS, DEPARTMENTS, HIRED_EMPLOYEES)
    check.run_quality_suite(spark, wh)
    return wh.qc.read()


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Set-up, ingest, refine, publish and quality suite in order; returns the run log afterwards.

    The warehouse starts from the given raw history, current hires and run
    log; dimension tables hold what their last logged refine left.
    """
    wh = warehouse(spark, folder)
    log = load_log(spark, folder, wh)
    load_bronze(spark, folder, wh, JOBS, DEPARTMENTS, HIRED_EMPLOYEES)
    load_silver_hires(spark, folder, wh)
    load_dimensions(spark, folder, wh, log)
    from stratum.plans.nightly import nightly

    nightly(spark, wh, _landed(spark, folder))
    return wh.log.read()


# Reference SQL for the job queries whose output is fixed by their inputs.

REFINE_HIRES_SQL = _upsert_sql(_NEWEST_SURVIVORS, ["id"])

GOLD_OVERWRITE_SQL = HIRES_BY_QUARTER_SQL

_RESTART = ("(SELECT max(start_date) FROM task_log WHERE task_name = 'refine_hired_employees' "
            "AND status = 'Success')")
_PENDING = f"(SELECT * FROM raw_hires WHERE {_RESTART} IS NULL OR process_date > {_RESTART})"
_ID = int_sql("id")
REFINE_RESUME_SQL = f"""
WITH keyed AS {hire_survivors_sql(_PENDING, _ID, ["process_date"] + _RAW_ORDER, f"{_ID} IS NOT NULL")},
nulls AS {hire_survivors_sql(_PENDING, "process_date", _RAW_ORDER, f"{_ID} IS NULL")},
src AS (SELECT id, name, datetime, department_id, job_id FROM keyed)
SELECT CAST(s.id AS BIGINT) AS id, s.name, s.datetime, s.department_id, s.job_id
FROM current_hires t JOIN src s ON t.id = s.id
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM current_hires t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.id = t.id)
UNION ALL
SELECT CAST(s.id AS BIGINT), s.name, s.datetime, s.department_id, s.job_id FROM src s
WHERE NOT EXISTS (SELECT 1 FROM current_hires t WHERE t.id = s.id)
UNION ALL
SELECT CAST(NULL AS BIGINT), name, datetime, department_id, job_id FROM nulls
"""

INGEST_PENDING_FILES_SQL = """
SELECT l.feed, l.file_name, l.landed_at AS process_date, count(DISTINCT l.line_no) AS rows
FROM landed_lines l
WHERE l.text <> '' AND (
  (SELECT max(start_date) FROM task_log t WHERE t.task_name = 'ingest_' || l.feed AND t.status = 'Success') IS NULL
  OR l.landed_at > (SELECT max(start_date) FROM task_log t WHERE t.task_name = 'ingest_' || l.feed AND t.status = 'Success'))
GROUP BY l.feed, l.file_name, l.landed_at
"""

REFINE_CATCH_UP_SQL = REFINE_RESUME_SQL

REPLAY_ALL_BATCHES_SQL = refine_queries.REPLAY_ALL_BATCHES_SQL
REFINE_DEPARTMENTS_SQL = refine_queries.REFINE_DEPARTMENTS_SQL
REFINE_JOBS_SQL = refine_queries.REFINE_JOBS_SQL
CAST_REJECTS_SQL = refine_queries.CAST_REJECTS_SQL
MALFORMED_LINES_SQL = ingest_queries.MALFORMED_LINES_SQL

_STAMPS = "(SELECT DISTINCT process_date FROM raw_hires)"
_FAULTY = f"(SELECT process_date FROM {_STAMPS} ORDER BY process_date DESC LIMIT 1 OFFSET 1)"
_NEWEST = f"{_ID} IS NOT NULL"
WITHDRAW_BATCH_SQL = f"""
WITH before AS {hire_survivors_sql("raw_hires", _ID, ["process_date"] + _RAW_ORDER, _NEWEST)},
after AS {hire_survivors_sql("raw_hires", _ID, ["process_date"] + _RAW_ORDER, f"{_NEWEST} AND process_date <> {_FAULTY}")}
SELECT b.id, CASE WHEN a.id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       a.name, a.datetime, a.department_id, a.job_id
FROM before b LEFT JOIN after a ON a.id = b.id
WHERE (SELECT count(*) FROM {_STAMPS}) > 1
  AND (a.id IS NULL OR (a.name, a.datetime, a.department_id, a.job_id) IS DISTINCT FROM (b.name, b.datetime, b.department_id, b.job_id))
"""
