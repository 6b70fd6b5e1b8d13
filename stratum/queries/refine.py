"""Refine-side queries: newest batch, conformance, deduplication and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from stratum.functions.parsing import to_int
from stratum.functions.sql import hire_survivors_sql, int_sql, refined_dimension_sql
from stratum.operators.batches import latest_batch as newest_batch
from stratum.operators.conform import conform
from stratum.operators.dedupe import keep_greatest, last_record_per_key as newest_per_key
from stratum.operators.merge import (
    DEFAULT_BROADCAST_MAX_ROWS,
    broadcastable,
    merge_actions,
    merge_counts,
    row_bytes,
    upsert,
)
from stratum.operators.refine import batch_survivors, collapse_batches, dedupe_batch, version_history
from stratum.queries.hr import current_hires, raw, raw_hires

RAW = HIRED_EMPLOYEES.raw_columns
_ID = int_sql("id")
_RAW_ORDER = ["id", "name", "datetime", "department_id", "job_id"]
_NEWEST_STAMP = "process_date = (SELECT max(process_date) FROM raw_hires)"


def batch_plan(batch: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> str:
    """Merge plan for a source deduplicated from ``batch``: broadcast when the raw batch,
    an upper bound of the source, is within the row and byte bounds."""
    rows, size = batch.agg(F.count(F.lit(1)), row_bytes(batch)).first()
    return "broadcast" if broadcastable(rows, size, max_rows) else "shuffle"


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest raw hire batch (table-wide greatest stamp), duplicates kept."""
    return newest_batch(raw_hires(spark, folder))


LATEST_BATCH_SQL = f"SELECT * FROM raw_hires WHERE {_NEWEST_STAMP}"


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw hire row projected on the typed schema and cast; bad values become NULL."""
    return conform(raw_hires(spark, folder), HIRED_EMPLOYEES.schema)


CONFORM_TO_SCHEMA_SQL = f"""
SELECT {_ID} AS id, name, datetime, {int_sql("department_id")} AS department_id,
       {int_sql("job_id")} AS job_id FROM raw_hires
"""


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per cast id of the newest raw hire batch."""
    return dedupe_batch(newest_batch(raw_hires(spark, folder)), HIRED_EMPLOYEES)


_NEWEST_SURVIVORS = hire_survivors_sql("raw_hires", _ID, _RAW_ORDER, _NEWEST_STAMP)
DEDUPE_BY_KEY_SQL = f"SELECT id, name, datetime, department_id, job_id FROM {_NEWEST_SURVIVORS}"


def last_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest raw record per raw id text over the whole hire history."""
    return newest_per_key(raw_hires(spark, folder), ["id"], ["process_date", "name", "datetime", "department_id", "job_id"])


LAST_RECORD_PER_KEY_SQL = """
SELECT id, name, datetime, department_id, job_id, process_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY process_date DESC, name DESC NULLS LAST,
    datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) AS rn
  FROM raw_hires) WHERE rn = 1
"""


def _upsert_sql(source: str, keys: list[str]) -> str:
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols = "id, name, datetime, department_id, job_id"
    s_cols = "CAST(s.id AS BIGINT) AS id, s.name, s.datetime, s.department_id, s.job_id"
    return f"""
WITH src AS {source}
SELECT {s_cols} FROM current_hires t JOIN src s ON {on}
UNION ALL
SELECT {cols} FROM current_hires t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE {on})
UNION ALL
SELECT {s_cols} FROM src s WHERE NOT EXISTS (SELECT 1 FROM current_hires t WHERE {on})
"""


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw hire history, newest batch winning per cast id, upserted into current hires."""
    r = raw_hires(spark, folder)
    source = conform(
        keep_greatest(r, [to_int("id").alias("_key")], ["process_date"] + RAW), HIRED_EMPLOYEES.schema
    )
    return upsert(current_hires(spark, folder), source, ["id"], "shuffle")


MERGE_UPSERT_SQL = _upsert_sql(hire_survivors_sql("raw_hires", _ID, ["process_date"] + _RAW_ORDER), ["id"])


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, updated, inserted and affected rows of the newest batch's upsert."""
    batch = newest_batch(raw_hires(spark, folder))
    actions = merge_actions(
        current_hires(spark, folder), dedupe_batch(batch, HIRED_EMPLOYEES), ["id"], batch_plan(batch)
    )
    source_rows = batch.agg(F.count(F.lit(1))).scalar()
    return merge_counts(actions).select(
        source_rows.alias("source_rows"), "updated", "inserted", "affected"
    )


MERGE_METRICS_SQL = f"""
WITH src AS {_NEWEST_SURVIVORS},
u AS (SELECT count(*) AS n FROM current_hires t JOIN src s ON t.id = s.id),
i AS (SELECT count(*) AS n FROM src s WHERE NOT EXISTS (SELECT 1 FROM current_hires t WHERE t.id = s.id))
SELECT (SELECT count(*) FROM raw_hires WHERE {_NEWEST_STAMP}) AS source_rows,
       u.n AS updated, i.n AS inserted, u.n + i.n AS affected FROM u, i
"""


def merge_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest hire batch upserted into current hires on (id, job_id)."""
    batch = newest_batch(raw_hires(spark, folder))
    source = dedupe_batch(batch, HIRED_EMPLOYEES, keys=["id", "job_id"])
    return upsert(current_hires(spark, folder), source, ["id", "job_id"], batch_plan(batch))


MERGE_COMPOSITE_KEY_SQL = _upsert_sql(
    hire_survivors_sql("raw_hires", f"{_ID}, {int_sql('job_id')}", _RAW_ORDER, _NEWEST_STAMP), ["id", "job_id"]
)


def replay_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The typed hires table rebuilt from nothing by refining every raw batch in stamp order."""
    return collapse_batches(raw_hires(spark, folder), HIRED_EMPLOYEES)


REPLAY_ALL_BATCHES_SQL = f"""
SELECT id, name, datetime, department_id, job_id FROM
  {hire_survivors_sql("raw_hires", _ID, ["process_date"] + _RAW_ORDER, f"{_ID} IS NOT NULL")}
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM
  {hire_survivors_sql("raw_hires", "process_date", _RAW_ORDER, f"{_ID} IS NULL")}
"""


def refine_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The typed departments table left by refining each raw delivery in stamp order."""
    return collapse_batches(raw(spark, folder, DEPARTMENTS), DEPARTMENTS)


REFINE_DEPARTMENTS_SQL = "SELECT * FROM " + refined_dimension_sql("raw_departments", "department", False)


def refine_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed jobs table left by refining each raw delivery in stamp order."""
    return collapse_batches(raw(spark, folder, JOBS), JOBS)


REFINE_JOBS_SQL = "SELECT * FROM " + refined_dimension_sql("raw_jobs", "jobs", False)


def batch_delta_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw hire batch: rows, NULL-key rows, keys, and new, changed and unchanged keys.

    Batches are taken in stamp order; a key is changed when its survivor
    differs from the survivor of the newest earlier batch holding it.
    """
    # Each survivor carries the number of rows it stands for, so the history is read once.
    survivors = batch_survivors(raw_hires(spark, folder), HIRED_EMPLOYEES, null_keys=True, count_as="_rows")
    values = F.struct("name", "datetime", "department_id", "job_id")
    w = Window.partitionBy("id").orderBy("process_date")
    keyed, first = F.col("id").isNotNull(), F.lag("process_date").over(w).isNull()
    flagged = survivors.select(
        "process_date",
        "_rows",
        keyed.alias("_keyed"),
        (keyed & first).alias("_new"),
        (keyed & ~first & ~F.lag(values).over(w).eqNullSafe(values)).alias("_changed"),
    )
    return (
        flagged.groupBy("process_date")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum(F.when(F.col("_keyed"), 0).otherwise(F.col("_rows"))).alias("null_key_rows"),
            F.count_if("_keyed").alias("keys"),
            F.count_if("_new").alias("new_keys"),
            F.count_if("_changed").alias("changed_keys"),
        )
        .withColumn("unchanged_keys", F.col("keys") - F.col("new_keys") - F.col("changed_keys"))
    )


_SURVIVORS_PER_BATCH = hire_survivors_sql("raw_hires", f"{_ID}, process_date", _RAW_ORDER, f"{_ID} IS NOT NULL")
BATCH_DELTA_SUMMARY_SQL = f"""
WITH s AS (
  SELECT *, lag(process_date) OVER w AS prev_stamp,
         lag(name) OVER w AS p_name, lag(datetime) OVER w AS p_dt,
         lag(department_id) OVER w AS p_dep, lag(job_id) OVER w AS p_job
  FROM {_SURVIVORS_PER_BATCH}
  WINDOW w AS (PARTITION BY id ORDER BY process_date)),
d AS (
  SELECT process_date, count(*) AS keys,
         count(*) FILTER (WHERE prev_stamp IS NULL) AS new_keys,
         count(*) FILTER (WHERE prev_stamp IS NOT NULL AND (
            name IS DISTINCT FROM p_name OR datetime IS DISTINCT FROM p_dt OR
            department_id IS DISTINCT FROM p_dep OR job_id IS DISTINCT FROM p_job)) AS changed_keys
  FROM s GROUP BY process_date),
b AS (
  SELECT process_date, count(*) AS rows, count(*) FILTER (WHERE {_ID} IS NULL) AS null_key_rows
  FROM raw_hires GROUP BY process_date)
SELECT b.process_date, b.rows, b.null_key_rows,
       CAST(coalesce(d.keys, 0) AS BIGINT) AS keys, CAST(coalesce(d.new_keys, 0) AS BIGINT) AS new_keys,
       CAST(coalesce(d.changed_keys, 0) AS BIGINT) AS changed_keys,
       CAST(coalesce(d.keys, 0) - coalesce(d.new_keys, 0) - coalesce(d.changed_keys, 0) AS BIGINT) AS unchanged_keys
FROM b LEFT JOIN d USING (process_date)
"""


def hire_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each hire, which upserts overwrite, and the time span in which it was current."""
    return version_history(raw_hires(spark, folder), HIRED_EMPLOYEES)


def key_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw id text: rows, batches, distinct versions, first and last batch seen."""
    r = raw_hires(spark, folder).where(F.col("id").isNotNull())
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("process_date").alias("batches"),
        F.countDistinct(F.struct("name", "datetime", "department_id", "job_id")).alias("versions"),
        F.min("process_date").alias("first_seen"),
        F.max("process_date").alias("last_seen"),
    )


KEY_CHANGE_HISTORY_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT process_date) AS batches,
       count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
       min(process_date) AS first_seen, max(process_date) AS last_seen
FROM raw_hires WHERE id IS NOT NULL GROUP BY id
"""


def cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hire rows whose id, department id or job id is text that is not a whole number."""
    r = raw_hires(spark, folder)
    bad = {c: F.col(c).isNotNull() & to_int(c).isNull() for c in ("id", "department_id", "job_id")}
    return r.where(bad["id"] | bad["department_id"] | bad["job_id"]).select(
        *r.columns,
        F.concat_ws(",", *[F.when(b, F.lit(c)) for c, b in bad.items()]).alias("bad_columns"),
    )


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {int_sql(c)} IS NULL)"


CAST_REJECTS_SQL = f"""
SELECT *, concat_ws(',', CASE WHEN {_bad("id")} THEN 'id' END,
                         CASE WHEN {_bad("department_id")} THEN 'department_id' END,
                         CASE WHEN {_bad("job_id")} THEN 'job_id' END) AS bad_columns
FROM raw_hires WHERE {_bad("id")} OR {_bad("department_id")} OR {_bad("job_id")}
"""
