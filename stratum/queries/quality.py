"""Quality checks of the typed tables against their raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, Feed
from stratum.functions.parsing import to_int
from stratum.functions.sql import int_sql, refined_dimension_sql
from stratum.operators.dedupe import keep_greatest
from stratum.operators import quality as q
from stratum.operators.quality import duplicate_key_metrics, null_parity_metrics, reconcile_metrics
from stratum.queries.hr import current_hires, raw, refined_departments, refined_jobs

_SILVER_JOBS = refined_dimension_sql("raw_jobs", "jobs", False)
_SILVER_DEPTS = refined_dimension_sql("raw_departments", "department", False)
_PAIRS_SQL = (("jobs", "raw_jobs", _SILVER_JOBS), ("departments", "raw_departments", _SILVER_DEPTS),
              ("hired_employees", "raw_hires", "current_hires"))


def silver_pairs(spark: SparkSession, folder: str) -> list[tuple[str, Feed, DataFrame, DataFrame]]:
    """(name, feed, raw history, typed table) of the three feeds."""
    return [
        ("jobs", JOBS, raw(spark, folder, JOBS), refined_jobs(spark, folder)),
        ("departments", DEPARTMENTS, raw(spark, folder, DEPARTMENTS), refined_departments(spark, folder)),
        ("hired_employees", HIRED_EMPLOYEES, raw(spark, folder, HIRED_EMPLOYEES), current_hires(spark, folder)),
    ]


def qc_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness check of the typed tables: ids occurring more than once in each."""
    return q.with_all_passed(duplicate_key_metrics(silver_pairs(spark, folder)))


QC_DUPLICATE_KEYS_SQL = "SELECT *, bool_and(passed) OVER () AS all_passed FROM (" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicated_keys, "
    f"count(*) FILTER (WHERE c > 1) = 0 AS passed FROM (SELECT id, count(*) AS c FROM {s} GROUP BY id)"
    for n, _, s in _PAIRS_SQL
) + ")"


def qc_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw keys of each feed's whole history against its typed table's rows."""
    return q.with_all_passed(reconcile_metrics(silver_pairs(spark, folder)))


QC_COUNT_RECONCILE_SQL = "SELECT *, bool_and(passed) OVER () AS all_passed FROM (" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, b.k AS bronze_keys, s.c AS silver_rows, b.k = s.c AS passed FROM "
    f"(SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS k FROM {r}) b, "
    f"(SELECT count(*) AS c FROM {s}) s"
    for n, r, s in _PAIRS_SQL
) + ")"


def qc_null_parity(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per typed column against the newest raw record per key."""
    return q.with_all_passed(null_parity_metrics(silver_pairs(spark, folder)))


def _parity_sql(name: str, raw_table: str, silver: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != "id")
    reduced = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY process_date DESC, {order}) "
               f"AS rn FROM {raw_table}) WHERE rn = 1)")
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
        f"(SELECT count(*) FROM {reduced} WHERE {c} IS NULL) AS bronze_nulls, "
        f"(SELECT count(*) FROM {silver} x WHERE x.{c} IS NULL) AS silver_nulls"
        for c in cols
    )


QC_NULL_PARITY_SQL = "SELECT *, bronze_nulls = silver_nulls AS passed, bool_and(bronze_nulls = silver_nulls) OVER () AS all_passed FROM (" + " UNION ALL ".join(
    [_parity_sql("jobs", "raw_jobs", _SILVER_JOBS, JOBS.raw_columns),
     _parity_sql("departments", "raw_departments", _SILVER_DEPTS, DEPARTMENTS.raw_columns),
     _parity_sql("hired_employees", "raw_hires", "current_hires", HIRED_EMPLOYEES.raw_columns)]
) + ")"


def silver_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hires whose values differ from what refining the raw history gives their id.

    For every non-NULL id held by both current hires and the raw history, the
    typed row is compared (NULL equal to NULL) with the survivor of the newest
    raw batch holding the id. One row per differing typed row: id, the
    differing columns joined by ',', and the stamp of that newest batch. Lost
    batches (two ingests before one refine) and refines applied out of order
    show up here.
    """
    feed = HIRED_EMPLOYEES
    r = raw(spark, folder, feed)
    newest = keep_greatest(r, [to_int("id").alias("_key")], ["process_date"] + feed.raw_columns).where(
        F.col("_key").isNotNull()
    )
    expected = newest.select(
        F.col("_key").cast("bigint").alias("id"), "process_date",
        *[F.col(c).alias(f"_r_{c}") for c in ("name", "datetime")],
        *[to_int(c).alias(f"_r_{c}") for c in ("department_id", "job_id")],
    )
    compared = current_hires(spark, folder).join(expected, "id")
    cols = ["name", "datetime", "department_id", "job_id"]
    differs = {c: ~F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols}
    any_diff = differs["name"] | differs["datetime"] | differs["department_id"] | differs["job_id"]
    return compared.where(any_diff).select(
        "id", F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in differs.items()]).alias("drift_columns"),
        F.col("process_date").alias("newest_batch"),
    )


SILVER_DRIFT_SQL = f"""
WITH r AS (
  SELECT *, {int_sql("id")} AS k, row_number() OVER (PARTITION BY {int_sql("id")}
    ORDER BY process_date DESC, id DESC NULLS LAST, name DESC NULLS LAST, datetime DESC NULLS LAST,
             department_id DESC NULLS LAST, job_id DESC NULLS LAST) AS rn
  FROM raw_hires),
e AS (SELECT CAST(k AS BIGINT) AS id, process_date, name AS r_name, datetime AS r_datetime,
             {int_sql("department_id")} AS r_department_id, {int_sql("job_id")} AS r_job_id
      FROM r WHERE rn = 1 AND k IS NOT NULL)
SELECT t.id, concat_ws(',',
    CASE WHEN t.name IS DISTINCT FROM e.r_name THEN 'name' END,
    CASE WHEN t.datetime IS DISTINCT FROM e.r_datetime THEN 'datetime' END,
    CASE WHEN t.department_id IS DISTINCT FROM e.r_department_id THEN 'department_id' END,
    CASE WHEN t.job_id IS DISTINCT FROM e.r_job_id THEN 'job_id' END) AS drift_columns,
  e.process_date AS newest_batch
FROM current_hires t JOIN e ON t.id = e.id
WHERE t.name IS DISTINCT FROM e.r_name OR t.datetime IS DISTINCT FROM e.r_datetime
   OR t.department_id IS DISTINCT FROM e.r_department_id OR t.job_id IS DISTINCT FROM e.r_job_id
"""
