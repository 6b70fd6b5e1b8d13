"""Gold reports and report-side checks over the typed hires table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from stratum.functions.parsing import to_date
from stratum.functions.sql import date_sql, hire_survivors_sql, int_sql, refined_dimension_sql
from stratum.operators import reports as ops
from stratum.operators.lookups import with_name_on
from stratum.operators.refine import batch_survivors
from stratum.queries.hr import (
    current_hires,
    departments_by_id,
    jobs_by_id,
    known,
    raw,
    raw_hires,
    refined_departments,
    refined_jobs,
)

REPORT_YEAR = 2021

_DEPTS = refined_dimension_sql("raw_departments", "department")
_JOBS = refined_dimension_sql("raw_jobs", "jobs")
_HIRE_DATE = date_sql("h.datetime")


def hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """2021 hires per quarter for each (department name, job title) pair."""
    return ops.counts_by_quarter(
        current_hires(spark, folder), jobs_by_id(spark, folder), departments_by_id(spark, folder),
        year=REPORT_YEAR,
    ).orderBy("department", "jobs")


HIRES_BY_QUARTER_SQL = f"""
SELECT d.department, j.jobs,
  CAST(count(*) FILTER (WHERE quarter(hd) = 1) AS BIGINT) AS Q1,
  CAST(count(*) FILTER (WHERE quarter(hd) = 2) AS BIGINT) AS Q2,
  CAST(count(*) FILTER (WHERE quarter(hd) = 3) AS BIGINT) AS Q3,
  CAST(count(*) FILTER (WHERE quarter(hd) = 4) AS BIGINT) AS Q4
FROM (SELECT h.*, {_HIRE_DATE} AS hd FROM current_hires h WHERE h.job_id IS NOT NULL) h
JOIN {_JOBS} j ON h.job_id = j.id
JOIN {_DEPTS} d ON h.department_id = d.id
WHERE year(hd) = {REPORT_YEAR}
GROUP BY d.department, j.jobs
"""


def hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per quarter for every hire year, by department name and job title."""
    return ops.counts_by_quarter(
        current_hires(spark, folder), jobs_by_id(spark, folder), departments_by_id(spark, folder),
        year=None,
    ).select(F.col("hire_year").cast("int").alias("hire_year"), "department", "jobs", *ops.QUARTERS)


HIRES_BY_QUARTER_ALL_YEARS_SQL = f"""
SELECT CAST(year(hd) AS INTEGER) AS hire_year, d.department, j.jobs,
  CAST(count(*) FILTER (WHERE quarter(hd) = 1) AS BIGINT) AS Q1,
  CAST(count(*) FILTER (WHERE quarter(hd) = 2) AS BIGINT) AS Q2,
  CAST(count(*) FILTER (WHERE quarter(hd) = 3) AS BIGINT) AS Q3,
  CAST(count(*) FILTER (WHERE quarter(hd) = 4) AS BIGINT) AS Q4
FROM (SELECT h.*, {_HIRE_DATE} AS hd FROM current_hires h WHERE h.job_id IS NOT NULL) h
JOIN {_JOBS} j ON h.job_id = j.id
JOIN {_DEPTS} d ON h.department_id = d.id
WHERE hd IS NOT NULL
GROUP BY 1, d.department, j.jobs
"""


def hires_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Hires with their job title, department name and hire quarter.

    Hires whose job id is NULL, or whose job or department id is unknown,
    drop out; repeated hire rows stay.
    """
    h = current_hires(spark, folder).where(F.col("job_id").isNotNull())
    jobs = jobs_by_id(spark, folder).select(F.col("id").alias("_jid"), "jobs")
    depts = departments_by_id(spark, folder).select(F.col("id").alias("_did"), "department")
    return (
        h.join(jobs, h.job_id == jobs._jid)
        .join(depts, h.department_id == depts._did)
        .select(
            "id", "name", "datetime", "department_id", "job_id", "department", "jobs",
            F.quarter(to_date("datetime")).cast("int").alias("quarter"),
        )
    )


HIRES_ENRICHED_SQL = f"""
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id, d.department, j.jobs,
       CAST(quarter({_HIRE_DATE}) AS INTEGER) AS quarter
FROM current_hires h
JOIN {_JOBS} j ON h.job_id = j.id
JOIN {_DEPTS} d ON h.department_id = d.id
WHERE h.job_id IS NOT NULL
"""


def department_hire_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-years hires with a job id per known department id, with its name."""
    return ops.hires_per_group(current_hires(spark, folder), departments_by_id(spark, folder))


DEPARTMENT_HIRE_COUNTS_SQL = f"""
SELECT d.id, d.department, count(*) AS hired
FROM current_hires h JOIN {_DEPTS} d ON h.department_id = d.id
WHERE h.job_id IS NOT NULL
GROUP BY d.id, d.department
"""


def mean_hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of 2021 hires per department id: the above-the-mean threshold."""
    return ops.mean_group_size(current_hires(spark, folder), REPORT_YEAR)


_MEAN_SQL = f"""
SELECT avg(n) AS mean FROM (
  SELECT h.department_id, count(*) AS n FROM current_hires h
  WHERE h.job_id IS NOT NULL AND year({_HIRE_DATE}) = {REPORT_YEAR}
  GROUP BY h.department_id)
"""
MEAN_HIRES_PER_DEPARTMENT_SQL = f"SELECT CAST(mean AS DOUBLE) AS mean FROM ({_MEAN_SQL})"


def departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Departments whose all-years hires exceed the 2021 mean hires per department."""
    return ops.above_mean(
        current_hires(spark, folder), departments_by_id(spark, folder), REPORT_YEAR, "all_years"
    )


DEPARTMENTS_ABOVE_MEAN_SQL = f"""
SELECT c.id, c.department, c.hired FROM ({DEPARTMENT_HIRE_COUNTS_SQL}) c
WHERE c.hired > ({_MEAN_SQL})
ORDER BY c.hired DESC, c.id
"""


def departments_above_mean_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Departments whose 2021 hires exceed the 2021 mean hires per department."""
    return ops.above_mean(
        current_hires(spark, folder), departments_by_id(spark, folder), REPORT_YEAR, "year"
    )


DEPARTMENTS_ABOVE_MEAN_IN_YEAR_SQL = f"""
SELECT d.id, d.department, count(*) AS hired
FROM current_hires h JOIN {_DEPTS} d ON h.department_id = d.id
WHERE h.job_id IS NOT NULL AND year({_HIRE_DATE}) = {REPORT_YEAR}
GROUP BY d.id, d.department
HAVING count(*) > ({_MEAN_SQL})
"""


def hires_per_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hires per (department id, hire year); NULL id and NULL year are groups."""
    h = current_hires(spark, folder)
    return h.groupBy(
        "department_id", F.year(to_date("datetime")).cast("int").alias("hire_year")
    ).agg(F.count(F.lit(1)).alias("hires"))


HIRES_PER_DEPARTMENT_YEAR_SQL = f"""
SELECT h.department_id, CAST(year({_HIRE_DATE}) AS INTEGER) AS hire_year, count(*) AS hires
FROM current_hires h GROUP BY 1, 2
"""


def undated_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hires whose hire time is not a readable date; year reports skip them."""
    h = current_hires(spark, folder)
    return h.where(to_date("datetime").isNull()).select(
        "id", "datetime",
        F.when(F.col("datetime").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


UNDATED_HIRES_SQL = f"""
SELECT h.id, h.datetime, CASE WHEN h.datetime IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM current_hires h WHERE {_HIRE_DATE} IS NULL
"""


def orphan_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hires whose department id or job id points to no known dimension row."""
    h = current_hires(spark, folder)
    dept_ids = departments_by_id(spark, folder).select(F.col("id").alias("_d"), F.lit(True).alias("_dk"))
    job_ids = jobs_by_id(spark, folder).select(F.col("id").alias("_j"), F.lit(True).alias("_jk"))
    j = h.join(dept_ids, h.department_id == dept_ids._d, "left").join(job_ids, h.job_id == job_ids._j, "left")
    unknown_dept = F.col("department_id").isNotNull() & F.col("_dk").isNull()
    unknown_job = F.col("job_id").isNotNull() & F.col("_jk").isNull()
    return j.where(unknown_dept | unknown_job).select(
        "id", "department_id", "job_id",
        unknown_dept.alias("unknown_department"), unknown_job.alias("unknown_job"),
    )


ORPHAN_HIRES_SQL = f"""
SELECT h.id, h.department_id, h.job_id,
  (h.department_id IS NOT NULL AND d.id IS NULL) AS unknown_department,
  (h.job_id IS NOT NULL AND j.id IS NULL) AS unknown_job
FROM current_hires h
LEFT JOIN {_DEPTS} d ON h.department_id = d.id
LEFT JOIN {_JOBS} j ON h.job_id = j.id
WHERE (h.department_id IS NOT NULL AND d.id IS NULL) OR (h.job_id IS NOT NULL AND j.id IS NULL)
"""


def department_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension names held by two or more ids; the quarter report merges them."""

    def collisions(dim: DataFrame, feed: str, name_col: str) -> DataFrame:
        return (
            known(dim)
            .where(F.col(name_col).isNotNull())
            .groupBy(F.col(name_col).alias("name"))
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .withColumn("id_count", F.size("ids").cast("bigint"))
            .where(F.col("id_count") >= 2)
            .select(F.lit(feed).alias("feed"), "name", "ids", "id_count")
        )

    return collisions(refined_departments(spark, folder), "departments", "department").unionByName(
        collisions(refined_jobs(spark, folder), "jobs", "jobs")
    )


DEPARTMENT_NAME_COLLISIONS_SQL = f"""
SELECT 'departments' AS feed, department AS name, list_sort(list(DISTINCT id)) AS ids,
       CAST(count(DISTINCT id) AS BIGINT) AS id_count
FROM {_DEPTS} WHERE department IS NOT NULL GROUP BY department HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'jobs', jobs, list_sort(list(DISTINCT id)), CAST(count(DISTINCT id) AS BIGINT)
FROM {_JOBS} WHERE jobs IS NOT NULL GROUP BY jobs HAVING count(DISTINCT id) >= 2
"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hire date, year and quarter of every distinct hire-time text of the raw history."""
    d = raw_hires(spark, folder).select("datetime").where(F.col("datetime").isNotNull()).distinct()
    hd = to_date("datetime")
    return d.select(
        "datetime", hd.alias("hire_date"),
        F.year(hd).cast("int").alias("hire_year"), F.quarter(hd).cast("int").alias("hire_quarter"),
    )


DATE_PARTS_SQL = f"""
SELECT datetime, hd AS hire_date, CAST(year(hd) AS INTEGER) AS hire_year,
       CAST(quarter(hd) AS INTEGER) AS hire_quarter
FROM (SELECT DISTINCT h.datetime, {_HIRE_DATE} AS hd FROM raw_hires h WHERE h.datetime IS NOT NULL)
"""


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw hire batch restates the 2021 hires per department id and quarter."""
    survivors = batch_survivors(raw_hires(spark, folder), HIRED_EMPLOYEES, null_keys=True)
    return ops.quarter_restatements(survivors, REPORT_YEAR)


_PER_BATCH = hire_survivors_sql(
    "raw_hires", f"{int_sql('id')}, process_date", ["id", "name", "datetime", "department_id", "job_id"]
)
# Counts the rows that are current after each batch anew, for every batch.
REPORT_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT h.*, {_HIRE_DATE} AS hd,
         CASE WHEN id IS NOT NULL THEN lead(process_date) OVER (PARTITION BY id ORDER BY process_date) END AS until
  FROM {_PER_BATCH} h),
b AS (SELECT DISTINCT process_date AS moment FROM raw_hires),
f AS (
  SELECT moment, department_id, quarter(hd) AS q, count(*) AS n
  FROM b JOIN v ON v.process_date <= moment AND (until IS NULL OR until > moment)
  WHERE job_id IS NOT NULL AND year(hd) = 2021 GROUP BY ALL),
g AS (
  SELECT b.moment, c.department_id, c.q, coalesce(f.n, 0) AS n
  FROM b CROSS JOIN (SELECT DISTINCT department_id, q FROM f) c
  LEFT JOIN f ON f.moment = b.moment AND f.q = c.q AND f.department_id IS NOT DISTINCT FROM c.department_id)
SELECT * FROM (
  SELECT moment AS process_date, department_id, CAST(q AS INTEGER) AS quarter,
         lag(n, 1, 0) OVER (PARTITION BY department_id, q ORDER BY moment) AS hired_before, n AS hired_after FROM g)
WHERE hired_before <> hired_after
"""


def names_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed hire with the department name and job title that were valid on its hire date."""
    hires = current_hires(spark, folder).select("id", "datetime", "department_id", "job_id")
    for feed, key, value, name in (
        (DEPARTMENTS, "department_id", "department", "department_then"),
        (JOBS, "job_id", "jobs", "job_then"),
    ):
        hires = with_name_on(hires, raw(spark, folder, feed), feed, key, value, to_date("datetime"), name)
    return hires


def _name_then_sql(table: str, key: str, value: str) -> str:
    return f"""(SELECT {value} FROM {table} r
  WHERE {int_sql("r.id")} = h.{key} AND CAST(r.process_date AT TIME ZONE 'UTC' AS DATE) <= {_HIRE_DATE}
  ORDER BY r.process_date DESC, r.id DESC, {value} DESC NULLS LAST LIMIT 1)"""


NAMES_AT_HIRE_SQL = f"""
SELECT h.id, h.datetime, h.department_id, h.job_id,
  {_name_then_sql("raw_departments", "department_id", "department")} AS department_then,
  {_name_then_sql("raw_jobs", "job_id", "jobs")} AS job_then
FROM current_hires h
"""


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many typed hires the 2021 quarter report counts, and for what reason it leaves out the others."""
    return ops.coverage(current_hires(spark, folder), jobs_by_id(spark, folder), departments_by_id(spark, folder), REPORT_YEAR)


REPORT_COVERAGE_SQL = f"""
SELECT outcome, count(found) AS hires
FROM (VALUES ('no job id'), ('unknown job'), ('no department id'), ('unknown department'), ('undated'), ('other year'), ('counted')) o(outcome)
LEFT JOIN (
  SELECT CASE WHEN h.job_id IS NULL THEN 'no job id'
    WHEN h.job_id NOT IN (SELECT id FROM {_JOBS}) THEN 'unknown job'
    WHEN h.department_id IS NULL THEN 'no department id'
    WHEN h.department_id NOT IN (SELECT id FROM {_DEPTS}) THEN 'unknown department'
    WHEN {_HIRE_DATE} IS NULL THEN 'undated'
    WHEN year({_HIRE_DATE}) <> {REPORT_YEAR} THEN 'other year'
    ELSE 'counted' END AS found
  FROM current_hires h) ON found = outcome
GROUP BY outcome
"""
