"""Profiles of the raw history and the typed tables: sizes, NULLs, keys, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parsing import to_date, to_int, utc_date
from stratum.functions.sql import date_sql, int_sql
from stratum.operators import quality as q
from stratum.operators.dedupe import last_record_per_key
from stratum.queries.hr import raw_hires
from stratum.sources.tables import read_table

HR_TABLES = ("raw_hires", "raw_departments", "raw_jobs", "landed_lines", "current_hires", "task_log")
LATE_AFTER_DAYS = 90


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw hire batch: rows, NULL ids, distinct id texts and exact duplicate rows."""
    r = raw_hires(spark, folder)
    # Collapse exact duplicates first (combined map-side), then profile each batch.
    distinct_rows = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("process_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.countDistinct("id").alias("distinct_ids"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


BATCH_ROW_COUNTS_SQL = """
SELECT process_date, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT (id, name, datetime, department_id, job_id)) AS duplicate_rows
FROM raw_hires GROUP BY process_date
"""


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the six HR tables, one aggregate pass per table."""
    out = None
    for t in HR_TABLES:
        part = q.null_counts(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def column_null_counts_sql(columns_by_table: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
        for t, cols in columns_by_table.items() for c in cols
    )


COLUMN_NULL_COUNTS_SQL = column_null_counts_sql({
    "raw_hires": ["id", "name", "datetime", "department_id", "job_id", "process_date"],
    "raw_departments": ["id", "department", "process_date"],
    "raw_jobs": ["id", "jobs", "process_date"],
    "landed_lines": ["feed", "file_name", "line_no", "text", "landed_at"],
    "current_hires": ["id", "name", "datetime", "department_id", "job_id"],
    "task_log": ["task_name", "status", "error_msg", "start_date", "end_date", "source_count", "target_count"],
})


def duplicated_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Key-uniqueness profile of keyed tables, single and composite keys."""
    specs = (("lineitem", ["l_orderkey", "l_linenumber"]), ("raw_hires", ["id"]), ("current_hires", ["id"]))
    out = None
    for t, keys in specs:
        part = q.key_profile(read_table(spark, folder, t), keys).select(F.lit(t).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATED_KEY_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, "
    f"count(*) FILTER (WHERE n > 1) AS duplicated_keys, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})"
    for t, k in (("lineitem", "l_orderkey, l_linenumber"), ("raw_hires", "id"), ("current_hires", "id"))
)


def last_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest event: greatest ts, then event_id, event_type, value, props."""
    e = read_table(spark, folder, "events")
    return last_record_per_key(e, ["user_id"], ["ts", "event_id", "event_type", "value", "props"]).select(
        "user_id", "event_id", "ts", "event_type", "value", "props"
    )


LAST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
    event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn FROM events) WHERE rn = 1
"""


def _lag_days(r: DataFrame) -> DataFrame:
    return r.withColumn("_hire_date", to_date("datetime")).withColumn(
        "_lag", F.datediff(utc_date("process_date"), F.col("_hire_date"))
    )


def late_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw hire batch: undated rows, rows dated long before the batch, rows dated after it."""
    r = _lag_days(raw_hires(spark, folder))
    return r.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_hire_date").isNull()).alias("undated"),
        F.count_if(F.col("_lag") > LATE_AFTER_DAYS).alias("late_rows"),
        F.count_if(F.col("_lag") < 0).alias("future_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


_HD = date_sql("datetime")
_LAG = f"CAST(CAST(process_date AT TIME ZONE 'UTC' AS DATE) - {_HD} AS INTEGER)"
LATE_HIRE_ROWS_SQL = f"""
SELECT process_date, count(*) AS rows, count(*) FILTER (WHERE {_HD} IS NULL) AS undated,
       count(*) FILTER (WHERE {_LAG} > {LATE_AFTER_DAYS}) AS late_rows,
       count(*) FILTER (WHERE {_LAG} < 0) AS future_rows,
       max({_LAG}) AS max_lag_days
FROM raw_hires GROUP BY process_date
"""


def approx_distinct_keys_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw hire batch: exact rows and an estimate (HyperLogLog++, 1% error) of distinct id texts."""
    return raw_hires(spark, folder).groupBy("process_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("approx_ids"),
    )


def approx_hire_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per cast department id: approximate median, 90th and 99th percentile of hire-to-batch lag in days.

    The quantiles come from a bounded-memory sketch per group (rank error
    about 1/10000 of the group's rows), so a department holding a large
    share of the rows costs no more memory than a small one.
    """
    r = _lag_days(raw_hires(spark, folder)).where(F.col("_hire_date").isNotNull())
    pct = F.percentile_approx("_lag", [0.5, 0.9, 0.99], 10000)
    return r.groupBy(to_int("department_id").alias("department_id")).agg(
        F.count(F.lit(1)).alias("rows"), pct.alias("_p")
    ).select(
        "department_id", "rows",
        *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw keys per feed (NULL one key) against the typed table's exact rows."""
    from stratum.queries.quality import silver_pairs

    out = None
    for name, _, bronze, silver in silver_pairs(spark, folder):
        silver_rows = silver.agg(F.count(F.lit(1))).scalar()
        part = bronze.agg(q.approx_distinct_with_null("id").cast("double").alias("approx_bronze_keys")).select(
            F.lit(name).alias("table_name"), "approx_bronze_keys", silver_rows.alias("silver_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


_ID = int_sql("id")


def batch_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hire batches whose size, NULL-key share or duplicate share departs from the feed's history."""
    from stratum.operators.anomalies import batch_anomalies, batch_profile

    profile = batch_profile(raw_hires(spark, folder), F.col("id"))
    return batch_anomalies(profile, read_table(spark, folder, "task_log"), "ingest_hired_employees")
