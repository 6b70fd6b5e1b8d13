"""Streaming queries: each drains a stream over the given tables and returns what it left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.feeds import HIRED_EMPLOYEES
from stratum.functions.sql import hire_survivors_sql, int_sql
from stratum.queries.hr import departments_by_id, jobs_by_id
from stratum.queries.jobs import load_bronze, load_silver_hires, warehouse
from stratum.queries.refine import _RAW_ORDER
from stratum.queries.reports import HIRES_BY_QUARTER_SQL
from stratum.sources.tables import read_table
from stratum.sources.warehouse import QUARTER_REPORT_SCHEMA, WEEKLY_HIRES_SCHEMA
from stratum.streaming.ingest import StreamingIngest
from stratum.streaming.refine import StreamingRefine
from stratum.streaming.report import CELLS_SCHEMA, QuarterReportMaintainer
from stratum.streaming.windowed import weekly_hire_counts


def stream_refine_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hire batches streamed into current hires, each batch upserted in stamp order."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    load_silver_hires(spark, folder, wh)
    refine = StreamingRefine(spark, wh, HIRED_EMPLOYEES, "refine_hires")
    refine.run(wh.bronze(HIRED_EMPLOYEES).path)
    refine.flush()
    return wh.silver(HIRED_EMPLOYEES).read()


def stream_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The 2021 quarter report kept current while raw hire batches stream into current hires."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    load_silver_hires(spark, folder, wh)
    report = wh.gold("employees_hired_by_quarter_live", QUARTER_REPORT_SCHEMA)
    keeper = QuarterReportMaintainer(
        spark, wh.gold("quarter_cells", CELLS_SCHEMA), report, jobs_by_id(spark, folder), departments_by_id(spark, folder)
    )
    keeper.start_from(wh.silver(HIRED_EMPLOYEES))
    refine = StreamingRefine(spark, wh, HIRED_EMPLOYEES, "refine_hires", on_apply=keeper.on_apply)
    refine.run(wh.bronze(HIRED_EMPLOYEES).path)
    refine.flush()
    return report.read()


def stream_ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed deliveries of all feeds read as a stream and appended once to their bronze tables."""
    wh = warehouse(spark, folder)
    source = f"{wh.root}/landing"
    read_table(spark, folder, "landed_lines").write.parquet(source)
    ingest = StreamingIngest(spark, wh)
    ingest.run(source)
    return ingest.appended()


def stream_windowed_hire_counts(spark: SparkSession, folder: str, lateness_days: int = 90) -> DataFrame:
    """Hires per department and hire week from a raw hire stream, without those that arrived too late."""
    wh = warehouse(spark, folder)
    load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    bronze = wh.bronze(HIRED_EMPLOYEES)
    stream = spark.readStream.schema(bronze.schema).option("timeZone", "UTC").parquet(bronze.path)
    counts = wh.gold("weekly_hires", WEEKLY_HIRES_SCHEMA)
    query = (
        weekly_hire_counts(stream, lateness_days).writeStream.outputMode("complete")
        .foreachBatch(lambda totals, _: counts.overwrite(totals))
        .option("checkpointLocation", f"{wh.root}/streams/weekly/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return counts.read()


_ID = int_sql("id")
_ALL_BATCHES_SQL = f"""
WITH keyed AS {hire_survivors_sql("raw_hires", _ID, ["process_date"] + _RAW_ORDER, f"{_ID} IS NOT NULL")},
nulls AS {hire_survivors_sql("raw_hires", "process_date", _RAW_ORDER, f"{_ID} IS NULL")},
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
STREAM_REFINE_HIRES_SQL = _ALL_BATCHES_SQL
STREAM_HIRES_BY_QUARTER_SQL = HIRES_BY_QUARTER_SQL.replace(
    "FROM current_hires h", f"FROM ({_ALL_BATCHES_SQL}) h"
)
