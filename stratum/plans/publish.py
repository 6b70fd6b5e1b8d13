"""Publish job: rebuild both gold reports from silver and overwrite them.

Report 1 (hires per quarter) is written before report 2 (departments above
the mean) is built, so a failure in report 2 leaves report 1 new and
report 2 as it was; there is no transaction across the two tables. Silver
is scanned once: both reports and the mean come from one staged aggregate
of hires per (department id, job id, year, quarter). Each
overwrite commits a complete new snapshot, so a failed write leaves the
previous content readable. One run-log row records the summed output rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from stratum.operators.reports import above_mean_from_cells, quarter_cells, report_from_cells
from stratum.plans.audit import TaskRun, utc_now
from stratum.sources.warehouse import Warehouse


def publish(
    spark: SparkSession,
    wh: Warehouse,
    task_name: str = "publish_gold",
    year: int = 2021,
    count_scope: str = "all_years",
    clock: Callable[[], datetime] = utc_now,
) -> TaskRun:
    with TaskRun(spark, wh.log, task_name, clock) as run:
        hires = wh.silver(HIRED_EMPLOYEES).read()
        jobs = wh.silver(JOBS).read().where(F.col("id").isNotNull())
        departments = wh.silver(DEPARTMENTS).read().where(F.col("id").isNotNull())
        total = 0
        with run.step("Error in Query 1: "):
            # Silver is scanned once: both reports come from its id-level cells.
            cells_path = wh.staging("quarter-cells")
            quarter_cells(hires).write.parquet(cells_path)
            cells = spark.read.parquet(cells_path)
            obs = Observation("report_1")
            report = report_from_cells(cells, jobs, departments, year=year)
            wh.quarter_report.overwrite(report.observe(obs, F.count(F.lit(1)).alias("n")))
            total += obs.get["n"]
        with run.step("Error in Query 2: "):
            obs = Observation("report_2")
            report = above_mean_from_cells(cells, departments, year=year, count_scope=count_scope)
            wh.above_mean_report.overwrite(report.observe(obs, F.count(F.lit(1)).alias("n")))
            total += obs.get["n"]
        run.source_count = run.target_count = total
    return run
