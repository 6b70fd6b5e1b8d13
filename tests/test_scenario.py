"""A small hand-made hiring history run through ingest, refine, publish and checks.

All names and rows are made up for the test. Batch 1 has quarter boundaries,
another year, NULLs, an unknown department, an unknown job and an exact
duplicate; batch 2 has an update, an unchanged row, an insert and two NULL keys.
"""

import datetime as dt
import json

import pytest

from stratum.feeds import HIRED_EMPLOYEES
from stratum.plans.check import run_quality_suite
from stratum.plans.publish import publish
from stratum.plans.refine import refine_batch
from stratum.sources.tables import fresh_location
from stratum.sources.warehouse import Warehouse

DEPARTMENTS = ["1,Sales", "2,Legal", "3,Sales", "4,Ops"]
JOBS = ["1,Analyst", "2,Engineer"]
BATCH_1 = [
    "1,Ana,2021-01-15T09:00:00Z,1,1",
    "2,Bo,2021-03-31T23:59:59Z,1,1",
    "3,Cy,2021-04-01T00:00:00Z,1,2",
    "4,Di,2021-12-31T23:30:00Z,3,1",
    "5,Ed,2021-07-01T08:00:00Z,2,2",
    "6,Fay,2022-01-05T10:00:00Z,2,2",
    "7,Gus,2022-02-05T10:00:00Z,2,2",
    "8,Hal,2021-05-05T10:00:00Z,1,",
    "9,,2021-06-06T10:00:00Z,,1",
    "10,Ivy,,4,1",
    "11,Jo,2021-08-08T10:00:00Z,99,1",
    "12,Kit,2021-09-09T10:00:00Z,1,77",
    "1,Ana,2021-01-15T09:00:00Z,1,1",
]
BATCH_2 = [
    "5,Ed,2021-10-01T08:00:00Z,2,2",
    "2,Bo,2021-03-31T23:59:59Z,1,1",
    "13,Lu,2021-02-02T10:00:00Z,2,1",
    ",Max,2021-03-03T10:00:00Z,1,1",
    ",Max,2021-03-03T10:00:00Z,1,1",
]
T0, T1, T2 = (dt.datetime(2021, 11, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))


class Stop(Exception):
    """Stands for a job that is killed."""


def stop(*_, **__):
    raise Stop


def landed(spark, feed, name, lines, at):
    return spark.createDataFrame(
        [(feed, name, i + 1, t, at) for i, t in enumerate(lines)],
        "feed string, file_name string, line_no int, text string, landed_at timestamp",
    )


def test_one_pass_catch_up_equals_batch_by_batch(spark):
    """Both ways of refining the pending batches leave the same table and log the same counts."""
    import os

    from pyspark.sql import functions as F

    from stratum.plans.refine import refine_pending
    from stratum.queries import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    results = []
    for one_pass in (False, True):
        wh = jobs.warehouse(spark, folder)
        jobs.load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
        jobs.load_silver_hires(spark, folder, wh)
        jobs.load_log(spark, folder, wh)
        before = wh.log.read().count()
        refine_pending(spark, wh, "hired_employees", "refine_hired_employees", one_pass=one_pass)
        log = wh.log.read().where(F.col("start_date") > F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
        counts = sorted((r.source_count, r.target_count) for r in log.collect())
        silver = sorted(tuple(r) for r in wh.silver(HIRED_EMPLOYEES).read().fillna(-1).fillna("").collect())
        results.append((counts, silver, wh.log.read().count() - before))
    assert results[0][2] == results[1][2] > 0
    assert results[0][0] == results[1][0]
    assert results[0][1] == results[1][1]


def test_refine_of_an_empty_history_logs_zero_counts(spark):
    w = Warehouse(spark, fresh_location(spark, "empty"), new=True)
    run = refine_batch(spark, w, "hired_employees", "refine_hired_employees")
    assert (run.status, run.source_count, run.target_count) == ("Success", 0, 0)
    assert w.silver(HIRED_EMPLOYEES).read().count() == 0


def test_a_repeated_restart_finds_nothing_pending(spark):
    import os

    from stratum.plans.refine import pending_stamps, refine_pending
    from stratum.queries import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh = jobs.warehouse(spark, folder)
    jobs.load_bronze(spark, folder, wh, HIRED_EMPLOYEES)
    jobs.load_silver_hires(spark, folder, wh)
    jobs.load_log(spark, folder, wh)
    assert pending_stamps(spark, wh, "hired_employees", "refine_hired_employees")
    refine_pending(spark, wh, "hired_employees", "refine_hired_employees", one_pass=True)
    logged = wh.log.read().count()
    assert pending_stamps(spark, wh, "hired_employees", "refine_hired_employees") == []
    assert refine_pending(spark, wh, "hired_employees", "refine_hired_employees", one_pass=True) is None
    assert wh.log.read().count() == logged


def _bronze_of_three_batches(spark):
    w = Warehouse(spark, fresh_location(spark, "restart"), new=True)
    rows = [(str(i), f"job {i} of {b}", dt.datetime(2021, 1, 1 + b, tzinfo=dt.timezone.utc)) for b in range(3) for i in range(b, b + 3)]
    rows += [(None, f"no id {b}", dt.datetime(2021, 1, 1 + b, tzinfo=dt.timezone.utc)) for b in range(3)]
    rows += [("x", "bad id", dt.datetime(2021, 1, 2, tzinfo=dt.timezone.utc))]
    w.bronze(w.feeds["jobs"]).append(spark.createDataFrame(rows, "id string, jobs string, process_date timestamp"))
    return w


def _outcome(spark, w):
    feed = w.feeds["jobs"]
    again = Warehouse(spark, w.root)  # as a new process sees it
    silver = sorted(map(str, again.silver(feed).read().collect()))
    log = sorted((r.source_count, r.target_count) for r in again.log.read().where("status = 'Success'").collect())
    return silver, log, again.rejects(feed).read().count()


def test_a_stopped_refine_neither_loses_nor_repeats_a_batch(spark, monkeypatch):
    from stratum.plans.refine import refine_pending
    from stratum.sources.tables import SnapshotTable

    undisturbed = _bronze_of_three_batches(spark)
    refine_pending(spark, undisturbed, "jobs", "refine_jobs")
    want = _outcome(spark, undisturbed)
    assert len(want[1]) == 3 and want[2] == 1
    append, overwrite = SnapshotTable.append, SnapshotTable.overwrite

    def stopping(method, table, at):
        calls = []

        def call(self, *args, **kwargs):
            if table in self.path:
                calls.append(1)
                if len(calls) == at:
                    raise Stop
            return method(self, *args, **kwargs)

        return call

    # Stopped between the silver commit and the log row, and before a silver commit.
    for name, method, table in (("append", append, "log"), ("overwrite", overwrite, "silver")):
        for one_pass in (False, True):
            w = _bronze_of_three_batches(spark)
            monkeypatch.setattr(SnapshotTable, name, stopping(method, table, 1 if one_pass else 2))
            try:
                refine_pending(spark, w, "jobs", "refine_jobs", one_pass=one_pass)
            except Exception:
                pass
            monkeypatch.setattr(SnapshotTable, name, method)
            w = Warehouse(spark, w.root)
            refine_pending(spark, w, "jobs", "refine_jobs", one_pass=one_pass)
            assert _outcome(spark, w) == want, (name, one_pass)


def test_bronze_stamps_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    w = Warehouse(spark, fresh_location(spark, "zones"), new=True)
    feed = w.feeds["jobs"]
    hours = [1635638400, 1635642000]  # 00:00 and 01:00 UTC, both 02:00 in Berlin
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        for i, second in enumerate(hours):
            w.bronze(feed).append(spark.sql(f"SELECT '{i}' id, 'a' jobs, timestamp_seconds({second}) process_date"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = w.bronze(feed).read().selectExpr("unix_seconds(process_date) s").collect()
        assert sorted(r.s for r in rows) == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_many_refines_leave_few_files_in_a_bucket(spark):
    from stratum.plans.refine import refine_pending

    wh = Warehouse(spark, fresh_location(spark, "few-files"), new=True, silver_buckets=4)
    for day in range(1, 8):
        ids = spark.range(day * 100, day * 100 + 100)
        batch = ids.selectExpr("string(id) id", "'n' name", "'2021-01-01' datetime", "'1' department_id", "'1' job_id",
                               f"timestamp'2021-01-0{day}' process_date")
        wh.bronze(HIRED_EMPLOYEES).append(batch)
    refine_pending(spark, wh, "hired_employees", "refine_hired_employees", quarantine=False)
    silver = wh.silver(HIRED_EMPLOYEES).read()
    assert silver.count() == 700
    assert len(silver.inputFiles()) <= 4 * 3
