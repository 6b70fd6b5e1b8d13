from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from stratum.feeds import JOBS
from stratum.plans.refine import refine_batch
from stratum.queries.jobs import set_up_tables
from stratum.sources.tables import CommitConflict, SnapshotTable, fresh_location, read_table
from stratum.sources.warehouse import Warehouse


def test_snapshot_overwrite_replaces_and_failed_write_keeps_previous(spark):
    t = SnapshotTable(spark, fresh_location(spark, "snap"), spark.range(1).schema, new=True)
    assert t.read().count() == 0
    t.overwrite(spark.range(5))
    t.overwrite(spark.range(3))
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2]
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    try:
        t.overwrite(failing)
    except Exception:
        pass
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2]
    # A second handle on the same folder sees the committed version.
    again = SnapshotTable(spark, t.path, t.schema)
    assert again.read().count() == 3
    again.truncate()
    assert again.read().count() == 0


def test_warehouse_tables_can_be_created_and_queried_with_sql(spark):
    import datetime as dt

    wh = Warehouse(spark, fresh_location(spark, "catalog"), new=True)
    created = wh.create_tables()
    assert "silver.hired_employees" in created and "gold.qc_table" in created
    assert wh.create_tables() == []
    stamp = dt.datetime(2021, 3, 4, 5, 6, 7, 123456, tzinfo=dt.timezone.utc)
    wh.bronze(JOBS).append(spark.createDataFrame([("1", "Analyst", stamp)], "id string, jobs string, process_date timestamp"))
    names = wh.register("hr")
    assert "hr_bronze.jobs" in names and "hr_gold.log_table" in names
    row = spark.sql("SELECT id, jobs, process_date FROM hr_bronze.jobs").first()
    assert (row.id, row.jobs) == ("1", "Analyst")
    assert row.process_date.replace(tzinfo=None) == stamp.replace(tzinfo=None)
    assert spark.sql("SELECT count(*) FROM hr_silver.hired_employees").first()[0] == 0


def test_tables_read_by_name_mean_the_same_in_every_time_zone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "named"))
    names = wh.register("named")
    assert len(names) == 10 and all(spark.table(n).count() == 0 for n in names)
    wh.bronze(JOBS).append(spark.sql("SELECT '1' AS id, 'Analyst' AS jobs, timestamp_micros(1635724800000001) AS process_date"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            wh.register("named")
            assert spark.sql("SELECT id, jobs, unix_micros(process_date) FROM named_bronze.jobs").collect() == [
                ("1", "Analyst", 1635724800000001)
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_set_up_keeps_rows_and_empties_the_quality_results(spark, sf0001):
    found = {(r.layer, r.table_name): r for r in set_up_tables(spark, sf0001).collect()}
    assert len(found) == 10
    assert found["bronze", "jobs"].columns == ["id", "jobs", "process_date"]
    rows = {k: r.rows for k, r in found.items() if r.rows}
    assert rows == {
        ("bronze", "hired_employees"): read_table(spark, sf0001, "raw_hires").count(),
        ("silver", "hired_employees"): read_table(spark, sf0001, "current_hires").count(),
        ("gold", "log_table"): read_table(spark, sf0001, "task_log").count(),
    }


def test_of_two_writers_of_one_version_the_second_fails(spark):
    path = fresh_location(spark, "writers")
    first, second = (SnapshotTable(spark, path, spark.range(1).schema) for _ in range(2))
    assert first.version() is second.version() is None
    first.overwrite(spark.range(3))
    with pytest.raises(CommitConflict):
        second.overwrite(spark.range(5))
    assert second.read().count() == SnapshotTable(spark, path, first.schema).read().count() == 3
    second.overwrite(spark.range(7))  # now it builds on the version that won
    assert SnapshotTable(spark, path, first.schema).read().count() == 7


def test_jobs_that_log_at_the_same_time_lose_nothing(spark):
    path = fresh_location(spark, "log")

    def job(n):
        log = SnapshotTable(spark, path, spark.range(1).schema)
        for i in range(5):
            log.append(spark.range(10 * n + i, 10 * n + i + 1))

    with ThreadPoolExecutor(3) as jobs:
        list(jobs.map(job, range(3)))
    found = sorted(r.id for r in SnapshotTable(spark, path, spark.range(1).schema).read().collect())
    assert found == [10 * n + i for n in range(3) for i in range(5)]


def test_a_refine_rewrites_only_the_buckets_it_touches(spark):
    wh = Warehouse(spark, fresh_location(spark, "buckets"), new=True)
    rows = "SELECT string(id) AS id, 'job ' || id AS jobs, timestamp_seconds({}) AS process_date FROM range({}, {})"
    wh.bronze(JOBS).append(spark.sql(rows.format(1_600_000_000, 0, 1000)))
    refine_batch(spark, wh, "jobs", "refine_jobs")
    before = set(wh.silver(JOBS).read().inputFiles())
    for plan_rows, (start, stop) in enumerate([(998, 1002), (5, 6)]):  # by a join of all, and by a broadcast
        wh.bronze(JOBS).append(spark.sql(rows.format(1_600_000_001 + plan_rows, start, stop)).withColumn("jobs", F.lit("new")))
        refine_batch(spark, wh, "jobs", "refine_jobs", broadcast_max_rows=plan_rows)
        after = set(wh.silver(JOBS).read().inputFiles())
        assert len(before) > len(before & after) >= len(before) - 2 * (stop - start)
        before = after
    found = {r.id: r.jobs for r in Warehouse(spark, wh.root).silver(JOBS).read().collect()}
    assert found == {i: "new" if i in (5, 998, 999, 1000, 1001) else f"job {i}" for i in range(1002)}


def test_batches_are_found_without_reading_rows(spark):
    table = Warehouse(spark, fresh_location(spark, "stamps")).bronze(JOBS)
    assert table.batches() == []
    stamps = [1635724800000001, -1, 1635724800000000]
    table.append(spark.createDataFrame([(s,) for s in stamps], "s long").selectExpr("'1' id", "'a' jobs", "timestamp_micros(s) process_date"))
    assert table.batches() == sorted(stamps)
