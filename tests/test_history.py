"""Jobs over the whole raw history: feeds side by side, withdrawn batches, and the summaries kept for checks."""

import os

import pytest
from pyspark.sql import functions as F

from stratum.feeds import HIRED_EMPLOYEES, JOBS
from stratum.functions.sql import int_sql
from stratum.operators.dedupe import last_record_per_key
from stratum.operators.refine import collapse_batches
from stratum.plans.refine import refine_batch, refine_pending
from stratum.plans.summaries import key_summaries, newest_records
from stratum.plans.withdraw import withdraw
from stratum.queries import jobs
from stratum.queries.ingest import LANDED_FILE_INVENTORY_SQL
from stratum.sources.tables import fresh_location
from stratum.sources.warehouse import Warehouse
from tests.oracle import duck, rows_of_spark, rows_of_sql


def job_rows(spark, day, *rows):
    """Made-up raw jobs of one batch."""
    frame = spark.createDataFrame(rows, "id string, jobs string")
    return frame.withColumn("process_date", F.timestamp_seconds(F.lit(1_600_000_000 + 86_400 * day)))


def test_feeds_refined_side_by_side_log_every_batch(spark, sf0001):
    found = jobs.refine_feeds_side_by_side(spark, sf0001).select("task_name", "source_count", "target_count")
    parts = [
        f"SELECT 'refine_{feed}', count(*), count(DISTINCT {int_sql('id')}) + max(CASE WHEN {int_sql('id')} IS NULL THEN 1 ELSE 0 END) "
        f"FROM {table} GROUP BY process_date"
        for feed, table in (("hired_employees", "raw_hires"), ("departments", "raw_departments"), ("jobs", "raw_jobs"))
    ]
    assert rows_of_spark(found) == rows_of_sql(duck(sf0001), " UNION ALL ".join(parts))


def test_missing_keys_are_estimated_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r.table_name: r for r in jobs.approx_missing_keys(spark, folder).collect()}
    con = duck(folder)
    raw, typed = f"(SELECT {int_sql('id')} AS id FROM raw_hires)", "(SELECT id FROM current_hires)"
    count = lambda a, b: con.execute(f"SELECT count(*) FROM (SELECT id FROM {a} WHERE id IS NOT NULL EXCEPT SELECT id FROM {b})").fetchone()[0]
    every = con.execute(f"SELECT count(DISTINCT id) FROM (SELECT * FROM {raw} UNION ALL SELECT * FROM {typed})").fetchone()[0]
    hires = found["hired_employees"]
    assert abs(hires.missing_typed - count(raw, typed)) < 0.05 * every
    assert abs(hires.missing_raw - count(typed, raw)) < 0.05 * every
    assert found["jobs"].missing_typed == found["jobs"].missing_raw == 0


def test_a_withdrawn_batch_leaves_no_trace(spark):
    wh = Warehouse(spark, fresh_location(spark, "withdraw"), new=True)
    batches = [
        job_rows(spark, 0, ("1", "Analyst"), ("2", "Clerk"), (None, "none 0")),
        job_rows(spark, 1, ("1", "Wrong"), ("3", "Wrong"), ("4", "Wrong"), ("x", "none 1"), ("2", "Clerk")),
        job_rows(spark, 2, ("4", "Engineer"), (None, "none 2")),
    ]
    for batch in batches:
        wh.bronze(JOBS).append(batch)
    refine_pending(spark, wh, "jobs", "refine_jobs")
    newest_records(wh, JOBS)
    stamp = wh.bronze(JOBS).batches()[1]
    changes = withdraw(spark, wh, "jobs", stamp)
    assert sorted(map(tuple, changes.collect())) == [(1, "restored", "Analyst"), (3, "removed", None)]
    wh = Warehouse(spark, wh.root)
    left = batches[0].unionByName(batches[2])
    assert rows_of_spark(wh.silver(JOBS).read()) == rows_of_spark(collapse_batches(left, JOBS))
    assert rows_of_spark(wh.bronze(JOBS).read()) == rows_of_spark(left)
    assert newest_records(wh, JOBS).count() == 4  # worked out again without the batch
    logged, version = wh.log.read().count(), wh.silver(JOBS).version()
    assert withdraw(spark, wh, "jobs", stamp).collect() == []
    assert (wh.log.read().count(), wh.silver(JOBS).version()) == (logged, version)
    wh.register("withdrawn")
    assert spark.table("withdrawn_bronze.jobs").count() == 5
    # A corrected delivery of the same time counts, and later batches are refined as before.
    wh.bronze(JOBS).append(batches[1])
    assert wh.bronze(JOBS).read().count() == 10
    assert refine_batch(spark, wh, "jobs", "refine_jobs").source_count == 2


@pytest.mark.parametrize("feed", [JOBS, HIRED_EMPLOYEES], ids=lambda f: f.name)
def test_newest_records_are_kept_up_to_date(spark, sf0001, feed):
    wh = Warehouse(spark, fresh_location(spark, "newest"), new=True)
    raw = jobs.raw(spark, sf0001, feed)
    assert newest_records(wh, feed).count() == 0
    late = F.xxhash64("process_date") % 3 == 0
    for part in (raw.where(~late), raw.where(late), raw.limit(0)):
        wh.bronze(feed).append(part)
        newest_records(wh, feed)
    want = last_record_per_key(raw, ["id"], ["process_date", *feed.value_columns])
    assert rows_of_spark(newest_records(wh, feed)) == rows_of_spark(want)
    version = wh.newest_records(feed).version()
    newest_records(wh, feed)
    assert wh.newest_records(feed).version() == version


def test_only_new_batches_are_summarised(spark, sf0001):
    wh = Warehouse(spark, fresh_location(spark, "sketches"), new=True)
    raw = jobs.raw(spark, sf0001, JOBS)
    newest = raw.agg(F.max("process_date")).first()[0]
    wh.bronze(JOBS).append(raw.where(F.col("process_date") < newest))
    key_summaries(wh, JOBS)
    before = set(wh.key_sketches(JOBS).read().inputFiles())
    wh.bronze(JOBS).append(raw.where(F.col("process_date") == newest))
    assert key_summaries(wh, JOBS).count() == raw.select("process_date").distinct().count()
    assert before < set(wh.key_sketches(JOBS).read().inputFiles())


def test_malformed_lines_are_as_many_as_the_inventory_counts(spark, sf0001):
    found = jobs.malformed_lines(spark, sf0001).groupBy("problem").count().collect()
    sql = f"SELECT sum(short_lines), sum(long_lines) FROM ({LANDED_FILE_INVENTORY_SQL})"
    assert tuple(dict(map(tuple, found)).get(k, 0) for k in ("short", "long")) == duck(sf0001).execute(sql).fetchone()
