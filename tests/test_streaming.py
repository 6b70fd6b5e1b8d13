"""Streaming refine, report maintenance and windowed counts on small made-up batches."""

import datetime as dt

import pytest

from stratum.feeds import HIRED_EMPLOYEES
from stratum.operators.merge import upsert
from stratum.operators.refine import collapse_batches
from stratum.operators.reports import counts_by_quarter
from stratum.sources.tables import fresh_location
from stratum.sources.warehouse import QUARTER_REPORT_SCHEMA, Warehouse, bronze_schema
from stratum.streaming.refine import StreamingRefine
from stratum.streaming.report import CELLS_SCHEMA, QuarterReportMaintainer
from stratum.streaming.windowed import weekly_hire_counts

UTC = dt.timezone.utc
T1, T2 = dt.datetime(2021, 5, 1, tzinfo=UTC), dt.datetime(2021, 6, 1, tzinfo=UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _raw(spark, data):
    return spark.createDataFrame(data, bronze_schema(HIRED_EMPLOYEES))


def test_batch_split_over_micro_batches_is_deduplicated_as_one(spark):
    wh = Warehouse(spark, fresh_location(spark, "stream"), new=True)
    source = f"{wh.root}/landing"
    part_a = [("7", "b", "2021-01-02", "1", "1", T1), (None, "n1", "2021-02-02", "1", "1", T1)]
    part_b = [("7", "a", "2021-03-02", "1", "1", T1), (None, "n2", "2021-02-02", "1", "1", T1)]
    batch_2 = [("8", "c", "2021-04-02", "2", "1", T2), ("07", "a", "2021-05-02", "1", "2", T2)]
    # Each append is a file of its own; one file per micro-batch splits batch T1 in two.
    for part in (part_a, part_b, batch_2):
        _raw(spark, part).coalesce(1).write.mode("append").parquet(source)
    initial = spark.createDataFrame([(7, "old", None, None, None), (9, "keep", None, None, None)],
                                    "id int, name string, datetime string, department_id int, job_id int")
    wh.silver(HIRED_EMPLOYEES).overwrite(initial)
    cells, report = wh.gold("cells", CELLS_SCHEMA), wh.gold("live", QUARTER_REPORT_SCHEMA)
    jobs = spark.createDataFrame([(1, "Analyst"), (2, "Engineer")], "id int, jobs string")
    depts = spark.createDataFrame([(1, "Sales"), (2, "Legal")], "id int, department string")
    keeper = QuarterReportMaintainer(spark, cells, report, jobs, depts)
    keeper.start_from(wh.silver(HIRED_EMPLOYEES))
    refine = StreamingRefine(spark, wh, HIRED_EMPLOYEES, "t", on_apply=keeper.on_apply)
    refine.run(source, max_files_per_trigger=1)
    refine.flush()

    everything = _raw(spark, part_a + part_b + batch_2)
    expected = upsert(initial, collapse_batches(everything, HIRED_EMPLOYEES), ["id"], "shuffle")
    got = wh.silver(HIRED_EMPLOYEES).read()
    assert rows(got) == rows(expected)
    # Within T1 the survivor of id 7 is 'b' (greatest name); T2's '07' then replaces it.
    assert {r.name for r in got.where("id = 7").collect()} == {"a"}
    assert got.where("id IS NULL").count() == 1
    # The maintained report equals the report computed from the final table.
    assert rows(report.read()) == rows(counts_by_quarter(got, jobs, depts, 2021))


def test_batch_continued_in_the_next_run_is_refined_whole(spark):
    wh = Warehouse(spark, fresh_location(spark, "continued"), new=True)
    source = f"{wh.root}/landing"
    first = [("7", "a", None, "1", "1", T1), (None, "n1", None, "1", "1", T1)]
    second = [("7", "b", None, "1", "1", T1), ("8", "c", None, "1", "1", T1)]
    for part in (first, second):
        _raw(spark, part).coalesce(1).write.mode("append").parquet(source)
        StreamingRefine(spark, wh, HIRED_EMPLOYEES, "t").run(source)
        assert not wh.silver(HIRED_EMPLOYEES).exists()  # the newest batch is held
    refine = StreamingRefine(spark, wh, HIRED_EMPLOYEES, "t")
    refine.flush()
    refine.flush()
    assert {(r.id, r.name) for r in wh.silver(HIRED_EMPLOYEES).read().collect()} == {(7, "b"), (8, "c"), (None, "n1")}
    with pytest.raises(ValueError, match="after batch"):
        refine.process(_raw(spark, [("9", "late", None, "1", "1", T1)]), 2)


@pytest.mark.parametrize("stop", ["before silver", "after silver", "after cells"])
def test_stopped_upsert_is_applied_and_reported_once(spark, monkeypatch, stop):
    root = fresh_location(spark, "stopped")
    jobs = spark.createDataFrame([(1, "Analyst")], "id int, jobs string")
    depts = spark.createDataFrame([(1, "Sales")], "id int, department string")

    def start(new=False):
        wh = Warehouse(spark, root, new=new)
        cells, report = wh.gold("cells", CELLS_SCHEMA), wh.gold("live", QUARTER_REPORT_SCHEMA)
        keeper = QuarterReportMaintainer(spark, cells, report, jobs, depts)
        return wh, keeper, StreamingRefine(spark, wh, HIRED_EMPLOYEES, "t", on_apply=keeper.on_apply)

    wh, keeper, refine = start(new=True)
    keeper.start_from(wh.silver(HIRED_EMPLOYEES))
    batch = _raw(spark, [("7", "a", "2021-01-02", "1", "1", T1), (None, "n", "2021-02-02", "1", "1", T1)])
    refine.process(batch, 0)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        table, step = {
            "before silver": (wh.silver(HIRED_EMPLOYEES), "overwrite"),
            "after silver": (keeper.cells, "overwrite"),
            "after cells": (keeper.report, "overwrite"),
        }[stop]
        patch.setattr(table, step, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            refine.flush()

    wh, keeper, refine = start()
    refine.process(batch, 0)  # the stream repeats its last micro-batch
    refine.flush()
    assert rows(wh.silver(HIRED_EMPLOYEES).read().select("id", "name")) == [(7, "a"), (None, "n")]
    assert rows(keeper.report.read()) == [("Sales", "Analyst", 2, 0, 0, 0)]


def test_weekly_counts_judge_each_row_by_its_batch(spark):
    hires = [
        ("1", "a", "2021-03-01", "1", "1", T1),
        ("2", "b", "2021-03-07", "1", "1", T1),
        ("3", "c", "2021-03-08", "1", "1", T1),
        ("4", "d", "2021-03-01", "1", "1", T2),  # 92 days before its batch
        ("5", "e", "9999-12-31", "1", "1", T1),  # a wrong date stays in its own week
        ("6", "f", None, "1", "1", T1),
    ]
    expected = {(dt.date(2021, 3, 1), 2), (dt.date(2021, 3, 8), 1), (dt.date(9999, 12, 27), 1)}
    for order in (hires, hires[::-1]):
        source = fresh_location(spark, "weekly")
        for row in order:
            _raw(spark, [row]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(bronze_schema(HIRED_EMPLOYEES)).option("maxFilesPerTrigger", 2).parquet(source)
        left = []
        query = (
            weekly_hire_counts(stream).writeStream.outputMode("complete")
            .foreachBatch(lambda totals, _: left.append({(r.week_start, r.hires) for r in totals.collect()}))
            .option("checkpointLocation", fresh_location(spark, "weekly-checkpoint")).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert left[-1] == expected


def test_streaming_ingest_takes_up_deliveries_of_any_age_once(spark):
    from stratum.streaming.ingest import StreamingIngest

    wh = Warehouse(spark, fresh_location(spark, "ingest-old"), new=True)
    schema = "feed string, file_name string, line_no int, text string, landed_at timestamp"
    new = [("jobs", "new.csv", 1, "1,Analyst", T2)]
    old = [("jobs", "old.csv", 1, "2,Clerk", T1), ("jobs", "new.csv", 1, "1,Analyst", T2)]
    ingest = StreamingIngest(spark, wh)
    for i, lines in enumerate((new, old, old)):
        ingest.process(spark.createDataFrame(lines, schema), i)
    assert sorted(r.f1 for r in ingest.appended().collect()) == ["1", "2"]
    assert wh.log.read().count() == 3


def test_streaming_ingest_appends_each_line_once_across_restarts(spark):
    from stratum.streaming.ingest import StreamingIngest

    wh = Warehouse(spark, fresh_location(spark, "ingest-stream"), new=True)
    source = f"{wh.root}/landing"
    schema = "feed string, file_name string, line_no int, text string, landed_at timestamp"
    # Made-up deliveries: line 2 of d.csv is listed twice, in two files of the landing folder.
    first = [("departments", "d.csv", 1, "1,Sales", T1), ("departments", "d.csv", 2, "2,Legal", T1),
             ("jobs", "j.csv", 1, '3,"Analyst, senior"', T1), ("jobs", "j.csv", 2, "", T1)]
    again = [("departments", "d.csv", 2, "2,Legal", T1), ("hired_employees", "h.csv", 1, "7,Ana,2021-01-01,1,3", T2)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    spark.createDataFrame(again, schema).coalesce(1).write.mode("append").parquet(source)
    StreamingIngest(spark, wh).run(source)
    StreamingIngest(spark, wh).run(source)  # a restart finds nothing new
    got = sorted((r.feed, r.f1, r.f2) for r in StreamingIngest(spark, wh).appended().collect())
    assert got == [("departments", "1", "Sales"), ("departments", "2", "Legal"),
                   ("hired_employees", "7", "Ana"), ("jobs", "3", "Analyst, senior")]
    assert wh.log.read().count() >= 1


def test_streaming_ingest_replay_after_a_crash_appends_nothing_twice(spark):
    from stratum.streaming.ingest import StreamingIngest

    wh = Warehouse(spark, fresh_location(spark, "ingest-crash"), new=True)
    schema = "feed string, file_name string, line_no int, text string, landed_at timestamp"
    # Made-up deliveries of two feeds in one micro-batch.
    batch = spark.createDataFrame(
        [("jobs", "j.csv", 1, "1,Analyst", T1), ("jobs", "j.csv", 2, "2,Clerk", T1),
         ("departments", "d.csv", 1, "1,Sales", T2)], schema)
    ingest = StreamingIngest(spark, wh)
    real_append = ingest.done.append

    def crash(df):
        raise RuntimeError("stopped before recording the micro-batch")

    ingest.done.append = crash
    try:
        ingest.process(batch, 0)
    except RuntimeError:
        pass
    ingest.done.append = real_append
    # The replay of the same micro-batch finds its rows in bronze and appends nothing.
    ingest.process(batch, 0)
    got = sorted((r.feed, r.f1) for r in ingest.appended().collect())
    assert got == [("departments", "1"), ("jobs", "1"), ("jobs", "2")]
    # A later micro-batch bringing more rows of the same delivery is still appended.
    more = spark.createDataFrame([("jobs", "j.csv", 3, "3,Porter", T1)], schema)
    ingest.process(more, 1)
    assert ingest.appended().where("feed = 'jobs'").count() == 3
    assert wh.log.read().count() == 2


def test_large_upserts_join_silver_once_for_changes_and_new_rows(spark, monkeypatch):
    import stratum.streaming.refine as streaming

    wh = Warehouse(spark, fresh_location(spark, "joined-once"), new=True)
    wh.silver(HIRED_EMPLOYEES).overwrite(spark.createDataFrame([(7, "old", None, 1, 1), (9, "keep", None, 1, 1)], HIRED_EMPLOYEES.schema))
    plans, changed = [], []
    merge = streaming.merge_actions
    monkeypatch.setattr(streaming, "merge_actions", lambda *args, **kw: plans.append(args[3]) or merge(*args, **kw))
    note = lambda changes, _: changed.extend((r.id, r.name, r._prev_name) for r in changes.collect())
    refine = StreamingRefine(spark, wh, HIRED_EMPLOYEES, "t", on_apply=note, broadcast_max_rows=0)
    refine.process(_raw(spark, [("7", "new", None, "1", "1", T1), ("8", "b", None, "1", "1", T1)]), 0)
    refine.flush()
    assert plans == ["shuffle"]
    assert sorted(set(changed)) == [(7, "new", "old"), (8, "b", None)]
    assert {(r.id, r.name) for r in wh.silver(HIRED_EMPLOYEES).read().collect()} == {(7, "new"), (8, "b"), (9, "keep")}
