import datetime as dt

from stratum.operators.runlog import error_prefix_counts, task_duration_stats, task_run_summary

SCHEMA = ("task_name string, status string, error_msg string, start_date timestamp, end_date timestamp, "
          "source_count int, target_count int")


def test_summary_ties_prefer_error_and_names_compare_exactly(spark):
    t = [dt.datetime(2021, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for s in range(6)]
    # Made-up run log: a tie on start and end between a success and a failure,
    # and a task name typed with a trailing space.
    log = spark.createDataFrame([
        ("refine_jobs", "Success", "All run OK", t[0], t[1], 10, 10),
        ("refine_jobs", "Success", "All run OK", t[2], t[3], 5, 5),
        ("refine_jobs", "ERROR", "Error in Merge: boom", t[2], t[3], 0, 0),
        ("refine_jobs ", "ERROR", "Error reading bronze: gone: really", t[4], t[5], 0, 0),
        ("publish_gold", "ERROR", "no prefix here", t[1], t[1], 0, 0),
    ], SCHEMA)
    s = {r.task_name: r for r in task_run_summary(log).collect()}
    assert (s["refine_jobs"].runs, s["refine_jobs"].successes, s["refine_jobs"].errors) == (3, 2, 1)
    assert s["refine_jobs"].last_status == "ERROR"
    assert s["refine_jobs"].last_success_start.replace(tzinfo=None) == t[2].replace(tzinfo=None)
    assert s["refine_jobs "].last_success_start is None
    d = {r.task_name: r for r in task_duration_stats(log).collect()}
    assert (d["refine_jobs"].min_seconds, d["refine_jobs"].max_seconds, d["refine_jobs"].rows_read) == (1, 1, 15)
    assert d["publish_gold"].mean_seconds == 0.0
    p = {r.prefix: (r.errors, r.tasks) for r in error_prefix_counts(log).collect()}
    assert p == {"Error in Merge: ": (1, 1), "Error reading bronze: ": (1, 1), "no prefix here": (1, 1)}
