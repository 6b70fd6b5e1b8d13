"""Operations views over a run log (task_name, status, error_msg, start_date,
end_date, source_count, target_count)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS, ERROR = "Success", "ERROR"


def task_run_summary(log: DataFrame) -> DataFrame:
    """Per task name (exact): runs, successes, errors, latest start and status, latest success."""
    latest = F.max(F.struct("start_date", "end_date", (F.col("status") == ERROR).alias("_err"), "status"))
    return log.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == SUCCESS).alias("successes"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.max("start_date").alias("last_start"),
        latest["status"].alias("last_status"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("start_date"))).alias("last_success_start"),
    )


def task_duration_stats(log: DataFrame) -> DataFrame:
    """Per task name: shortest, longest and mean run time in seconds, rows read and written."""
    secs = F.unix_seconds("end_date") - F.unix_seconds("start_date")
    return log.withColumn("_s", secs).groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("_s").alias("min_seconds"),
        F.max("_s").alias("max_seconds"),
        F.avg("_s").cast("double").alias("mean_seconds"),
        F.sum("source_count").cast("bigint").alias("rows_read"),
        F.sum("target_count").cast("bigint").alias("rows_written"),
    )


def error_prefix(msg: str = "error_msg"):
    """The message up to and including its first ': ', or the whole message."""
    pos = F.instr(F.col(msg), ": ")
    return F.when(pos > 0, F.expr(f"substring({msg}, 1, instr({msg}, ': ') + 1)")).otherwise(F.col(msg))


def error_prefix_counts(log: DataFrame) -> DataFrame:
    """Failures grouped by stage message prefix: count, distinct tasks, first and last seen."""
    return (
        log.where(F.col("status") == ERROR)
        .groupBy(error_prefix().alias("prefix"))
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.countDistinct("task_name").alias("tasks"),
            F.min("start_date").alias("first_seen"),
            F.max("start_date").alias("last_seen"),
        )
    )


def last_success(log: DataFrame, task_name: str):
    """Scalar column: greatest start of a successful run of exactly ``task_name`` (NULL if none)."""
    return (
        log.where((F.col("task_name") == task_name) & (F.col("status") == SUCCESS))
        .agg(F.max("start_date"))
        .scalar()
    )


def reconcile_loads(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows that successful runs logged against the rows that their batches hold.

    ``batches``: feed, batch_time, stored_rows; ``runs``: feed, start_date,
    end_date, target_count. A run belongs to every batch of its feed whose
    second lies within the run. One row per batch, with the verdict
    ``unlogged``, ``match`` or ``differs``, and one per feed and start of runs
    that logged rows but belong to no batch (``lost``). A NULL count is 0; a
    run without an end belongs to none.

    Runs and batches meet on the days that a run spans, so the join stays an
    equi-join however long the log grows. Equal log rows travel as one.
    """
    day = lambda c: F.floor(F.unix_seconds(c) / 86400)
    run = ["feed", "start_date", "end_date", "target_count"]
    runs = runs.withColumn("target_count", F.coalesce("target_count", F.lit(0)).cast("long"))
    runs = runs.groupBy(*run).agg(F.count(F.lit(1)).alias("runs"))
    days = F.explode(F.sequence(day("start_date"), day("end_date")))
    spans = runs.where("start_date <= end_date").withColumn("_day", days)
    second = F.date_trunc("second", "batch_time")
    met = spans.join(batches.withColumn("_day", day("batch_time")), ["feed", "_day"]).where(
        second.between(F.col("start_date"), F.col("end_date"))
    )
    totals = [F.sum("runs").alias("runs"), F.sum(F.col("runs") * F.col("target_count")).alias("logged_rows")]
    known = batches.join(met.groupBy("feed", "batch_time").agg(*totals), ["feed", "batch_time"], "left")
    verdict = (
        F.when(F.col("runs").isNull(), "unlogged")
        .when(F.col("logged_rows") == F.col("stored_rows"), "match")
        .otherwise("differs")
    )
    of_batches = known.withColumn("verdict", verdict).fillna(0, ["runs", "logged_rows"])
    alone = [r.eqNullSafe(m) for r, m in ((F.col(f"r.{c}"), F.col(f"m.{c}")) for c in run)]
    lost = runs.where("target_count != 0").alias("r").join(met.select(*run).distinct().alias("m"), alone, "left_anti")
    of_lost = lost.groupBy("feed", F.col("start_date").alias("batch_time")).agg(*totals).select(
        "*", F.lit(0).cast("long").alias("stored_rows"), F.lit("lost").alias("verdict")
    )
    columns = ["feed", "batch_time", "runs", "logged_rows", "stored_rows", "verdict"]
    return of_batches.select(*columns).unionByName(of_lost.select(*columns))
