"""Batch anomaly check: does a batch look like what the feed's history predicts?

For every raw batch the check measures its size, its share of NULL keys and
its share of exact duplicate rows, and compares each with the same measure
over the preceding ``history`` batches (a rolling baseline learned from the
feed itself, computed with window frames over the per-batch profile, which
holds one row per batch). A measure whose robust z-score (distance from the
baseline median in units of a robust spread) exceeds
``threshold`` is flagged. The run log adds one more signal: the row count the
last ingest before the batch reported, found with an as-of join, must equal
the rows the batch holds. It is reported as ``logged_rows`` and, with
``log_must_match``, a mismatch is flagged too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def batch_profile(raw: DataFrame, key: Column, batch: str = "process_date") -> DataFrame:
    """Per batch: rows, NULL-key share and exact-duplicate share (duplicates collapsed map-side)."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.withColumn("_null_key", key.isNull())
        .groupBy(batch)
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_null_key"), F.col("_n")).otherwise(0)).alias("_nulls"),
            (F.sum("_n") - F.count(F.lit(1))).alias("_dups"),
        )
        .select(
            batch, F.col("rows").cast("bigint"),
            (F.col("_nulls") / F.col("rows")).alias("null_share"),
            (F.col("_dups") / F.col("rows")).alias("duplicate_share"),
        )
    )


# Smallest spread each measure is judged against, so that a flat history
# (every earlier batch without NULL keys, say) still flags a real departure:
# 5% on the log-size scale, half a percentage point for the shares.
MIN_SPREAD = {"_log_rows": 0.05, "null_share": 0.005, "duplicate_share": 0.005}


def _robust_z(value: str, history: Window) -> tuple[Column, Column]:
    """Median of the history and the distance from it in robust standard deviations.

    The spread is the interquartile range divided by 1.349, which estimates a
    standard deviation for normal data and, like the median, ignores outliers
    such as a large initial load.
    """
    med = F.percentile_approx(F.col(value), 0.5, 1000).over(history)
    q1 = F.percentile_approx(F.col(value), 0.25, 1000).over(history)
    q3 = F.percentile_approx(F.col(value), 0.75, 1000).over(history)
    spread = F.greatest((q3 - q1) / F.lit(1.349), F.lit(MIN_SPREAD[value]))
    return med, (F.col(value) - med) / spread


def batch_anomalies(
    profile: DataFrame,
    log: DataFrame | None = None,
    ingest_task: str | None = None,
    history: int = 20,
    min_history: int = 5,
    threshold: float = 3.5,
    batch: str = "process_date",
    log_must_match: bool = False,
) -> DataFrame:
    """Flag batches whose measures depart from the rolling baseline of earlier batches."""
    w = Window.orderBy(batch).rowsBetween(-history, -1)
    seen = F.count(F.lit(1)).over(w)
    p = profile.withColumn("_log_rows", F.log1p("rows"))
    cols = []
    flags = []
    for measure, name in (("_log_rows", "rows"), ("null_share", "null_share"), ("duplicate_share", "duplicate_share")):
        med, z = _robust_z(measure, w)
        cols.append(F.when(seen >= min_history, z).alias(f"{name}_z"))
        if name == "rows":
            cols.append(F.when(seen >= min_history, F.round(F.expm1(med))).cast("bigint").alias("expected_rows"))
    out = p.select("*", *cols)
    for name in ("rows", "null_share", "duplicate_share"):
        flags.append(F.when(F.abs(F.col(f"{name}_z")) > threshold, F.lit(name)))
    if log is not None and ingest_task is not None:
        out = out.join(_logged_rows(log, ingest_task, out.select(batch), batch), batch, "left")
        if log_must_match:
            flags.append(F.when(F.col("logged_rows").isNotNull() & (F.col("logged_rows") != F.col("rows")),
                                F.lit("log_mismatch")))
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return out.select(
        batch, "rows", "expected_rows", "null_share", "duplicate_share", "rows_z", "null_share_z",
        "duplicate_share_z", *(["logged_rows"] if log is not None and ingest_task else []),
        reasons.alias("reasons"), (F.size(reasons) > 0).alias("anomaly"),
    )


def _logged_rows(log: DataFrame, task: str, stamps: DataFrame, batch: str) -> DataFrame:
    """As-of join: the source count of the last successful ``task`` run starting at or before each stamp.

    Both sides are unioned on one time axis and the last log value is carried
    forward with ``last(..., ignorenulls)`` over a time-ordered window; no
    pairs are formed. The window holds one row per batch plus one per run.
    """
    runs = log.where((F.col("task_name") == task) & (F.col("status") == "Success")).select(
        F.col("start_date").alias("_t"), F.col("source_count").cast("bigint").alias("_v"), F.lit(0).alias("_side")
    )
    points = stamps.select(F.col(batch).alias("_t"), F.lit(None).cast("bigint").alias("_v"), F.lit(1).alias("_side"))
    w = Window.orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = runs.unionByName(points).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    return both.where(F.col("_side") == 1).select(F.col("_t").alias(batch), F.col("_last").alias("logged_rows"))
