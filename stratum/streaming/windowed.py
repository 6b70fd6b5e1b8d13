"""Streaming count of hires per department and hire week, with a lateness limit.

A row is too late when its hire date lies more than ``lateness_days`` before
the batch that brought it. Each row is judged by its own batch, so the counts
depend neither on how the stream is cut into micro-batches nor on a single
wrong date far in the future. Undated rows belong to no week and are left out.
The state holds a count for each department and week, whatever the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.parsing import to_date, to_int

_DAY_MICROS = 86_400_000_000


def weekly_hire_counts(raw: DataFrame, lateness_days: int = 90, batch_column: str = "process_date") -> DataFrame:
    """Counts of a raw hire stream or table: (department_id, week_start, hires). Weeks start on Monday."""
    dated = raw.select(
        to_int("department_id").alias("department_id"),
        to_date("datetime").alias("hired"),
        F.floor(F.unix_micros(batch_column) / _DAY_MICROS).alias("arrived"),
    )
    on_time = dated.where(F.col("arrived") - F.unix_date("hired") <= lateness_days)
    week_start = F.date_sub(F.next_day("hired", "Mon"), 7).alias("week_start")
    return on_time.groupBy("department_id", week_start).agg(F.count(F.lit(1)).alias("hires"))
