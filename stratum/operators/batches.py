"""Batch selection over an append-only raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_batch(df: DataFrame, column: str = "process_date") -> DataFrame:
    """Rows stamped with the table-wide greatest batch stamp.

    This is the newest batch of the whole table, not the newest row per key:
    rows of older batches never appear. The greatest stamp is a scalar
    subquery, so on a table partitioned by the stamp the filter prunes every
    other partition. An empty table gives no rows.
    """
    newest = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == newest)
