"""Names as they were valid on a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.feeds import Feed
from stratum.functions.parsing import utc_date
from stratum.operators.refine import batch_survivors


def with_name_on(rows: DataFrame, raw: DataFrame, feed: Feed, key: str, value: str, day: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the ``value`` that the newest batch of ``raw`` up to ``day`` gives for the id in ``key``.

    A batch counts from the UTC day of its stamp. NULL where no such batch holds
    the id, and for a NULL id or day. Each id's versions are one sorted array, at
    most one entry for each batch, so the lookup neither drops nor repeats a row.
    """
    held = batch_survivors(raw, feed).withColumn("_day", utc_date(feed.batch_column))
    versions = held.groupBy(F.col("id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("_day", feed.batch_column, value))).alias("_versions")
    )
    until = F.filter("_versions", lambda v: v["_day"] <= day)
    found = rows.join(versions, F.col(key) == F.col("_id"), "left")
    return found.withColumn(name, F.try_element_at(until, F.lit(-1))[value]).drop("_id", "_versions")
