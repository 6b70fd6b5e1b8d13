"""A SparkSession configured for the pipeline's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "stratum", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on: partition coalescing, skew-join splitting and
    runtime broadcast conversion adjust shuffles to the data actually seen.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; size it so that a partition of the largest shuffle fits an
    executor's memory (about 1-2 x total cores for small runs, data size /
    128 MB for large ones).
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
