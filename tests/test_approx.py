"""Approximate profiles stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stratum.functions.parsing import to_date, to_int, utc_date
from stratum.queries import profiles, quality


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_ids_per_batch_within_five_percent(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_hires.parquet")
    exact = {r.process_date: r.n for r in raw.groupBy("process_date").agg(F.countDistinct("id").alias("n")).collect()}
    for r in profiles.approx_distinct_keys_per_batch(spark, folder).collect():
        assert abs(r.approx_ids - exact[r.process_date]) <= 0.05 * exact[r.process_date]


def test_reconcile_estimate_within_five_percent(spark, folder):
    exact = {r.table_name: r.bronze_keys for r in quality.qc_count_reconcile(spark, folder).collect()}
    for r in profiles.approx_reconcile_counts(spark, folder).collect():
        assert abs(r.approx_bronze_keys - exact[r.table_name]) <= 0.05 * exact[r.table_name]


def test_lag_quantiles_are_group_values_at_the_right_rank(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_hires.parquet")
    lags = raw.select(
        to_int("department_id").alias("d"),
        F.datediff(utc_date("process_date"), to_date("datetime")).alias("lag"),
    ).where(F.col("lag").isNotNull())
    groups = {}
    for r in lags.collect():
        groups.setdefault(r.d, []).append(r.lag)
    for r in profiles.approx_hire_lag_quantiles(spark, folder).collect():
        values = sorted(groups[r.department_id])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a quantile must be a value of its group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
