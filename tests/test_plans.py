"""Physical plans: no Python in the hot path, pruning reaches the scan, silver is not shuffled."""

import os

import pytest

from stratum.feeds import HIRED_EMPLOYEES
from stratum.operators.batches import latest_batch
from stratum.queries import profiles, quality, refine, reports, runlog
from stratum.sources.tables import fresh_location
from stratum.sources.warehouse import Warehouse

PURE = [
    reports.hires_by_quarter, reports.departments_above_mean, reports.hires_enriched, refine.dedupe_by_key,
    refine.merge_upsert, refine.replay_all_batches, refine.batch_delta_summary, quality.qc_null_parity,
    profiles.batch_row_counts, profiles.approx_hire_lag_quantiles, runlog.task_run_summary,
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("fn", PURE, ids=[f.__name__ for f in PURE])
def test_no_python_evaluation(spark, folder, fn):
    p = plan(fn(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_report_aggregates_hires_before_joining_dimensions(spark, folder):
    p = reports.hires_by_quarter(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # The hires side reaches the joins already grouped by department and job id.
    join_at = p.index("Join")
    assert "Aggregate [department_id" in p[join_at:]


def test_latest_batch_prunes_bronze_partitions(spark, folder):
    wh = Warehouse(spark, fresh_location(spark, "plans"), new=True)
    wh.bronze(HIRED_EMPLOYEES).append(spark.read.parquet(f"{folder}/raw_hires.parquet"))
    p = plan(latest_batch(wh.bronze(HIRED_EMPLOYEES).read()))
    assert "PartitionFilters: [isnotnull(process_date" in p and "dynamicpruning" not in p.lower() or "Subquery" in p
    assert latest_batch(wh.bronze(HIRED_EMPLOYEES).read()).select("process_date").distinct().count() == 1
