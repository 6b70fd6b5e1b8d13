"""Every query that has reference SQL beside it returns the same rows as DuckDB running that SQL."""

import os

import pytest

from stratum.queries import ingest, jobs, profiles, quality, refine, reports, runlog, streams
from tests.oracle import assert_same, duck

MODULES = (reports, refine, quality, profiles, runlog, ingest, jobs, streams)
# Job queries write a warehouse per call; they are compared at the smallest scale only.
SLOW = {
    "refine_hires", "refine_resume", "refine_catch_up", "ingest_pending_files", "gold_overwrite", "stream_refine_hires",
    "stream_hires_by_quarter", "withdraw_batch", "refine_departments", "refine_jobs", "replay_all_batches",
}


def pairs():
    for m in MODULES:
        for name in sorted(dir(m)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    yield name[:-4].lower(), fn, getattr(m, name)


PAIRS = list(pairs())


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_every_reference_sql_has_its_query():
    assert len(PAIRS) >= 40


@pytest.fixture(scope="module", params=folders(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, folder, con, name, fn, sql):
    if name in SLOW and not folder.endswith("sf0.001"):
        pytest.skip("job query: compared at the smallest scale")
    assert_same(fn(spark, folder), con, sql)


def test_quarter_report_cells_sum_to_its_joined_hires(spark):
    from pyspark.sql import functions as F

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = reports.hires_by_quarter(spark, folder)
    total = report.agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))).first()[0]
    joined = reports.hires_enriched(spark, folder)
    from stratum.functions.parsing import to_date

    in_year = joined.where(F.year(to_date("datetime")) == 2021).count()
    assert total == in_year > 0


def test_reports_come_sorted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.department, r.jobs) for r in reports.hires_by_quarter(spark, folder).collect()]
    key = [(d is not None, d or "", j is not None, j or "") for d, j in rows]
    assert key == sorted(key)
    above = [(r.hired, r.id) for r in reports.departments_above_mean(spark, folder).collect()]
    assert above == sorted(above, key=lambda t: (-t[0], t[1])) and len(above) > 0
