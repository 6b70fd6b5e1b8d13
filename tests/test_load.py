"""Loading a folder of CSV files. All names and rows are made up for the test."""

import os

import pytest

from stratum.__main__ import main
from stratum.feeds import DEPARTMENTS, FEEDS, HIRED_EMPLOYEES
from stratum.plans.nightly import load_folder
from stratum.plans.refine import refine_pending
from stratum.sources.warehouse import Warehouse

FILES = {
    "jobs/landed_at=2021-11-01 00%3A00%3A00": ["id,jobs", "1,Analyst", "2,Engineer"],
    "departments/landed_at=2021-11-01 00%3A00%3A00": ["1,Sales", "2,Legal", ",Nowhere"],
    "hired_employees/landed_at=2021-11-01 00%3A00%3A00": [
        "id,name,datetime,department_id,job_id",
        '1,"Ana ""Ace"", the first",2021-01-15T09:00:00Z,1,1',
        "2,Bo,2021-04-01T00:00:00Z,1,2",
        ",Max,2021-03-03T10:00:00Z,1,1",
    ],
    "hired_employees/landed_at=2021-11-02 00%3A00%3A00": ["2,Bo,2021-10-01T00:00:00Z,2,2", "", "#3,Cy,2021-02-02,1,1"],
}


@pytest.fixture
def landing(tmp_path):
    for place, lines in FILES.items():
        folder = tmp_path / "landing" / place
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "landing")


def state(wh):
    tables = [wh.silver(f) for f in FEEDS.values()] + [wh.quarter_report, wh.above_mean_report]
    return [sorted(map(repr, t.read().collect())) for t in tables]


def test_a_repeated_load_changes_nothing(spark, tmp_path, landing):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_folder(spark, wh, landing)
    first = state(wh)
    report = {tuple(r) for r in wh.quarter_report.read().collect()}
    assert report == {("Sales", "Analyst", 1, 0, 0, 0), ("Legal", "Engineer", 0, 0, 0, 1)}
    hires = {r.id: r.name for r in wh.silver(HIRED_EMPLOYEES).read().collect()}
    assert hires == {1: 'Ana "Ace", the first', 2: "Bo"}
    rejected = {(r.id, r.bad_columns) for r in wh.rejects(HIRED_EMPLOYEES).read().collect()}
    assert rejected == {("id", "id,department_id,job_id"), (None, "id"), ("#3", "id")}
    assert wh.rejects(DEPARTMENTS).read().count() == 1
    load_folder(spark, Warehouse(spark, wh.root), landing)
    assert state(Warehouse(spark, wh.root)) == first
    assert wh.bronze(HIRED_EMPLOYEES).read().count() == 6


def test_rows_without_key_stay_out_in_both_forms(spark, tmp_path, landing):
    found = []
    for one_pass in (False, True):
        wh = Warehouse(spark, str(tmp_path / f"wh-{one_pass}"))
        load_folder(spark, wh, landing)
        again = Warehouse(spark, str(tmp_path / f"again-{one_pass}"))
        again.bronze(HIRED_EMPLOYEES).append(wh.bronze(HIRED_EMPLOYEES).read())
        refine_pending(spark, again, "hired_employees", "refine", one_pass=one_pass, null_keys="drop")
        tables = again.silver(HIRED_EMPLOYEES), again.rejects(HIRED_EMPLOYEES)
        counts = again.log.read().select("source_count", "target_count")
        found.append([sorted(map(repr, t.collect())) for t in (*[t.read() for t in tables], counts)])
    assert found[0] == found[1]
    assert found[0][2] == ["Row(source_count=2, target_count=1)", "Row(source_count=4, target_count=2)"]


def test_commands_that_ingest_need_a_source(tmp_path):
    for command in ("nightly", "load", "ingest"):
        with pytest.raises(SystemExit):
            main([command, "--warehouse", str(tmp_path)])


def bronze(wh):
    return sorted((r.id or "", str(r.process_date)) for r in wh.bronze(HIRED_EMPLOYEES).read().collect())
