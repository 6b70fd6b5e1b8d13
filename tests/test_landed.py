"""Landed-line parsing against a brute-force reading of the same rule with Python's csv module."""

import csv
import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from stratum.queries import ingest, jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _lines(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT DISTINCT feed, file_name, landed_at, line_no, text FROM '{folder}/landed_lines.parquet'"
    ).fetchall()


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _expected(text, width):
    fields = next(csv.reader([text]))
    # A quote inside a field's text leaves the line's values open.
    if any('"' in f for f in fields) or any(
        ('"' in p and not (len(p) >= 2 and p[0] == p[-1] == '"')) for p in text.split(",")
    ):
        return None
    vals = [(f if f != "" else None) for f in fields][:width]
    return vals + [None] * (5 - len(vals))


def test_csv_scan_matches_brute_force(spark, folder):
    got = {(r.file_name, r.landed_at, r.line_no): r for r in ingest.csv_scan(spark, folder).collect()}
    checked = 0
    for feed, name, at, no, text in _lines(folder):
        key = (name, _utc(at), no)
        if text == "":
            assert key not in got
            continue
        want = _expected(text, 5 if feed == "hired_employees" else 2)
        if want is None:
            assert key in got
            continue
        r = got[key]
        assert [r.f1, r.f2, r.f3, r.f4, r.f5] == want, text
        checked += 1
    assert checked > 100


def test_bronze_append_adds_parsed_hire_lines_to_history(spark, folder):
    out = jobs.bronze_append(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_hires.parquet")
    parsed = ingest.csv_scan(spark, folder).where("feed = 'hired_employees'")
    assert out.count() == raw.count() + parsed.count()
    per_stamp = Counter(r.process_date for r in out.select("process_date").collect())
    for r in parsed.groupBy("landed_at").count().collect():
        assert per_stamp[r.landed_at] >= r["count"]


def test_ingest_of_each_feed_appends_its_non_blank_lines(spark, folder):
    lines = _lines(folder)
    for feed, fn in (("hired_employees", jobs.ingest_hires_file), ("departments", jobs.ingest_departments_file),
                     ("jobs", jobs.ingest_jobs_file)):
        want = sum(1 for f, *_, text in lines if f == feed and text != "")
        assert fn(spark, folder).count() == want
