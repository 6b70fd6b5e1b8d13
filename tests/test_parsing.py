import datetime as dt

import duckdb

from stratum.functions.parsing import to_date, to_int
from stratum.functions.sql import date_sql


def test_whole_number_rule(spark):
    cases = {
        "7": 7, " 7 ": 7, "07": 7, "+7": 7, "-5": -5, "\t8": 8, "2147483647": 2147483647,
        "7.0": None, "7.9": None, "1e2": None, "x": None, "": None, "#7": None, "x7": None,
        "2147483648": None, "5.0": None, "abc": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "x string")
    got = dict(df.select("x", to_int("x").alias("v")).collect())
    assert got.pop(None) is None
    assert got == cases


def test_hire_date_rule(spark):
    d = dt.date
    cases = {
        "2021-04-01T01:00:00+02:00": d(2021, 4, 1), "2021": d(2021, 1, 1), "2021-4-1": d(2021, 4, 1),
        " 2021-04-01 ": d(2021, 4, 1), "2021-01": d(2021, 1, 1), "2021-01-01 10:00": d(2021, 1, 1),
        "2021-12-31T23:30:00Z": d(2021, 12, 31), "2021-02-28 ": d(2021, 2, 28),
        "2021-02-30": None, "2021-13-01": None, "31/12/2021": None, "N/A": None, "": None,
        "20210-01-01": None, "+2021-01-01": None, "2021-01-01x": None, "tomorrow": None,
        "2021-04": d(2021, 4, 1), "2021-04 ": d(2021, 4, 1), "2021-04 10:00": None, "2021T10": None, "2021 x": None,
        "0000-00-00 00:00:00": None, "0000-01-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = dict(df.select("x", to_date("x").alias("v")).collect())
    assert got == cases
    for text, date in cases.items():
        assert duckdb.execute(f"SELECT {date_sql('x')} FROM (SELECT ? AS x)", [text]).fetchone() == (date,), text


def test_conform_projects_casts_and_strict_mode_raises(spark):
    import pytest

    from stratum.feeds import HIRED_EMPLOYEES
    from stratum.operators.conform import conform

    cols = "extra string, job_id string, department_id string, datetime string, name string, id string"
    ok = spark.createDataFrame([("x", "3", None, "2021-01-01", " Ana ", "07")], cols)
    row = conform(ok, HIRED_EMPLOYEES.schema, strict=True).first()
    assert tuple(row) == (7, " Ana ", "2021-01-01", None, 3)
    bad = spark.createDataFrame([("x", "3.0", "1", None, None, "7")], cols)
    assert conform(bad, HIRED_EMPLOYEES.schema).first().job_id is None
    with pytest.raises(Exception, match="job_id"):
        conform(bad, HIRED_EMPLOYEES.schema, strict=True).collect()
    with pytest.raises(ValueError, match="missing"):
        conform(ok.drop("name"), HIRED_EMPLOYEES.schema)
