"""The id and date rules against plain-Python versions of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.functions.parsing import to_date, to_int

WS = " \t\n\r\f\x0b"


def int_rule(x):
    if x is None:
        return None
    s = x.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def date_rule(x):
    if x is None:
        return None
    s = x.strip(WS)
    m = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?", s, re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


ids = st.one_of(
    st.text(alphabet="0123456789+-. e#x \t", max_size=12),
    st.integers(-(2**32), 2**32).map(str),
    st.integers(0, 999).map(lambda v: f" {v:04d} "),
)
dates = st.one_of(
    st.text(alphabet="0123456789-T :Z+/", max_size=24),
    st.sampled_from(["0000-01-01", "0000", "0001-01-01", "9999-12-31", "2021-02-29", "2024-02-29"]),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m}-{d}{tail}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", "T10:00:00Z", " 10:00", "T01:00:00+02:00", "x", "  "]),
    ),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ids, min_size=300, max_size=300), st.lists(dates, min_size=300, max_size=300))
def test_rules_match_plain_python(spark, id_texts, date_texts):
    df = spark.createDataFrame(list(zip(id_texts, date_texts)) + [(None, None)], "i string, d string")
    for r in df.select("i", "d", to_int("i").alias("iv"), to_date("d").alias("dv")).collect():
        assert r.iv == int_rule(r.i), r.i
        assert r.dv == date_rule(r.d), r.d
