import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.feeds import HIRED_EMPLOYEES
from stratum.operators.dedupe import keep_greatest
from stratum.operators.merge import merge_actions, merge_counts, upsert
from stratum.operators.refine import collapse_batches, dedupe_batch, version_history
from stratum.sources.warehouse import bronze_schema

SCHEMA = "id bigint, v string"


def _order(r):
    return (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")


def rows(df):
    return sorted(df.collect(), key=_order)


@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_upsert_replaces_inserts_and_keeps(spark, strategy):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (5, "e")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m"), (5, "e")], SCHEMA)
    actions = merge_actions(target, source, ["id"], strategy)
    got = rows(actions.drop("_merge_action"))
    # Both target rows of id 2 are replaced, NULLs included; a NULL key never matches.
    assert got == rows(spark.createDataFrame(
        [(1, "a"), (2, None), (2, None), (3, "c"), (5, "e"), (None, "n"), (None, "m")], SCHEMA))
    m = merge_counts(actions).first()
    assert (m.updated, m.inserted, m.affected) == (3, 2, 5)


def test_plans_agree_and_upsert_is_idempotent(spark):
    target = spark.range(0, 200).select(F.col("id"), F.concat(F.lit("t"), F.col("id")).alias("v"))
    source = spark.range(150, 260).select(F.col("id"), F.concat(F.lit("s"), F.col("id")).alias("v"))
    a = upsert(target, source, ["id"], "shuffle")
    b = upsert(target, source, ["id"], "broadcast")
    assert rows(a) == rows(b)
    assert rows(upsert(a, source, ["id"], "shuffle")) == rows(a)
    # Keys of the result are the union of both inputs' keys.
    assert {r.id for r in a.collect()} == set(range(0, 260))


def test_broadcast_plan_never_shuffles_the_target(spark):
    target = spark.range(0, 1000).select("id", F.lit("x").alias("v"))
    source = spark.createDataFrame([(1, "y")], SCHEMA)
    plan = merge_actions(target, source, ["id"], "broadcast")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_survivor_ignores_input_order_and_partitioning(spark):
    data = [("7", "b", "x", "1", "1"), ("07", "a", "y", "2", "2"), (" 7", None, "z", "3", "3"),
            ("7", "b", "x", "1", "1"), (None, "n", None, None, None), ("x", "m", None, None, None),
            ("8", None, None, None, None), ("8", "", None, None, None)]
    cols = "id string, name string, datetime string, department_id string, job_id string"
    base = spark.createDataFrame(data, cols)
    first = rows(dedupe_batch(base, HIRED_EMPLOYEES).select("id", "name"))
    for parts in (1, 3, 7):
        shuffled = spark.createDataFrame(list(reversed(data)), cols).repartition(parts)
        assert rows(dedupe_batch(shuffled, HIRED_EMPLOYEES).select("id", "name")) == first
    # '7', '07' and ' 7' are one key; the greatest raw id text wins ('7' > '07' > ' 7').
    # 'x' is no number, so it joins the NULL-key group and, as greater than NULL, wins it.
    assert first == sorted([(7, "b"), (8, ""), (None, "m")], key=lambda r: (r[0] is None, r[0] or 0))


def test_keep_greatest_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, "a", None), (1, None, "z"), (1, "a", "b"), (2, None, None), (2, None, "x")],
                               "k int, a string, b string")
    got = {r.k: (r.a, r.b) for r in keep_greatest(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("a", "b"), 2: (None, "x")}


def test_collapse_equals_refining_batch_by_batch(spark):
    import datetime as dt

    t = [dt.datetime(2021, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    raw = spark.createDataFrame(
        [
            ("1", "a", None, "1", "1", t[0]), ("2", "b", None, "1", "1", t[0]), (None, "n1", None, None, None, t[0]),
            ("1", "a2", None, "1", "1", t[1]), ("01", "a3", None, "2", "1", t[1]), (None, "n2", None, None, None, t[1]),
            ("3", "c", None, None, None, t[2]), ("bad", "x", None, None, None, t[2]),
        ],
        "id string, name string, datetime string, department_id string, job_id string, process_date timestamp",
    )
    collapsed = rows(collapse_batches(raw, HIRED_EMPLOYEES).select("id", "name"))
    current = spark.createDataFrame([], "id int, name string, datetime string, department_id int, job_id int")
    for stamp in t:
        batch = raw.where(F.col("process_date") == stamp)
        current = upsert(current, dedupe_batch(batch, HIRED_EMPLOYEES), ["id"], "shuffle")
    assert rows(current.select("id", "name")) == collapsed
    assert collapsed == rows(spark.createDataFrame(
        [(1, "a2"), (2, "b"), (3, "c"), (None, "n1"), (None, "n2"), (None, "x")], "id int, name string"))


def _merge_by_hand(target, source):
    """Plain-Python MERGE: matches replace every column, NULL keys never match, nothing is deleted."""
    by_key = {k: v for k, v in source if k is not None}
    matched = {k for k, _ in target if k in by_key}
    out = [(k, by_key[k]) if k in by_key else (k, v) for k, v in target]
    out += [(k, v) for k, v in source if k is None or k not in matched]
    return sorted(out, key=_order)


def test_upsert_matches_merge_by_hand_on_generated_tables(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    key = st.one_of(st.none(), st.integers(0, 30))
    val = st.one_of(st.none(), st.text(alphabet="abc", max_size=2))
    targets = st.lists(st.tuples(key, val), max_size=40)
    sources = st.lists(st.tuples(key, val), max_size=25).map(
        lambda rows: list({(k if k is not None else ("n", i)): (k, v) for i, (k, v) in enumerate(rows)}.values())
    )

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(targets, sources)
    def check(target, source):
        t = spark.createDataFrame(target, SCHEMA)
        s = spark.createDataFrame(source, SCHEMA)
        want = _merge_by_hand(target, source)
        for strategy in ("shuffle", "broadcast"):
            assert [tuple(r) for r in rows(upsert(t, s, ["id"], strategy))] == want

    check()


def test_version_history_keeps_changes_and_returns(spark):
    t = [dt.datetime(2021, m, 1) for m in range(1, 6)]
    sent = [
        ("7", "a", t[0]), ("07", "a", t[1]), ("7", "b", t[2]), ("7", "a", t[4]),
        ("8", None, t[0]), ("8", None, t[3]), ("x", "no id", t[0]),
    ]
    raw = spark.createDataFrame([(i, name, None, "1", None, at) for i, name, at in sent], bronze_schema(HIRED_EMPLOYEES))
    found = version_history(raw, HIRED_EMPLOYEES).select("id", "name", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2])) == [
        (7, "a", t[0], t[2]), (7, "b", t[2], t[4]), (7, "a", t[4], None), (8, None, t[0], None)
    ]
