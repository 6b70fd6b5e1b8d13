"""A feed that the library doesn't know, loaded between catalog tables by name."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, LongType, StringType

from stratum.feeds import new_feed
from stratum.operators.merge import merge_actions
from stratum.plans.audit import TaskFailed
from stratum.plans.by_name import ingest_into, refine_into
from stratum.sources.warehouse import Warehouse

BADGES = new_feed(
    "badges", {"site": StringType(), "number": LongType(), "holder": StringType(), "issued": DateType()}, keys=["site", "number"]
)


def test_each_delivery_shows_at_once_in_the_named_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS by_name")
    spark.sql(f"CREATE TABLE by_name.raw ({BADGES.raw_schema.toDDL()}, process_date TIMESTAMP) USING parquet PARTITIONED BY (process_date)")
    spark.sql(f"CREATE TABLE by_name.badges ({BADGES.schema.toDDL()}) USING parquet")
    log = Warehouse(spark, str(tmp_path / "warehouse")).log
    held = lambda: sorted(map(tuple, spark.sql("SELECT * FROM by_name.badges").collect()), key=str)

    refine_into(spark, BADGES, "by_name.raw", "by_name.badges", log)
    assert held() == []

    def deliver(day, text):
        file = tmp_path / f"{day}.csv"
        file.write_text(text)
        ingest_into(spark, str(file), BADGES, "by_name.raw", log, datetime(2022, 1, day))
        run = refine_into(spark, BADGES, "by_name.raw", "by_name.badges", log)
        return run.source_count, run.target_count

    # Made-up badges; the second number needs more than 32 bits.
    assert deliver(1, "a,1,Ann,2021-01-01\na,01,Bob,2021-01-02\nb,5000000000,Cy,\n,7,Di,2021-01-03\n") == (4, 3)
    assert held() == sorted(
        [("a", 1, "Ann", date(2021, 1, 1)), ("b", 5000000000, "Cy", None), (None, 7, "Di", date(2021, 1, 3))], key=str
    )
    assert deliver(2, "b,5000000000,,no date\n,7,Di,2021-01-03\na,2,Eve,2021-02-01\n") == (3, 3)
    assert held() == sorted(
        [("a", 1, "Ann", date(2021, 1, 1)), ("a", 2, "Eve", date(2021, 2, 1)), ("b", 5000000000, None, None)]
        + [(None, 7, "Di", date(2021, 1, 3))] * 2,
        key=str,
    )
    with pytest.raises(TaskFailed):
        refine_into(spark, BADGES, "by_name.raw", "by_name.raw", log)
    assert [(r.task_name, r.status) for r in log.read().orderBy("task_name", "status").collect()] == [
        ("ingest_badges", "Success"), ("ingest_badges", "Success"),
        ("refine_badges", "ERROR"), *[("refine_badges", "Success")] * 3,
    ]


def test_a_table_in_buckets_by_key_is_merged_without_a_shuffle_and_keeps_them(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS by_name")
    spark.sql(f"CREATE TABLE by_name.dealt_raw ({BADGES.raw_schema.toDDL()}, process_date TIMESTAMP) USING parquet PARTITIONED BY (process_date)")
    spark.sql(f"CREATE TABLE by_name.dealt ({BADGES.schema.toDDL()}) USING parquet CLUSTERED BY (site, number) INTO 4 BUCKETS")
    log = Warehouse(spark, str(tmp_path / "warehouse")).log
    # Made-up badges.
    for day, text in ((1, "a,1,Ann,\nb,2,Bob,\n,3,Cy,\n"), (2, "a,1,Eve,\nc,4,Di,\n,3,Cy,\n")):
        file = tmp_path / f"dealt-{day}.csv"
        file.write_text(text)
        ingest_into(spark, str(file), BADGES, "by_name.dealt_raw", log, datetime(2022, 1, day))
        refine_into(spark, BADGES, "by_name.dealt_raw", "by_name.dealt", log)
    table = spark.table("by_name.dealt")
    assert sorted(map(str, (r.holder for r in table.collect()))) == ["Bob", "Cy", "Cy", "Di", "Eve"]
    merged = merge_actions(table, table.where("site = 'a'"), ["site", "number"], "shuffle")
    assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
