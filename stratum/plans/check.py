"""Quality job: three checks of silver against bronze, one stored verdict row each.

C1 'Duplicates of records in Silver': ids held by more than one silver row.
C2 'Counts of records between Bronze and Silver': distinct raw ids of each
feed's whole bronze history against its silver rows.
C3 'Analyze if the transformation works in Silver': NULLs per silver column
against the newest bronze record per raw id; a value lost in a cast shows up
as an extra silver NULL.

A failed check is recorded with conclusion 'False' and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from stratum.operators.quality import duplicate_key_metrics, null_parity_metrics, reconcile_metrics, verdict
from stratum.plans.summaries import newest_records
from stratum.sources.warehouse import Warehouse

DUPLICATES = "Duplicates of records in Silver"
COUNTS = "Counts of records between Bronze and Silver"
NULLS = "Analyze if the transformation works in Silver"
ALL_SILVER = "All silver tables"
ALL_BRONZE_SILVER = "All bronze and silver tables"

# Short feed names used in metric names.
SHORT = {"jobs": "job", "departments": "dep", "hired_employees": "hir"}
COLUMN_PREFIX = {"jobs": "jobs", "departments": "department", "hired_employees": "hire"}


def warehouse_pairs(wh: Warehouse):
    """(name, feed, bronze, silver) of the three HR feeds in a warehouse.

    In place of its whole history bronze gives the newest record of each raw id,
    which has the same ids and is all that the checks compare.
    """
    return [(f.name, f, newest_records(wh, f), wh.silver(f).read()) for f in (JOBS, DEPARTMENTS, HIRED_EMPLOYEES)]


def _short(table: Column) -> Column:
    m = F.create_map(*[x for k, v in SHORT.items() for x in (F.lit(k), F.lit(v))])
    return m[table]


def duplicates_verdict(pairs, checked_at: Column | None = None) -> DataFrame:
    m = duplicate_key_metrics(pairs).select(
        F.concat(_short(F.col("table_name")), F.lit("_count")).alias("metric"),
        F.col("duplicated_keys").alias("value"), "passed",
    )
    return verdict(m, DUPLICATES, ALL_SILVER, checked_at)


def counts_verdict(pairs, checked_at: Column | None = None) -> DataFrame:
    r = reconcile_metrics(pairs)
    m = r.select(
        F.concat(F.lit("brz_"), _short(F.col("table_name")), F.lit("_count")).alias("metric"),
        F.col("bronze_keys").alias("value"), "passed",
    ).unionByName(
        r.select(
            F.concat(F.lit("sil_"), _short(F.col("table_name")), F.lit("_count")).alias("metric"),
            F.col("silver_rows").alias("value"), "passed",
        )
    )
    return verdict(m, COUNTS, ALL_BRONZE_SILVER, checked_at)


def nulls_verdict(pairs, checked_at: Column | None = None, reduced: bool = False) -> DataFrame:
    p = null_parity_metrics(pairs, reduced)
    prefix = F.create_map(*[x for k, v in COLUMN_PREFIX.items() for x in (F.lit(k), F.lit(v))])[F.col("table_name")]
    name = F.concat(prefix, F.lit("_"), F.col("column_name"))
    m = p.select(F.concat(name, F.lit(".bronze")).alias("metric"), F.col("bronze_nulls").alias("value"), "passed")
    m = m.unionByName(
        p.select(F.concat(name, F.lit(".silver")).alias("metric"), F.col("silver_nulls").alias("value"), "passed")
    )
    return verdict(m, NULLS, ALL_BRONZE_SILVER, checked_at)


def run_quality_suite(spark: SparkSession, wh: Warehouse, pairs=None) -> DataFrame:
    """Run C1, C2 and C3 and append their three verdict rows to the QC table."""
    reduced = pairs is None  # the warehouse's own pairs hold one record for each raw id
    pairs = warehouse_pairs(wh) if reduced else pairs
    at = F.current_timestamp()
    rows = duplicates_verdict(pairs, at).unionByName(counts_verdict(pairs, at)).unionByName(nulls_verdict(pairs, at, reduced))
    wh.qc.append(rows)
    return rows
