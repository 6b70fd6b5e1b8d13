"""Data-quality checks: duplicate keys, key reconciliation and NULL parity.

Each check is one aggregate per table, however many columns it covers, and
returns typed metric rows; turning them into a stored verdict is separate
(:func:`verdict`), and a failed check is recorded, never raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.parsing import audit_time, to_int
from stratum.operators.dedupe import last_record_per_key


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, duplicated_keys and surplus_rows of ``keys``.

    A key is the tuple of key values with NULL equal to NULL. The per-key
    counts are combined map-side, so a hot key costs one row per partition.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
    ).withColumn("surplus_rows", F.col("rows") - F.col("distinct_keys"))


def distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` with all NULLs counting as one value."""
    return F.countDistinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0)).cast("bigint")


def approx_distinct_with_null(col: str, rsd: float = 0.01) -> Column:
    """Estimated distinct values (HyperLogLog++), all NULLs counting as one value."""
    return F.approx_count_distinct(col, rsd) + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))


def key_sketch(key: str) -> Column:
    """A theta sketch of the different whole-number ids, about 1% exact; sketches can be merged and subtracted."""
    return F.theta_sketch_agg(to_int(F.col(key).cast("string")).cast("bigint"), 15)


def missing_keys(sketches: DataFrame, typed: DataFrame, key: str = "id") -> DataFrame:
    """One row: about how many ids of the sketched batches the typed table lacks, and the other way round.

    ``sketches`` holds a :func:`key_sketch` for each batch in ``sketch``.
    """
    sides = sketches.agg(F.theta_union_agg("sketch", 15).alias("raw")).crossJoin(typed.agg(key_sketch(key).alias("typed")))
    lacks = lambda a, b: F.theta_sketch_estimate(F.theta_difference(a, b)).cast("double")
    return sides.select(lacks("raw", "typed").alias("missing_typed"), lacks("typed", "raw").alias("missing_raw"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, rows, nulls) for every column, from a single aggregate pass.

    Empty or blank text is a value, not NULL.
    """
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return agg.selectExpr("_rows AS rows", f"stack({len(columns)}, {pairs}) AS (column_name, nulls)").select(
        "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls")
    )


def with_all_passed(df: DataFrame, passed: str = "passed") -> DataFrame:
    """Add ``all_passed``: every row of a (small) check result passed."""
    return df.withColumn("all_passed", F.min(F.col(passed)).over(Window.partitionBy(F.lit(1))))


def verdict(
    metrics: DataFrame,
    name_of_test: str,
    tables: str,
    checked_at: Column | None = None,
    passed: str = "passed",
) -> DataFrame:
    """One stored verdict row from a check's metric rows.

    ``metrics`` has ``metric`` (name), ``value`` and ``passed``. The row holds
    the test name, the tables, the check time as 'yyyy-MM-dd HH:mm:ss' text,
    the metrics as a JSON object and 'True' or 'False'.
    """
    at = checked_at if checked_at is not None else F.current_timestamp()
    return metrics.agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value"))))).alias("results"),
        F.coalesce(F.bool_and(passed), F.lit(True)).alias("_ok"),
    ).select(
        F.lit(name_of_test).alias("name_of_test"),
        F.lit(tables).alias("tables"),
        audit_time(at).alias("time_of_test"),
        "results",
        F.when(F.col("_ok"), F.lit("True")).otherwise(F.lit("False")).alias("conclusion"),
    )


def duplicate_key_metrics(pairs) -> DataFrame:
    """``pairs`` holds (name, feed, raw history, typed table) tuples.

    Per typed table: ids held by more than one row (all NULL ids one value)."""
    parts = [
        key_profile(silver, ["id"]).select(F.lit(name).alias("table_name"), "duplicated_keys")
        for name, _, _, silver in pairs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicated_keys") == 0)


def reconcile_metrics(pairs) -> DataFrame:
    """Per feed: distinct raw id texts over all batches (NULL one key) against typed rows."""
    parts = []
    for name, _, bronze, silver in pairs:
        silver_rows = silver.agg(F.count(F.lit(1))).scalar()
        parts.append(
            bronze.agg(distinct_with_null("id").alias("bronze_keys")).select(
                F.lit(name).alias("table_name"), "bronze_keys", silver_rows.alias("silver_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("bronze_keys") == F.col("silver_rows"))


def null_parity_metrics(pairs, reduced: bool = False) -> DataFrame:
    """Per (typed table, column): NULLs in the newest raw record per raw id against the typed table.

    ``reduced`` says that the raw side holds only the newest record of each raw id already.
    """
    parts = []
    for name, feed, bronze, silver in pairs:
        newest = bronze if reduced else last_record_per_key(bronze, ["id"], [feed.batch_column] + feed.value_columns)
        cols = feed.schema.names
        b = null_counts(newest, cols).select("column_name", F.col("nulls").alias("bronze_nulls"))
        s = null_counts(silver, cols).select("column_name", F.col("nulls").alias("silver_nulls"))
        parts.append(b.join(s, "column_name").select(F.lit(name).alias("table_name"), "column_name",
                                                     "bronze_nulls", "silver_nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("bronze_nulls") == F.col("silver_nulls"))
