"""Tables of the session catalog, read and written by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def append_to(name: str, rows: DataFrame) -> None:
    """Append ``rows`` to the table, columns matched by name."""
    columns = rows.sparkSession.table(name).columns
    rows.select(*columns).write.insertInto(name)


def replace_rows(name: str, rows: DataFrame) -> None:
    """Put ``rows`` in place of what the table holds; they may be read from the table itself.

    They are written to a new folder beside the table's own, and then the
    catalog is told of it. Readers see all old rows or all new ones, and a
    write that fails changes nothing. Earlier folders stay, as queries may
    still read them. The table is one of files and has no partitions.
    """
    spark = rows.sparkSession
    folder, provider, bucketed = _storage(spark, name)
    parent, _, own = folder.rstrip("/").rpartition("/")
    new = f"{parent}/{own.partition('@')[0]}@{uuid.uuid4().hex[:12]}"
    schema = spark.table(name).schema
    rows = rows.select(*[rows[f.name].cast(f.dataType) for f in schema.fields])
    if bucketed:  # only a table's own definition tells Spark how to write buckets
        draft = f"rows_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {draft} LIKE {name} LOCATION '{new}'")
        try:
            rows.write.insertInto(draft)
        finally:
            spark.sql(f"DROP TABLE {draft}")  # its files stay
    else:
        rows.write.format(provider).save(new)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")


def is_bucketed(spark: SparkSession, name: str) -> bool:
    """Whether the table was created ``CLUSTERED BY`` some columns, so that a join on them needn't shuffle it."""
    return "Num Buckets" in _facts(spark, name)


def _facts(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def _storage(spark: SparkSession, name: str) -> tuple[str, str, bool]:
    """Folder and file format of an unpartitioned table, and whether it has buckets."""
    facts = _facts(spark, name)
    if "# Partition Information" in facts:
        raise ValueError(f"{name} has partitions, so its rows can't be replaced in one step")
    return facts["Location"], facts["Provider"], "Num Buckets" in facts
