"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.tables import fresh_location


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    files, and row numbers made before the write stay what they are.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, columns: Sequence[str]) -> Column:
    """Columns handed through a step as one struct, so that their names can't clash with the step's own."""
    return F.struct(*[df[c] for c in columns] or [F.lit(0).alias("nothing")])


def unpacked(struct: str, columns: Sequence[str]) -> list[Column]:
    return [F.col(struct)[c].alias(c) for c in columns]
