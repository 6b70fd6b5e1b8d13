"""Schema conformance: project rows onto a typed table's columns and cast them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructType

from stratum.functions.parsing import to_int, to_int_strict

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def cast_column(name: str, data_type, strict: bool = False):
    """Cast a text column to ``data_type``; bad values give NULL, or raise when strict.

    Integers follow the whole-number rule of :func:`stratum.functions.parsing.to_int`
    (no decimals, no exponent), not Spark's looser string cast.
    """
    c = F.col(name)
    if isinstance(data_type, StringType):
        return c.cast("string").alias(name)
    if isinstance(data_type, _INTEGRAL):
        kind = data_type.simpleString()
        return (to_int_strict(c, name, kind) if strict else to_int(c, kind)).alias(name)
    if strict:
        return c.cast(data_type).alias(name)
    return c.try_cast(data_type).alias(name)


def conform(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Project ``df`` onto ``schema`` (in its order) and cast every column.

    Extra columns are dropped; a missing column is an error. No row is dropped,
    even if every value turns NULL. With ``strict`` the first bad value fails
    the job instead of becoming NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    return df.select([cast_column(f.name, f.dataType, strict) for f in schema.fields])


def cast_rejects(df: DataFrame, int_columns, bad_column: str = "bad_columns", required=()) -> DataFrame:
    """Rows where a non-NULL value of ``int_columns`` is not a whole 32-bit number.

    All columns are kept unchanged; ``bad_columns`` names the failing columns
    in the given order, joined by ','. NULL values fail in ``required`` columns only.
    """
    bad = [(c, to_int(c).isNull() if c in required else F.col(c).isNotNull() & to_int(c).isNull()) for c in int_columns]
    any_bad = bad[0][1]
    for _, b in bad[1:]:
        any_bad = any_bad | b
    return df.where(any_bad).select(
        *df.columns, F.concat_ws(",", *[F.when(b, F.lit(c)) for c, b in bad]).alias(bad_column)
    )
