"""One row per key, chosen by a fixed ordering.

The survivor is found with a grouped ``max`` over a struct of the ordering
columns followed by every other column. Struct comparison is field by field,
text by code point, with NULL below any value, so the maximum is "greatest
first, NULL last" on each ordering column. Unlike a window over the key, the
aggregate is combined map-side before the shuffle, so a hot key (all NULL ids
in one group, say) reaches the reducer as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIN = "_survivor"


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (NULL lowest).

    ``keys`` are column names or named expressions (for example a cast id);
    their values are returned first, followed by every column of ``df``.
    Exact duplicate rows are one candidate, and ties on ``order`` are broken
    by the remaining columns, so the result never depends on row order or
    partitioning. ``count_as`` adds a column with the number of input rows of
    each key.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    grouped = df.groupBy(*key_cols).agg(F.max(packed).alias(_WIN), *extra)
    key_names = [c for c in grouped.columns if c != _WIN and c != count_as]
    out = [F.col(k) for k in key_names if k not in df.columns]
    return grouped.select(*out, *[F.col(f"{_WIN}.{c}").alias(c) for c in df.columns], *[F.col(c) for c in [count_as] if c])


def last_record_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Newest record of each key under a caller's ordering, all columns unchanged.

    ``order`` lists the columns to compare, greatest first with NULL last; a
    typical ordering starts with the batch stamp. All NULL keys form one key.
    """
    return keep_greatest(df, keys, order).select(*df.columns)
