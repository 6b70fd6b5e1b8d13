"""Column expressions that read dirty text the way the pipeline defines it.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole integer: optional surrounding white space, an optional sign and
# ASCII decimal digits, nothing else.
INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# A calendar date at the start of the text: yyyy, yyyy-m or yyyy-m-d. Only the
# last may be followed by 'T' or a space and anything (a time, a zone); surrounding
# white space is ignored. Group 1 is the date itself.
DATE_TEXT = r"(?s)^\s*([0-9]{4}(?:-[0-9]{1,2}){0,2})(?:(?<=-[0-9]{1,2}-[0-9]{1,2})[T ].*|\s*)$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column, kind: str = "int") -> Column:
    """Text to an integer, of 32 bits unless ``kind`` names another type: trimmed, optional sign, digits only.

    Anything else ('7.0', '1e2', '#7', empty text) and values outside the
    type's range give NULL; NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast(kind))


def to_int_strict(c: str | Column, name: str, kind: str = "int") -> Column:
    """Like :func:`to_int`, but a non-NULL value that is not an integer raises."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast(kind)).when(
        c.rlike(INT_TEXT) & c.try_cast(kind).isNotNull(), c.try_cast(kind)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot cast column {name} to {kind.upper()}: "), c)).cast(kind)
    )


def to_date(c: str | Column) -> Column:
    """The calendar date written at the start of a hire-time text.

    Accepts yyyy, yyyy-m or yyyy-m-d, the last also followed by 'T' or a space
    and anything; any zone suffix is ignored, so '2021-04-01T01:00:00+02:00' is
    2021-04-01. Invalid dates ('2021-02-30'), other layouts ('31/12/2021') and
    other text give NULL. One regular-expression match per value: the
    extracted date text (empty when the layout does not match) is cast with
    Spark's own date rules, which reject impossible dates; year 0000 is no
    calendar year and gives NULL too.
    """
    text = F.regexp_extract(_col(c), DATE_TEXT, 1)
    return F.when(~text.startswith("0000"), text.try_cast("date"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def audit_time(ts: str | Column) -> Column:
    """Audit time as text, to the second."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
