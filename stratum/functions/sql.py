"""The parsing rules of :mod:`stratum.functions.parsing` written as portable SQL.

They let the reference SQL kept beside each query state, independently of the
Spark code, what the query returns; the SQL targets DuckDB.
"""

from __future__ import annotations

INT_RE = r"^\s*([+-]?[0-9]+)\s*$"
DATE_RE = r"(?s)^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*$"


def int_sql(x: str) -> str:
    """Whole-number text to INTEGER, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{INT_RE}', 1), '') AS INTEGER)"


def date_sql(x: str) -> str:
    """Calendar date at the start of a hire-time text, else NULL."""

    def part(i: int) -> str:
        return f"lpad(coalesce(nullif(regexp_extract({x}, '{DATE_RE}', {i}), ''), '1'), 2, '0')"

    return (
        f"(CASE WHEN regexp_matches({x}, '{DATE_RE}') AND regexp_extract({x}, '{DATE_RE}', 1) <> '0000' THEN TRY_CAST("
        f"regexp_extract({x}, '{DATE_RE}', 1) || '-' || {part(2)} || '-' || {part(3)} AS DATE) END)"
    )


def refined_dimension_sql(raw_table: str, name_col: str, non_null_only: bool = True) -> str:
    """Typed dimension rows left by refining each raw batch in stamp order."""
    k = int_sql("id")
    return f"""(
  SELECT k AS id, {name_col} FROM (
    SELECT {k} AS k, {name_col},
           row_number() OVER (PARTITION BY {k}
             ORDER BY process_date DESC, id DESC NULLS LAST, {name_col} DESC NULLS LAST) AS rn
    FROM {raw_table}) WHERE rn = 1 AND k IS NOT NULL
  {"" if non_null_only else f'''UNION ALL
  SELECT NULL AS id, {name_col} FROM (
    SELECT {name_col}, row_number() OVER (PARTITION BY process_date
             ORDER BY id DESC NULLS LAST, {name_col} DESC NULLS LAST) AS rn
    FROM {raw_table} WHERE {k} IS NULL) WHERE rn = 1'''}
)"""


def order_desc_sql(cols: list[str]) -> str:
    """ORDER BY items: each column greatest first, NULL last."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def hire_survivors_sql(table: str, partition: str, order: list[str], where: str = "TRUE") -> str:
    """Typed hire rows surviving per ``partition`` under ``order`` (greatest first)."""
    return f"""(
  SELECT {int_sql("id")} AS id, name, datetime, {int_sql("department_id")} AS department_id,
         {int_sql("job_id")} AS job_id, process_date
  FROM (SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {order_desc_sql(order)}) AS rn
        FROM {table} WHERE {where})
  WHERE rn = 1
)"""
