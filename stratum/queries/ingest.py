"""Ingest-side queries over landed CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.sources import landed
from stratum.sources.tables import read_table


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landed line of all feeds parsed by position with its feed's width."""
    return landed.parse_lines(landed.distinct_lines(landed_lines(spark, folder))).select(
        "feed", "file_name", "landed_at", "line_no", *landed.FIELDS
    )


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Shape check of each landed delivery before ingest."""
    return landed.inventory(landed_lines(spark, folder)).select(
        "file_name", "landed_at", "feed", "lines", "blank_lines", "header_lines", "short_lines", "long_lines",
        "data_rows",
    )


_FIELDS_OUT = r'''regexp_replace(text, '"[^"]*("|$)', '', 'g')'''
_N = f"(length({_FIELDS_OUT}) - length(replace({_FIELDS_OUT}, ',', '')) + 1)"
_W = "(CASE feed WHEN 'hired_employees' THEN 5 ELSE 2 END)"
LANDED_FILE_INVENTORY_SQL = f"""
SELECT file_name, landed_at, feed, count(*) AS lines,
       count(*) FILTER (WHERE text = '') AS blank_lines,
       count(*) FILTER (WHERE text <> '' AND starts_with(text, 'id,')) AS header_lines,
       count(*) FILTER (WHERE text <> '' AND {_N} < {_W}) AS short_lines,
       count(*) FILTER (WHERE text <> '' AND {_N} > {_W}) AS long_lines,
       count(*) FILTER (WHERE text <> '') AS data_rows
FROM (SELECT DISTINCT ON (file_name, landed_at, line_no) * FROM landed_lines)
GROUP BY file_name, landed_at, feed
"""

MALFORMED_LINES_SQL = f"""
SELECT feed, file_name, landed_at, line_no, text, CAST({_N} AS INTEGER) AS fields,
       CASE WHEN {_N} < {_W} THEN 'short' ELSE 'long' END AS problem
FROM (SELECT DISTINCT ON (file_name, landed_at, line_no) * FROM landed_lines)
WHERE text <> '' AND {_N} <> {_W}
"""
