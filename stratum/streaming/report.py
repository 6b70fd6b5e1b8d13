"""A quarter report kept current while a streaming refine changes silver.

The report is built from id-level cells (department id, job id, year,
quarter → hires). For every group of batches the refine applies, the cells
of the rows it replaces are subtracted (their previous values come with
the merge) and the cells of the rows it writes are added, so a hire updated
by a later batch counts only with its final values. Only the small cell
table and the report are rewritten; silver is never rescanned for the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stratum.operators.merge import ACTION, UPDATE
from stratum.operators.reports import add_cells, quarter_cells, report_from_cells
from stratum.sources.tables import SnapshotTable

CELLS_SCHEMA = StructType(
    [StructField(c, IntegerType()) for c in ("department_id", "job_id", "_year", "_quarter")]
    + [StructField("_n", LongType())]
)


class QuarterReportMaintainer:
    def __init__(self, spark: SparkSession, cells: SnapshotTable, report: SnapshotTable,
                 jobs: DataFrame, departments: DataFrame, year: int = 2021):
        self.spark = spark
        self.cells = cells
        self.report = report
        self.jobs = jobs
        self.departments = departments
        self.year = year

    def start_from(self, hires: SnapshotTable) -> None:
        """Initial cells and report from the silver table before the stream starts."""
        upto = (hires.note() or {}).get("applied_upto")
        self.cells.overwrite(quarter_cells(hires.read()), lambda: {"applied_upto": upto})
        self.publish(upto)

    def publish(self, upto: int | None = None) -> None:
        report = report_from_cells(self.cells.read(), self.jobs, self.departments, self.year)
        self.report.overwrite(report, lambda: {"applied_upto": upto})

    def on_apply(self, changes: DataFrame, upto: int) -> None:
        """Fold one applied upsert into the cells: minus the replaced values, plus written rows.

        ``changes`` holds the written rows with the previous values of updated
        ones (``_prev_<column>``), so silver is not read again. Cells and report
        record the newest batch they hold, ``upto``; a change that they hold
        already is not taken up again.
        """
        if (self.cells.note() or {}).get("applied_upto") != upto:
            cols = [c for c in changes.columns if c != ACTION and not c.startswith("_prev_")]
            replaced = changes.where(F.col(ACTION) == UPDATE).select(*[F.col(f"_prev_{c}").alias(c) for c in cols])
            cells = add_cells(
                self.cells.read(), quarter_cells(changes.select(*cols)), quarter_cells(replaced, weight=-1)
            )
            self.cells.overwrite(cells, lambda: {"applied_upto": upto})
        if (self.report.note() or {}).get("applied_upto") != upto:
            self.publish(upto)
