"""Report operators: hires per quarter and departments hiring above the mean.

Both reports aggregate the fact rows on their id columns *before* joining the
dimensions, so the join sees one row per (department id, job id) instead of
one per hire; the dimension names are attached afterwards and, for the
quarter report, the counts re-summed per name pair. Dimension joins are plain
equi-joins, so Spark broadcasts a dimension only when its measured size is
under the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.parsing import to_date

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def _dated(hires: DataFrame, time_col: str) -> DataFrame:
    """Hires with their hire year and quarter, the hire-time text parsed once per row."""
    d = to_date(time_col)  # year and quarter share it: one evaluation per row
    return hires.select("*", F.year(d).alias("_year"), F.quarter(d).alias("_quarter"))


def counts_by_quarter(
    hires: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
    year: int | None = 2021,
    time_col: str = "datetime",
) -> DataFrame:
    """Hires per calendar quarter for each (department name, job name) pair.

    ``hires`` has department_id, job_id and the hire-time text; ``jobs`` is
    (id, jobs) and ``departments`` (id, department), one row per id. Hires
    without a job id, or whose job or department id is unknown, drop out.
    With ``year`` only that year's hires count; with ``year=None`` the result
    has one row per (hire_year, department, jobs) and undated hires drop out.
    Ids sharing a name merge into one group; empty cells are 0.

    Plan: the hire-time text is parsed once per row, hires are counted per
    (department id, job id, year, quarter) with map-side partial counts, and
    only that small aggregate is filtered to the year, joined to the
    dimensions and re-summed per name pair.
    """
    return report_from_cells(quarter_cells(hires, time_col), jobs, departments, year)


CELL_KEYS = ["department_id", "job_id", "_year", "_quarter"]


def quarter_cells(hires: DataFrame, time_col: str = "datetime", weight: int = 1) -> DataFrame:
    """Hires with a job id counted per (department id, job id, hire year, quarter).

    This small aggregate is what the quarter report is built from; kept as a
    table, it can be maintained by adding the cells of new rows and
    subtracting (``weight=-1``) those of replaced rows.
    """
    h = _dated(hires.where(F.col("job_id").isNotNull()), time_col)
    return h.groupBy(*CELL_KEYS).agg((F.count(F.lit(1)) * F.lit(weight)).alias("_n"))


def add_cells(*cells: DataFrame) -> DataFrame:
    """Sum cell counts; cells that reach zero disappear."""
    out = cells[0]
    for c in cells[1:]:
        out = out.unionByName(c)
    return out.groupBy(*CELL_KEYS).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)


def report_from_cells(cells: DataFrame, jobs: DataFrame, departments: DataFrame, year: int | None = 2021) -> DataFrame:
    """The quarter report from id-level cells: filter the year, attach names, re-sum per name pair."""
    if year is not None:
        cells = cells.where(F.col("_year") == year)
        by = []
    else:
        cells = cells.where(F.col("_year").isNotNull()).withColumnRenamed("_year", "hire_year")
        by = ["hire_year"]
    joined = cells.join(jobs.select(F.col("id").alias("job_id"), "jobs"), "job_id").join(
        departments.select(F.col("id").alias("department_id"), "department"), "department_id"
    )
    return joined.groupBy(*by, "department", "jobs").agg(
        *[F.coalesce(F.sum(F.when(F.col("_quarter") == i + 1, F.col("_n"))), F.lit(0)).alias(q)
          for i, q in enumerate(QUARTERS)]
    )


def hires_per_group(hires: DataFrame, departments: DataFrame, year: int | None = None, time_col: str = "datetime") -> DataFrame:
    """(id, department, hired): hires with a job id per known department id.

    With ``year`` only hires dated in that year count. Repeated hire rows
    count each time; two ids sharing a name stay two rows.
    """
    h = hires.where(F.col("job_id").isNotNull())
    if year is not None:
        per_id = (
            h.groupBy("department_id", F.year(to_date(time_col)).alias("_year"))
            .agg(F.count(F.lit(1)).alias("hired"))
            .where(F.col("_year") == year)
        )
    else:
        per_id = h.groupBy("department_id").agg(F.count(F.lit(1)).alias("hired"))
    return per_id.join(
        departments.select(F.col("id").alias("department_id"), "department"), "department_id"
    ).select(F.col("department_id").cast("int").alias("id"), "department", F.col("hired").cast("bigint"))


def mean_group_size(hires: DataFrame, year: int = 2021, time_col: str = "datetime") -> DataFrame:
    """One row: the mean number of ``year`` hires with a job id per department id.

    Groups are raw department ids with no dimension lookup: NULL and unknown
    ids are groups. No such hire gives a NULL mean.
    """
    sizes = (
        hires.where(F.col("job_id").isNotNull())
        .groupBy("department_id", F.year(to_date(time_col)).alias("_year"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("_year") == year)
    )
    return sizes.agg(F.avg("n").cast("double").alias("mean"))


def above_mean(
    hires: DataFrame,
    departments: DataFrame,
    year: int = 2021,
    count_scope: str = "all_years",
    time_col: str = "datetime",
) -> DataFrame:
    """Departments whose hire count is strictly above the mean of ``year``.

    ``count_scope="all_years"`` counts every hire against the ``year`` mean;
    ``"year"`` counts only that year's hires. A NULL mean gives no rows.
    Sorted by hired descending, then id.
    """
    if count_scope not in ("all_years", "year"):
        raise ValueError(f"unknown count_scope {count_scope!r}")
    counts = hires_per_group(hires, departments, year if count_scope == "year" else None, time_col)
    threshold = mean_group_size(hires, year, time_col).scalar()
    return counts.where(F.col("hired") > threshold).orderBy(F.desc("hired"), "id")


def above_mean_from_cells(
    cells: DataFrame, departments: DataFrame, year: int = 2021, count_scope: str = "all_years"
) -> DataFrame:
    """:func:`above_mean` computed from id-level quarter cells instead of hire rows.

    Cells hold every hire with a job id, so the department counts (all years
    or one year) and the mean of one year's counts per department id all come
    from the same small aggregate; undated hires sit in cells with a NULL year.
    """
    if count_scope not in ("all_years", "year"):
        raise ValueError(f"unknown count_scope {count_scope!r}")
    in_year = cells.where(F.col("_year") == year)
    counted = in_year if count_scope == "year" else cells
    per_id = counted.groupBy("department_id").agg(F.sum("_n").alias("hired"))
    threshold = in_year.groupBy("department_id").agg(F.sum("_n").alias("n")).agg(F.avg("n")).scalar()
    return (
        per_id.join(departments.select(F.col("id").alias("department_id"), "department"), "department_id")
        .select(F.col("department_id").cast("int").alias("id"), "department", F.col("hired").cast("bigint"))
        .where(F.col("hired") > threshold)
        .orderBy(F.desc("hired"), "id")
    )


def quarter_restatements(survivors: DataFrame, year: int = 2021, stamp: str = "process_date") -> DataFrame:
    """Every hires figure per department id and quarter of ``year`` that a batch changes, before and after.

    ``survivors`` are the typed rows that each batch brings, one per id, and
    those with a NULL id, which replace nothing. A row that moves to another
    department or quarter adds one there and takes one away where it was, so
    only these changes are summed; the typed table is never rebuilt. The
    windows hold at most one row per batch.
    """
    counted = F.col("job_id").isNotNull() & (F.col("_year") == year)
    rows = _dated(survivors, "datetime").select(
        "id", stamp, F.when(counted, F.struct("department_id", F.col("_quarter").alias("quarter"))).alias("now")
    )
    replaced = F.lag("now").over(Window.partitionBy("id").orderBy(stamp))
    moved = (
        rows.where("id IS NOT NULL").withColumn("was", replaced)
        .unionByName(rows.where("id IS NULL AND now IS NOT NULL"), allowMissingColumns=True)
        .where(~F.col("now").eqNullSafe(F.col("was")))
    )
    steps = F.array(F.struct(F.col("now").alias("cell"), F.lit(1).alias("n")), F.struct(F.col("was").alias("cell"), F.lit(-1).alias("n")))
    changes = (
        moved.select(stamp, F.inline(steps)).where("cell IS NOT NULL")
        .groupBy(stamp, "cell.department_id", "cell.quarter").agg(F.sum("n").alias("change"))
        .where("change != 0")
    )
    after = F.sum("change").over(Window.partitionBy("department_id", "quarter").orderBy(stamp))
    return changes.withColumn("hired_after", after).select(
        stamp, "department_id", "quarter", (F.col("hired_after") - F.col("change")).alias("hired_before"), "hired_after"
    )


OUTCOMES = ("no job id", "unknown job", "no department id", "unknown department", "undated", "other year", "counted")


def coverage(hires: DataFrame, jobs: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Hires for each outcome in the quarter report of ``year``: counted, or the first reason why not.

    Hires are counted by their ids and whether their date fits before they meet
    the dimensions, so the joins see few rows. Every outcome has a row.
    """
    hired = to_date("datetime")
    dated = F.when(hired.isNull(), "undated").when(F.year(hired) != year, "other year").otherwise("counted")
    found = hires.groupBy("job_id", "department_id", dated.alias("_dated")).agg(F.count(F.lit(1)).alias("_n"))
    for key, names in (("job_id", jobs), ("department_id", departments)):
        found = found.join(names.select(F.col("id").alias(key), F.lit(True).alias(f"_known_{key}")), key, "left")
    outcome = F.when(F.col("job_id").isNull(), "no job id").when(F.col("_known_job_id").isNull(), "unknown job")
    outcome = outcome.when(F.col("department_id").isNull(), "no department id")
    outcome = outcome.when(F.col("_known_department_id").isNull(), "unknown department").otherwise(F.col("_dated"))
    return found.groupBy().agg(
        *[F.coalesce(F.sum(F.when(outcome == o, F.col("_n"))), F.lit(0)).alias(o) for o in OUTCOMES]
    ).unpivot([], list(OUTCOMES), "outcome", "hires")
