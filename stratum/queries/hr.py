"""Inputs of the HR flow: its raw and typed tables and the refined dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.feeds import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, Feed
from stratum.operators.refine import collapse_batches
from stratum.sources.tables import read_table


def raw(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    name = {"hired_employees": "raw_hires", "departments": "raw_departments", "jobs": "raw_jobs"}[feed.name]
    return read_table(spark, folder, name)


def raw_hires(spark: SparkSession, folder: str) -> DataFrame:
    return raw(spark, folder, HIRED_EMPLOYEES)


def current_hires(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "current_hires")


def refined_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The typed departments table: every raw batch refined in stamp order."""
    return collapse_batches(raw(spark, folder, DEPARTMENTS), DEPARTMENTS)


def refined_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The typed jobs table: every raw batch refined in stamp order."""
    return collapse_batches(raw(spark, folder, JOBS), JOBS)


def known(dim: DataFrame) -> DataFrame:
    """Dimension rows usable for lookups: those with a non-NULL id (one per id)."""
    return dim.where(F.col("id").isNotNull())


def departments_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Refined departments with a non-NULL id, one per id: the lookup side of joins."""
    return collapse_batches(raw(spark, folder, DEPARTMENTS), DEPARTMENTS, null_keys=False)


def jobs_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Refined jobs with a non-NULL id, one per id: the lookup side of joins."""
    return collapse_batches(raw(spark, folder, JOBS), JOBS, null_keys=False)
