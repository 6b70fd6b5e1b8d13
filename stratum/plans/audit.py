"""Run-log bookkeeping for a task.

A task starts as ``Success`` with ``All run OK`` and zero counts. The first
failing step marks it ``ERROR`` with that step's message prefix and skips the
later steps; the log row is appended first and the error is raised after.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from stratum.sources.tables import SnapshotTable
from stratum.sources.warehouse import LOG_SCHEMA

SUCCESS, ERROR, ALL_OK = "Success", "ERROR", "All run OK"


def utc_now() -> datetime:
    """The run clock: current UTC time to the second."""
    return datetime.now(timezone.utc).replace(microsecond=0)


class TaskFailed(RuntimeError):
    """A task failed; its message is the logged error message."""


class TaskRun:
    """Context manager that appends one run-log row when the task ends."""

    def __init__(
        self,
        spark: SparkSession,
        log: SnapshotTable,
        task_name: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.log = log
        self.task_name = task_name
        self.clock = clock
        self.status = SUCCESS
        self.error_msg = ALL_OK
        self.source_count = 0
        self.target_count = 0
        self.start_date: datetime | None = None
        self.end_date: datetime | None = None
        # A task that writes its own success rows turns this off; failures are always logged.
        self.log_success = True

    def __enter__(self) -> "TaskRun":
        self.start_date = self.clock()
        return self

    @contextmanager
    def step(self, prefix: str):
        """Run one step; an error in it fails the task with ``prefix`` and the error text."""
        try:
            yield
        except TaskFailed:
            raise
        except Exception as err:
            raise TaskFailed(f"{prefix}{err}") from err

    def row(self) -> tuple:
        return (
            self.task_name, self.status, self.error_msg, self.start_date, self.end_date,
            int(self.source_count), int(self.target_count),
        )

    def __exit__(self, exc_type, exc, tb) -> bool:
        self.end_date = self.clock()
        if exc is not None:
            self.status = ERROR
            self.error_msg = str(exc) if isinstance(exc, TaskFailed) else f"{exc}"
            self.source_count = self.target_count = 0
        if exc is not None or self.log_success:
            self.log.append(self.spark.createDataFrame([self.row()], LOG_SCHEMA))
        return False
