"""Feed definitions: raw schema, typed schema and merge keys of each feed.

A feed is what a landed CSV file holds. Its raw schema is applied to the file
by position (every field is nullable text); its typed schema is the refined
(silver) table it ends up in; its keys drive deduplication and the upsert.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, IntegerType, IntegralType, StringType, StructField, StructType


class InvalidFeed(ValueError):
    """Raised for a feed name that is not registered."""


@dataclass(frozen=True)
class Feed:
    name: str
    raw_schema: StructType
    schema: StructType
    keys: tuple[str, ...] = ("id",)
    batch_column: str = "process_date"
    int_columns: tuple[str, ...] = field(default=())

    @property
    def raw_columns(self) -> list[str]:
        return self.raw_schema.names

    @property
    def width(self) -> int:
        return len(self.raw_schema.fields)

    @property
    def value_columns(self) -> list[str]:
        """Raw columns other than the keys, in file order."""
        return [c for c in self.raw_columns if c not in self.keys]


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _typed(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


JOBS = Feed(
    name="jobs",
    raw_schema=_text("id", "jobs"),
    schema=_typed(("id", IntegerType()), ("jobs", StringType())),
    int_columns=("id",),
)

DEPARTMENTS = Feed(
    name="departments",
    raw_schema=_text("id", "department"),
    schema=_typed(("id", IntegerType()), ("department", StringType())),
    int_columns=("id",),
)

HIRED_EMPLOYEES = Feed(
    name="hired_employees",
    raw_schema=_text("id", "name", "datetime", "department_id", "job_id"),
    schema=_typed(
        ("id", IntegerType()),
        ("name", StringType()),
        ("datetime", StringType()),
        ("department_id", IntegerType()),
        ("job_id", IntegerType()),
    ),
    int_columns=("id", "department_id", "job_id"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (JOBS, DEPARTMENTS, HIRED_EMPLOYEES)}


def new_feed(name: str, columns: dict[str, DataType], keys: Sequence[str]) -> Feed:
    """A feed whose files have the fields ``columns``, in this order, each with the type it is refined to."""
    whole = tuple(c for c, t in columns.items() if isinstance(t, IntegralType))
    return Feed(name, _text(*columns), _typed(*columns.items()), tuple(keys), int_columns=whole)


# Name of each feed's raw history table in a flat table folder.
RAW_TABLES = {"hired_employees": "raw_hires", "departments": "raw_departments", "jobs": "raw_jobs"}


def get_feed(name: str, feeds: dict[str, Feed] | None = None) -> Feed:
    """Look a feed up by its exact name; unknown names raise :class:`InvalidFeed`."""
    registry = FEEDS if feeds is None else feeds
    try:
        return registry[name]
    except KeyError:
        raise InvalidFeed(f"Invalid file parameter: {name!r}") from None
