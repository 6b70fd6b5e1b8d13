"""Layout of a layered warehouse in one folder: bronze, silver and gold tables.

``<root>/bronze/<feed>``  raw history, append-only, one partition per batch and load
``<root>/bronze/malformed_lines``  landed lines with too few or too many fields
``<root>/silver/<feed>``  typed current state, committed snapshots in buckets by key
``<root>/silver/<feed>_rejects``  raw rows whose keys or ids failed to cast
``<root>/gold/<report>``  reports, committed snapshots
``<root>/gold/log_table`` and ``<root>/gold/qc_table``  run log and QC verdicts
``<root>/staging``  intermediate tables that cut lineage between job steps
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stratum.feeds import FEEDS, Feed
from stratum.sources.tables import LOAD, AppendTable, SnapshotTable

LOG_SCHEMA = StructType(
    [
        StructField("task_name", StringType()),
        StructField("status", StringType()),
        StructField("error_msg", StringType()),
        StructField("start_date", TimestampType()),
        StructField("end_date", TimestampType()),
        StructField("source_count", LongType()),
        StructField("target_count", LongType()),
    ]
)

QC_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("name_of_test", "tables", "time_of_test", "results", "conclusion")]
)

QUARTER_REPORT_SCHEMA = StructType(
    [StructField("department", StringType()), StructField("jobs", StringType())]
    + [StructField(q, LongType()) for q in ("Q1", "Q2", "Q3", "Q4")]
)

ABOVE_MEAN_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("department", StringType()),
        StructField("hired", LongType()),
    ]
)

MALFORMED_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("text", StringType()),
        StructField("fields", IntegerType()),
        StructField("problem", StringType()),
    ]
)

WEEKLY_HIRES_SCHEMA = StructType(
    [StructField("department_id", IntegerType()), StructField("week_start", DateType()), StructField("hires", LongType())]
)

QUARTER_REPORT = "employees_hired_by_quarter"
ABOVE_MEAN_REPORT = "departments_hired_above_mean"


def bronze_schema(feed: Feed) -> StructType:
    return StructType(list(feed.raw_schema.fields) + [StructField(feed.batch_column, TimestampType())])


def rejects_schema(feed: Feed) -> StructType:
    return StructType(list(bronze_schema(feed).fields) + [StructField("bad_columns", StringType())])


class Warehouse:
    """The tables of one layered pipeline below ``root``.

    ``silver_schemas`` overrides the typed schema of a feed's silver table
    (for example a 64-bit id when the table already exists that way).
    Silver tables have ``silver_buckets`` buckets; a refine rewrites those that
    its batch touches, so choose it such that a bucket holds about a gigabyte.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: dict[str, Feed] | None = None,
        silver_schemas: dict[str, StructType] | None = None,
        new: bool = False,
        silver_buckets: int = 16,
    ):
        """``new=True`` declares that nothing exists below ``root`` yet (a fresh folder)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = FEEDS if feeds is None else feeds
        self.silver_schemas = dict(silver_schemas or {})
        self.new = new
        self.silver_buckets = silver_buckets
        self._tables: dict[str, object] = {}
        self.log_restored: set[str] = set()  # feeds whose refines are known to be logged

    def _table(self, path: str, make):
        if path not in self._tables:
            self._tables[path] = make(path)
        return self._tables[path]

    def bronze(self, feed: Feed) -> AppendTable:
        return self._table(
            f"{self.root}/bronze/{feed.name}",
            lambda p: AppendTable(self.spark, p, bronze_schema(feed), feed.batch_column, new=self.new, by_load=True),
        )

    def silver(self, feed: Feed) -> SnapshotTable:
        schema = self.silver_schemas.get(feed.name, feed.schema)
        return self._table(
            f"{self.root}/silver/{feed.name}",
            lambda p: SnapshotTable(self.spark, p, schema, new=self.new, keys=feed.keys, buckets=self.silver_buckets),
        )

    def newest_records(self, feed: Feed) -> SnapshotTable:
        """The newest raw record of each key, kept for the quality checks."""
        return self._table(
            f"{self.root}/bronze/{feed.name}_newest",
            lambda p: SnapshotTable(self.spark, p, bronze_schema(feed), new=self.new, keys=feed.keys, buckets=self.silver_buckets),
        )

    def key_sketches(self, feed: Feed) -> AppendTable:
        """A sketch of the ids of each raw batch, with the loads that it covers."""
        schema = StructType.fromDDL(f"loads array<string>, sketch binary, {feed.batch_column} timestamp")
        return self._table(
            f"{self.root}/bronze/{feed.name}_keys", lambda p: AppendTable(self.spark, p, schema, feed.batch_column, new=self.new)
        )

    def rejects(self, feed: Feed) -> AppendTable:
        return self._table(
            f"{self.root}/silver/{feed.name}_rejects",
            lambda p: AppendTable(self.spark, p, rejects_schema(feed), feed.batch_column, new=self.new),
        )

    @property
    def malformed(self) -> AppendTable:
        """Landed lines that ingest padded or cut, kept for review with their full text."""
        return self._table(
            f"{self.root}/bronze/malformed_lines",
            lambda p: AppendTable(self.spark, p, MALFORMED_SCHEMA, "landed_at", new=self.new, by_load=True),
        )

    def gold(self, name: str, schema: StructType) -> SnapshotTable:
        return self._table(f"{self.root}/gold/{name}", lambda p: SnapshotTable(self.spark, p, schema, new=self.new))

    @property
    def quarter_report(self) -> SnapshotTable:
        return self.gold(QUARTER_REPORT, QUARTER_REPORT_SCHEMA)

    @property
    def above_mean_report(self) -> SnapshotTable:
        return self.gold(ABOVE_MEAN_REPORT, ABOVE_MEAN_SCHEMA)

    @property
    def log(self) -> SnapshotTable:
        return self.gold("log_table", LOG_SCHEMA)

    @property
    def qc(self) -> SnapshotTable:
        return self.gold("qc_table", QC_SCHEMA)

    def staging(self, label: str) -> str:
        """A new, unique path for an intermediate table."""
        return f"{self.root}/staging/{label}-{uuid.uuid4().hex[:12]}"

    def snapshot_tables(self) -> dict[str, SnapshotTable]:
        """Every committed-snapshot table by its layer-qualified name."""
        out = {f"silver.{f.name}": self.silver(f) for f in self.feeds.values()}
        out.update({
            f"gold.{QUARTER_REPORT}": self.quarter_report,
            f"gold.{ABOVE_MEAN_REPORT}": self.above_mean_report,
            "gold.log_table": self.log,
            "gold.qc_table": self.qc,
        })
        return out

    def create_tables(self) -> list[str]:
        """Create, empty, every silver and gold table that has no committed version yet.

        Reading an absent table already gives an empty result with its schema;
        this makes the tables exist on storage too, for readers outside this
        library. Returns the names created. Bronze tables appear with their
        first batch.
        """
        created = []
        for name, table in self.snapshot_tables().items():
            if not table.exists():
                table.overwrite(self.spark.createDataFrame([], table.schema))
                created.append(name)
        return created

    def register(self, prefix: str) -> list[str]:
        """Expose the tables to SQL as views ``<prefix>_<layer>.<table>`` in the session catalog.

        Each view reads the table's current version; call again after a job
        commits new versions. Absent tables are created empty first; a bronze
        table without a batch gets an empty view, as its folder comes with the first.
        """
        self.create_tables()
        names = []
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer}")
        for name, table in self.snapshot_tables().items():
            layer, short = name.split(".")
            cols = ", ".join(f"`{f.name}`" for f in table.schema.fields)
            names.append(_view(self.spark, f"{prefix}_{layer}.{short}", table.schema, cols, table.paths()))
        for feed in self.feeds.values():
            bronze, stamp = self.bronze(feed), f"`{feed.batch_column}`"
            # Folder names hold the stamps in UTC; read as text, they mean the same in every session.
            utc = f"CAST(CAST({stamp} AS STRING) || 'Z' AS TIMESTAMP) AS {stamp}"
            text = ", ".join(f"`{c}`" for c in feed.raw_columns)
            held = [bronze.path] if bronze.exists() else []
            gone = ", ".join(f"'{at}:{load}'" for at, load in bronze.withdrawn())
            where = f" WHERE unix_micros({utc.rsplit(' AS ', 1)[0]}) || ':' || {LOAD} NOT IN ({gone})" if gone else ""
            names.append(_view(self.spark, f"{prefix}_bronze.{feed.name}", bronze.schema, f"{text}, {utc}", held, where))
        return names

    def provision(self) -> None:
        """Set-up before a run: empty the QC table.

        Tables need no creation step: a table that has never been written
        reads as empty with its declared schema, and its first write creates it.
        """
        self.qc.truncate()


def _view(spark: SparkSession, name: str, schema: StructType, columns: str, paths: list[str], where: str = "") -> str:
    """A view of the files in ``paths``, or an empty one where there are none."""
    rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`{where}" for p in paths)
    if not paths:
        nothing = (f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        rows = f"SELECT {', '.join(nothing)} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {rows}")
    return name
