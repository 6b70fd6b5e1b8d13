"""Reading flat Parquet tables and keeping the layered tables of a warehouse.

Stock Spark on Parquet has no MERGE and no atomic overwrite, so the typed
(silver) and report (gold) tables are kept as numbered snapshots: a write goes
to a new folder of its own and becomes visible only when it is recorded in the
table's commit log, a folder per commit named by its version and location. A
failed write therefore leaves the last committed snapshot readable, a job never
overwrites the files it reads, and of two writers of one version the second fails.
A keyed table is dealt into buckets by a hash of its key, and a write replaces
only the buckets that it names; the others keep their files.

Raw (bronze) tables are append-only and partitioned by their batch stamp and
the load that brought the rows.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

_COMMIT_PATH = re.compile(r"/version=(\d+)/location=([^/]+)/")

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("location", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("note", StringType()),
        StructField("buckets", StringType()),
    ]
)

#: Partition of a keyed table.
BUCKET = "_key_bucket"
#: Partition of a raw table below the batch stamp: what brought the rows.
LOAD = "_load"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or cut lineage use it. When the
    session names none, a local session (tests, a laptop) gets a fresh folder
    set as its checkpoint folder; on a cluster a machine-local folder would be
    invisible to the executors, so the setting is required there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="stratum-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared scratch folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _files(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path in its form."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as ``/a/b=*``; none where nothing was written yet."""
    system, path = _files(spark, pattern)
    return [str(found.getPath()) for found in system.globStatus(path) or []]


_UNKNOWN = object()


def _is_absent(err: Exception) -> bool:
    """Whether reading failed because nothing has been written there yet."""
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


class CommitConflict(RuntimeError):
    """Another writer committed the version that this one was about to commit."""


class SnapshotTable:
    """A table whose content is replaced whole, or bucket by bucket, one committed version at a time.

    The committed version is read from the commit log once and then tracked in
    memory. A second writer of the same version gets a :class:`CommitConflict`,
    and looks the version up again on its next use. ``new=True`` declares a
    table known not to exist yet, which skips that first read.

    With ``keys`` the rows are dealt into ``buckets`` buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, new: bool = False, keys: Sequence[str] = (), buckets: int = 0
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets if keys else 0
        self._version = None if new else _UNKNOWN
        self._location: str | None = None
        self._note: dict | None = None if new else _UNKNOWN
        self._held: dict[int, str] = {}  # the location that holds each bucket

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def version(self) -> int | None:
        """Newest committed version, or None before the first commit."""
        if self._version is _UNKNOWN:
            self._version, self._location = self._read_commit()
            self._note = _UNKNOWN
        return self._version

    def _read_commit(self) -> tuple[int | None, str | None]:
        # Each commit is a folder named by its version and location, so the
        # newest one comes from listing the log, without reading any file.
        try:
            files = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits).inputFiles()
        except Exception as err:  # the commit log does not exist yet
            if _is_absent(err):
                return None, None
            raise
        found = [(int(m.group(1)), m.group(2)) for m in map(_COMMIT_PATH.search, files) if m]
        return max(found) if found else (None, None)

    def note(self) -> dict | None:
        """What the newest commit says about its content, if anything."""
        if self.version() is not None and self._note is _UNKNOWN:
            path = f"{self._commits}/version={self._version}/location={self._location}"
            row = self.spark.read.schema("note string, buckets string").parquet(path).first()
            self._note = json.loads(row.note) if row.note else None
            self._held = {int(k): v for k, v in json.loads(row.buckets or "{}").items()}
        return None if self._note is _UNKNOWN else self._note

    def _commit(self, v: int, location: str, note: dict | None, held: dict[int, str]) -> None:
        row = (_now(), json.dumps(note) if note is not None else None, json.dumps(held))
        attempt, version = f"{self._commits}/.{location}", f"{self._commits}/version={v}"
        self.spark.createDataFrame([row], "committed_at timestamp, note string, buckets string").coalesce(1).write.parquet(
            f"{attempt}/location={location}"
        )
        # Renaming a folder to one that exists moves it inside, where readers don't see it: the first writer wins.
        system, source = _files(self.spark, attempt)
        system.rename(source, _files(self.spark, version)[1])
        if not system.exists(_files(self.spark, f"{version}/location={location}")[1]):
            self._version = _UNKNOWN
            raise CommitConflict(f"another writer committed version {v} of {self.path}")
        self._version, self._location, self._note, self._held = v, location, note, held

    def exists(self) -> bool:
        return self.version() is not None

    def paths(self, buckets: Collection[int] | None = None) -> list[str]:
        """Folders that hold the current rows, or those of the given buckets."""
        if self.version() is None:
            return []
        if not self.buckets:
            return [f"{self.path}/{self._location}/*"]
        self.note()
        return [f"{self.path}/{at}/{BUCKET}={b}" for b, at in sorted(self._held.items()) if buckets is None or b in buckets]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        paths = self.paths(buckets)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def bucket(self) -> Column:
        """The bucket of a row, by its key in the table's types."""
        return F.pmod(F.hash(*[F.col(k).cast(self.schema[k].dataType) for k in self.keys]), F.lit(self.buckets or 1))

    def buckets_of(self, df: DataFrame) -> list[int] | None:
        """The buckets that rows of ``df`` belong to; None for a table without buckets."""
        return [r[0] for r in df.select(self.bucket()).distinct().collect()] if self.buckets else None

    def arranged(self, df: DataFrame) -> DataFrame:
        """``df`` shuffled so that each bucket is written as few files of an even size."""
        return df.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET) if self.buckets else df

    def overwrite(
        self, df: DataFrame, note: Callable[[], dict] | None = None, buckets: Collection[int] | None = None, arranged: bool = False
    ) -> int:
        """Write ``df`` as the new content; it becomes visible only once complete.

        ``note`` is called when the content is written, and what it returns is
        committed with it, in one step. Without it the last note stays.
        ``buckets`` names the buckets that ``df`` replaces, all by default.
        ``arranged`` says that the rows already lie by bucket, or are few.
        """
        before = self.note()
        v = (self.version() or 0) + 1
        # Each attempt writes to a folder of its own; one that fails midway is never committed.
        location = f"v{v}-{uuid.uuid4().hex[:12]}"
        if not self.buckets:
            self._conform(df).write.parquet(f"{self.path}/{location}/rows")
            held = {}
        else:
            rows = self._conform(df if arranged else self.arranged(df)).withColumn(BUCKET, self.bucket())
            rows.write.partitionBy(BUCKET).parquet(f"{self.path}/{location}")
            held = {b: at for b, at in self._held.items() if buckets is not None and b not in buckets}
            held |= {int(f.rsplit("=", 1)[1]): location for f in _folders(self.spark, f"{self.path}/{location}/{BUCKET}=*")}
        self._commit(v, location, note() if note else before, held)
        return v

    def append(self, df: DataFrame) -> None:
        """Add rows to the current version (the run log and the QC table).

        Every append writes a folder of its own, so jobs may append at the same
        time. A table without a commit yet reads as empty; its first append
        commits version 1.
        """
        if self.buckets:
            raise ValueError("rows of a keyed table are merged, not appended")
        if self.version() is None:
            try:
                self.overwrite(df)
                return
            except CommitConflict:  # another job has just made the table
                self.version()
        self._conform(df).write.parquet(f"{self.path}/{self._location}/{uuid.uuid4().hex}")

    def truncate(self) -> None:
        """Empty the table by committing an empty version (nothing to do before the first commit)."""
        if self.version() is not None:
            self.overwrite(self.spark.createDataFrame([], self.schema))


class AppendTable:
    """An append-only raw table partitioned by its batch stamp column.

    Folder names hold the stamps in UTC whatever the session's time zone, so
    every session reads the instants that were written. With ``by_load`` a
    partition below the stamp tells the loads apart. A load's rows of one stamp
    appear all at once, and loading them again replaces them, so a load that was
    stopped halfway can be repeated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_column: str = "process_date",
        new: bool = False,
        by_load: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.batch_column = batch_column
        self.by_load = by_load
        self._exists = False if new else None
        self._withdrawn: set[tuple[int, str]] | None = set() if new else None

    def exists(self) -> bool:
        if not self._exists:
            self._exists = bool(_folders(self.spark, f"{self.path}/{self.batch_column}=*"))
        return self._exists

    def read(self, loads: Collection[tuple[int, str]] | None = None, with_load: bool = False) -> DataFrame:
        """All rows, or those of the given loads; ``with_load`` adds the name of each row's load."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        # An explicit schema keeps the stamp a timestamp; inferring partition
        # values would turn microsecond stamps into text.
        schema = StructType([*self.schema.fields, StructField(LOAD, StringType())]) if self.by_load else self.schema
        rows = self.spark.read.schema(schema).option("timeZone", "UTC").parquet(self.path)
        # Both conditions are on partitions, so files that they leave out aren't read.
        name = F.concat_ws(":", F.unix_micros(self.batch_column), LOAD) if self.by_load else None
        listed = lambda found: [f"{stamp}:{load}" for stamp, load in found]
        if loads is not None:
            rows = rows.where(name.isin(listed(loads)))
        if self.by_load and (gone := self.withdrawn()):
            rows = rows.where(~name.isin(listed(gone)))
        return rows.select(*self.schema.names, *[LOAD] * with_load)

    def withdrawn(self) -> set[tuple[int, str]]:
        """Loads that no longer count."""
        if self._withdrawn is None:
            found = _folders(self.spark, f"{self.path}/_withdrawn")
            self._withdrawn = {tuple(r) for r in self.spark.read.parquet(*found).collect()} if found else set()
        return self._withdrawn

    def withdraw(self, stamp: int) -> None:
        """Leave out a batch from now on. Its files stay where they are; rows loaded later for its stamp count again."""
        gone = [load for load in self.loads() if load[0] == stamp]
        self.spark.createDataFrame(gone, "stamp long, load string").write.mode("append").parquet(f"{self.path}/_withdrawn")
        self._withdrawn = self.withdrawn() | set(gone)

    def loads(self) -> list[tuple[int, str]]:
        """Batch stamp (microseconds since the epoch) and name of every load, from folder names alone."""
        found = [unquote(p).rsplit("/", 2)[1:] for p in _folders(self.spark, f"{self.path}/{self.batch_column}=*/{LOAD}=*")]
        stamped = [(stamp.split("=", 1)[1], load.split("=", 1)[1]) for stamp, load in found]
        held = [(_micros(stamp), load) for stamp, load in stamped if stamp != "__HIVE_DEFAULT_PARTITION__"]
        return [load for load in held if load not in self.withdrawn()]

    def batches(self) -> list[int]:
        """The batch stamps held, oldest first, in microseconds since the epoch; no row is read."""
        return sorted({stamp for stamp, _ in self.loads()})

    def append(self, df: DataFrame, load: Column | None = None) -> None:
        """Add rows. ``load`` names what brought each row; by default the rows are one new load."""
        if self.by_load:
            self._replace(df, [self.batch_column, LOAD], load if load is not None else F.lit(uuid.uuid4().hex))
        else:
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            df.select(cols).write.mode("append").option("timeZone", "UTC").partitionBy(self.batch_column).parquet(self.path)

    def replace_batches(self, df: DataFrame) -> None:
        """Write ``df``, replacing only the batches (partitions) it holds; others stay untouched.

        Writing the same batch again therefore leaves one copy of it (used for
        tables derived per batch, such as cast rejects; raw history is only appended).
        """
        self._replace(df, [self.batch_column])

    def _replace(self, df: DataFrame, partitions: list[str], load: Column | None = None) -> None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        if load is not None:
            cols.append(load.cast("string").alias(LOAD))
        df.select(cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
            "timeZone", "UTC"
        ).partitionBy(*partitions).parquet(self.path)


def _micros(stamp: str) -> int:
    """Microseconds since the epoch of a UTC time such as 2021-03-04 05:06:07.5."""
    at = datetime.fromisoformat(stamp).replace(tzinfo=timezone.utc)
    return (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
