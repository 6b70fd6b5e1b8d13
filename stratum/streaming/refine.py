"""Streaming refine: raw batches read as a stream and upserted into silver.

The stream's rows are staged, partitioned by batch stamp. Batches arrive in
stamp order, so a batch is complete once a later stamp has been seen. Complete
batches not yet applied are refined together in one upsert (the same rows as
refining them one by one, see :func:`stratum.operators.refine.collapse_batches`).
The newest batch is held, over restarts too, until a later one arrives or the
caller declares it complete with :meth:`StreamingRefine.flush`. A batch split
over micro-batches or runs is thus still deduplicated as one batch.

The silver commit itself records the newest batch applied, so a restart neither
loses a batch nor applies one twice, wherever the stop fell. Rows that arrive
for a batch already applied raise an error, as silver can't take them up.
A micro-batch replayed after a failure only stages rows again, which changes no
survivor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratum.feeds import Feed
from stratum.operators.merge import ACTION, DEFAULT_BROADCAST_MAX_ROWS, KEEP, broadcastable, merge_actions, row_bytes
from stratum.operators.refine import collapse_batches
from stratum.plans.refine import lies_by_bucket
from stratum.sources.tables import AppendTable, SnapshotTable
from stratum.sources.warehouse import Warehouse, bronze_schema

# Batch stamps are kept as microseconds since the epoch, exact on their way through Python.
SEEN_SCHEMA = StructType([StructField("stamp", LongType()), StructField("micro_batch", LongType())])


class StreamingRefine:
    """Refines one feed's raw stream into its silver table.

    ``on_apply`` gets the rows that each upsert wrote, with the values they
    replaced, and the newest batch they come from (microseconds). It is called
    after silver is committed, and again after a restart if the stop may have
    come before it was done: it must ignore a batch that it has taken up.
    """

    def __init__(
        self,
        spark: SparkSession,
        wh: Warehouse,
        feed: Feed,
        name: str,
        on_apply: Callable[[DataFrame, int], None] | None = None,
        broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    ):
        self.spark = spark
        self.wh = wh
        self.feed = feed
        self.root = f"{wh.root}/streams/{name}"
        self.staged = AppendTable(spark, f"{self.root}/staged", bronze_schema(feed), feed.batch_column)
        # The stamps that each micro-batch brought, so finding complete batches never scans the staged rows.
        self.seen = SnapshotTable(spark, f"{self.root}/seen", SEEN_SCHEMA)
        self.on_apply = on_apply
        self.broadcast_max_rows = broadcast_max_rows

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def _micros(self) -> Column:
        return F.unix_micros(self.feed.batch_column)

    def _applied_upto(self) -> int | None:
        return (self.wh.silver(self.feed).note() or {}).get("applied_upto")

    def _newest_pending(self) -> list[int]:
        """The two newest stamps seen and not applied, newest first."""
        stamps = self.seen.read().select("stamp").distinct()
        if (upto := self._applied_upto()) is not None:
            stamps = stamps.where(F.col("stamp") > upto)
        return [r.stamp for r in stamps.orderBy(F.desc("stamp")).limit(2).collect()]

    def _report(self) -> None:
        """Hand the changes of the newest silver commit to ``on_apply``."""
        note = self.wh.silver(self.feed).note() or {}
        if self.on_apply is not None and "changes" in note:
            merged = self.spark.read.parquet(note["changes"])
            self.on_apply(merged.where(F.col(ACTION) != KEEP), note["applied_upto"])

    def _apply(self, last: int) -> None:
        """Upsert every staged batch behind the newest applied one, up to the stamp ``last``."""
        upto = self._applied_upto()
        rows = self.staged.read().where(self._micros <= last)
        if upto is not None:
            rows = rows.where(self._micros > upto)
        target = self.wh.silver(self.feed)
        # Stage the collapsed source: it cuts lineage and its size picks the merge plan.
        source_path = self.wh.staging(f"{self.feed.name}-stream-source")
        counted = Observation("stream_source_rows")
        collapsed = collapse_batches(rows, self.feed)
        collapsed.observe(counted, F.count(F.lit(1)).alias("n"), row_bytes(collapsed).alias("bytes")).write.parquet(
            source_path
        )
        source = self.spark.read.schema(self.feed.schema).parquet(source_path)
        fits = broadcastable(counted.get["n"], counted.get["bytes"], self.broadcast_max_rows)
        keys, plan = list(self.feed.keys), "broadcast" if fits else "shuffle"
        note = {k: v for k, v in (target.note() or {}).items() if k != "changes"} | {"applied_upto": last}
        touched = target.buckets_of(source)
        merged = merge_actions(target.read(touched), source, keys, plan, keep_previous=self.on_apply is not None)
        if self.on_apply is not None:
            note["changes"] = self.wh.staging(f"{self.feed.name}-stream-changes")
            # A join that shuffles silver is made once: the changes and the new rows are both read from what it gave.
            (merged if plan == "shuffle" else merged.where(F.col(ACTION) != KEEP)).write.parquet(note["changes"])
            if plan == "shuffle":
                merged = self.spark.read.schema(merged.schema).parquet(note["changes"])
        rows = merged.select(*target.schema.names)
        target.overwrite(rows, lambda: note, touched, lies_by_bucket(target, touched, plan))
        self._report()

    def _stage(self, micro_batch: DataFrame, batch_id: int) -> None:
        upto = self._applied_upto()
        if not self.seen.exists():
            # Batches that silver held before the stream began are passed over.
            self.seen.overwrite(self.spark.createDataFrame([], SEEN_SCHEMA), lambda: {"held_before": upto})
        if self.seen.read().where(F.col("micro_batch") == batch_id).limit(1).count():
            return
        if (before := (self.seen.note() or {}).get("held_before")) is not None:
            micro_batch = micro_batch.where(self._micros > before)
        stamps = [r[0] for r in micro_batch.select(self._micros).distinct().collect()]
        if not stamps:
            return
        if upto is not None and min(stamps) <= upto:
            raise ValueError(f"rows of batch {min(stamps)} arrived after batch {upto} was applied")
        self.staged.append(micro_batch)
        self.seen.append(self.spark.createDataFrame([(s, batch_id) for s in stamps], SEEN_SCHEMA))

    def process(self, micro_batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: stage the rows, then apply every complete batch."""
        self._report()
        self._stage(micro_batch, batch_id)
        if len(pending := self._newest_pending()) > 1:
            self._apply(pending[1])

    def flush(self) -> None:
        """Apply the held newest batch. Call it only when all of that batch has arrived."""
        self._report()
        if pending := self._newest_pending():
            self._apply(pending[0])

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Read raw batches from ``source_path`` as a stream until it is drained; the newest one stays held."""
        reader = self.spark.readStream.schema(bronze_schema(self.feed)).option("timeZone", "UTC")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source_path).writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
