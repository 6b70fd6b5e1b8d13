"""Streaming ingest: landed lines read as a stream, appended to each feed's bronze.

A line is known by (file_name, landed_at, line_no). The keys of all lines taken
up are stored, and a line listed again, however much later, is left out; no
delivery is too old to be taken up. Every micro-batch appends each feed's rows
to its bronze table (one partition per delivery stamp) and one run-log row.

Before appending, a micro-batch records its intent: its start and the rows it
brings per feed and batch stamp. If it is replayed after a stop, it compares,
per stamp, the rows bronze holds with the rows of the micro-batches done
before: a stamp whose rows bronze already has is not appended again, and a
run-log row with the recorded start is not written again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from stratum.feeds import FEEDS
from stratum.plans.audit import ALL_OK, SUCCESS, utc_now
from stratum.sources import landed
from stratum.sources.tables import AppendTable, SnapshotTable
from stratum.sources.warehouse import LOG_SCHEMA, Warehouse

LINE_KEY = ["file_name", "landed_at", "line_no"]
DONE_SCHEMA = StructType([StructField("micro_batch", LongType())])
#: A row for each feed and stamp, and one without a feed for the micro-batch itself.
INTENT_SCHEMA = StructType(
    [
        StructField("micro_batch", LongType()),
        StructField("feed", StringType()),
        StructField("stamp", LongType()),  # microseconds since the epoch
        StructField("rows", LongType()),
        StructField("started", TimestampType()),
    ]
)
KEYS_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("micro_batch", LongType()),
    ]
)
LINES_SCHEMA = "feed string, file_name string, line_no int, text string, landed_at timestamp"


class StreamingIngest:
    def __init__(self, spark: SparkSession, wh: Warehouse, name: str = "landed", task_name: str = "ingest_landed_files"):
        self.spark = spark
        self.task_name = task_name
        self.wh = wh
        self.root = f"{wh.root}/streams/{name}"
        self.done = SnapshotTable(spark, f"{self.root}/done", DONE_SCHEMA)
        self.intent = SnapshotTable(spark, f"{self.root}/intent", INTENT_SCHEMA)
        self.keys = AppendTable(spark, f"{self.root}/keys", KEYS_SCHEMA, "micro_batch")

    def _new_lines(self, micro_batch: DataFrame, batch_id: int) -> DataFrame:
        """The lines that no earlier micro-batch brought, each once; their keys are stored."""
        path = self.wh.staging("landed-micro-batch")
        lines = micro_batch.dropDuplicates(LINE_KEY)
        # Only keys within the micro-batch's span of stamps can match.
        first, last = micro_batch.agg(*(F.unix_micros(f("landed_at")) for f in (F.min, F.max))).first()
        if first is not None and self.keys.exists():
            span = [F.timestamp_micros(F.lit(stamp)) for stamp in (first, last)]
            known = self.keys.read().where((F.col("micro_batch") < batch_id) & F.col("landed_at").between(*span))
            lines = lines.join(known.select(LINE_KEY), LINE_KEY, "left_anti")
        lines.write.parquet(path)
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(path)
        self.keys.replace_batches(lines.withColumn("micro_batch", F.lit(batch_id)))
        return lines

    def process(self, micro_batch: DataFrame, batch_id: int) -> None:
        if self.done.read().where(F.col("micro_batch") == batch_id).limit(1).count():
            return
        rows = landed.parse_lines(self._new_lines(micro_batch, batch_id))
        again = self._recorded_start(batch_id)
        held = self._already_appended(rows) if again else {}
        started = again or self._record_intent(rows, batch_id)
        for name, feed in FEEDS.items():
            mine = rows.where((F.col("feed") == name) & ~F.unix_micros("landed_at").isin(held.get(name, [])))
            self.wh.bronze(feed).append(
                mine.select(
                    *[F.col(landed.FIELDS[i]).alias(c) for i, c in enumerate(feed.raw_columns)],
                    F.col("landed_at").alias(feed.batch_column),
                )
            )
        logged = (F.col("task_name") == self.task_name) & (F.unix_micros("start_date") == started)
        if not (again and self.wh.log.read().where(logged).limit(1).count()):
            n = F.count(F.lit(1))
            values = [F.lit(self.task_name), F.lit(SUCCESS), F.lit(ALL_OK), F.timestamp_micros(F.lit(started)), F.lit(utc_now()), n, n]
            self.wh.log.append(rows.agg(*(v.alias(name) for v, name in zip(values, LOG_SCHEMA.names))))
        self.done.append(self.spark.createDataFrame([(batch_id,)], DONE_SCHEMA))

    def _recorded_start(self, batch_id: int) -> int | None:
        """When an earlier attempt of this micro-batch began, if there was one."""
        mine = self.intent.read().where((F.col("micro_batch") == batch_id) & F.col("feed").isNull())
        return mine.agg(F.max(F.unix_micros("started"))).first()[0]

    def _record_intent(self, rows: DataFrame, batch_id: int) -> int:
        # To the microsecond, so that the start tells micro-batches apart in the run log.
        started = F.lit(datetime.now(timezone.utc))
        whole = self.spark.range(1).select(F.lit(None).alias("feed"), F.lit(None).alias("stamp"), F.lit(0).alias("rows"))
        intent = _rows_per_stamp(rows).unionByName(whole)
        self.intent.append(intent.withColumns({"micro_batch": F.lit(batch_id), "started": started}))
        return self._recorded_start(batch_id)

    def _already_appended(self, rows: DataFrame) -> dict[str, list[int]]:
        """Stamps, per feed, whose rows an earlier attempt of this micro-batch appended."""
        done = self.intent.read().join(self.done.read(), "micro_batch", "left_semi")
        prior = done.groupBy("feed", "stamp").agg(F.sum("rows").alias("prior"))
        expected = _rows_per_stamp(rows).join(prior, ["feed", "stamp"], "left").na.fill(0, ["prior"])
        held: dict[str, list[int]] = {}
        for name, feed in FEEDS.items():
            stamp = F.unix_micros(feed.batch_column).alias("stamp")
            stored = self.wh.bronze(feed).read().groupBy(stamp).agg(F.count(F.lit(1)).alias("stored"))
            compared = expected.where(F.col("feed") == name).join(stored, "stamp", "left").na.fill(0, ["stored"])
            for r in compared.where("stored != prior").collect():
                if r.stored != r.prior + r.rows:
                    raise RuntimeError(
                        f"bronze {name} holds {r.stored} rows for stamp {r.stamp}, expected {r.prior} or {r.prior + r.rows}"
                    )
                held.setdefault(name, []).append(r.stamp)
        return held

    def run(self, source_path: str) -> None:
        query = (
            self.spark.readStream.schema(LINES_SCHEMA).parquet(source_path).writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def appended(self) -> DataFrame:
        """Bronze rows of all feeds, fields by position: feed, process_date, f1..f5."""
        out = None
        for name, feed in FEEDS.items():
            b = self.wh.bronze(feed).read()
            cols = [F.col(c).alias(landed.FIELDS[i]) for i, c in enumerate(feed.raw_columns)]
            cols += [F.lit(None).cast("string").alias(f) for f in landed.FIELDS[len(cols):]]
            part = b.select(F.lit(name).alias("feed"), F.col(feed.batch_column).alias("process_date"), *cols)
            out = part if out is None else out.unionByName(part)
        return out


def _rows_per_stamp(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feed", F.unix_micros("landed_at").alias("stamp")).agg(F.count(F.lit(1)).alias("rows"))
