"""Entry points that run all stages: the nightly run, and the load of a folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.check import run_quality_suite
from stratum.plans.ingest import ingest_folder, ingest_landed
from stratum.plans.publish import publish
from stratum.plans.refine import refine_pending
from stratum.sources.warehouse import Warehouse

# Order of the feeds in a run: dimensions before the fact.
ORDER = ("jobs", "departments", "hired_employees")


def nightly(spark: SparkSession, wh: Warehouse, landed_lines: DataFrame | str) -> None:
    """Run every stage in order; the first failing task stops the run and raises.

    ``landed_lines`` is a table of landed lines or the path of a folder of CSV
    deliveries, as :func:`stratum.plans.ingest.ingest_folder` reads it.
    """
    wh.provision()
    ingest = ingest_folder if isinstance(landed_lines, str) else ingest_landed
    for feed in ORDER:
        ingest(spark, wh, landed_lines, feed)
    for feed in ORDER:
        refine_pending(spark, wh, feed, f"refine_{feed}")
    publish(spark, wh, "publish_gold")
    run_quality_suite(spark, wh)


def load_folder(spark: SparkSession, wh: Warehouse, path: str, **options) -> None:
    """First load: bring a folder of CSV deliveries through ingest, refine and publish.

    All batches of a feed are applied with one upsert. Rows without a usable id,
    header lines among them, go to the rejects, so loading the files again
    changes neither the typed tables nor the reports. ``options`` go to the CSV
    reader, where a doubled quote stands for one in a quoted field by default.
    """
    for feed in ORDER:
        ingest_folder(spark, wh, path, feed, **{"escape": '"'} | options)
    for feed in ORDER:
        refine_pending(spark, wh, feed, f"refine_{feed}", one_pass=True, null_keys="drop")
    publish(spark, wh, "publish_gold")
