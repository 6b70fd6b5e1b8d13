"""Command line: run the pipeline's jobs against a warehouse folder.

    python -m stratum nightly  --warehouse PATH --landed PATH_TO_LANDED_LINES
    python -m stratum nightly  --warehouse PATH --files FOLDER
    python -m stratum load     --warehouse PATH --files FOLDER
    python -m stratum ingest   --warehouse PATH --landed PATH --feed jobs
    python -m stratum ingest   --warehouse PATH --files CSV_PATH --feed jobs
    python -m stratum refine   --warehouse PATH --feed hired_employees [--pending [--one-pass]]
    python -m stratum publish  --warehouse PATH
    python -m stratum check    --warehouse PATH

``--landed`` names a Parquet table of landed lines (feed, file_name, line_no,
text, landed_at). ``--files`` names CSV files: for ingest any path, loaded as
one batch; for nightly and load a folder with ``<feed>/landed_at=<UTC time>/``. Each command appends its run-log rows to the warehouse's
log table and exits non-zero when a task fails.
"""

from __future__ import annotations

import argparse
import sys

from stratum.plans.audit import TaskFailed
from stratum.session import build_session
from stratum.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="stratum")
    p.add_argument("command", choices=["nightly", "load", "ingest", "refine", "publish", "check"])
    p.add_argument("--warehouse", required=True)
    source = p.add_mutually_exclusive_group()
    source.add_argument("--landed")
    source.add_argument("--files")
    p.add_argument("--feed")
    p.add_argument(
        "--pending", action="store_true",
        help="refine every batch after the newest one applied, one after another",
    )
    p.add_argument("--one-pass", action="store_true", help="with --pending: apply all of them with one upsert")
    p.add_argument("--master")
    a = p.parse_args(argv)
    if a.command in ("nightly", "ingest") and not (a.landed or a.files) or a.command == "load" and not a.files:
        p.error(f"{a.command} needs --files" + " or --landed" * (a.command != "load"))
    spark = build_session(master=a.master)
    wh = Warehouse(spark, a.warehouse)
    try:
        if a.command == "nightly":
            from stratum.plans.nightly import nightly

            nightly(spark, wh, a.files or spark.read.parquet(a.landed))
        elif a.command == "load":
            from stratum.plans.nightly import load_folder

            load_folder(spark, wh, a.files)
        elif a.command == "ingest":
            from stratum.plans.ingest import ingest_file, ingest_landed

            if a.files:
                ingest_file(spark, wh, a.files, a.feed)
            else:
                ingest_landed(spark, wh, spark.read.parquet(a.landed), a.feed)
        elif a.command == "refine":
            from stratum.plans.refine import refine_batch, refine_pending

            task = f"refine_{a.feed}"
            if a.pending:
                refine_pending(spark, wh, a.feed, task, one_pass=a.one_pass)
            else:
                refine_batch(spark, wh, a.feed, task)
        elif a.command == "publish":
            from stratum.plans.publish import publish

            publish(spark, wh)
        else:
            from stratum.plans.check import run_quality_suite

            run_quality_suite(spark, wh)
    except TaskFailed as err:
        print(err, file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
