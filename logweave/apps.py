"""Command-line applications for scheduled and long-running jobs.

Run with ``spark-submit --py-files logweave.zip logweave/apps.py <command> ...``
or ``python -m logweave.apps <command> ...``. Each command takes its input,
output and checkpoint locations as arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from logweave.operators.tables import VersionedTable
from logweave.plans.kvstore import merged_snapshot
from logweave.plans.landing import load_access_log
from logweave.schemas import KV_COMMANDS, KV_SNAPSHOT, RAW_LINES
from logweave.session import build_session
from logweave.streaming import flows


def spool_ingest(args: argparse.Namespace) -> None:
    """Ingest landed spool lines (Parquet) once per file path into the events table, which :func:`flows.spool_table` reads."""
    spark = build_session("spool-ingest")
    reader = spark.readStream.schema(RAW_LINES)
    if args.archive:
        # Finished landing files are moved out of the input folder once ingested.
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", args.archive)
    lines = reader.parquet(args.input)
    if args.source:
        lines = lines.where(F.col("source") == args.source)
    flows.ingest_spool(lines, flows.spool_table(spark, args.output, args.table), args.checkpoint)


def access_load(args: argparse.Namespace) -> None:
    """Validate and load landed access rows into a day-partitioned table plus a quarantine table."""
    spark = build_session("access-load")
    load_access_log(spark, args.input, args.output, args.quarantine)


def snapshot_merge(args: argparse.Namespace) -> None:
    """Merge the current snapshot with the command log and publish the next snapshot version."""
    spark = build_session("snapshot-merge")
    table = VersionedTable(spark, args.table)
    if table.current_version() is None:
        table.write(spark.read.schema(KV_SNAPSHOT).parquet(args.snapshot).drop("taken_at"), sort_by=["key"])
    snap = table.read()
    cmds = spark.read.schema(KV_COMMANDS).parquet(args.commands)
    table.write(merged_snapshot(snap, cmds), sort_by=["key"])


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logweave")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("spool-ingest", help=spool_ingest.__doc__)
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--source", default="spool")
    s.add_argument("--table", default=None, help="name of the events table in the catalog")
    s.add_argument("--archive", default=None, help="folder that receives finished landing files")
    s.set_defaults(run=spool_ingest)
    a = sub.add_parser("access-load", help=access_load.__doc__)
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--quarantine", required=True)
    a.set_defaults(run=access_load)
    m = sub.add_parser("snapshot-merge", help=snapshot_merge.__doc__)
    m.add_argument("--snapshot", required=True, help="initial snapshot, used when the table has no version")
    m.add_argument("--commands", required=True)
    m.add_argument("--table", required=True, help="root folder of the versioned snapshot table")
    m.set_defaults(run=snapshot_merge)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
