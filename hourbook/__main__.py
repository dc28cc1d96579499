"""Command-line entry points, for ``spark-submit`` or ``python -m hourbook``.

``flight-hours`` runs the batch job: read the snapshot and flight CSV files,
roll up, check, replace the status table and write its marker.
``notify`` runs the notification stream from an event folder into an outbox,
either draining what is there or continuously.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from hourbook.plans.flight_hours_job import run_flight_hours_job
from hourbook.schemas import DEFAULT_STATUS_TABLE
from hourbook.session import SCALE_CONF
from hourbook.sources.csv_files import read_aircraft_csv, read_flights_csv
from hourbook.streaming.notifications import start_notification_stream


def _options(pairs: list[str]) -> dict[str, str]:
    options = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise argparse.ArgumentTypeError(f"expected key=value, got {pair!r}")
        options[key] = value
    return options


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="hourbook", description=__doc__.split("\n\n")[0])
    commands = top.add_subparsers(dest="command", required=True)

    batch = commands.add_parser("flight-hours", help="roll up flight hours and publish the status table")
    batch.add_argument("--aircraft", required=True, help="snapshot CSV file(s) or folder")
    batch.add_argument("--flights", required=True, help="flight CSV file(s) or folder")
    batch.add_argument("--marker-root", required=True, help="root under which processed/<table>/_SUCCESS goes")
    batch.add_argument("--target", help="path of the status table, replaced in place")
    batch.add_argument(
        "--versions-root", help="instead of --target: folder for table versions; the catalog table is repointed"
    )
    batch.add_argument("--table", default=DEFAULT_STATUS_TABLE, help="status table name")
    batch.add_argument("--format", default="parquet", help="output format or connector")
    batch.add_argument("--option", action="append", default=[], help="writer option key=value")

    stream = commands.add_parser("notify", help="turn completion-marker events into messages")
    stream.add_argument("--events", required=True, help="folder (or file) of stored storage events")
    stream.add_argument("--outbox", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--bucket", required=True, help="the watched bucket")
    stream.add_argument("--unique", action="store_true", help="one message per event id")
    stream.add_argument("--every", help="run continuously with this trigger interval, e.g. '30 seconds'")
    return top


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hourbook-{args.command}").getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in SCALE_CONF.items():
        if not given.contains(key):  # what the session was started with wins
            spark.conf.set(key, value)
    if args.command == "flight-hours":
        report = run_flight_hours_job(
            spark,
            read_aircraft_csv(spark, args.aircraft),
            read_flights_csv(spark, args.flights),
            args.marker_root,
            target_path=args.target,
            table=args.table,
            fmt=args.format,
            options=_options(args.option),
            input_paths=[args.aircraft, args.flights],
            versions_root=args.versions_root,
        )
        print(report)
        return 0
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query = start_notification_stream(
        spark, args.events, args.outbox, args.checkpoint, args.bucket, unique=args.unique, trigger=trigger
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
