"""Command-line entry for the feed jobs.

Batch partitioning::

    spark-submit --py-files urbanlake.zip -m urbanlake.cli weather \\
        --source s3://landing/bronze/weather --target s3://lake/weather --mode dynamic

Streaming sensor ingest (process what has landed and stop, or keep running)::

    spark-submit --py-files urbanlake.zip -m urbanlake.cli stream-sensor \\
        --landing s3://landing/bronze/sensor --target s3://lake/sensor \\
        --checkpoint s3://lake/_checkpoints/sensor [--continuous --interval "5 minutes"]
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from urbanlake.plans.feeds import partition_sensor_feed, partition_text_feed
from urbanlake.sources.csv_tree import POLLUTION_SCHEMA, SENSOR_SCHEMA, WEATHER_SCHEMA

TEXT_SCHEMAS = {"weather": WEATHER_SCHEMA, "pollution": POLLUTION_SCHEMA}


def _partition(spark: SparkSession, args) -> dict:
    if args.feed == "sensor":
        schema = None if args.infer_schema else SENSOR_SCHEMA
        run = partition_sensor_feed(spark, args.source, args.target, schema, args.mode)
    else:
        schema = None if args.infer_schema else TEXT_SCHEMAS[args.feed]
        run = partition_text_feed(spark, args.source, args.target, schema, args.mode)
    return {"feed": args.feed, "rows_in": run.rows_in, "rows_dated": run.rows_dated,
            "rows_dropped": run.rows_dropped}


def _stream(spark: SparkSession, args) -> dict:
    from urbanlake.streaming.jobs import stream_sensor_feed

    query = stream_sensor_feed(
        spark, args.landing, args.target, args.checkpoint,
        available_now=not args.continuous, interval=args.interval,
        max_files_per_trigger=args.max_files_per_trigger,
    )
    query.awaitTermination()
    progress = query.recentProgress
    return {"feed": "sensor", "batches": len(progress),
            "rows": int(sum(p.get("numInputRows", 0) for p in progress))}


def main(argv: list[str] | None = None) -> dict:
    p = argparse.ArgumentParser(description="Raw feed jobs: partition a CSV tree by date, or stream sensor files")
    sub = p.add_subparsers(dest="command", required=True)
    for feed in ("weather", "pollution", "sensor"):
        b = sub.add_parser(feed, help=f"partition the {feed} CSV tree by reading date")
        b.set_defaults(feed=feed, run=_partition)
        b.add_argument("--source", required=True, type=str.strip)
        b.add_argument("--target", required=True, type=str.strip)
        b.add_argument("--mode", default="append", choices=["append", "overwrite", "dynamic"])
        b.add_argument("--infer-schema", action="store_true", help="infer column types (extra pass)")
    s = sub.add_parser("stream-sensor", help="ingest sensor files as they land")
    s.set_defaults(run=_stream)
    s.add_argument("--landing", required=True, type=str.strip)
    s.add_argument("--target", required=True, type=str.strip)
    s.add_argument("--checkpoint", required=True, type=str.strip)
    s.add_argument("--continuous", action="store_true", help="keep running on a processing-time trigger")
    s.add_argument("--interval", default="1 minute")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"urbanlake-{args.command}").getOrCreate()
    report = args.run(spark, args)
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
