"""Command-line entry point: ``python -m gatewatch {alerts,bronze,silver,gold,publish}``.

* ``alerts`` watches the event topics and publishes alerts to the alert
  topic of the same bus; their rows are kept in ``<output>/alerts``.
* ``bronze`` streams bus records (Kafka, or a folder of bus files) into
  ``<output>/bronze``.
* ``silver`` tails bronze into ``<output>/silver_{device_sessions,
  bandwidth_usage,dns_activity}``, one checkpoint per table.
* ``gold`` reads silver in batch and rewrites ``<output>/gold/gold_*``.
* ``publish`` turns captured gateway output in ``--data-folder`` into bus
  records (``--bus-folder`` or Kafka) and writes rejected DNS lines to
  ``<output>/dns_rejects``.

Streams run until stopped, or with ``--available-now`` until caught up.
"""

from __future__ import annotations

import argparse

from gatewatch.plans import producers
from gatewatch.plans.alerts import alert_publisher
from gatewatch.plans.lakehouse import write_gold_tables
from gatewatch.session import build_session
from gatewatch.sources.bus import EVENT_TOPICS, kafka_stream
from gatewatch.sources.sinks import publish_kafka
from gatewatch.sources.tables import stream_table
from gatewatch.streaming import pipeline
from gatewatch.streaming.alerts import start_alert_service
from gatewatch.streaming.runner import run_to_end


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="gatewatch", description=__doc__.splitlines()[0])
    p.add_argument("mode", choices=["alerts", "bronze", "silver", "gold", "publish"])
    p.add_argument("--data-folder", help="raw captured tables, for publish")
    p.add_argument("--output-dir", required=True, help="base folder of bronze, silver and gold")
    p.add_argument("--checkpoint-dir", required=True, help="shared folder for stream checkpoints")
    p.add_argument("--topics", default=",".join(EVENT_TOPICS), help="topics bronze subscribes to")
    p.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    p.add_argument("--bus-folder", help="folder holding bus_messages files, instead of Kafka")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(f"gatewatch-{args.mode}")
    out, cp = args.output_dir.rstrip("/"), args.checkpoint_dir.rstrip("/")
    topics = tuple(t for t in args.topics.split(",") if t)
    if args.mode in ("bronze", "alerts"):
        if args.kafka_servers:
            bus = kafka_stream(spark, args.kafka_servers, topics, args.starting_offsets)
        elif args.bus_folder:
            bus = stream_table(spark, args.bus_folder, "bus_messages")
        else:
            raise SystemExit(f"{args.mode} needs --kafka-servers or --bus-folder")
    if args.mode == "alerts":
        if args.kafka_servers:
            publish = lambda rows, _: publish_kafka(rows.select("topic", "key", "value"), args.kafka_servers)
        else:
            publish = alert_publisher(args.bus_folder)
        run_to_end(start_alert_service(bus, f"{out}/alerts", publish, f"{cp}/alerts", available_now=args.available_now))
    elif args.mode == "bronze":
        run_to_end(pipeline.start_bronze(bus, f"{out}/bronze", f"{cp}/bronze", topics=topics, available_now=args.available_now))
    elif args.mode == "silver":
        queries = pipeline.start_silver(spark, f"{out}/bronze", out, cp, available_now=args.available_now)
        if args.available_now:
            for q in queries:
                run_to_end(q)
        else:
            spark.streams.awaitAnyTermination()
    elif args.mode == "gold":
        write_gold_tables(spark, out, f"{out}/gold").show(truncate=False)
    else:
        if not args.data_folder:
            raise SystemExit("publish needs --data-folder")
        producers.publish(producers.producer_messages(spark, args.data_folder), args.bus_folder, args.kafka_servers)
        producers.write_rejects(spark, args.data_folder, f"{out}/dns_rejects")


if __name__ == "__main__":
    main()
