"""The message bus: topic names, record identity and stream sources.

Bus rows carry Kafka's columns plus the sending gateway.  A consumer restart
can deliver the same record twice; rows equal in ``(topic, partition,
offset)`` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.sources.tables import BUS_SCHEMA, read_table

CONNECTION_TOPIC = "connection_events"
BANDWIDTH_TOPIC = "bandwidth_events"
DNS_TOPIC = "dns_activity_events"
ALERT_TOPIC = "anomaly_events"
DNS_RAW_TOPIC = "dns_capture_raw"
DEVICE_TOPIC = "device-events"

# The four topics that carry contract events; bronze subscribes to these.
EVENT_TOPICS = (CONNECTION_TOPIC, BANDWIDTH_TOPIC, DNS_TOPIC, ALERT_TOPIC)
RECORD_KEY = ["topic", "partition", "offset"]


def bus_records(spark: SparkSession, folder: str,
                topics: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Distinct bus records of ``topics`` (all topics when None).

    The topic filter is pushed into the Parquet scan; copies of a record
    are removed with one shuffle on the record key.
    """
    bus = read_table(spark, folder, "bus_messages")
    if topics is not None:
        bus = bus.filter(F.col("topic").isin(list(topics)))
    return distinct_records(bus)


def distinct_records(bus: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are identical.

    Spark plans this as a sort-based aggregate with a map-side partial
    step, so local copies vanish before the shuffle; columns a job does not
    use are pruned from the aggregate.  (A hash ``distinct`` over whole
    rows was measured slower: it hashes every payload.)
    """
    return bus.dropDuplicates(RECORD_KEY)


def kafka_stream(spark: SparkSession, bootstrap_servers: str,
                 topics: tuple[str, ...] = EVENT_TOPICS,
                 starting_offsets: str = "latest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to bus topics through Spark's Kafka source.

    Needs the Kafka connector on the classpath.  ``gateway_id`` comes from
    the record header of that name.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    gateway = F.expr(
        "cast(element_at(filter(headers, h -> h.key = 'gateway_id'), 1).value as string)")
    return raw.select(*[F.col(f.name) if f.name != "gateway_id" else gateway.alias("gateway_id")
                        for f in BUS_SCHEMA.fields])
