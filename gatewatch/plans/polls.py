"""Jobs over neighbour-table polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions.eventtime import naive_micros_text
from gatewatch.operators import captures, identity, neighbors
from gatewatch.plans.publishing import CONNECTION_FIELDS, published
from gatewatch.sources.bus import CONNECTION_TOPIC, DEVICE_TOPIC
from gatewatch.sources.tables import read_table


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "neighbor_polls")


def neighbor_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per present device per poll."""
    return neighbors.neighbor_snapshots(_polls(spark, folder))


def gateway_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Polls, empty polls, most devices and unparsable lines per gateway-day."""
    return neighbors.poll_health(_polls(spark, folder))


def connection_collector(spark: SparkSession, folder: str, bus_folder: str | None = None) -> DataFrame:
    """Connect and disconnect events from successive polls, contract-checked and published."""
    events = neighbors.presence_changes(_polls(spark, folder)).drop("captured_at")
    return published(events, CONNECTION_TOPIC, CONNECTION_FIELDS, bus_folder)


def device_presence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive polls listing each device."""
    return neighbors.presence_runs(_polls(spark, folder)).drop("device_mac")


def connected_time_from_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Connected time per device and gateway from closed presence runs."""
    return neighbors.connected_time(neighbors.presence_runs(_polls(spark, folder)))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses and MACs per gateway per day."""
    return neighbors.daily_active(_polls(spark, folder))


def mac_changes_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """MAC changes per address on its gateway."""
    return neighbors.mac_changes(_polls(spark, folder))


def shared_private_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses listed by more than one gateway."""
    return neighbors.shared_addresses(_polls(spark, folder))


def gateway_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Polls whose clock ran behind the gateway's previous poll."""
    return neighbors.clock_skew(_polls(spark, folder))


def device_seen_events(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of each address and MAC pair per gateway."""
    return neighbors.device_seen_events(neighbors.first_seen_pairs(_polls(spark, folder)))


def new_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New address and MAC pairs per gateway per day."""
    return neighbors.new_devices_daily(neighbors.first_seen_pairs(_polls(spark, folder)))


def ip_mac_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Device identities: components of the address-MAC graph per gateway."""
    return identity.identity_groups(neighbors.neighbor_snapshots(_polls(spark, folder)))


def discovery_events(spark: SparkSession, folder: str) -> DataFrame:
    """Discovery events per qualifying neighbour line plus raw DNS packet events."""
    lines = neighbors.discovery_lines(_polls(spark, folder))
    found = lines.select(F.lit("DEVICE_DISCOVERY").alias("event_type"), "gateway_id", "seq",
                         F.col("ip").alias("device_ip"), F.col("mac").alias("device_mac"), "state",
                         F.lit(None).cast("string").alias("raw"),
                         naive_micros_text(F.col("captured_at")).alias("timestamp"))
    packets = captures.dns_packet_events(read_table(spark, folder, "capture_lines")).select(
        "event_type", "gateway_id", "seq", F.lit(None).cast("string").alias("device_ip"),
        F.lit(None).cast("string").alias("device_mac"), F.lit(None).cast("string").alias("state"),
        "raw", "timestamp")
    return found.unionByName(packets)


def device_tracker(spark: SparkSession, folder: str, bus_folder: str | None = None) -> DataFrame:
    """First-seen devices plus one activity event per packet line, published."""
    seen = neighbors.device_seen_events(neighbors.first_seen_pairs(_polls(spark, folder))).select(
        "event_type", "gateway_id", "seq", "timestamp", "ip", "mac", "state",
        F.lit(None).cast("string").alias("raw_log"))
    activity = captures.packet_activity(read_table(spark, folder, "capture_lines")).select(
        "event_type", "gateway_id", "seq", "timestamp", F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("mac"), F.lit(None).cast("string").alias("state"), "raw_log")
    fields = ["event_type", "timestamp", "ip", "mac", "state", "raw_log"]
    return published(seen.unionByName(activity), DEVICE_TOPIC, fields, bus_folder, key="ip")
