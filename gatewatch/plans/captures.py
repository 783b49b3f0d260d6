"""Jobs over captured tool lines (flow tables, DNS capture)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions.text import non_empty
from gatewatch.operators import captures, neighbors, overview
from gatewatch.plans.publishing import DNS_EPOCH_FIELDS, DNS_FIELDS, published
from gatewatch.session import run_folder
from gatewatch.sources.bus import DNS_RAW_TOPIC, DNS_TOPIC
from gatewatch.sources.tables import read_table

FLOW_COLUMNS = ["gateway_id", "seq", "device_ip", "bytes_sent", "bytes_received", "packets_sent",
                "packets_received", "interface", "timestamp"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_lines")


def flow_usage_events(spark: SparkSession, folder: str) -> DataFrame:
    """One bandwidth event per qualifying flow-table line."""
    return captures.flow_usage(_lines(spark, folder)).select(*FLOW_COLUMNS)


def flow_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Each gateway's five heaviest flow devices per day."""
    return captures.top_talkers(captures.flow_usage(_lines(spark, folder)), 5)


def net_flow_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per device and day by how much each flow grew between listings of the flow table."""
    return captures.net_flow_usage(read_table(spark, folder, "flow_polls"))


def _full_queries(spark: SparkSession, folder: str) -> DataFrame:
    """DNS lines that name both a device and a domain."""
    return captures.parsed_dns_lines(_lines(spark, folder)).filter(
        F.col("accepted") & non_empty(F.col("device_ip")) & non_empty(F.col("domain")))


def session_usage(spark: SparkSession, folder: str) -> DataFrame:
    """The usage record of every device session, with usage outside any session kept apart."""
    return overview.session_usage(neighbors.presence_runs(read_table(spark, folder, "neighbor_polls")),
                                  captures.flow_growth(read_table(spark, folder, "flow_polls")), _full_queries(spark, folder))


def device_usage_by_mac(spark: SparkSession, folder: str) -> DataFrame:
    """Daily flow bytes and DNS queries per MAC that held the address at that moment."""
    return overview.usage_by_mac(captures.flow_usage(_lines(spark, folder)), _full_queries(spark, folder),
                                 neighbors.neighbor_snapshots(read_table(spark, folder, "neighbor_polls")))


def dns_collector(spark: SparkSession, folder: str, bus_folder: str | None = None,
                  reject_path: str | None = None) -> DataFrame:
    """DNS query events from capture lines, contract-checked and published; lines that can't be parsed are kept."""
    parsed = captures.parsed_dns_lines(_lines(spark, folder))
    captures.dns_rejects(parsed).write.mode("append").parquet(reject_path or run_folder(spark, "dns-rejects"))
    return published(captures.dns_query_events(parsed).drop("captured_at"), DNS_TOPIC, DNS_FIELDS, bus_folder)


def dns_epoch_producer(spark: SparkSession, folder: str, bus_folder: str | None = None) -> DataFrame:
    """Epoch-timed DNS events of lines with both fields non-empty, published."""
    events = captures.dns_epoch_events(captures.parsed_dns_lines(_lines(spark, folder)))
    messages = events.withColumn("timestamp", F.col("epoch_seconds"))
    return published(messages, DNS_RAW_TOPIC, DNS_EPOCH_FIELDS, bus_folder).select(*events.columns)


def dns_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, rejects and empty fields of DNS capture per gateway-day."""
    return captures.reject_rate(captures.parsed_dns_lines(_lines(spark, folder)))


def top_domains_per_gateway_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each gateway's five most queried domains per day."""
    return captures.top_domains_per_gateway_day(captures.parsed_dns_lines(_lines(spark, folder)), 5)


def device_dns_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and device: queries, domains, first and last query."""
    return captures.device_dns_profile(captures.parsed_dns_lines(_lines(spark, folder)))
