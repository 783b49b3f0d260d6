"""Bronze, silver and gold: the medallion layers of the event pipeline.

* bronze: one row per distinct bus record, the payload decoded into the
  fifteen event fields plus ``event_timestamp``; the record's topic,
  partition, offset, broker time and gateway travel alongside.
* silver: repeated events removed, rows without an event time dropped, and
  the rest routed by type into device sessions, bandwidth usage and DNS
  activity.
* gold: aggregates over silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.decode import ARRIVAL_ORDER, BRONZE_COLUMNS, decode_records
from gatewatch.sources.bus import distinct_records

# Silver table of each routed event type.  Alerts and unknown types are
# not routed anywhere.
SILVER_ROUTES = {
    "DEVICE_CONNECTED": "device_sessions",
    "DEVICE_DISCONNECTED": "device_sessions",
    "BANDWIDTH_USAGE": "bandwidth_usage",
    "DNS_QUERY": "dns_activity",
}
SILVER_TABLES = ("device_sessions", "bandwidth_usage", "dns_activity")
# Two events are repeats when they agree on these columns (nulls equal).
REPEAT_KEY = ["event_type", "device_ip", "domain", "session_id", "timestamp"]
SILVER_COLUMNS = ["silver_table"] + BRONZE_COLUMNS


def bronze(records: DataFrame) -> DataFrame:
    """Bronze rows (record columns + 16 event columns) from bus records.

    Copies of a record count once.
    """
    return decode_records(distinct_records(records))


def silver_table_of(event_type: Column) -> Column:
    expr = None
    for etype, table in SILVER_ROUTES.items():
        cond = event_type == etype
        expr = F.when(cond, table) if expr is None else expr.when(cond, table)
    return expr


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Silver rows from bronze rows.

    Repeats keep the earliest record in arrival order.  Because the event
    type and the timestamp text are part of the repeat key, routing and the
    null-time filter commute with deduplication; both run first, so the
    scan prunes what silver never needs and the dedup shuffle is smaller.
    The ``row_number() = 1`` filter becomes a per-partition group limit
    ahead of the shuffle.
    """
    routed = (bronze_rows
              .filter(F.col("event_type").isin(list(SILVER_ROUTES)))
              .filter(F.col("event_timestamp").isNotNull()))
    first = Window.partitionBy(*REPEAT_KEY).orderBy(*ARRIVAL_ORDER)
    kept = (routed.withColumn("_n", F.row_number().over(first))
            .filter(F.col("_n") == 1).drop("_n"))
    return kept.withColumn("silver_table", silver_table_of(F.col("event_type")))


def silver_of(silver_rows: DataFrame, table: str) -> DataFrame:
    return silver_rows.filter(F.col("silver_table") == table)


def bronze_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*BRONZE_COLUMNS)


def silver_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*SILVER_COLUMNS)


# --------------------------------------------------------------------- gold

def device_usage_summary(bandwidth: DataFrame) -> DataFrame:
    """Per-device totals of bytes and packets (null device is a group)."""
    return bandwidth.groupBy("device_ip").agg(
        F.sum("bytes_sent").alias("total_bytes_sent"),
        F.sum("bytes_received").alias("total_bytes_received"),
        F.sum("packets_sent").alias("total_packets_sent"),
        F.sum("packets_received").alias("total_packets_received"),
        F.count("device_ip").alias("observations"),
    )


def domain_counts(dns: DataFrame) -> DataFrame:
    """Queries per domain, case-sensitive (null domain is a group of count 0)."""
    return dns.groupBy("domain").agg(F.count("domain").alias("domain_count"))


def most_queried(counts: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` domains by count; ties by domain."""
    return counts.orderBy(F.col("domain_count").desc(), F.col("domain").asc_nulls_last()).limit(top_n)


def top_domains_exact(dns: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` domains by count, case-sensitive; ties by domain."""
    return most_queried(domain_counts(dns), top_n)


def hourly_bandwidth(bandwidth: DataFrame) -> DataFrame:
    """Bytes per device per one-hour UTC window ``[hour_start, hour_end)``."""
    hourly = bandwidth.groupBy(F.window("event_timestamp", "1 hour").alias("hour"),
                               "device_ip").agg(
        F.sum("bytes_sent").alias("hourly_bytes_sent"),
        F.sum("bytes_received").alias("hourly_bytes_received"))
    return hourly.select(F.col("hour.start").alias("hour_start"),
                         F.col("hour.end").alias("hour_end"), "device_ip",
                         "hourly_bytes_sent", "hourly_bytes_received")


GOLD_TABLES = {
    "gold_device_usage_summary": ("bandwidth_usage", device_usage_summary),
    "gold_top_domains": ("dns_activity", top_domains_exact),
    "gold_hourly_bandwidth": ("bandwidth_usage", hourly_bandwidth),
}

