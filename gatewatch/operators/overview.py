"""Reports that bring several feeds of a gateway together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.eventtime import utc_day
from gatewatch.functions.ordered import with_latest
from gatewatch.functions.text import mac_key


def usage_by_mac(flows: DataFrame, queries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Flow bytes and DNS queries per gateway, UTC day and physical device.

    Each line is booked to the MAC that held its address in the latest poll
    up to then; the MAC is null for an address not yet seen.
    """
    lines = flows.select("gateway_id", "captured_at", "device_ip", "bytes_sent", "bytes_received").unionByName(
        queries.select("gateway_id", "captured_at", "device_ip", "domain"), allowMissingColumns=True)
    booked = with_latest(lines, snapshots, ["gateway_id", "device_ip"], "captured_at", ["seq"], "device_mac")
    return booked.groupBy("gateway_id", utc_day(F.col("captured_at")).alias("day"),
                          mac_key(F.col("device_mac")).alias("device_mac")).agg(
        F.count_distinct("device_ip").alias("addresses"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"),
        F.coalesce(F.sum("bytes_received"), F.lit(0)).alias("bytes_received"),
        F.count("domain").alias("queries"),
        F.count_distinct(F.lower("domain")).alias("domains"))


def session_usage(runs: DataFrame, flows: DataFrame, queries: DataFrame) -> DataFrame:
    """Traffic and DNS use of every device session, idle ones included.

    Each line belongs to the session of its gateway and address that began
    last up to then, unless that one had ended.  What lies in no session is
    summed per gateway and address, with null session columns.  Sessions
    and lines are stacked, not joined, so a busy session is summed in parts.
    """
    device, session = ["gateway_id", "device_ip"], ["first_seq", "first_seen", "ended_at", "device_mac"]
    lines = flows.select(*device, "captured_at", "bytes_sent", "bytes_received").unionByName(
        queries.select(*device, "captured_at", F.lower("domain").alias("domain")), allowMissingColumns=True)
    begun = runs.select(*device, F.col("first_seen").alias("captured_at"), "first_seq", F.struct(*session).alias("session"))
    booked = with_latest(lines, begun, device, "captured_at", ["first_seq"], "session")
    over = F.col("session.ended_at") <= F.col("captured_at")
    used = booked.withColumn("session", F.when(~F.coalesce(over, F.lit(False)), F.col("session")))
    every = used.select(*device, "session.*", "bytes_sent", "bytes_received", "domain").unionByName(
        runs.select(*device, *session), allowMissingColumns=True)
    return every.groupBy(*device, *session).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bytes_sent", "bytes_received")],
        F.count("domain").alias("queries"), F.count_distinct("domain").alias("domains"))


def side_by_side(reports: list[DataFrame]) -> DataFrame:
    """One row per ``gateway_id`` and ``day`` of any report, with the sums of all their figures.

    Reports are stacked, not joined, so none multiplies another's rows.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    figures = [c for c in stacked.columns if c not in ("gateway_id", "day")]
    return stacked.groupBy("gateway_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
