"""Device sessions from connect and disconnect events.

A connect opens a session (replacing an open one) and a disconnect closes
the open session, if any.  The device's state after a row therefore depends
only on that row, so a session exists exactly where a disconnect directly
follows a connect once other actions are set aside: ``lag`` over the
device's rows in time order pairs them without any Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.decode import ARRIVAL_ORDER
from gatewatch.functions.eventtime import utc_day, whole_seconds_between
from gatewatch.functions.ordered import with_neighbours

OPEN, CLOSE = "connected", "disconnected"

# Session-length buckets: name, lower bound (inclusive), upper bound (exclusive).
LENGTH_BUCKETS = [
    ("under_1m", 0, 60),
    ("1m_10m", 60, 600),
    ("10m_1h", 600, 3600),
    ("1h_6h", 3600, 21600),
    ("6h_1d", 21600, 86400),
    ("over_1d", 86400, None),
]


def paired_sessions(events: DataFrame) -> DataFrame:
    """Sessions of positive length: ``device_ip, session_start, session_end,
    seconds`` (length truncated to whole seconds).

    Rows are ordered per device by ``event_timestamp``, ties by arrival of
    their bus record.  Null devices are skipped; the empty string is a
    device.  Unclosed sessions and orphan disconnects give nothing.
    """
    rows = events.filter(F.col("device_ip").isNotNull()
                         & F.col("event_action").isin(OPEN, CLOSE)).select(
        "device_ip", "event_action", "event_timestamp", *ARRIVAL_ORDER)
    # Previous row per device, windowed per device and day so that one busy
    # device is spread over as many tasks as it has days.
    rows = with_neighbours(rows, ["device_ip"], ["event_timestamp", *ARRIVAL_ORDER],
                           previous=["event_action", "event_timestamp"],
                           bucket=F.unix_date(utc_day(F.col("event_timestamp"))))
    closed = rows.filter((F.col("event_action") == CLOSE) & (F.col("prev_event_action") == OPEN)
                         & (F.col("event_timestamp") > F.col("prev_event_timestamp")))
    return closed.select(
        "device_ip", F.col("prev_event_timestamp").alias("session_start"),
        F.col("event_timestamp").alias("session_end"),
        whole_seconds_between(F.col("event_timestamp"), F.col("prev_event_timestamp")).alias("seconds"))


def sessions_so_far(events: DataFrame) -> DataFrame:
    """Paired sessions, and one without an end for each device whose last event is a connect."""
    acted = events.filter(F.col("device_ip").isNotNull() & F.col("event_action").isin(OPEN, CLOSE))
    last = acted.groupBy("device_ip").agg(F.max(F.struct("event_timestamp", *ARRIVAL_ORDER, "event_action")).alias("last"))
    open_ = last.filter(F.col("last.event_action") == OPEN).select(
        "device_ip", F.col("last.event_timestamp").alias("session_start"), F.lit(None).cast("timestamp").alias("session_end"),
        F.lit(None).cast("bigint").alias("seconds"))
    return paired_sessions(events).unionByName(open_)


def connected_seconds(sessions: DataFrame) -> DataFrame:
    """Total whole seconds per device over its sessions."""
    return sessions.groupBy("device_ip").agg(F.sum("seconds").alias("seconds"))


def length_bucket(seconds):
    expr = None
    for name, low, high in LENGTH_BUCKETS:
        cond = seconds >= low if high is None else (seconds >= low) & (seconds < high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def length_distribution(sessions: DataFrame) -> DataFrame:
    """Histogram of session lengths by bucket."""
    return sessions.groupBy(length_bucket(F.col("seconds")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("seconds").alias("total_seconds"),
        F.count_distinct("device_ip").alias("devices"))


def daily_length_quantiles(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC day of session end: exact count and approximate p50/p90/p99.

    ``percentile_approx`` keeps a bounded sketch per day, so memory does
    not grow with the number of sessions; its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    daily = sessions.groupBy(utc_day(F.col("session_end")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return daily.select("day", "sessions", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
