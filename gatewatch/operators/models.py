"""A learned per-device behaviour model for DNS and bandwidth.

Fixed thresholds treat a busy media box and an idle sensor alike.  This
model learns each device's normal hourly behaviour instead: ``log1p`` of its
hourly DNS queries, distinct domains and bytes moved.  Every hour is scored
by how many standard deviations it lies above what the device did in its
earlier hours, so a spike never raises its own baseline.  The fleet's earlier
behaviour counts as a day of history, which a new device starts from and a
long-known one outgrows.

A device is an address on a gateway, since gateways reuse private addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.eventtime import hour_start
from gatewatch.functions.text import non_empty

DEVICE = ["gateway_id", "device_ip"]
FEATURES = ["dns_queries", "dns_domains", "bytes_moved"]
FLEET_HOURS = 24  # how many hours of a device's own history the fleet's counts for
Z_ALERT = 3.0
_LEAST_SPREAD = 0.25


def hourly_features(dns: DataFrame, bandwidth: DataFrame) -> DataFrame:
    """Per device and active hour: DNS queries, distinct domains, bytes moved."""
    hour = hour_start(F.col("event_timestamp")).alias("hour_start")
    d = dns.filter(non_empty(F.col("device_ip"))).groupBy(*DEVICE, hour).agg(
        F.count(F.lit(1)).alias("dns_queries"),
        F.count_distinct(F.when(F.col("domain") != "", F.lower("domain"))).alias("dns_domains"))
    moved = F.coalesce(F.col("bytes_sent"), F.lit(0)) + F.coalesce(F.col("bytes_received"), F.lit(0))
    b = bandwidth.filter(non_empty(F.col("device_ip")) & (F.col("device_ip") != "hotspot_gateway")).groupBy(
        *DEVICE, hour).agg(F.sum(moved).alias("bytes_moved"))
    # One side may lack a row, and a record may lack its gateway: group rather than join.
    both = d.unionByName(b, allowMissingColumns=True)
    return both.groupBy(*DEVICE, "hour_start").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in FEATURES])


def _history(rows: DataFrame, window) -> list[Column]:
    """Hours, sums and sums of squares of all rows before the current one."""
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in rows.columns if c.startswith("_")]


def score(features: DataFrame, z_alert: float = Z_ALERT, fleet_hours: float = FLEET_HOURS) -> DataFrame:
    """Score device-hours against earlier ones: a z-score per feature,
    ``score`` the largest, ``is_anomaly`` when it exceeds ``z_alert``.

    ``hours`` is how many earlier hours the device was active.  In the
    fleet's first hour there is nothing to compare with, and scores are 0.
    """
    logs = {f"_{c}": F.log1p(F.col(c)) for c in FEATURES}
    rows = features.withColumns({"_hours": F.lit(1), **logs, **{f"{n}_2": v * v for n, v in logs.items()}})
    sums = [c for c in rows.columns if c.startswith("_")]
    # One row per hour of the whole period, so a single task can run through them.
    fleet = rows.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in sums])
    fleet = fleet.select("hour_start", *[c.alias(f"fleet{n}") for c, n in zip(
        _history(fleet, Window.orderBy("hour_start")), sums)])
    own = rows.select("*", *_history(rows, Window.partitionBy(*DEVICE).orderBy("hour_start")))
    joined = own.join(fleet, "hour_start")
    weight = F.when(F.col("fleet_hours") > 0, F.lit(fleet_hours)).otherwise(0)
    total = F.col("_hours_before") + weight

    def mean(name: str) -> Column:
        return F.try_divide(F.col(f"{name}_before") + F.coalesce(
            F.try_divide(F.col(f"fleet{name}"), F.col("fleet_hours")), F.lit(0.0)) * weight, total)

    zs = {}
    for c in FEATURES:
        spread = F.sqrt(F.greatest(mean(f"_{c}_2") - mean(f"_{c}") * mean(f"_{c}"), F.lit(0.0)))
        zs[f"{c}_z"] = F.coalesce((F.col(f"_{c}") - mean(f"_{c}")) / (spread + _LEAST_SPREAD), F.lit(0.0))
    scored = joined.withColumns(zs).withColumn("score", F.greatest(*zs))
    return scored.select(*DEVICE, "hour_start", *FEATURES, F.col("_hours_before").alias("hours"), *zs, "score",
                         (F.col("score") > z_alert).alias("is_anomaly"))
