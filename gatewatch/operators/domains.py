"""Domain statistics over silver DNS activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.decode import ARRIVAL_ORDER
from gatewatch.functions.eventtime import hour_start, utc_day
from gatewatch.functions.ordered import join_null_safe, with_previous
from gatewatch.functions.text import non_empty

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a
# tolerance of 5% is five standard deviations.
DISTINCT_RSD = 0.01
MIN_BEACON_LOOKUPS = 10


def folded(col):
    """A domain compared case-insensitively (Unicode lower-casing)."""
    return F.lower(col)


def named_domains(dns: DataFrame) -> DataFrame:
    """Rows with a non-empty domain, the domain lower-cased."""
    return dns.filter(F.col("domain").isNotNull() & (F.col("domain") != "")).withColumn(
        "domain", folded(F.col("domain")))


def top_domains_casefolded(dns: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` lower-cased domains by count; ties go to the domain
    whose earliest row arrived first, then to the smaller domain."""
    rows = named_domains(dns)
    counts = rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"))
    top = counts.orderBy(F.col("count").desc(), F.col("_first").asc(), F.col("domain").asc()).limit(top_n)
    w = Window.orderBy(F.col("count").desc(), F.col("_first").asc(), F.col("domain").asc())
    return top.select(F.row_number().over(w).alias("rank"), "domain", "count")


def hourly_volume(dns: DataFrame) -> DataFrame:
    """Queries and distinct lower-cased non-empty domains per device per hour."""
    domain = F.when(F.col("domain") != "", folded(F.col("domain")))
    return dns.groupBy("device_ip", hour_start(F.col("event_timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("queries"), F.count_distinct(domain).alias("domains"))


def devices_per_domain(dns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact queries and estimated distinct devices per lower-cased domain."""
    rows = named_domains(dns).filter(F.col("device_ip").isNotNull() & (F.col("device_ip") != ""))
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("queries"),
        F.approx_count_distinct("device_ip", rsd).alias("devices_estimate"))


def heavy_hitters(dns: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains holding at least ``share`` of all named DNS queries.

    Counts are combined map-side (one partial aggregate per task), so the
    shuffle carries at most one row per domain per task, and the counts
    are exact.  The total is a scalar subquery over those counts, so Spark
    reuses the counting shuffle instead of reading the input twice.
    """
    counts = named_domains(dns).groupBy("domain").agg(F.count(F.lit(1)).alias("queries_estimate"))
    total = counts.agg(F.sum("queries_estimate")).scalar()
    return counts.filter(F.col("queries_estimate") >= F.lit(share) * total)


def daily_distinct_domains(dns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact queries and estimated distinct domains per gateway per broker day."""
    rows = named_domains(dns)
    return rows.groupBy("gateway_id", utc_day(F.col("bus_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.approx_count_distinct("domain", rsd).alias("domains_estimate"))


def first_seen(dns: DataFrame) -> DataFrame:
    """When each lower-cased domain was first queried, and by which device."""
    rows = named_domains(dns)
    first = F.min(F.struct("event_timestamp", *ARRIVAL_ORDER, "device_ip"))
    agg = rows.groupBy("domain").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("queries"),
        F.count_distinct("device_ip").alias("devices"))
    return agg.select("domain", F.col("_first.event_timestamp").alias("first_seen"),
                      F.col("_first.device_ip").alias("first_device"), "queries", "devices")


def beacons(dns: DataFrame, min_lookups: int = MIN_BEACON_LOOKUPS) -> DataFrame:
    """How regularly each device looks up each domain.

    A gateway, device and lower-cased domain with at least ``min_lookups``
    (two or more) lookups at different times gives one row: the median
    number of seconds between lookups, the median distance from it, and
    that distance as a share of the median, 0 for a perfect beacon.

    Equal intervals are counted before they meet.  The intervals of a pair
    add up to no more than the time observed, so even a pair with most of
    all lookups has few different ones: 2.2 million at the very most in a month.
    """
    pair = ["gateway_id", "device_ip", "domain"]
    lookups = named_domains(dns).filter(non_empty(F.col("device_ip"))).select(*pair, "event_timestamp").distinct()
    timed = with_previous(lookups, pair, ["event_timestamp"], ["event_timestamp"],
                          bucket=F.unix_date(utc_day(F.col("event_timestamp"))))
    interval = F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")
    intervals = timed.filter("prev_event_timestamp is not null").groupBy(*pair, interval.alias("interval")).agg(
        F.count(F.lit(1)).alias("times"))
    usual = intervals.groupBy(*pair).agg(
        (F.sum("times") + 1).alias("lookups"), F.percentile("interval", F.lit(0.5), F.col("times")).alias("median")).filter(
        F.col("lookups") >= min_lookups)
    distance = F.abs(F.col("interval") - F.col("median"))
    spread = join_null_safe(intervals, usual, pair).groupBy(*pair, "lookups", "median").agg(
        F.percentile(distance, F.lit(0.5), F.col("times")).alias("deviation"))
    return spread.select(*pair, "lookups", (F.col("median") / 1e6).alias("median_interval"),
                         (F.col("deviation") / 1e6).alias("deviation"), (F.col("deviation") / F.col("median")).alias("variation"))


def query_type_mix(dns: DataFrame) -> DataFrame:
    """DNS queries per gateway, UTC day and query type, with each type's
    share of the gateway's queries that day."""
    daily = dns.groupBy("gateway_id", utc_day(F.col("event_timestamp")).alias("day"), "query_type").agg(
        F.count(F.lit(1)).alias("queries"))
    # A gateway-day holds one row per query type, so this window is small.
    day_total = F.sum("queries").over(Window.partitionBy("gateway_id", "day"))
    return daily.select("gateway_id", "day", "query_type", "queries",
                        (F.col("queries") / day_total).alias("share"))
