"""Domain jobs over silver DNS activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import domains
from gatewatch.plans.inputs import silver_table


def _dns(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "dns_activity")


def top_domains_casefolded(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The ten most queried lower-cased domains, ties to the first seen."""
    return domains.top_domains_casefolded(_dns(spark, folder), top_n)


def hourly_dns_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and distinct domains per device per clock hour."""
    return domains.hourly_volume(_dns(spark, folder))


def approx_distinct_devices_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per domain (HyperLogLog++)."""
    return domains.devices_per_domain(_dns(spark, folder))


def approx_heavy_hitter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domains with at least one percent of all DNS queries."""
    return domains.heavy_hitters(_dns(spark, folder), 0.01)


def approx_daily_distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct domains per gateway per day (HyperLogLog++)."""
    return domains.daily_distinct_domains(_dns(spark, folder))


def domain_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First query of each domain in the fleet, and by which device."""
    return domains.first_seen(_dns(spark, folder))


def dns_beacons(spark: SparkSession, folder: str, min_lookups: int = domains.MIN_BEACON_LOOKUPS) -> DataFrame:
    """Domains that a device looks up at near-constant intervals, as malware calling home does."""
    return domains.beacons(_dns(spark, folder), min_lookups)


def dns_query_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """DNS queries per gateway, day and query type, with shares."""
    return domains.query_type_mix(_dns(spark, folder))
