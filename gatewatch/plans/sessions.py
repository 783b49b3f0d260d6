"""Session jobs over silver connection events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import sessions
from gatewatch.plans.inputs import silver_table


def device_sessions_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Connect/disconnect pairs as sessions with whole-second length."""
    return sessions.paired_sessions(silver_table(spark, folder, "device_sessions"))


def connected_seconds_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Total connected whole seconds per device."""
    return sessions.connected_seconds(device_sessions_paired(spark, folder))


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of session lengths."""
    return sessions.length_distribution(device_sessions_paired(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and approximate p50/p90/p99 of session length."""
    return sessions.daily_length_quantiles(device_sessions_paired(spark, folder))
