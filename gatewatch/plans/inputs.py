"""Shared inputs of the named jobs: bronze and silver built in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.functions.decode import decode_records
from gatewatch.operators import lakehouse
from gatewatch.sources.bus import EVENT_TOPICS
from gatewatch.sources.tables import read_table
from pyspark.sql import functions as F


def event_records(spark: SparkSession, folder: str,
                  topics: tuple[str, ...] = EVENT_TOPICS) -> DataFrame:
    """Raw bus rows of ``topics`` (copies still present)."""
    return read_table(spark, folder, "bus_messages").filter(F.col("topic").isin(list(topics)))


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with their record columns, built in batch."""
    return lakehouse.bronze(event_records(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with their record columns, built in batch.

    Copies of a record are repeats of its event too, so silver's own
    deduplication removes them; the payloads are never shuffled.
    """
    return lakehouse.silver(decode_records(event_records(spark, folder)))


def silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One silver table (with record columns), built in batch.

    Only that table's event types are decoded past the routing filter, so
    Catalyst prunes the others before the dedup shuffle.
    """
    return lakehouse.silver_of(silver_rows(spark, folder), table)
