"""The medallion pipeline as named jobs: bronze, silver, gold, backfill,
replay publishing and the event archive."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions.decode import BRONZE_COLUMNS, RECORD_COLUMNS
from gatewatch.functions.eventtime import utc_day
from gatewatch.operators import lakehouse
from gatewatch.plans import producers
from gatewatch.plans.alerts import detect_alerts
from gatewatch.plans.inputs import event_records, silver_rows
from gatewatch.session import run_folder, saved
from gatewatch.sources import sinks
from gatewatch.sources.tables import stream_table
from gatewatch.streaming import pipeline
from gatewatch.streaming.gold import read_gold, start_gold
from gatewatch.streaming.runner import run_to_end


def ingest_bronze(spark: SparkSession, folder: str, bronze_path: str, checkpoint: str) -> None:
    """Run the bronze stream over the bus files in ``folder`` until caught up."""
    bus = stream_table(spark, folder, "bus_messages")
    run_to_end(pipeline.start_bronze(bus, bronze_path, checkpoint))


def refresh_silver(spark: SparkSession, bronze_path: str, silver_root: str, checkpoint_root: str,
                   tables: tuple[str, ...] = lakehouse.SILVER_TABLES) -> None:
    """Run the silver streams of ``tables`` over bronze until caught up."""
    for q in pipeline.start_silver(spark, bronze_path, silver_root, checkpoint_root, tables=tables):
        run_to_end(q)


def read_silver_tables(spark: SparkSession, silver_root: str) -> DataFrame:
    parts = []
    for table in lakehouse.SILVER_TABLES:
        try:
            parts.append(pipeline.read_silver(spark, silver_root, table))
        except Exception as err:  # a table with no batch written yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], pipeline.BRONZE_SCHEMA).withColumn(
            "silver_table", F.lit(None).cast("string"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the four event topics into a checkpointed bronze table and
    return its sixteen event columns."""
    run = run_folder(spark, "bronze_ingest")
    ingest_bronze(spark, folder, f"{run}/bronze", f"{run}/checkpoints/bronze")
    return pipeline.read_bronze(spark, f"{run}/bronze").select(*BRONZE_COLUMNS)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze then silver as streams; returns all silver rows with their table."""
    run = run_folder(spark, "silver_refresh")
    ingest_bronze(spark, folder, f"{run}/bronze", f"{run}/checkpoints/bronze")
    refresh_silver(spark, f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints")
    return read_silver_tables(spark, f"{run}/silver").select(*lakehouse.SILVER_COLUMNS)


def write_gold_tables(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Read silver in batch and overwrite the three gold tables; returns
    ``gold_table, row_count``."""
    silver = read_silver_tables(spark, silver_root)
    counts = []
    for name, (table, build) in lakehouse.GOLD_TABLES.items():
        path = f"{gold_root.rstrip('/')}/{name}"
        sinks.overwrite_parquet(build(lakehouse.silver_of(silver, table)), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "gold_table string, row_count bigint")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring bronze and silver up to date, then rewrite all gold tables."""
    run = run_folder(spark, "gold_refresh")
    ingest_bronze(spark, folder, f"{run}/bronze", f"{run}/checkpoints/bronze")
    refresh_silver(spark, f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints")
    return write_gold_tables(spark, f"{run}/silver", f"{run}/gold")


#: Columns of the gold tables under common names.
GOLD_COLUMNS = {
    "gold_device_usage_summary": ["device_ip", None, None, "total_bytes_sent", "total_bytes_received", "total_packets_sent",
                                  "total_packets_received", "observations"],
    "gold_top_domains": [None, "domain", None, None, None, None, None, "domain_count"],
    "gold_hourly_bandwidth": ["device_ip", None, "hour_start", "hourly_bytes_sent", "hourly_bytes_received", None, None, None],
}


def gold_rows(spark: SparkSession, gold_root: str) -> DataFrame:
    """The rows of all three gold tables, under common names."""
    common = {"device_ip": "string", "domain": "string", "hour_start": "timestamp", "bytes_sent": "long", "bytes_received": "long",
              "packets_sent": "long", "packets_received": "long", "count": "long"}
    return reduce(DataFrame.unionByName, [read_gold(spark, gold_root, name).select(F.lit(name).alias("gold_table"), *[
        (F.col(own) if own else F.lit(None)).cast(kind).alias(column) for own, (column, kind) in zip(columns, common.items())])
        for name, columns in GOLD_COLUMNS.items()])


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str, checkpoint: str, **options) -> None:
    """Add what is new in silver to the gold tables."""
    events = [pipeline.read_silver_stream(spark, silver_root, table, **options) for table in ("bandwidth_usage", "dns_activity")]
    run_to_end(start_gold(events[0].unionByName(events[1]), gold_root, checkpoint))


def gold_incremental(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Bring bronze, silver and gold under ``lake`` up to date, reading only what is new; returns the gold rows."""
    lake = lake or run_folder(spark, "gold_incremental")
    ingest_bronze(spark, folder, f"{lake}/bronze", f"{lake}/checkpoints/bronze")
    refresh_silver(spark, f"{lake}/bronze", f"{lake}/silver", f"{lake}/checkpoints", tables=("bandwidth_usage", "dns_activity"))
    refresh_gold(spark, f"{lake}/silver", f"{lake}/gold", f"{lake}/checkpoints/gold")
    return gold_rows(spark, f"{lake}/gold")


def capture_to_gold(spark: SparkSession, folder: str, lake: str | None = None, run: str = "captures") -> DataFrame:
    """The whole system: captured polls, lines and counters to events on the bus, alerts, bronze, silver and gold.

    Everything lies under ``lake``, by default a folder of this run.  A job
    that stopped anywhere can be started again on it: events published under
    the same name ``run`` count once, and the streams go on from their
    checkpoints.  Returns the gold rows.
    """
    lake = lake or run_folder(spark, "capture_to_gold")
    bus, state = f"{lake}/bus", f"{lake}/checkpoints"
    producers.write_rejects(spark, folder, f"{lake}/dns_rejects/{run}")
    producers.publish(saved(producers.event_messages(spark, folder), "captured-events"), bus, run=run)
    detect_alerts(spark, bus, f"{lake}/alerts", bus, f"{state}/alerts")
    ingest_bronze(spark, bus, f"{lake}/bronze", f"{state}/bronze")
    refresh_silver(spark, f"{lake}/bronze", f"{lake}/silver", state)
    write_gold_tables(spark, f"{lake}/silver", f"{lake}/gold")
    return gold_rows(spark, f"{lake}/gold")


# ------------------------------------------------------------------ bronze upkeep

def replace_days(rows: DataFrame, bronze_path: str) -> None:
    """Replace the days of bronze that ``rows`` holds.  Old files go only after all new ones are written."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(pipeline.DATE_COLUMN).parquet(bronze_path))


def backfill_bronze(spark: SparkSession, records: DataFrame, bronze_path: str, start, end) -> DataFrame:
    """Rebuild the bronze rows of broker time ``[start, end)`` and return them.

    Only the days that the range touches are rewritten; their rows outside
    the range are carried over.  A day left without rows ends up empty.
    Rerunning the same range changes nothing.  Stop the bronze stream first.
    """
    def in_range(column: str) -> Column:
        return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))

    pipeline.append_bronze(spark.createDataFrame([], pipeline.BRONZE_SCHEMA), bronze_path)
    current = pipeline.read_bronze(spark, bronze_path)
    day = F.col(pipeline.DATE_COLUMN)
    touched = current.filter(day.between(utc_day(F.lit(start).cast("timestamp")), utc_day(F.lit(end).cast("timestamp"))))
    fresh = pipeline.dated(lakehouse.bronze(records.filter(in_range("timestamp"))).select(*RECORD_COLUMNS, *BRONZE_COLUMNS))
    rows = saved(fresh.unionByName(touched.filter(~in_range("bus_timestamp"))), "backfilled-days")
    emptied = touched.select(day).distinct().join(rows.select(day).distinct(), pipeline.DATE_COLUMN, "left_anti").collect()
    replace_days(rows, bronze_path)
    for gone in emptied:  # at most the days of the range
        rows.drop(pipeline.DATE_COLUMN).limit(0).write.mode("overwrite").parquet(
            f"{bronze_path}/{pipeline.DATE_COLUMN}={gone[0]}")
    return pipeline.read_bronze(spark, bronze_path).filter(in_range("bus_timestamp"))


def compact_bronze(spark: SparkSession, bronze_path: str, file_bytes: int = 256 << 20) -> None:
    """Merge the small files of bronze, day by day, into files of about ``file_bytes``.

    Days that have no more files than they need are left alone.  Streams go
    on from their checkpoints, as silver knows the events it reads again.
    """
    bronze = pipeline.read_bronze(spark, bronze_path)
    files = bronze.select(pipeline.DATE_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct()
    needed = F.ceil(F.sum("file_size") / file_bytes)
    scattered = saved(files.groupBy(pipeline.DATE_COLUMN).agg(F.count("file_path").alias("files"), needed.alias("needed"))
                      .filter("files > needed"), "scattered-days")
    rows = bronze.join(scattered.select(pipeline.DATE_COLUMN), pipeline.DATE_COLUMN, "left_semi")
    replace_days(saved(rows, "compacted-days").hint("rebalance", pipeline.DATE_COLUMN), bronze_path)


def bronze_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with its small files merged; returns how many records each day of broker time holds."""
    run = run_folder(spark, "bronze_compact")
    ingest_bronze(spark, folder, f"{run}/bronze", f"{run}/checkpoints/bronze")
    compact_bronze(spark, f"{run}/bronze")
    return pipeline.read_bronze(spark, f"{run}/bronze").groupBy(F.col(pipeline.DATE_COLUMN).alias("day")).agg(
        F.count(F.lit(1)).alias("records"))


def bronze_backfill(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Backfill bronze for ``[start, end)`` (default: the whole bus span) and
    return the bronze rows of that range."""
    records = event_records(spark, folder)
    if start is None or end is None:
        span = records.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        start = start or span["lo"]
        end = end or span["hi"] + datetime.timedelta(microseconds=1)
    run = run_folder(spark, "bronze_backfill")
    rows = backfill_bronze(spark, records, f"{run}/bronze", start, end)
    return rows.select(*BRONZE_COLUMNS)


# ------------------------------------------------------------------ replay

def topic_routed_publish(spark: SparkSession, folder: str, bus_folder: str | None = None) -> DataFrame:
    """Silver events published to their family topics as JSON, keyed by device."""
    messages = saved(sinks.routed_bus_rows(silver_rows(spark, folder)), "replayed-events")
    sinks.write_bus_folder(messages, bus_folder or run_folder(spark, "bus"))
    return messages.select("topic", "key", "value")


def event_archive(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Silver events appended to the JSON-lines archive as ``event_type, timestamp, data`` envelopes."""
    envelopes = saved(sinks.archive_envelopes(silver_rows(spark, folder)), "envelopes")
    sinks.append_json_lines(envelopes, archive_path or run_folder(spark, "archive"))
    return envelopes
