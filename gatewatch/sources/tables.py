"""Batch and streaming readers for the raw telemetry tables.

Tables are Parquet, one file or folder per table under a data folder.  All
reads go through ``spark.read`` so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("gateway_id", T.StringType()),
])

NEIGHBOR_POLLS_SCHEMA = T.StructType([
    T.StructField("gateway_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("output", T.StringType()),
])

CAPTURE_LINES_SCHEMA = T.StructType([
    T.StructField("gateway_id", T.StringType()),
    T.StructField("tool", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

INTERFACE_COUNTERS_SCHEMA = T.StructType([
    T.StructField("gateway_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("interface", T.StringType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("bytes_recv", T.LongType()),
    T.StructField("packets_sent", T.LongType()),
    T.StructField("packets_recv", T.LongType()),
])

SCHEMAS = {
    "bus_messages": BUS_SCHEMA,
    "neighbor_polls": NEIGHBOR_POLLS_SCHEMA,
    "capture_lines": CAPTURE_LINES_SCHEMA,
    "interface_counters": INTERFACE_COUNTERS_SCHEMA,
    "uplink_counters": INTERFACE_COUNTERS_SCHEMA,
    "flow_polls": NEIGHBOR_POLLS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream.

    ``folder`` may hold the table as ``<name>.parquet`` (a file or a folder
    of part files); new files landing there are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(folder, name))


def stream_glob(folder: str, name: str) -> str:
    """Pattern that matches the table itself, be it one file or a folder; a stream needs one to read a single file."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
