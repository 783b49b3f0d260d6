"""Decoding of bus payloads into the wide event table.

A payload is read as UTF-8 JSON.  Only a JSON object decodes; anything else
(invalid UTF-8, truncated text, arrays, scalars, trailing junk) gives a row
of nulls.  Text fields keep their value as given and a JSON integer in a
text field gives its digits; the four counts accept only JSON integers.  A
repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.functions.eventtime import parse_event_time

# The fifteen fields of the wide event table, in table order.
EVENT_FIELDS = [
    ("event_type", T.StringType()),
    ("device_ip", T.StringType()),
    ("device_mac", T.StringType()),
    ("event_action", T.StringType()),
    ("session_id", T.StringType()),
    ("bytes_sent", T.LongType()),
    ("bytes_received", T.LongType()),
    ("packets_sent", T.LongType()),
    ("packets_received", T.LongType()),
    ("interface", T.StringType()),
    ("domain", T.StringType()),
    ("query_type", T.StringType()),
    ("alert_type", T.StringType()),
    ("description", T.StringType()),
    ("timestamp", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
COUNT_COLUMNS = ["bytes_sent", "bytes_received", "packets_sent", "packets_received"]
WIDE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
BRONZE_COLUMNS = EVENT_COLUMNS + ["event_timestamp"]
# Columns that tie a decoded row to the bus record it came from.
RECORD_COLUMNS = ["topic", "partition", "offset", "bus_timestamp", "gateway_id"]
# Arrival order of bus records.
ARRIVAL_ORDER = ["bus_timestamp", "topic", "partition", "offset"]

_JSON_SPACE = " \t\r\n"


def payload_text(value: Column) -> Column:
    """The payload as text, or null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object (nothing after it).

    Spark's JSON functions stop reading after the first value.  Wrapped in an
    array and in an object, the text must be the only value of either: what
    could close one early is an error in the other.
    """
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    alone = ((F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1)
             & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), trimmed, F.lit("}")))) == 1))
    return F.coalesce(trimmed.startswith("{") & alone, F.lit(False))


def decode_fields(text: Column, schema: T.StructType) -> Column:
    """Struct of the named fields of a JSON-object payload; null otherwise."""
    return F.when(is_json_object(text), F.from_json(text, schema))


def decode_records(records: DataFrame, keep_value: bool = False, mark_malformed: bool = False) -> DataFrame:
    """Bus records (``key, value, topic, ...``) to record columns plus the
    fifteen event fields and ``event_timestamp``.

    The broker timestamp is renamed ``bus_timestamp`` so that it cannot be
    confused with the event's own ``timestamp`` text.  ``keep_value`` adds the
    payload's text, ``mark_malformed`` whether it is anything but a JSON object.
    """
    text = payload_text(F.col("value"))
    event = decode_fields(text, WIDE_SCHEMA)
    cols = [F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("timestamp").alias("bus_timestamp"), F.col("gateway_id")]
    if keep_value:
        cols.append(text.alias("payload"))
    # A generator keeps Spark from merging the projections, which would parse
    # the payload again for every field that is used.
    decoded = records.select(*cols, F.explode_outer(F.array(event)).alias("e"))
    marks = [F.col("e").isNull().alias("malformed")] if mark_malformed else []
    decoded = decoded.select(*[c for c in decoded.columns if c != "e"], *marks,
                             *[F.col("e")[n].alias(n) for n in EVENT_COLUMNS])
    return decoded.withColumn("event_timestamp", parse_event_time(F.col("timestamp")))


def with_single_keys(text: Column) -> Column:
    """A JSON object written anew, a repeated key with its last value only."""
    fields = F.map_entries(F.from_json(text, "map<string,variant>"))
    last = F.filter(fields, lambda field, i: ~F.array_contains(
        F.transform(F.slice(fields, i + 2, F.size(fields)), lambda later: later["key"]), field["key"]))
    return F.to_json(F.map_from_entries(last), {"ignoreNullFields": "false"})
