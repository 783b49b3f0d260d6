"""Repair of quarantined events whose faults have only one reading."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.contracts import CONNECTION_ACTIONS, CONTRACTS, COUNT, is_rfc3339, with_reasons
from gatewatch.functions.decode import WIDE_SCHEMA, decode_fields, payload_text
from gatewatch.functions.eventtime import parse_event_time, utc_seconds_text

COUNT_TEXT = r"^[0-9]{1,18}\z"


def _text(field: Column) -> Column:
    """The value of a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _respelled(field: Column, permitted: list[str]) -> Column:
    """The permitted value that ``field`` equals but for the case of A-Z, else ``field``."""
    lower = F.translate(_text(field), string.ascii_uppercase, string.ascii_lowercase)
    fixed = F.lit(None).cast("string")
    for value in permitted:
        fixed = F.when(lower == value.lower(), value).otherwise(fixed)
    return F.when(fixed.isNotNull(), fixed.cast("variant")).otherwise(field)


def repaired(quarantined: DataFrame) -> DataFrame:
    """Quarantined records with ``value`` mended where possible and the ``reasons`` that remain.

    Event types and actions get their proper case.  Then, by the contract of
    the event's type, fields it doesn't list are dropped, counts given as
    digits become integers, and a time in another known notation is written
    as RFC 3339 in whole seconds.  Malformed payloads stay as they are.
    """
    text = payload_text(F.col("value"))
    seen_at = parse_event_time(decode_fields(text, WIDE_SCHEMA)["timestamp"])
    whole = ~F.array_contains("reasons", "malformed:value")
    rows = quarantined.withColumn("_time", utc_seconds_text(seen_at)).withColumn(
        "_fields", F.when(whole, F.from_json(text, "map<string,variant>")))
    rows = rows.withColumn("_fields", F.transform_values("_fields", lambda name, field: F.when(
        name == "event_type", _respelled(field, list(CONTRACTS))).when(
        name == "event_action", _respelled(field, CONNECTION_ACTIONS)).otherwise(field)))
    kind = _text(F.element_at("_fields", "event_type"))
    listed = F.lit(None).cast("array<string>")
    counts = F.array().cast("array<string>")
    for event_type, (required, optional) in CONTRACTS.items():
        fields = required | optional
        listed = F.when(kind == event_type, F.array(*map(F.lit, ["event_type", *fields]))).otherwise(listed)
        counted = [F.lit(f) for f, rule in fields.items() if rule == COUNT]
        counts = F.when(kind == event_type, F.array(*counted).cast("array<string>")).otherwise(counts)
    rows = rows.withColumn("_listed", listed).withColumn("_counts", counts)

    def mended(name: Column, field: Column) -> Column:
        digits = F.array_contains("_counts", name) & _text(field).rlike(COUNT_TEXT)
        late_form = (name == "timestamp") & F.col("_time").isNotNull() & ~F.coalesce(is_rfc3339(_text(field)), F.lit(False))
        return (F.when(digits, _text(field).try_cast("bigint").cast("variant"))
                .when(late_form, F.col("_time").cast("variant")).otherwise(field))

    by_contract = F.transform_values(F.map_filter("_fields", lambda name, _: F.array_contains("_listed", name)), mended)
    fixed = F.to_json(F.when(F.col("_listed").isNotNull(), by_contract).otherwise(F.col("_fields")), {"ignoreNullFields": "false"})
    rows = rows.withColumn("value", F.coalesce(F.encode(fixed, "UTF-8"), "value"))
    return with_reasons(rows.drop("reasons", "_time", "_fields", "_listed", "_counts"))
