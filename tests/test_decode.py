"""Bus payload decoding and event-time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import bus, ts
from gatewatch.functions.eventtime import parse_event_time
from gatewatch.operators.lakehouse import bronze


def decode_one(spark, payload):
    return bronze(bus(spark, [("dns_activity_events", payload, "2026-03-05T10:00:00Z")])).first()


def test_object_fields_decode(spark):
    row = decode_one(spark, '{"event_type": "DNS_QUERY", "device_ip": "10.0.0.2", "domain": "a.com",'
                            ' "query_type": "A", "timestamp": "2026-03-05T09:59:59Z", "ssid": "x"}')
    assert (row.event_type, row.device_ip, row.domain, row.query_type) == ("DNS_QUERY", "10.0.0.2", "a.com", "A")
    assert row.event_timestamp == ts("2026-03-05T09:59:59Z")


def test_malformed_payload_gives_nulls(spark):
    # Made up for the test: a truncated payload, trailing junk, an array and invalid UTF-8.
    for payload in ["{bad", '{"event_type": "DNS_QU', '{"a": 1} junk', '[{"event_type": "DNS_QUERY"}]',
                    b'\xff\xfe{"event_type": "DNS_QUERY"}', None]:
        row = decode_one(spark, payload)
        assert row.event_type is None and row.event_timestamp is None, payload


def test_repeated_key_keeps_last_and_integers_become_text(spark):
    row = decode_one(spark, '{"event_type": "DNS_QUERY", "device_ip": 17, "domain": "a.com", "domain": "b.com"}')
    assert row.domain == "b.com"
    assert row.device_ip == "17"


def test_counts_accept_only_json_integers(spark):
    payload = ('{"event_type": "BANDWIDTH_USAGE", "bytes_sent": "5", "bytes_received": 1.0,'
               ' "packets_sent": true, "packets_received": 7}')
    row = decode_one(spark, payload)
    assert (row.bytes_sent, row.bytes_received, row.packets_sent, row.packets_received) == (None, None, None, 7)


def test_event_time_rules(spark):
    cases = {
        "1778519400.25": ts("2026-05-11T17:10:00.25Z"),
        "1.77851940025E9": ts("2026-05-11T17:10:00.25Z"),
        "2026-05-11T17:10:00+02:00": ts("2026-05-11T15:10:00Z"),
        "2026-03-07T16:55:47.782826": ts("2026-03-07T16:55:47.782826Z"),
        "17:10:00": None,
        "junk": None,
        "2026-02-30T00:00:00Z": None,
        "2026-W20-1": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.e for r in df.select("t", parse_event_time(F.col("t")).alias("e")).collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert got[text].replace(tzinfo=None) == want.replace(tzinfo=None), text


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-03-07T16:55:47",)], "t string")
        got = df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = int(dt.datetime(2026, 3, 7, 16, 55, 47, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == want
