"""Silver deduplication and routing, and the gold aggregates."""

from __future__ import annotations

from conftest import bus, rows_of, ts
from gatewatch.operators import lakehouse


def dns(domain, when="2026-03-05T10:00:00Z", ip="10.0.0.2"):
    return {"event_type": "DNS_QUERY", "device_ip": ip, "domain": domain, "query_type": "A", "timestamp": when}


def bw(sent, when="2026-03-05T10:00:00Z", ip="10.0.0.2"):
    return {"event_type": "BANDWIDTH_USAGE", "device_ip": ip, "interface": "Wi-Fi", "bytes_sent": sent,
            "bytes_received": 1, "packets_sent": 0, "packets_received": 0, "timestamp": when}


def silver_of(spark, rows):
    return lakehouse.silver(lakehouse.bronze(bus(spark, rows)))


def test_repeats_keep_earliest_record(spark):
    # Two flows of one device in one second collapse; the earliest record wins.
    s = silver_of(spark, [("bandwidth_events", bw(7), "2026-03-05T10:00:05Z", 0, 2),
                          ("bandwidth_events", bw(5), "2026-03-05T10:00:05Z", 0, 1),
                          ("bandwidth_events", bw(9), "2026-03-05T10:00:06Z", 0, 0)])
    assert rows_of(s, "bytes_sent") == [(5,)]


def test_timestamp_spelling_splits_repeats(spark):
    s = silver_of(spark, [("dns_activity_events", dns("a.com", "2026-03-05T10:00:00Z"), "2026-03-05T10:00:01Z"),
                          ("dns_activity_events", dns("a.com", "2026-03-05T10:00:00+00:00"), "2026-03-05T10:00:02Z")])
    assert s.count() == 2


def test_routing_and_null_time(spark):
    alert = {"event_type": "ANOMALY_ALERT", "device_ip": "10.0.0.2", "alert_type": "X", "description": "d",
             "timestamp": "2026-03-05T10:00:00Z"}
    s = silver_of(spark, [("dns_activity_events", dns("a.com"), "2026-03-05T10:00:01Z"),
                          ("dns_activity_events", dns("b.com", "junk"), "2026-03-05T10:00:02Z"),
                          ("anomaly_events", alert, "2026-03-05T10:00:03Z"),
                          ("bandwidth_events", bw(1), "2026-03-05T10:00:04Z"),
                          ("dns_activity_events", "{bad", "2026-03-05T10:00:05Z")])
    assert rows_of(s, "silver_table", "event_type") == [("bandwidth_usage", "BANDWIDTH_USAGE"),
                                                         ("dns_activity", "DNS_QUERY")]


def test_gold_top_domains_null_group_and_ties(spark):
    names = ["b.com", "A.com", "a.com", "B.com", "", None]
    s = silver_of(spark, [("dns_activity_events", dns(d, f"2026-03-05T10:00:0{i}Z"), "2026-03-05T11:00:00Z")
                          for i, d in enumerate(names)])
    top = lakehouse.top_domains_exact(s).collect()
    assert [(r.domain, r.domain_count) for r in top] == [("", 1), ("A.com", 1), ("B.com", 1), ("a.com", 1),
                                                         ("b.com", 1), (None, 0)]


def test_gold_hourly_windows_and_summary(spark):
    s = silver_of(spark, [("bandwidth_events", bw(1, "2026-03-05T10:59:59Z"), "2026-03-05T11:00:00Z"),
                          ("bandwidth_events", bw(2, "2026-03-05T11:00:00Z"), "2026-03-05T11:00:00Z"),
                          ("bandwidth_events", {**bw(3, "2026-03-05T11:00:01Z"), "device_ip": None},
                           "2026-03-05T11:00:00Z")])
    hourly = lakehouse.hourly_bandwidth(s).filter("device_ip is not null")
    got = [(h.replace(tzinfo=None), n) for h, n in rows_of(hourly, "hour_start", "hourly_bytes_sent")]
    assert got == [(ts("2026-03-05T10:00:00Z").replace(tzinfo=None), 1),
                   (ts("2026-03-05T11:00:00Z").replace(tzinfo=None), 2)]
    summary = {r.device_ip: r for r in lakehouse.device_usage_summary(s).collect()}
    assert summary["10.0.0.2"].total_bytes_sent == 3 and summary["10.0.0.2"].observations == 2
    assert summary[None].observations == 0 and summary[None].total_bytes_sent == 3
