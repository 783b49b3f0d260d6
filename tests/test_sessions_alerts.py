"""Sessions, usage totals, domain rankings and threshold alerts."""

from __future__ import annotations

from conftest import bus, rows_of
from gatewatch.operators import domains, lakehouse, sessions

IP = "192.168.12.5"


def conn(action, when, ip=IP):
    etype = "DEVICE_CONNECTED" if action == "connected" else "DEVICE_DISCONNECTED"
    return {"event_type": etype, "device_ip": ip, "device_mac": "m", "event_action": action,
            "session_id": f"m-{when}", "timestamp": when}


def silver_of(spark, rows):
    return lakehouse.silver(lakehouse.bronze(bus(spark, rows)))


def sessions_of(spark, events):
    rows = [("connection_events", conn(a, t), "2026-05-12T00:00:00Z", 0, i) for i, (a, t) in enumerate(events)]
    return sessions.paired_sessions(silver_of(spark, rows))


def test_one_hour_session(spark):
    s = sessions_of(spark, [("connected", "2026-05-11T17:10:00Z"), ("disconnected", "2026-05-11T18:10:00Z")])
    assert rows_of(sessions.connected_seconds(s), "device_ip", "seconds") == [(IP, 3600)]


def test_second_connect_replaces_first(spark):
    s = sessions_of(spark, [("connected", "2026-05-11T17:10:00Z"), ("connected", "2026-05-11T17:10:10Z"),
                            ("disconnected", "2026-05-11T17:10:30Z"), ("disconnected", "2026-05-11T17:10:40Z")])
    assert rows_of(sessions.connected_seconds(s), "seconds") == [(20,)]


def test_fractional_and_zero_sessions(spark):
    two = sessions_of(spark, [("connected", "2026-05-11T17:10:00.000Z"), ("disconnected", "2026-05-11T17:10:01.900Z"),
                              ("connected", "2026-05-11T17:11:00.000Z"), ("disconnected", "2026-05-11T17:11:01.900Z")])
    assert rows_of(sessions.connected_seconds(two), "seconds") == [(2,)]
    half = sessions_of(spark, [("connected", "2026-05-11T17:10:00.000Z"), ("disconnected", "2026-05-11T17:10:00.500Z")])
    assert rows_of(half, "seconds") == [(0,)]
    zero = sessions_of(spark, [("connected", "2026-05-11T17:10:00Z"), ("disconnected", "2026-05-11T17:10:00+00:00")])
    assert zero.count() == 0
    lone = sessions_of(spark, [("connected", "2026-05-11T17:10:00Z")])
    assert lone.count() == 0


def dns_rows(domains_list, ip=IP):
    return [("dns_activity_events", {"event_type": "DNS_QUERY", "device_ip": ip, "domain": d, "query_type": "A",
                                     "timestamp": f"2026-05-11T17:10:{i:02d}Z"}, f"2026-05-11T17:11:{i:02d}Z", 0, i)
            for i, d in enumerate(domains_list)]


def test_top_domains_casefolded(spark):
    s = silver_of(spark, dns_rows(["example.com", "example.com", "github.com"]))
    top = domains.top_domains_casefolded(s, 2).orderBy("rank").collect()
    assert (top[0].domain, top[0]["count"]) == ("example.com", 2)
    ties = silver_of(spark, dns_rows(["b.com", "A.com", "a.com", "B.com", "", None]))
    got = [(r["rank"], r.domain, r["count"]) for r in domains.top_domains_casefolded(ties).orderBy("rank").collect()]
    assert got == [(1, "b.com", 2), (2, "a.com", 2)]
