"""Identity groups, the behaviour model, sinks and the backfill."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from conftest import bus
from gatewatch.operators import identity, neighbors
from gatewatch.plans import lakehouse as lakehouse_jobs
from gatewatch.sources.tables import read_table


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, ip, mac in edges:
        a, b = find((g, "ip", ip)), find((g, "mac", mac))
        if a != b:
            parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for nodes in comps.values():
        ips = sorted(n[2] for n in nodes if n[1] == "ip")
        macs = [n for n in nodes if n[1] == "mac"]
        for n in nodes:
            if n[1] == "ip":
                out[(n[0], n[2])] = (ips[0], len(ips), len(macs))
    return out


def test_identity_groups_match_union_find(spark, data_root):
    polls = read_table(spark, os.path.join(data_root, "sf0.01"), "neighbor_polls")
    snap = neighbors.neighbor_snapshots(polls)
    edges = [(r.gateway_id, r.device_ip, r.device_mac.lower().replace("-", ":")) for r in snap.collect()]
    want = union_find_groups(edges)
    got = {(r.gateway_id, r.device_ip): (r.group_ip, r.group_ips, r.group_macs)
           for r in identity.identity_groups(snap).collect()}
    assert got == want


def test_identity_chain(spark):
    t0 = dt.datetime(2026, 3, 5)
    # a-m1, b-m1, b-m2, c-m2 form one chain; d-m3 stands alone.
    outs = ["10.0.0.1 dev w lladdr m1 R\n10.0.0.2 dev w lladdr m1 R", "10.0.0.2 dev w lladdr M2 R",
            "10.0.0.3 dev w lladdr m2 R\n10.0.0.4 dev w lladdr m3 R"]
    polls = spark.createDataFrame([("g", i, t0, o) for i, o in enumerate(outs)],
                                  "gateway_id string, seq bigint, captured_at timestamp, output string")
    got = {r.device_ip: (r.group_ip, r.group_ips, r.group_macs)
           for r in identity.identity_groups(neighbors.neighbor_snapshots(polls)).collect()}
    assert got == {"10.0.0.1": ("10.0.0.1", 3, 2), "10.0.0.2": ("10.0.0.1", 3, 2),
                   "10.0.0.3": ("10.0.0.1", 3, 2), "10.0.0.4": ("10.0.0.4", 1, 1)}


def test_identity_chain_of_a_thousand(spark):
    pairs = [("g", f"ip{i:04}", f"m{j:04}") for i in range(1000) for j in (i, i + 1)]
    got = identity.identity_groups(spark.createDataFrame(pairs, "gateway_id string, device_ip string, device_mac string"))
    assert {tuple(r)[2:] for r in got.collect()} == {("ip0000", 1000, 1001)} and got.count() == 1000


def test_model_flags_spikes_of_each_gateways_device(spark, tmp_path):
    """Spikes planted in raw records are flagged, on the gateway where they happened."""
    from gatewatch.plans.models import learned_device_anomaly_model
    start, rows = dt.datetime(2026, 3, 5), []
    for hour in range(60):
        for gateway in ("g1", "g2"):
            for i in range(60 if (gateway, hour) == ("g1", 50) else 3 + hour % 2):
                when = (start + dt.timedelta(hours=hour, seconds=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
                event = {"event_type": "DNS_QUERY", "device_ip": "10.0.0.1", "domain": f"d{i % 3}.com", "query_type": "A",
                         "timestamp": when}
                rows.append(("dns_activity_events", event, when, 0, len(rows), gateway))
    bus(spark, rows).write.parquet(f"{tmp_path}/bus_messages.parquet")
    flagged = learned_device_anomaly_model(spark, str(tmp_path)).filter("is_anomaly").collect()
    assert [(r.gateway_id, r.hour_start) for r in flagged] == [("g1", start + dt.timedelta(hours=50))]


def test_backfill_replaces_only_its_range(spark):
    path = f"{spark.sparkContext.getCheckpointDir()}/backfill-{uuid.uuid4().hex[:8]}"

    def dns(domain, when):
        return {"event_type": "DNS_QUERY", "device_ip": "10.0.0.2", "domain": domain, "query_type": "A",
                "timestamp": when}
    first = bus(spark, [("dns_activity_events", dns("a.com", "2026-03-05T10:00:00Z"), "2026-03-05T10:00:01Z", 0, 1),
                        ("dns_activity_events", dns("b.com", "2026-03-05T11:00:00Z"), "2026-03-05T11:00:01Z", 0, 2),
                        ("dns_activity_events", dns("c.com", "2026-03-06T11:00:00Z"), "2026-03-06T11:00:01Z", 0, 3)])
    lakehouse_jobs.backfill_bronze(spark, first, path, dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))
    fixed = bus(spark, [("dns_activity_events", dns("B.com", "2026-03-05T11:00:00Z"), "2026-03-05T11:00:01Z", 0, 2)])
    window = (dt.datetime(2026, 3, 5, 10, 30), dt.datetime(2026, 3, 5, 12))
    for _ in range(2):
        lakehouse_jobs.backfill_bronze(spark, fixed, path, *window)
        got = sorted(r.domain for r in spark.read.parquet(path).collect())
        assert got == ["B.com", "a.com", "c.com"]
