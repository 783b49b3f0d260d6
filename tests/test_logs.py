"""Neighbour polls, captured lines and interface counters."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from gatewatch.operators import  neighbors

IP, MAC = "192.168.12.5", "A8:6B:AD:63:F6:1D"
T0 = dt.datetime(2026, 3, 5, 10, 0, tzinfo=dt.timezone.utc)


def polls(spark, outputs, gateway="gw-1"):
    rows = [(gateway, i + 1, T0 + dt.timedelta(minutes=i), out) for i, out in enumerate(outputs)]
    return spark.createDataFrame(rows, "gateway_id string, seq bigint, captured_at timestamp, output string")


def lines(spark, tool, texts, gateway="gw-1"):
    rows = [(gateway, tool, i + 1, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "gateway_id string, tool string, seq bigint, captured_at timestamp, line string")


def linux(ip, mac, state="REACHABLE"):
    return f"{ip} dev wlan0 lladdr {mac} {state}"


def test_linux_and_windows_lines(spark):
    out = "\n".join([linux(IP, MAC), "  10.0.0.2          aa-bb-cc-dd-ee-ff     dynamic\r",
                     "10.0.0.3 dev wlan0  FAILED", "10.0.0.4 dev wlan0 lladdr",
                     "Interface: 10.0.0.1 --- 0x5", linux("10.0.0.5", "m1"), linux("10.0.0.5", "m2")])
    snap = neighbors.neighbor_snapshots(polls(spark, [out]))
    assert rows_of(snap, "device_ip", "device_mac") == [
        ("10.0.0.2", "aa:bb:cc:dd:ee:ff"), ("10.0.0.5", "m2"), (IP, MAC)]
    health = neighbors.poll_health(polls(spark, [out, ""])).first()
    assert (health.polls, health.empty_polls, health.max_devices, health.unparsed_lines) == (2, 1, 3, 3)


def test_presence_changes(spark):
    a, b = linux("10.0.0.1", "m1"), linux("10.0.0.2", "m2")
    ev = neighbors.presence_changes(polls(spark, [a, a + "\n" + b, "", a]))
    got = rows_of(ev, "seq", "device_ip", "event_action")
    assert got == [(1, "10.0.0.1", "connected"), (2, "10.0.0.2", "connected"),
                   (3, "10.0.0.1", "disconnected"), (3, "10.0.0.2", "disconnected"),
                   (4, "10.0.0.1", "connected")]
    ids = [r.session_id for r in ev.collect()]
    assert len(set(ids)) == 5 and all(i.startswith("m") and len(i.split("-")[-1]) == 32 for i in ids)
    assert sorted(ids) == sorted(r.session_id for r in neighbors.presence_changes(
        polls(spark, [a, a + "\n" + b, "", a])).collect())


def test_mac_change_alone_gives_nothing(spark):
    ev = neighbors.presence_changes(polls(spark, [linux("10.0.0.1", "m1"), linux("10.0.0.1", "m2"), ""]))
    assert rows_of(ev, "seq", "device_mac", "event_action") == [(1, "m1", "connected"), (3, "m2", "disconnected")]


def test_presence_runs(spark):
    a, b = linux("10.0.0.1", "m1"), linux("10.0.0.2", "m2")
    runs = neighbors.presence_runs(polls(spark, [a, a + "\n" + b, b, a]))
    got = rows_of(runs, "device_ip", "first_seq", "last_seq", "polls")
    assert got == [("10.0.0.1", 1, 2, 2), ("10.0.0.1", 4, 4, 1), ("10.0.0.2", 2, 3, 2)]
    open_run = [r for r in runs.collect() if r.first_seq == 4][0]
    assert open_run.ended_at is None


def test_first_seen_pairs(spark):
    out = [linux("10.0.0.1", "m1"), linux("10.0.0.1", "m1", "STALE"), linux("10.0.0.1", "m2"),
           "10.0.0.9 dev eth0 FAILED", "10.0.0.8 dev eth0 lladdr m8"]
    pairs = neighbors.first_seen_pairs(polls(spark, out))
    assert rows_of(pairs, "ip", "mac", "state", "seq") == [
        ("10.0.0.1", "m1", "REACHABLE", 1), ("10.0.0.1", "m2", "REACHABLE", 3), ("10.0.0.8", "m8", "UNKNOWN", 5)]


def test_bucketed_neighbours_match_plain_windows(spark):
    from pyspark.sql import functions as F
    from gatewatch.functions.ordered import with_next, with_previous
    rows = [("k", s, s * 10) for s in [1, 2, 5, 9, 10, 11, 30, 31, 64]] + [("j", 3, 0), ("j", 40, 1)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    for fn in (with_previous, with_next):
        plain = fn(df, ["key"], ["seq"], ["seq", "v"])
        bucketed = fn(df, ["key"], ["seq"], ["seq", "v"], bucket=F.floor(F.col("seq") / 8))
        assert sorted(plain.collect()) == sorted(bucketed.select(*plain.columns).collect())


def test_ordered_helpers_keep_null_keys(spark):
    from pyspark.sql import functions as F
    from gatewatch.functions.ordered import running_count, with_previous
    df = spark.createDataFrame([(None, 1, 0), (None, 2, 0), (None, 20, 1), ("a", 1, 0)], "k string, seq bigint, h bigint")
    prev = with_previous(df, ["k"], ["seq"], ["seq"], bucket=F.floor(F.col("seq") / 8))
    assert sorted((r.k, r.seq, r.prev_seq) for r in prev.collect() if r.k is None) == [
        (None, 1, None), (None, 2, 1), (None, 20, 2)]
    counted = running_count(df, ["k"], ["seq"], "n", bucket=F.col("h"))
    assert sorted((r.k is None, r.seq, r.n) for r in counted.collect()) == [(False, 1, 1), (True, 1, 1), (True, 2, 2),
                                                                            (True, 20, 3)]
