"""Bus jobs against plain-Python restatements of what they return."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import brute
from gatewatch.plans import domains, inputs, sessions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


def naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_bronze(spark, folder):
    want = brute.bronze(folder)
    got = inputs.bronze_rows(spark, folder).collect()
    assert len(got) == len(want)
    key = lambda r: (r["topic"], r["partition"], r["offset"])
    by_key = {key(r): r for r in want}
    for g in got:
        w = by_key[key(g)]
        for c in brute.COUNTS + ["event_type", "device_ip", "domain", "session_id", "event_action"]:
            if w[c] is not None or g[c] is None:
                assert g[c] == w[c], (key(g), c)
        assert naive(g["event_timestamp"]) == w["event_timestamp"], (key(g), w["timestamp"])


def test_silver(spark, folder):
    want = sorted((r["silver_table"], r["topic"], r["partition"], r["offset"]) for r in brute.silver(folder))
    got = sorted((r.silver_table, r.topic, r.partition, r.offset) for r in inputs.silver_rows(spark, folder).collect())
    assert got == want


def test_sessions(spark, folder):
    want = sorted(brute.sessions(folder))
    got = sorted((r.device_ip, naive(r.session_start), naive(r.session_end), r.seconds)
                 for r in sessions.device_sessions_paired(spark, folder).collect())
    assert got == want


def test_top_domains_casefolded(spark, folder):
    dns = [r for r in brute.silver(folder) if r["silver_table"] == "dns_activity" and r["domain"]]
    counts, first = Counter(), {}
    for r in sorted(dns, key=brute.arrival):
        d = r["domain"].lower()
        counts[d] += 1
        first.setdefault(d, brute.arrival(r))
    ranked = sorted(counts, key=lambda d: (-counts[d], first[d], d))[:10]
    got = [(r.domain, r["count"]) for r in domains.top_domains_casefolded(spark, folder).orderBy("rank").collect()]
    assert got == [(d, counts[d]) for d in ranked]
