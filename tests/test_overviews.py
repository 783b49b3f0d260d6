"""Reports that join several feeds: alert context and the daily overview of gateways."""

import os

from conftest import ts
from gatewatch.functions.ordered import with_latest
from gatewatch.plans import polls

ALERT = {"event_type": "ANOMALY_ALERT", "device_ip": "10.0.0.1", "alert_type": "DNS_VOLUME_SPIKE"}


def test_latest_fact_of_any_age(spark):
    rows = spark.createDataFrame([("a", ts("2026-03-05T00:00:00Z"), 1), ("a", ts("2026-03-01T08:00:00Z"), 2),
                                  ("a", ts("2026-03-01T07:59:59Z"), 3), (None, ts("2026-03-05T00:00:00Z"), 4),
                                  ("b", ts("2026-03-05T00:00:00Z"), 5)], "k string, at timestamp, row int")
    facts = spark.createDataFrame([("a", ts("2026-03-01T08:00:00Z"), 1, "old"), ("a", ts("2026-03-01T08:00:00Z"), 2, "new"),
                                   (None, ts("2026-03-01T08:00:00Z"), 2, "none")], "k string, at timestamp, seq int, v string")
    got = with_latest(rows, facts, ["k"], "at", ["seq"], "v").collect()
    assert sorted((r.row, r.v) for r in got) == [(1, "new"), (2, "new"), (3, None), (4, None), (5, None)]
