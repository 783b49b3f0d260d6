"""Plain-Python restatements of the bus jobs, for comparison in tests.

Deliberately naive: whole tables in memory, one record at a time.  Only
for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EVENT_TOPICS = {"connection_events", "bandwidth_events", "dns_activity_events", "anomaly_events"}
TEXT = ["event_type", "device_ip", "device_mac", "event_action", "session_id", "interface", "domain",
        "query_type", "alert_type", "description", "timestamp"]
COUNTS = ["bytes_sent", "bytes_received", "packets_sent", "packets_received"]
ROUTES = {"DEVICE_CONNECTED": "device_sessions", "DEVICE_DISCONNECTED": "device_sessions",
          "BANDWIDTH_USAGE": "bandwidth_usage", "DNS_QUERY": "dns_activity"}


def records(folder, topics=None):
    """Distinct bus records as dicts (first copy kept)."""
    t = pq.read_table(f"{folder}/bus_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen or (topics is not None and r["topic"] not in topics):
            continue
        seen.add(k)
        r["timestamp"] = r["timestamp"].astimezone(UTC).replace(tzinfo=None)
        out.append(r)
    return out


def parse_object(raw):
    """The payload as a dict (last key wins), or None."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None  # other JSON values: left out of comparisons


def as_count(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
        return v
    return None


def event_time(text):
    """Naive UTC datetime or None."""
    if text is None:
        return None
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            t = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t
    if re.match(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$", text):
        try:
            secs = Decimal(text)
        except InvalidOperation:
            return None
        if not (-62135596800 <= secs <= 253402300799):
            return None
        micros = int((secs * 1_000_000).to_integral_value())
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return None


def bronze(folder):
    out = []
    for r in records(folder, EVENT_TOPICS):
        obj = parse_object(r["value"]) or {}
        row = {k: as_text(obj.get(k)) for k in TEXT}
        row.update({k: as_count(obj.get(k)) for k in COUNTS})
        row["event_timestamp"] = event_time(row["timestamp"])
        row.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], bus_timestamp=r["timestamp"],
                   gateway_id=r["gateway_id"], payload=r["value"])
        out.append(row)
    return out


def arrival(row):
    return (row["bus_timestamp"], row["topic"], row["partition"], row["offset"])


def silver(folder):
    best = {}
    for row in bronze(folder):
        if row["event_type"] not in ROUTES or row["event_timestamp"] is None:
            continue
        k = tuple(row[c] for c in ["event_type", "device_ip", "domain", "session_id", "timestamp"])
        if k not in best or arrival(row) < arrival(best[k]):
            best[k] = row
    out = list(best.values())
    for row in out:
        row["silver_table"] = ROUTES[row["event_type"]]
    return out


def sessions(folder):
    rows = [r for r in silver(folder) if r["silver_table"] == "device_sessions" and r["device_ip"] is not None]
    rows.sort(key=lambda r: (r["event_timestamp"], arrival(r)))
    open_at, out = {}, []
    for r in rows:
        ip, action = r["device_ip"], r["event_action"]
        if action == "connected":
            open_at[ip] = r["event_timestamp"]
        elif action == "disconnected" and ip in open_at:
            start = open_at.pop(ip)
            length = r["event_timestamp"] - start
            if length > dt.timedelta(0):
                out.append((ip, start, r["event_timestamp"], int(length.total_seconds() // 1)))
    return out


def running_counts(rows, key):
    counts, out = Counter(), []
    for r in sorted(rows, key=arrival):
        counts[key(r)] += 1
        out.append((r, counts[key(r)]))
    return out


def dns_volume_alerts(folder, threshold=100, bw_threshold=104857600):
    rows = [r for r in bronze_of_topics(folder, {"connection_events", "bandwidth_events", "dns_activity_events"})]
    dns = [r for r in rows if r["event_type"] == "DNS_QUERY" and r["device_ip"]]
    out = [(r["topic"], r["partition"], r["offset"], "DNS_VOLUME_SPIKE")
           for r, n in running_counts(dns, lambda r: r["device_ip"]) if n > threshold]
    for r in rows:
        if r["event_type"] == "BANDWIDTH_USAGE" and r["device_ip"] and (
                (r["bytes_sent"] or 0) > bw_threshold or (r["bytes_received"] or 0) > bw_threshold):
            out.append((r["topic"], r["partition"], r["offset"], "BANDWIDTH_SPIKE"))
    return sorted(out)


def bronze_of_topics(folder, topics):
    out = []
    for r in records(folder, topics):
        obj = parse_object(r["value"]) or {}
        row = {k: as_text(obj.get(k)) for k in TEXT}
        row.update({k: as_count(obj.get(k)) for k in COUNTS})
        row.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], bus_timestamp=r["timestamp"])
        out.append(row)
    return out


# ------------------------------------------------------------------ validation

RFC3339 = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])[Tt]([01][0-9]|2[0-3]):[0-5][0-9]"
                     r":[0-5][0-9](\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$")
S, C, D, O = "string", "count", "datetime", "object"
CONTRACTS = {
    "connection": ({"device_ip": S, "device_mac": S, "event_action": ("enum", ["connected", "disconnected"]),
                    "session_id": S, "timestamp": D}, {}),
    "bandwidth": ({"device_ip": S, "interface": S, "bytes_sent": C, "bytes_received": C, "packets_sent": C,
                   "packets_received": C, "timestamp": D}, {}),
    "dns": ({"device_ip": S, "domain": S, "query_type": S, "timestamp": D}, {}),
    "alert": ({"device_ip": S, "alert_type": S, "description": S, "timestamp": D}, {"source_event": O}),
}
FAMILY = {"DEVICE_CONNECTED": "connection", "DEVICE_DISCONNECTED": "connection", "BANDWIDTH_USAGE": "bandwidth",
          "DNS_QUERY": "dns", "ANOMALY_ALERT": "alert"}


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _valid_date(text):
    try:
        dt.date.fromisoformat(text[:10])
        return True
    except ValueError:
        return False


def reasons(raw):
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), object_pairs_hook=_no_dups)
    except (UnicodeDecodeError, ValueError, TypeError):
        return ["malformed:value"]
    if not isinstance(obj, dict):
        return ["malformed:value"]
    et = obj.get("event_type")
    if et is None or et == "":
        return ["missing:event_type"]
    if et not in FAMILY:
        return ["unknown:event_type"]
    required, optional = CONTRACTS[FAMILY[et]]
    out = set()
    for field, rule in {**required, **optional}.items():
        if field not in obj:
            if field in required:
                out.add(f"missing:{field}")
            continue
        v = obj[field]
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        if rule in (S, D) and not isinstance(v, str):
            out.add(f"type:{field}")
        if rule == D and isinstance(v, str) and not (RFC3339.match(v) and _valid_date(v)):
            out.add(f"format:{field}")
        if rule == C:
            if not (number and float(v).is_integer()):
                out.add(f"type:{field}")
            if number and v < 0:
                out.add(f"minimum:{field}")
        if rule == O and not isinstance(v, dict):
            out.add(f"type:{field}")
        if isinstance(rule, tuple):
            if not isinstance(v, str):
                out.add(f"type:{field}")
            if v not in rule[1]:
                out.add(f"enum:{field}")
    allowed = {"event_type", *required, *optional}
    out |= {f"extra:{k}" for k in obj if k not in allowed}
    return sorted(out)


def grouped(rows, key, agg):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return {k: agg(v) for k, v in groups.items()}
