"""Neighbour-table polls: device snapshots, presence and first sightings.

A poll row holds a gateway's whole neighbour table as text.  Lines are
parsed inside the row with higher-order array functions, and "the last line
for an IP wins" is resolved inside the poll's array, so snapshots need no
shuffle.  Comparisons between successive polls use the gateway's previous
and next poll, found on the (small) poll table before devices are
exploded, so empty polls keep their place in the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.contracts import raise_on_invalid, typed_reasons
from gatewatch.functions.eventtime import naive_micros_text, utc_day, utc_seconds_text, whole_seconds_between
from gatewatch.functions.ordered import seq_bucket, with_neighbours, with_previous
from gatewatch.functions.text import lines_of, mac_key, tokens_of

POLL_KEY = ["gateway_id", "seq"]
# A dotted quad anywhere in a line, and a dash-separated MAC of six hex pairs.
DOTTED_QUAD = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
DASHED_MAC = r"(?i)[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}"
UNKNOWN_STATE = "UNKNOWN"


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll; rows equal in ``(gateway_id, seq)`` are copies."""
    return polls.dropDuplicates(POLL_KEY)


def parse_neighbor_tokens(line: Column, toks: Column) -> Column:
    """``struct(device_ip, device_mac)`` of one neighbour line given its
    tokens, or null.

    Linux lines name the MAC after the ``lladdr`` token; Windows lines hold
    a dotted quad and a dash-separated MAC, with the MAC as token 2 and its
    dashes turned into colons.  Case is kept.
    """
    at = F.array_position(toks, "lladdr")
    linux_mac = F.when(at > 0, F.get(toks, at.cast("int")))
    windows = line.rlike(DOTTED_QUAD) & line.rlike(DASHED_MAC)
    windows_mac = F.translate(F.get(toks, 1), "-", ":")
    ip = F.get(toks, 0)

    def device(mac):
        return F.when(mac.isNotNull(), F.struct(ip.alias("device_ip"), mac.alias("device_mac")))
    return F.when(line.contains("lladdr"), device(linux_mac)).when(windows, device(windows_mac))


def parse_neighbor_line(line: Column) -> Column:
    """``struct(device_ip, device_mac)`` of one neighbour line, or null."""
    return parse_neighbor_tokens(line, tokens_of(line))


def with_devices(polls: DataFrame) -> DataFrame:
    """Add ``devices`` (array of ``device_ip, device_mac``, one per IP, the
    last line for an IP winning) and ``unparsed_lines`` (non-blank lines
    that yield no device) to each poll row.

    Each line is tokenized once and parsed from its tokens.  Parsed devices
    are sorted by (IP, line position descending) with Spark's native array
    sort; the first entry of each IP is then its last line.  Work per poll
    is O(n log n) in its lines, with no shuffle.
    """
    split = F.transform(lines_of(F.col("output")), lambda l, i: F.struct(
        l.alias("line"), tokens_of(l).alias("toks"), i.alias("pos")))
    parsed = F.transform(split, lambda x: F.struct(
        (F.size(x["toks"]) == 0).alias("blank"), parse_neighbor_tokens(x["line"], x["toks"]).alias("d"),
        x["pos"].alias("pos")))
    p = polls.withColumn("_parsed", parsed)
    found = F.filter(F.col("_parsed"), lambda x: x["d"].isNotNull())
    p = p.withColumn("_sorted", F.array_sort(F.transform(found, lambda x: F.struct(
        x["d"]["device_ip"].alias("device_ip"), (-x["pos"]).alias("neg_pos"),
        x["d"]["device_mac"].alias("device_mac")))))
    sorted_col = F.col("_sorted")
    firsts = F.filter(sorted_col, lambda x, i: (i == 0) | (
        F.get(sorted_col, i - 1)["device_ip"] != x["device_ip"]))
    devices = F.transform(firsts, lambda x: F.struct(x["device_ip"].alias("device_ip"),
                                                     x["device_mac"].alias("device_mac")))
    unparsed = F.size(F.filter(F.col("_parsed"), lambda x: ~x["blank"] & x["d"].isNull()))
    return (p.withColumn("devices", devices).withColumn("unparsed_lines", unparsed)
            .drop("_parsed", "_sorted"))


def sequenced_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls with the gateway's previous and next poll
    (``prev_seq``, ``next_seq``, ``next_captured_at``).

    Neighbours are found on the narrow ``(gateway, seq, captured_at)``
    table, windowed per gateway and range of poll numbers so that a gateway
    with a large share of all polls is spread over many tasks, then joined
    back to the polls, which are already partitioned by the join key.
    """
    narrow = polls.select(*POLL_KEY, "captured_at").dropDuplicates(POLL_KEY)
    narrow = with_neighbours(narrow, ["gateway_id"], ["seq"], previous=["seq"],
                             following=["seq", "captured_at"], bucket=seq_bucket())
    links = narrow.select(*POLL_KEY, "prev_seq", "next_seq", "next_captured_at")
    return distinct_polls(polls).join(links, POLL_KEY)


def snapshots(polls: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per poll and present device: ``gateway_id, seq, captured_at,
    device_ip, device_mac`` plus any ``extra`` poll columns."""
    p = with_devices(polls)
    # explode_outer, then drop the empty polls above the generator: a plain
    # explode lets Spark infer and push down "size(devices) > 0", which
    # would inline the whole parse into that filter a second time.
    d = p.select(*POLL_KEY, "captured_at", *(extra or []), F.explode_outer("devices").alias("d"))
    d = d.filter(F.col("d").isNotNull())
    return d.select(*POLL_KEY, "captured_at", *(extra or []),
                    F.col("d.device_ip").alias("device_ip"), F.col("d.device_mac").alias("device_mac"))


def neighbor_snapshots(polls: DataFrame) -> DataFrame:
    return snapshots(distinct_polls(polls))


def poll_health(polls: DataFrame) -> DataFrame:
    """Per gateway and UTC day: polls, empty polls, most devices in one
    poll and unparsable lines."""
    p = with_devices(distinct_polls(polls))
    n = F.size("devices")
    return p.groupBy("gateway_id", utc_day(F.col("captured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum(F.when(n == 0, 1).otherwise(0)).cast("bigint").alias("empty_polls"),
        F.max(n).cast("bigint").alias("max_devices"),
        F.sum("unparsed_lines").cast("bigint").alias("unparsed_lines"))


# ------------------------------------------------------------ presence changes

CONNECTED, DISCONNECTED = "DEVICE_CONNECTED", "DEVICE_DISCONNECTED"


def session_id(mac: Column, *parts: Column) -> Column:
    """``<mac>-<32 hex>``: distinct per event and equal on every run."""
    return F.concat(mac, F.lit("-"), F.md5(F.concat_ws("|", *[p.cast("string") for p in parts])))


def presence_changes(polls: DataFrame) -> DataFrame:
    """Connect and disconnect events from successive polls of each gateway.

    A device in a poll but not in the gateway's previous poll connects with
    this poll's MAC (the first poll connects everyone); a device in the
    previous poll but not in this one disconnects with the previous MAC.
    Each snapshot row takes part twice, at its own poll and at the gateway's
    next poll; one grouping on ``(gateway, poll, device)`` then shows which
    side is missing.
    """
    snap = snapshots(sequenced_polls(polls), ["next_seq", "next_captured_at"])
    none = F.lit(None).cast("string")

    def side(seq: str, at: str, now: Column, before: Column) -> Column:
        return F.struct(F.col(seq).alias("seq"), F.col(at).alias("captured_at"), now.alias("cur_mac"), before.alias("prev_mac"))

    mac = F.col("device_mac")
    both = F.array(side("seq", "captured_at", mac, none), side("next_seq", "next_captured_at", none, mac))
    sides = snap.select("gateway_id", "device_ip", F.explode(both).alias("side")).select(
        "gateway_id", "device_ip", "side.*").filter("seq is not null")
    both = sides.groupBy(*POLL_KEY, "device_ip").agg(
        *[F.max(c).alias(c) for c in ("captured_at", "cur_mac", "prev_mac")])
    changed = both.filter(F.col("cur_mac").isNull() | F.col("prev_mac").isNull())
    connect = F.col("prev_mac").isNull()
    action = F.when(connect, "connected").otherwise("disconnected")
    mac = F.coalesce(F.col("cur_mac"), F.col("prev_mac"))
    events = changed.select(
        *POLL_KEY,
        F.when(connect, CONNECTED).otherwise(DISCONNECTED).alias("event_type"),
        "device_ip", mac.alias("device_mac"), action.alias("event_action"),
        session_id(mac, F.col("gateway_id"), F.col("seq"), F.col("device_ip"), action).alias("session_id"),
        utc_seconds_text(F.col("captured_at")).alias("timestamp"), "captured_at")
    reasons = typed_reasons(CONNECTED, {c: F.col(c) for c in
                                        ["event_type", "device_ip", "device_mac", "event_action",
                                         "session_id", "timestamp"]})
    return events.filter(raise_on_invalid(reasons, F.concat_ws("/", "gateway_id", "device_ip")))


# ------------------------------------------------------------ presence runs

def presence_runs(polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive polls listing each device on its gateway.

    A device's row starts a new run unless the device was also listed in
    the gateway's previous poll.  ``ended_at`` is the time of the first
    poll after the run (where the device is absent), or null when the run
    reaches the gateway's last poll.  ``device_mac`` is the one of the run's
    last poll.
    """
    snap = snapshots(sequenced_polls(polls), ["prev_seq", "next_captured_at"])
    w = Window.partitionBy("gateway_id", "device_ip").orderBy("seq")
    starts = snap.withColumn("_own_prev", F.lag("seq").over(w))
    starts = starts.withColumn("_start", F.when(
        F.col("_own_prev").isNull() | (F.col("_own_prev") != F.col("prev_seq")), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = runs.groupBy("gateway_id", "device_ip", "_run").agg(
        F.min(F.struct("seq", "captured_at")).alias("_first"),
        F.max(F.struct("seq", "next_captured_at", "device_mac")).alias("_last"),
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct(mac_key(F.col("device_mac"))).alias("macs"))
    return agg.select("gateway_id", "device_ip",
                      F.col("_first.seq").alias("first_seq"), F.col("_first.captured_at").alias("first_seen"),
                      F.col("_last.seq").alias("last_seq"), F.col("_last.next_captured_at").alias("ended_at"),
                      "polls", "macs", F.col("_last.device_mac").alias("device_mac"))


def connected_time(runs: DataFrame) -> DataFrame:
    """Closed runs of positive whole-second length, per gateway and device."""
    secs = whole_seconds_between(F.col("ended_at"), F.col("first_seen"))
    closed = runs.filter(F.col("ended_at").isNotNull()).withColumn("_secs", secs).filter(F.col("_secs") > 0)
    return closed.groupBy("gateway_id", "device_ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_secs").alias("seconds"))


# ------------------------------------------------------------ device statistics

def daily_active(polls: DataFrame) -> DataFrame:
    """Distinct addresses and MACs per gateway and day, with that day's polls."""
    p = distinct_polls(polls).withColumn("day", utc_day(F.col("captured_at")))
    snap = snapshots(p, ["day"])
    devices = snap.groupBy("gateway_id", "day").agg(
        F.count_distinct("device_ip").alias("devices"),
        F.count_distinct(mac_key(F.col("device_mac"))).alias("macs"))
    per_day = p.groupBy("gateway_id", "day").agg(F.count(F.lit(1)).alias("polls"))
    return devices.join(per_day, ["gateway_id", "day"], "inner").select(
        "gateway_id", "day", "devices", "macs", "polls")


def mac_changes(polls: DataFrame) -> DataFrame:
    """Per gateway and address: polls listing it, distinct MACs and changes."""
    snap = neighbor_snapshots(polls).withColumn("_mac", mac_key(F.col("device_mac")))
    w = Window.partitionBy("gateway_id", "device_ip").orderBy("seq")
    prev = F.lag("_mac").over(w)
    flagged = snap.withColumn("_changed", F.when(prev.isNotNull() & (prev != F.col("_mac")), 1).otherwise(0))
    return flagged.groupBy("gateway_id", "device_ip").agg(
        F.count(F.lit(1)).alias("polls"), F.count_distinct("_mac").alias("macs"),
        F.sum("_changed").cast("bigint").alias("changes"))


def shared_addresses(polls: DataFrame) -> DataFrame:
    """Addresses listed by two or more gateways."""
    snap = neighbor_snapshots(polls)
    agg = snap.groupBy("device_ip").agg(
        F.count_distinct("gateway_id").alias("gateways"),
        F.count_distinct(mac_key(F.col("device_mac"))).alias("macs"))
    return agg.filter(F.col("gateways") >= 2)


def clock_skew(polls: DataFrame) -> DataFrame:
    """Polls whose gateway clock is behind the gateway's previous poll."""
    p = with_previous(distinct_polls(polls).select("gateway_id", "seq", "captured_at"),
                      ["gateway_id"], ["seq"], ["seq", "captured_at"], bucket=seq_bucket())
    back = p.filter(F.col("captured_at") < F.col("prev_captured_at"))
    return back.select("gateway_id", "seq", "captured_at",
                       F.col("prev_seq").alias("previous_seq"),
                       F.col("prev_captured_at").alias("previous_captured_at"),
                       ((F.unix_micros("prev_captured_at") - F.unix_micros("captured_at"))
                        / F.lit(1_000_000.0)).alias("skew_seconds"))


# ------------------------------------------------------------ discovery lines

def discovery_lines(polls: DataFrame) -> DataFrame:
    """Every neighbour line with at least five tokens, from distinct polls:
    ``gateway_id, seq, captured_at, pos, ip, mac, state`` where ip, mac and
    state are tokens 1, 5 and 6 (state ``UNKNOWN`` when absent)."""
    lines = distinct_polls(polls).select(*POLL_KEY, "captured_at", F.posexplode(lines_of(F.col("output"))).alias("pos", "line"))
    toks = lines.withColumn("_t", tokens_of(F.col("line"))).filter(F.size("_t") >= 5)
    return toks.select(*POLL_KEY, "captured_at", "pos", F.get("_t", 0).alias("ip"), F.get("_t", 4).alias("mac"),
                       F.coalesce(F.get("_t", 5), F.lit(UNKNOWN_STATE)).alias("state"))


def first_seen_pairs(polls: DataFrame) -> DataFrame:
    """First sighting of each ``(gateway, ip, mac)`` by poll and line order:
    ``gateway_id, ip, mac, state, seq, captured_at``.

    Pairs repeat in almost every poll, so the partial aggregate before the
    shuffle shrinks the data to one row per pair per task.
    """
    lines = discovery_lines(polls)
    first = lines.groupBy("gateway_id", "ip", "mac").agg(
        F.min(F.struct("seq", "pos", "state", "captured_at")).alias("_f"))
    return first.select("gateway_id", "ip", "mac", F.col("_f.state").alias("state"),
                        F.col("_f.seq").alias("seq"), F.col("_f.captured_at").alias("captured_at"))


def device_seen_events(pairs: DataFrame) -> DataFrame:
    return pairs.select("gateway_id", "ip", "mac", "state", "seq",
                        F.lit("device_seen").alias("event_type"),
                        naive_micros_text(F.col("captured_at")).alias("timestamp"))


def new_devices_daily(pairs: DataFrame) -> DataFrame:
    """New address and MAC pairs per gateway per day of first sighting."""
    return pairs.groupBy("gateway_id", utc_day(F.col("captured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_pairs"), F.count_distinct("ip").alias("new_ips"),
        F.count_distinct("mac").alias("new_macs"))
