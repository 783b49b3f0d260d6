"""Shared fixtures: one local Spark session and helpers to build inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from gatewatch.session import build_session

UTC = dt.timezone.utc
# Collected timestamps are naive local times; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("gatewatch-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    """A UTC instant from ISO text, naive (as Spark returns it here)."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


BUS_DDL = ("key binary, value binary, topic string, partition int, offset bigint, "
           "timestamp timestamp, gateway_id string")


def bus(spark, rows):
    """Bus records from ``(topic, payload, broker_time[, partition, offset, gateway])``.

    ``payload`` may be a dict (serialised as JSON), text or bytes (used as
    given) or None (a tombstone).  Offsets default to the row position.
    """
    out = []
    for i, row in enumerate(rows):
        topic, payload, when = row[0], row[1], row[2]
        part = row[3] if len(row) > 3 else 0
        off = row[4] if len(row) > 4 else i
        gw = row[5] if len(row) > 5 else "gw-test"
        if isinstance(payload, dict):
            value = json.dumps(payload).encode()
        elif isinstance(payload, str):
            value = payload.encode()
        else:
            value = payload
        out.append((None, value, topic, part, off, ts(when), gw))
    return spark.createDataFrame(out, BUS_DDL)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
