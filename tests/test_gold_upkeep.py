"""Gold tables kept current batch by batch, and the whole chain from captures to gold."""

import datetime as dt
import os

import pytest
from gatewatch.plans import lakehouse
from gatewatch.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def recomputed(spark, lake):
    lakehouse.write_gold_tables(spark, f"{lake}/silver", f"{lake}/recomputed")
    return rows_of(lakehouse.gold_rows(spark, f"{lake}/recomputed"))


def test_repeated_batch_counts_once(spark, data_root, tmp_path):
    """A stop after the gold tables were written, but before the stream noted it."""
    lake, folder = str(tmp_path), os.path.join(data_root, "sf0.001")
    first = rows_of(lakehouse.gold_incremental(spark, folder, lake))
    commits = [p for p in (tmp_path / "checkpoints" / "gold" / "commits").iterdir() if p.name.strip(".").startswith("0")]
    for commit in commits:  # made by this test's own stream
        commit.unlink()
    assert rows_of(lakehouse.gold_incremental(spark, folder, lake)) == first == recomputed(spark, lake)


def cut_time():
    return dt.datetime(2026, 4, 1)
