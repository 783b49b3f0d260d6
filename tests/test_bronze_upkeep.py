"""Backfill and compaction of the bronze table that the stream writes."""

import datetime as dt
import os
from glob import glob

from gatewatch.plans import lakehouse
from gatewatch.sources.tables import read_table


def test_a_micro_batch_writes_one_file_a_day(spark, data_root, tmp_path):
    lakehouse.ingest_bronze(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "bronze"), str(tmp_path / "cp"))
    assert {len(glob(f"{day}/*.parquet")) for day in glob(str(tmp_path / "bronze" / "bus_date=*"))} == {1}
