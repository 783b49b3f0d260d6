"""Plan checks: batch jobs stay in the JVM and push their filters into scans."""

from __future__ import annotations

import os

import pytest

from gatewatch.operators import lakehouse
from gatewatch.plans import  inputs, polls, sessions
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_parses_once_and_shuffles_events_only(spark, data_root):
    """Events are filtered by type before the only shuffle below the aggregate's."""
    silver = lakehouse.silver_of(inputs.silver_rows(spark, os.path.join(data_root, "sf0.001")), "bandwidth_usage")
    plan = plan_of(lakehouse.hourly_bandwidth(silver))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("from_json") == plan.count("Generate explode(array(") == 1
    assert plan.rindex("BANDWIDTH_USAGE") > plan.rindex("Exchange hashpartitioning")
