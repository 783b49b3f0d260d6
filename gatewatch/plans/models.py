"""The learned device-behaviour model as a named job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import models
from gatewatch.operators.lakehouse import silver_of
from gatewatch.plans.inputs import silver_rows
from gatewatch.session import saved


def learned_device_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-hour behaviour scores against the device's earlier hours."""
    silver = silver_rows(spark, folder)
    features = models.hourly_features(silver_of(silver, "dns_activity"), silver_of(silver, "bandwidth_usage"))
    # Read twice, for the device's history and the fleet's.
    return models.score(saved(features, "hourly-features"))
