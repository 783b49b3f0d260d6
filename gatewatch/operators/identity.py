"""Device identities: connected components of the address-MAC graph.

Per gateway, addresses and MACs listed together in any poll are joined by a
link; an identity is a connected component, however long the chain of shared
addresses and MACs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.text import mac_key
from gatewatch.operators.components import connected_components

# Addresses sort before MACs, so a component is named by its smallest address.
ADDRESS, MAC = "address", "mac"


def _node(kind: str, name: Column) -> Column:
    return F.struct("gateway_id", F.lit(kind).alias("kind"), name.alias("name"))


def identity_groups(snapshots: DataFrame) -> DataFrame:
    """``gateway_id, device_ip, group_ip, group_ips, group_macs`` per address."""
    pairs = snapshots.select(_node(ADDRESS, F.col("device_ip")).alias("address"),
                             _node(MAC, mac_key(F.col("device_mac"))).alias("mac"))
    members = connected_components(pairs, "address", "mac")
    sizes = members.groupBy("component").agg(F.count_if(F.col("node.kind") == ADDRESS).alias("group_ips"),
                                             F.count_if(F.col("node.kind") == MAC).alias("group_macs"))
    return members.where(F.col("node.kind") == ADDRESS).join(sizes, "component").select(
        "node.gateway_id", F.col("node.name").alias("device_ip"), F.col("component.name").alias("group_ip"),
        "group_ips", "group_macs")
