"""gatewatch: Spark jobs for Wi-Fi gateway telemetry.

The library turns message-bus records, neighbour-table polls, captured tool
output and interface counters into validated events, lands them in bronze,
silver and gold tables, and computes presence, sessions, bandwidth usage,
domain statistics and threshold alerts.  Every job is a DataFrame-to-DataFrame
function, so Catalyst plans it and it runs unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"
