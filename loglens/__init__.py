"""loglens: log analytics on Apache Spark.

Log rows (exported server rows, collector text lines, request lines, stored
logs, time-series points) are turned into enriched DataFrames and answered
with lazy DataFrame plans: patterns, incidents, anomalies, forecasts,
latencies, dependencies, alerts and streaming counterparts.
"""

__version__ = "0.1.0"
