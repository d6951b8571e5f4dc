"""Health-event monitoring on Spark: ingest, anomaly scoring, dashboards and outbreak signals."""

__version__ = "0.2.0"
