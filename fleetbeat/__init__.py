"""Bus fleet telemetry on Spark: ingestion, live indicators, alerts, maps and service analysis."""

__version__ = "0.1.0"
