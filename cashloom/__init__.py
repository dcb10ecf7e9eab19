"""Payment ingestion, reconciliation and settlement on Apache Spark."""

__version__ = "0.2.0"
