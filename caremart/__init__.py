"""A hospital data warehouse on Spark: ingestion, staging, dimensions, marts and analytics."""

__version__ = "0.1.0"
