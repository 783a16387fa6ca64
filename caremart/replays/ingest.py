"""Replays of CSV ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import ingest
from caremart.replays.common import open_replay


def ingest_lab_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the lab result CSV files and return a typed table with one row per `row_id`."""
    sources, warehouse = open_replay(spark, source_dir)
    ingest.ingest_lab_backfill(warehouse, sources.read("csv_lines"))
    return warehouse.read(ingest.BACKFILLED_LAB_RESULTS)


def ingest_csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the CSV deliveries and return the quarantined records with their reject reasons."""
    sources, warehouse = open_replay(spark, source_dir)
    ingest.ingest_deliveries(warehouse, sources.read("csv_lines"))
    return ingest.read_quarantine(warehouse).select(
        "line_id", "file_id", "file_name", "line_no", "reason", "column_name", "line"
    )
