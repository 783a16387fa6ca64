"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caremart.functions import alias_columns
from caremart.operators.relational import union_all
from caremart.plans.ingest import define_delivery_table, define_quarantine_table
from caremart.scratch import materialize
from caremart.session import run_concurrently
from caremart.sources.deliveries import filter_invalid, validate_records, filter_valid
from caremart.sources.layouts import DELIVERY_LAYOUTS, Layout
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import append_once
from caremart.streaming.sinks import drained, start_foreach_batch

_FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "extract_date": "date"}
_COUNT_COLUMNS = ("record_count", "valid_count", "rejected_count")

# One row per file and batch. A file's lines may be spread over any number of batches.
_BATCH_FILE_COUNTS = Table(
    "delivered_files",
    {
        **_FILE_COLUMNS,
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "max_row_id": "bigint",
    },
)


def start_csv_deliveries(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Route each record to its typed table or to quarantine, and track record counts per file."""

    def route_records(lines: DataFrame, batch_no: int, layout: Layout) -> DataFrame:
        validated = materialize(validate_records(lines, layout))
        append_once(
            warehouse, define_delivery_table(layout), batch_no, filter_valid(validated)
        )
        append_once(
            warehouse,
            define_quarantine_table(layout),
            batch_no,
            filter_invalid(validated),
        )
        return validated.select(*_FILE_COLUMNS, "line_no", "row_id", "reason")

    def process_batch(lines: DataFrame, batch_no: int) -> None:
        tasks = [
            partial(route_records, lines, batch_no, layout)
            for layout in DELIVERY_LAYOUTS
        ]
        records = run_concurrently(warehouse.spark, tasks)
        append_once(
            warehouse,
            _BATCH_FILE_COUNTS,
            batch_no,
            _count_records_per_file(lines, records),
        )

    file_names = [layout.file_name for layout in DELIVERY_LAYOUTS]
    stream = sources.stream("csv_lines").filter(F.col("file_name").isin(file_names))
    return start_foreach_batch(
        warehouse, _BATCH_FILE_COUNTS.name, stream, process_batch, every
    )


def file_tally(warehouse: Warehouse) -> DataFrame:
    """Return the total, valid and rejected record counts per file across all batches so far."""
    totals = alias_columns(
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
        max_row_id="max(max_row_id)",
    )
    return warehouse.read(_BATCH_FILE_COUNTS).groupBy(*_FILE_COLUMNS).agg(*totals)


def stream_csv_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return valid and quarantined record counts per file."""
    return file_tally(drained(start_csv_deliveries, spark, source_dir))


def _count_records_per_file(lines: DataFrame, records: list[DataFrame]) -> DataFrame:
    """Count a batch's records per file. Headers are included so files without records appear."""
    counts = alias_columns(
        record_count="count_if(line_no > 1)",
        valid_count="count_if(line_no > 1 AND reason IS NULL)",
        rejected_count="count(reason)",
        max_row_id="max(row_id) FILTER (WHERE reason IS NULL)",
    )
    headers = lines.filter("line_no <= 1")
    return (
        union_all([headers, *records], fill_missing=True)
        .groupBy(*_FILE_COLUMNS)
        .agg(*counts)
    )
