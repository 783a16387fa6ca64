"""Ingest delivered CSV lines into typed tables and quarantine invalid records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from caremart.operators.relational import union_all
from caremart.session import run_concurrently
from caremart.sources.deliveries import (
    filter_invalid,
    validate_records,
    get_latest_valid_records,
    filter_valid,
)
from caremart.sources.layouts import CSV_LINES, DELIVERY_LAYOUTS, LAB_RESULTS, Layout
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import insert_missing

BACKFILLED_LAB_RESULTS = Table(
    "backfilled_lab_results",
    {**LAB_RESULTS.columns, "extract_date": "date"},
    key=("row_id",),
)


def define_delivery_table(layout: Layout) -> Table:
    """Define the table for a source's valid records, with lineage back to each CSV line."""
    lineage_columns = {"line_id": "bigint", "file_id": "bigint", "extract_date": "date"}
    return Table(
        f"delivered_{layout.name}",
        {**lineage_columns, **layout.columns},
        key=("line_id",),
    )


def define_quarantine_table(layout: Layout) -> Table:
    """Define the table for a source's raw invalid records and their rejection reasons."""
    error_columns = {"reason": "string", "column_name": "string"}
    return Table(
        f"quarantine_{layout.name}",
        {**CSV_LINES.columns, **error_columns},
        key=("line_id",),
    )


def quarantine(warehouse: Warehouse, judged: DataFrame, layout: Layout) -> None:
    """Write invalid records to the quarantine table, skipping lines already quarantined."""
    with warehouse.load(define_quarantine_table(layout), "QUARANTINE") as load:
        insert_missing(load, filter_invalid(judged))


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined records from all sources."""
    return union_all(
        warehouse.read(define_quarantine_table(layout)) for layout in DELIVERY_LAYOUTS
    )


def ingest_deliveries(warehouse: Warehouse, csv_lines: DataFrame) -> None:
    """Route every record to its source's typed table or to quarantine."""

    def write_valid(judged: DataFrame, layout: Layout) -> None:
        with warehouse.load(define_delivery_table(layout), "INSERT") as load:
            insert_missing(load, filter_valid(judged))

    jobs = []
    for layout in DELIVERY_LAYOUTS:
        validated = validate_records(csv_lines, layout)
        jobs += [
            partial(write_valid, validated, layout),
            partial(quarantine, warehouse, validated, layout),
        ]
    run_concurrently(warehouse.spark, jobs)


def overwrite_with_valid_records(
    load: Load, csv_lines: DataFrame, layout: Layout
) -> None:
    """Overwrite a table with the latest valid record per key and quarantine invalid records."""
    validated = validate_records(csv_lines, layout)
    write_valid = partial(
        load.replace, get_latest_valid_records(validated, layout, *load.table.key)
    )
    write_invalid = partial(quarantine, load.warehouse, validated, layout)
    run_concurrently(load.warehouse.spark, [write_valid, write_invalid])


def ingest_lab_backfill(warehouse: Warehouse, csv_lines: DataFrame) -> None:
    """Run a full load of the delivered lab results, keeping the latest record per `row_id`."""
    with warehouse.load(BACKFILLED_LAB_RESULTS, "FULL LOAD") as load:
        overwrite_with_valid_records(load, csv_lines, LAB_RESULTS)
