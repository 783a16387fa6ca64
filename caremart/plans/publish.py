"""Publish the star schema for tools that do not know the warehouse's storage layout."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from caremart.files import Folder
from caremart.plans.refresh import STAR_TABLES
from caremart.session import run_concurrently
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse


def publish(warehouse: Warehouse, export_dir: str | None = None) -> None:
    """Publish a snapshot of the committed rows of the six dimensions and six facts.

    Each table is registered as a temp view under its own name and, if `export_dir` is given,
    exported there as plain Parquet. Exports are written to a draft directory and then renamed into
    place, so a failure leaves no partially written table. Previous exports are moved to
    `_replaced`, which can be cleared at any time. The warehouse itself is not modified.
    """
    tables = {table: warehouse.read(table) for table in STAR_TABLES}
    for table, rows in tables.items():
        rows.createOrReplaceTempView(table.name)
    if export_dir is None:
        return
    folder = Folder(warehouse.spark, export_dir)
    export_id = uuid4().hex

    def write_draft(table: Table) -> None:
        tables[table].write.parquet(f"{folder.path}/_drafts/{table.name}-{export_id}")

    run_concurrently(warehouse.spark, [partial(write_draft, table) for table in tables])
    for name in (table.name for table in tables):
        if folder.exists(name):
            folder.rename(name, f"_replaced/{name}-{export_id}")
        folder.rename(f"_drafts/{name}-{export_id}", name)
