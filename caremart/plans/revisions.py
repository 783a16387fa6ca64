"""Merge revised source rows into the operational facts, with an audit trail of the changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from caremart.operators.merge import ACTION, INSERT, UPDATE, diff_rows
from caremart.plans import operational
from caremart.plans.dimensions import with_business_keys
from caremart.scratch import materialize, temporary_steps
from caremart.session import run_concurrently
from caremart.settings import CORRECTED
from caremart.sources.tables import Sources
from caremart.storage.control import SUCCESS
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse

_CHANGE_COLUMNS = {
    "table_name": "string",
    "fact_id": "bigint",
    "column_name": "string",
    ACTION: "string",
    "old_value": "string",
    "new_value": "string",
}
_AUDIT_TABLES = {
    fact: Table(f"{fact.name}_changes", {**_CHANGE_COLUMNS, "run_no": "int"})
    for fact in (operational.FACT_ADMISSIONS, operational.FACT_BED_COORDINATION)
}


def merge_revisions(warehouse: Warehouse, sources: Sources) -> None:
    """Upsert all admissions and bed requests with revisions applied. Rows are never deleted."""
    audited_warehouse = warehouse.before_commit(record_value_changes)

    def upsert_admissions() -> None:
        revised = materialize(sources.read_amended("admissions"))
        operational.merge_admissions(
            audited_warehouse, revised, sources.read("transfers"), CORRECTED
        )

    upsert_requests = partial(
        operational.merge_bed_requests,
        audited_warehouse,
        sources.read_amended("callout"),
    )
    with temporary_steps(warehouse.spark):
        run_concurrently(warehouse.spark, [upsert_admissions, upsert_requests])


def record_value_changes(load: Load) -> None:
    """Log each changed fact value before commit, with business keys in place of surrogate keys."""
    fact, warehouse = load.table, load.warehouse
    if fact not in _AUDIT_TABLES:
        return
    before, after = (
        with_business_keys(warehouse, fact, rows)
        for rows in (load.read_replaced(), load.read_written())
    )
    compared_columns = [
        name for name in after.columns if name not in (fact.surrogate_key, *fact.key)
    ]
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in compared_columns
    )
    changes = diff_rows(before, after, fact.key, compared_columns).selectExpr(
        f"'{fact.name}' AS table_name",
        f"{load.run_no} AS run_no",
        f"{fact.key[0]} AS fact_id",
        f"if(old IS NULL, '{INSERT}', '{UPDATE}') AS {ACTION}",
        f"stack({len(compared_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    with warehouse.load(_AUDIT_TABLES[fact], "INSERT") as audit_load:
        audit_load.append(changes.filter("old_value IS DISTINCT FROM new_value"))


def read_value_changes(warehouse: Warehouse) -> DataFrame:
    """Return the changes recorded by committed loads, each with its load's `run_no`."""
    admission_changes, request_changes = map(warehouse.read, _AUDIT_TABLES.values())
    committed = warehouse.audit_log().filter(f"status = '{SUCCESS}'")
    changes = admission_changes.unionByName(request_changes).join(
        committed, ["table_name", "run_no"], "left_semi"
    )
    return changes.select(*_CHANGE_COLUMNS, "run_no")
