"""Run times and scratch warehouse helpers shared by the replays."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.dimensions import merge_patients, with_business_keys
from caremart.plans.staging import STAGING_TABLES
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse

FIRST_RUN = datetime(2009, 1, 1)
LAST_RUN = datetime(2015, 1, 1)


class DrillError(RuntimeError):
    """An injected failure used to test recovery."""


def open_replay(spark: SparkSession, source_dir: str) -> tuple[Sources, Warehouse]:
    """Return the sources and a new warehouse in the session's scratch directory."""
    sources = Sources(spark, source_dir)
    return sources, Warehouse.in_scratch(spark, sources.size())


def fail_before_commit(table: Table) -> Callable[[Load], None]:
    """Return a pre-commit check that fails the load of `table` after its rows are written."""

    def inject_failure(load: Load) -> None:
        if load.table is table:
            raise DrillError(
                f"Recovery drill: {table.name} was stopped before its commit"
            )

    return inject_failure


def register_patients(warehouse: Warehouse, sources: Sources) -> None:
    """Assign every patient a surrogate key, for fact replays that need no patient attributes."""
    merge_patients(
        warehouse,
        sources.read("patients"),
        warehouse.read(STAGING_TABLES["admissions"]),
    )


def read_with_business_ids(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Read a fact table, replacing patient and ward surrogate keys with business keys."""
    return with_business_keys(warehouse, fact, warehouse.read(fact))
