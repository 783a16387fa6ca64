"""Replays of the staging loads. The `run_no` column identifies the run that appended each row."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.functions import alias_columns
from caremart.operators.relational import union_all
from caremart.plans import staging
from caremart.replays.common import (
    FIRST_RUN,
    DrillError,
    fail_before_commit,
    open_replay,
)
from caremart.session import run_concurrently
from caremart.settings import CLASSIC
from caremart.sources.layouts import FEEDS, LAB_EVENTS
from caremart.sources.tables import list_extracts
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import take_new_ids

_LAB_COPY = Table("lab_events_copy", LAB_EVENTS.columns)


def stage_admissions(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return staged admissions after two incremental loads by admission time."""
    return _stage_and_read(spark, source_dir, "admissions", first_run, None)


def stage_callouts(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return staged bed requests after two incremental loads by creation time."""
    return _stage_and_read(spark, source_dir, "callout", first_run, None)


def stage_diagnoses(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return staged diagnoses after two loads by row ID, stripping carriage returns from codes."""
    return _stage_and_read(spark, source_dir, "diagnoses_icd", first_run, None)


def stage_transfers(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return staged ward transfers after two incremental loads by row ID."""
    return _stage_and_read(spark, source_dir, "transfers", first_run, None)


def stage_lab_events(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return lab results staged by chart time over two consecutive daily runs and a final run."""
    next_day = first_run + timedelta(days=1)
    return _stage_and_read(spark, source_dir, "lab_events", first_run, next_day, None)


def stage_icu_feeds(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the union of the four staged ICU feeds after two runs on per-feed time watermarks."""
    warehouse = _stage_increments(spark, source_dir, FEEDS, first_run, None)
    columns = (
        staging.STAGING_TABLES["input_mv"].columns
        | staging.STAGING_TABLES["procedure"].columns
    )
    del columns["run_no"]
    return staging.read_staged_icu_events(warehouse).selectExpr(
        "feed", *columns, "run_no"
    )


def staging_audit_log(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the audit log for three runs of all incremental loads; the third has no new rows."""
    source_names = staging.INCREMENTAL_TABLES
    warehouse = _stage_increments(
        spark, source_dir, source_names, first_run, None, None
    )
    return warehouse.audit_log().selectExpr(
        "run_no",
        "regexp_replace(table_name, '^stage_', '') AS source",
        "action_name",
        "affected_rows",
        "log_id",
        "logged_at",
    )


def stage_full_tables(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return row and null counts for the seven full-load tables after each of two runs."""
    sources, warehouse = open_replay(spark, source_dir)
    table_stats = []
    for run_no, snapshot in enumerate((sources.as_of(first_run), sources), start=1):
        stage = partial(staging.stage_full, warehouse, snapshot)
        run_concurrently(
            spark, [partial(stage, source) for source in staging.FULL_TABLES]
        )
        for source, table in staging.FULL_TABLES.items():
            null_count = " + ".join(
                f"count_if({name} IS NULL)" for name in table.columns
            )
            measures = alias_columns(
                run_no=str(run_no),
                source=repr(source),
                row_count="count(*)",
                null_cells=null_count,
            )
            table_stats.append(warehouse.read(table).agg(*measures))
    return union_all(table_stats)


def stage_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged service handovers after one full load per CSV delivery."""
    sources, warehouse = open_replay(spark, source_dir)
    table = staging.STAGING_TABLES["services"]
    for delivery in list_extracts(sources.copies("services")):
        with warehouse.load(table, staging.FULL_LOAD) as load:
            staging.overwrite_with_extract(load, "services", delivery)
    return warehouse.read(table)


def load_control_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return control record history for five loads by ID, with a failure injected in the second."""
    sources, warehouse = open_replay(spark, source_dir)
    failing_warehouse = warehouse.before_commit(fail_before_commit(_LAB_COPY))
    runs = (
        (warehouse, datetime(2005, 1, 1)),
        (failing_warehouse, FIRST_RUN),
        (warehouse, datetime(2012, 1, 1)),
        (warehouse, None),
        (warehouse, None),
    )
    warehouse.control.ensure(_LAB_COPY.name)
    history = [_get_load_summary(warehouse, _LAB_COPY)]
    for target, cutoff in runs:
        results = sources.as_of(cutoff).read("lab_events")
        with suppress(DrillError), target.load(
            _LAB_COPY, staging.INCREMENTAL_LOAD
        ) as load:
            load.append(take_new_ids(load, results, "row_id", CLASSIC.id_floor))
        history.append(_get_load_summary(warehouse, _LAB_COPY))
    return union_all(history)


def _stage_increments(
    spark: SparkSession,
    source_dir: str,
    source_names: Collection[str],
    *cutoffs: datetime | None,
) -> Warehouse:
    """Stage each source incrementally once per cutoff; a cutoff of None reads the current data."""
    sources, warehouse = open_replay(spark, source_dir)
    for cutoff in cutoffs:
        stage = partial(staging.stage_increment, warehouse, sources.as_of(cutoff))
        run_concurrently(spark, [partial(stage, name) for name in source_names])
    return warehouse


def _stage_and_read(
    spark: SparkSession, source_dir: str, name: str, *cutoffs: datetime | None
) -> DataFrame:
    return _stage_increments(spark, source_dir, [name], *cutoffs).read(
        staging.STAGING_TABLES[name]
    )


def _get_load_summary(warehouse: Warehouse, table: Table) -> DataFrame:
    record = warehouse.state(table)
    return warehouse.read(table).selectExpr(
        f"{record.run_no} AS run_no",
        f"'{record.status}' AS status",
        f"{record.error_message is not None} AS has_error",
        f"bigint({record.mark or 0}) AS last_processed_id",
        f"bigint({record.affected_rows}) AS affected_rows",
        "count(*) AS table_rows",
    )
