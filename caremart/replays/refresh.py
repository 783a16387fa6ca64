"""Replays of the scheduled jobs: refreshes, restarts, nightly runs and publishing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.functions import alias_columns
from caremart.operators.relational import create_literal_df, union_all
from caremart.plans.clinical import CLINICAL_MART, FACT_DAILY_ICU, FACT_LAB_EVENT
from caremart.plans.dimensions import BUSINESS_KEYS, DIM_PATIENT, UNKNOWN_KEY
from caremart.plans.publish import publish
from caremart.plans.refresh import (
    FACTS,
    STAR_TABLES,
    RefreshError,
    nightly_snapshot,
    refresh,
)
from caremart.replays.common import (
    FIRST_RUN,
    LAST_RUN,
    DrillError,
    fail_before_commit,
    open_replay,
    read_with_business_ids,
    register_patients,
)
from caremart.scratch import materialize, new_scratch_path
from caremart.settings import CORRECTED
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

# Three consecutive nightly runs, then one after three missed runs.
_NIGHTLY_RUN_TIMES = (
    datetime(2008, 12, 31, 2),
    datetime(2009, 1, 1, 2),
    datetime(2009, 1, 2, 2),
    datetime(2009, 1, 6, 2),
)
_DAY_AFTER_NIGHTLY_RUNS = datetime(2009, 1, 7)

# One measure per fact table, summed as a control total to compare two versions of the table.
_MEASURE_COLUMNS = (
    "days_until_next_admission",
    "sequence_number",
    "bed_placement_delay_hours",
    "value_num",
    "net_fluid_ml",
    "vent_duration_hours",
)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dimension and fact row counts after one refresh of a new warehouse."""
    warehouse = refresh(
        spark, source_dir, new_scratch_path(spark, "warehouse"), LAST_RUN
    )
    return warehouse.row_counts(STAR_TABLES)


def refresh_warehouse_catch_up(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return dimension and fact row counts after an initial and after a catch-up refresh."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    initial_warehouse = refresh(
        spark, source_dir, warehouse_dir, first_run, seen_before=first_run
    )
    initial_counts = initial_warehouse.row_counts(STAR_TABLES).selectExpr(
        "1 AS run_no", "*"
    )
    final_warehouse = refresh(spark, source_dir, warehouse_dir, LAST_RUN)
    final_counts = final_warehouse.row_counts(STAR_TABLES).selectExpr(
        "2 AS run_no", "*"
    )
    return initial_counts.unionByName(final_counts)


def refresh_warehouse_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fact statuses and row counts after a lab fact load failure and after the retry."""
    attempts = enumerate(_simulate_failure_and_restart(spark, source_dir), start=1)
    return union_all(
        [_get_fact_statuses(warehouse, attempt) for attempt, warehouse in attempts]
    )


def refresh_warehouse_corrected(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Size, unknown keys and total of each table after two refreshes under the corrected rules."""
    run_refresh = partial(
        refresh,
        spark,
        source_dir,
        new_scratch_path(spark, "warehouse"),
        settings=CORRECTED,
    )
    totals = []
    for run_no, (run_time, cutoff) in enumerate(
        [(first_run,) * 2, (LAST_RUN, None)], start=1
    ):
        warehouse = run_refresh(run_time, seen_before=cutoff)
        for table in STAR_TABLES:
            totals.append(
                _compute_totals(table, warehouse.read(table)).selectExpr(
                    f"{run_no} run_no", "*"
                )
            )
    return union_all(totals)


def warehouse_job_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the clinical facts' audit log for a refresh, two nightly runs and another refresh."""
    warehouse_dir = new_scratch_path(spark, "warehouse")

    def refresh_at(cutoff: datetime) -> Warehouse:
        return refresh(
            spark,
            source_dir,
            warehouse_dir,
            cutoff,
            settings=CORRECTED,
            seen_before=cutoff,
        )

    snapshot_at = partial(nightly_snapshot, spark, source_dir, warehouse_dir)
    runs = (
        (refresh_at, FIRST_RUN, CLINICAL_MART),
        *(
            (snapshot_at, nightly_time, [FACT_DAILY_ICU])
            for nightly_time in _NIGHTLY_RUN_TIMES[2:]
        ),
        (refresh_at, _DAY_AFTER_NIGHTLY_RUNS, CLINICAL_MART),
    )
    totals = []
    for run_no, (job, run_time, facts) in enumerate(runs, start=1):
        warehouse = job(run_time)
        for fact in facts:
            labels = alias_columns(
                run_no=str(run_no), log_id=f"{warehouse.state(fact).log_id}L"
            )
            totals.append(
                _compute_totals(fact, warehouse.read(fact)).select(
                    "row_count", "total", *labels
                )
            )
    entries = warehouse.audit_log().drop("run_no").join(union_all(totals), "log_id")
    audit_columns = ("table_name", "job_name", "action_name", "affected_rows")
    return entries.select(
        "run_no", *audit_columns, "row_count", "total", "log_id", "logged_at"
    )


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return totals for the views and Parquet export after a failed refresh and after its retry."""
    export_dir = new_scratch_path(spark, "export")
    totals = []
    readers = {
        "view": spark.table,
        "export": lambda name: spark.read.parquet(f"{export_dir}/{name}"),
    }
    for attempt, warehouse in enumerate(
        _simulate_failure_and_restart(spark, source_dir), start=1
    ):
        publish(warehouse, export_dir)
        for channel, read_table in readers.items():
            labels = alias_columns(attempt=str(attempt), channel=repr(channel))
            totals.append(
                materialize(_compute_published_totals(read_table).select(*labels, "*"))
            )
    return union_all(totals)


def nightly_icu_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fluid snapshot after four nightly runs, with each row's latest load date."""
    sources, warehouse = open_replay(spark, source_dir)
    register_patients(warehouse, sources)
    for run_time in _NIGHTLY_RUN_TIMES:
        nightly_snapshot(spark, source_dir, warehouse.root, run_time)
    return read_with_business_ids(warehouse, FACT_DAILY_ICU).select(
        "patient_id",
        "icu_stay_id",
        "date_sk",
        "total_input_ml",
        "total_output_ml",
        "net_fluid_ml",
        "loaded_on",
    )


def _simulate_failure_and_restart(
    spark: SparkSession, source_dir: str
) -> Iterator[Warehouse]:
    """Yield a new warehouse after a refresh fails at the lab fact, and again after the retry."""
    warehouse = Warehouse.in_scratch(spark)
    try:
        inject_failure = fail_before_commit(FACT_LAB_EVENT)
        refresh(spark, source_dir, warehouse.root, LAST_RUN, checks=[inject_failure])
    except RefreshError as error:
        if not isinstance(error.__cause__, DrillError):
            raise
    yield warehouse
    yield refresh(spark, source_dir, warehouse.root, LAST_RUN)


def _build_total_expr(table: Table) -> str:
    measure = next((name for name in _MEASURE_COLUMNS if name in table.columns), "0")
    return f"coalesce(double(sum({measure})), 0)"


def _compute_totals(table: Table, rows: DataFrame) -> DataFrame:
    keys = [key for key in BUSINESS_KEYS if key in table.columns and table in FACTS]
    unknown_counts = (f"count_if({key} = {UNKNOWN_KEY})" for key in keys)
    measures = alias_columns(
        row_count="count(*)", unknown_keys=" + ".join(unknown_counts) or "0L"
    )
    return rows.agg(
        *alias_columns(table_name=repr(table.name)),
        *measures,
        *alias_columns(total=_build_total_expr(table)),
    )


def _compute_published_totals(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each table's row count, control total and count of patients found in the dimension."""

    def aggregate_by_patient(table: Table) -> DataFrame:
        key = (
            "patient_sk"
            if table in FACTS and "patient_sk" in table.columns
            else "bigint(NULL)"
        )
        grouped = read_table(table.name).groupBy(
            *alias_columns(table_name=repr(table.name), patient_sk=key)
        )
        return grouped.agg(*alias_columns(n="count(*)", total=_build_total_expr(table)))

    patients = read_table(DIM_PATIENT.name).select("patient_sk", "patient_id")
    zero_totals = [
        {"table_name": table.name, "n": 0, "total": 0.0} for table in STAR_TABLES
    ]
    subtotals = [
        create_literal_df(patients.sparkSession, zero_totals),
        *map(aggregate_by_patient, STAR_TABLES),
    ]
    return (
        union_all(subtotals, fill_missing=True)
        .join(patients, "patient_sk", "left")
        .groupBy("table_name")
        .agg(
            *alias_columns(
                row_count="sum(n)",
                patient_count="count(patient_id)",
                total="sum(total)",
            )
        )
    )


def _get_fact_statuses(warehouse: Warehouse, attempt: int) -> DataFrame:
    states = [
        {
            "table_name": r.table_name,
            "status": r.status,
            "has_error": r.error_message is not None,
        }
        for r in map(warehouse.state, FACTS)
    ]
    return (
        create_literal_df(warehouse.spark, states)
        .join(warehouse.row_counts(FACTS), "table_name")
        .selectExpr(f"{attempt} AS attempt", "*")
    )
