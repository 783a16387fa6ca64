"""Loads that run outside the refresh: corrections, restatements, a change feed and a key map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.domain.admissions import get_latest_coverage
from caremart.domain.fluids import filter_fluid_events
from caremart.functions import alias_columns
from caremart.functions.times import DayRange, timestamp_ntz_lit
from caremart.operators.incremental import get_high_water_mark, filter_new_rows
from caremart.operators.keys import assign_consecutive_keys
from caremart.operators.lookup import Lookup
from caremart.operators.merge import ACTION, MergeRule, merge_changes
from caremart.operators.relational import get_latest_rows
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import load_once, overwrite_days, apply_changes

LAB_KEY_MAP = Table(
    "lab_event_keys",
    {"row_id": "bigint", "lab_event_sk": "bigint", "run_no": "int"},
    key=("row_id",),
    surrogate_key="lab_event_sk",
)

CURRENT_LAB_RESULTS = Table(
    "current_lab_results",
    {
        "patient_id": "bigint",
        "item_id": "bigint",
        "chart_time": "timestamp_ntz",
        "row_id": "bigint",
        "admission_id": "bigint",
        "value": "string",
        "value_num": "double",
        "value_uom": "string",
        "flag": "string",
        "send_count": "bigint",
    },
    key=("patient_id", "chart_time", "item_id"),
    dated_by="chart_time",
)

DAILY_VOLUMES = Table(
    "daily_feed_volumes",
    {
        "icu_stay_id": "bigint",
        "event_date": "date",
        "feed": "string",
        "event_count": "bigint",
        "volume": "double",
        "run_no": "int",
    },
    key=("icu_stay_id", "event_date", "feed"),
    dated_by="event_date",
)

PATIENT_COVERAGE = Table(
    "patient_coverage",
    {"patient_id": "bigint", "insurance": "string", "ethnicity": "string"},
    key=("patient_id",),
)

COVERAGE_CHANGES = Table(
    "patient_coverage_changes",
    {
        "patient_id": "bigint",
        ACTION: "string",
        "old_insurance": "string",
        "new_insurance": "string",
        "old_ethnicity": "string",
        "new_ethnicity": "string",
        "batch_no": "bigint",
    },
    key=("patient_id", "batch_no"),
)

_COVERAGE_COLUMNS = ("insurance", "ethnicity")
_COVERAGE_MERGE_RULE = MergeRule(
    PATIENT_COVERAGE.key, updated=_COVERAGE_COLUMNS, compared=_COVERAGE_COLUMNS
)


def extend_lab_key_map(warehouse: Warehouse, results: DataFrame) -> None:
    """Assign the next consecutive surrogate keys to unmapped results, in `row_id` order."""
    with warehouse.load(LAB_KEY_MAP, "INSERT") as load:
        new_ids = filter_new_rows(results.select("row_id"), load.read(), "row_id")
        new_mappings = assign_consecutive_keys(
            new_ids, "lab_event_sk", ["row_id"], after=load.last_key
        )
        load.append(new_mappings.withColumn("run_no", F.lit(load.run_no)))


def merge_lab_corrections(
    warehouse: Warehouse, results: DataFrame, batch_no: int
) -> None:
    """Upsert lab results, keeping the highest `row_id` per patient, test and chart time.

    A correction overwrites every value, even with null, and the outcome does not depend on how
    rows are batched. Only rows at or before the latest stored chart time can correct a stored row.
    Only the matching stored rows are deduplicated with the batch, so the rest avoid a shuffle.
    """
    table = CURRENT_LAB_RESULTS
    key = CURRENT_LAB_RESULTS.key
    incoming = table.conform(
        results.filter("chart_time IS NOT NULL").withColumn("send_count", F.lit(1))
    )

    def merge_batch(load: Load) -> None:
        versions = incoming
        if not load.is_empty:
            high_water_mark = get_high_water_mark(load.read(), "chart_time", None)
            late_rows = incoming.filter(
                F.col("chart_time") <= timestamp_ntz_lit(high_water_mark)
            )
            late_keys = Lookup.materialized(late_rows.select(*key).distinct())
            months = warehouse.parts_of(table, late_keys.table)
            existing = load.read(months)
            load.replace(
                late_keys.join(existing, *key, how="left_anti"),
                months,
                affected="false",
            )
            versions = late_keys.matching(existing, *key).unionByName(incoming)
        load.append(
            get_latest_rows(versions, key, ["row_id"], send_count="sum(send_count)")
        )

    load_once(warehouse, table, batch_no, merge_batch)


def build_daily_volumes(warehouse: Warehouse, events: DataFrame, run_no: int) -> None:
    """Rebuild the charted volumes per stay, day and feed, including voided events."""
    with warehouse.load(DAILY_VOLUMES, "FULL LOAD") as load:
        load.replace(_aggregate_daily_volumes(events, run_no))


def restate_daily_volumes(
    warehouse: Warehouse, events: DataFrame, days: DayRange, run_no: int
) -> None:
    """Recompute only the given days, excluding erroneous and cancelled events."""
    valid_events = events.filter("(is_error = 1 OR cancel_reason > 0) IS NOT TRUE")
    with warehouse.load(DAILY_VOLUMES, "REPLACE") as load:
        overwrite_days(
            load,
            _aggregate_daily_volumes(
                valid_events.filter(days.holds("event_time")), run_no
            ),
            days,
        )


def publish_coverage_changes(
    warehouse: Warehouse, patients: DataFrame, admissions: DataFrame, batch_no: int
) -> None:
    """Upsert patients' latest insurance and ethnicity, and append the changes to a change feed.

    Admissions with no match in `patients` are ignored. The feed is written first and the table is
    updated from it, so the two cannot diverge if a run is interrupted between the writes.
    """
    patient_ids = patients.selectExpr("subject_id AS patient_id")
    coverage = get_latest_coverage(admissions).join(
        patient_ids, "patient_id", "left_semi"
    )
    changes = (
        merge_changes(warehouse.read(PATIENT_COVERAGE), coverage, _COVERAGE_MERGE_RULE)
        .withColumnsRenamed({name: f"new_{name}" for name in _COVERAGE_COLUMNS})
        .withColumn("batch_no", F.lit(batch_no))
    )
    load_once(warehouse, COVERAGE_CHANGES, batch_no, lambda load: load.append(changes))

    published = read_coverage_changes(warehouse, batch_no).withColumnsRenamed(
        {f"new_{name}": name for name in _COVERAGE_COLUMNS}
    )
    load_once(
        warehouse,
        PATIENT_COVERAGE,
        batch_no,
        lambda load: apply_changes(load, published),
    )


def read_coverage_changes(warehouse: Warehouse, batch_no: int) -> DataFrame:
    """Return a batch's inserts and updates, with old and new values."""
    return (
        warehouse.read(COVERAGE_CHANGES)
        .filter(F.col("batch_no") == batch_no)
        .drop("batch_no")
    )


def _aggregate_daily_volumes(events: DataFrame, run_no: int) -> DataFrame:
    return (
        filter_fluid_events(events)
        .groupBy(*DAILY_VOLUMES.key)
        .agg(*alias_columns(event_count="count(*)", volume="sum(volume)"))
        .withColumn("run_no", F.lit(run_no))
    )
